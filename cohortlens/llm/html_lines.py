"""Event-based HTML parsing that splits a page into lines, one per run of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video".split()
)
_FORM_CONTROL_TAGS = frozenset("button label select textarea".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
_CONTAINER_TAGS = frozenset("html body main article section div td center form".split())
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
_GROUPING_TAGS = frozenset(
    "ul ol li dl dt dd table tr th caption figure figcaption address details summary hr".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTAINER_TAGS | _PARAGRAPH_TAGS | _GROUPING_TAGS

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Words in a class, id or role that indicate boilerplate: web-specific terms (strong), then ambiguous everyday words.
_STRONG_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disclaimer disqus footer gdpr header login masthead menubar modal nav navbar navigation
    newsletter pager pagination popup promo sidebar signup sponsor sponsored subscribe toolbar topbar""".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    """alert banner complementary dialog menu notice overlay recommended related replies reply respond share sharing
    social""".split()
)
# Words that can accompany a boilerplate word without turning the name into a topic, like `related work` or
# `market share`.
_WIDGET_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons container content entry form global icons
    inline inner item items js left link links list main media outer page panel post posts primary reader right row
    secondary section site slot stories text thread tools top unit user widget wrap wrapper""".split()
)
_ARTICLE_NAME = re.compile(
    r"main|article|(?:article|entry|post|story|main) (?:body|content|text)"
)
_LAYOUT_NAME = re.compile(
    r"\b(?:has|with|without|no|tag|category|content sidebar|sidebar content wrap)\b"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    first: int
    end: int = 0
    unseen: bool = False
    in_widget: bool = False
    opens_with_heading: bool = False
    container: "Element | None" = None
    classes: tuple[str, ...] = ()

    @property
    def kind(self) -> tuple[str, tuple[str, ...]]:
        """The signature shared by sections of the same text: the tag and classes, falling back to the other names."""
        return self.tag, self.classes or self.names

    @property
    def is_prose(self) -> bool:
        """Whether this is a paragraph-level element or a list item."""
        return self.tag in _PARAGRAPH_TAGS or self.tag == "li"

    @property
    def is_paragraph(self) -> bool:
        """Whether this is a paragraph-level element, excluding list items."""
        return self.tag in _PARAGRAPH_TAGS

    @property
    def is_page(self) -> bool:
        """Whether this element represents the whole page."""
        return self.tag in ("", "html", "body")

    @property
    def is_article(self) -> bool:
        """Whether the tag or a name marks this element as the main content."""
        return self.tag in ("article", "main") or any(
            map(_ARTICLE_NAME.fullmatch, self.names)
        )

    @property
    def is_heading(self) -> bool:
        """Whether this is a heading (`h1` to `h6`)."""
        return self.tag in _PARAGRAPH_TAGS and self.tag.startswith("h")

    @property
    def is_header(self) -> bool:
        """Whether the tag or a name marks this element as a header."""
        return self.tag == "header" or any(
            "header" in name.split() for name in self.names
        )

    @property
    def is_furniture(self) -> bool:
        """Whether the tag or a name marks this element as boilerplate, such as a menu, ad, form or comment.

        A name must consist entirely of boilerplate and widget words, or contain a strong boilerplate word. For titled
        elements, only classes are checked for strong words, because the id often just repeats the title.
        """
        has_title = (
            self.opens_with_heading
            or self.tag == "section"
            or self.tag in _PARAGRAPH_TAGS
        )
        return (
            self.tag in _BOILERPLATE_TAGS
            or self.tag == "form"
            or any(
                words - _BOILERPLATE_WORDS <= _WIDGET_WORDS
                for words in _find_boilerplate_names(self.names)
            )
            or any(
                words & _STRONG_BOILERPLATE_WORDS
                for words in _find_boilerplate_names(
                    self.classes if has_title else self.names
                )
            )
        )

    @property
    def hints_at_furniture(self) -> bool:
        """Whether any non-layout name contains a boilerplate word."""
        return bool(_find_boilerplate_names(self.names))

    def holds(self, other: "Element") -> bool:
        """Return whether this element's line range contains that of `other`."""
        return self.first <= other.first and other.end <= self.end


@dataclass(slots=True)
class Line:
    """A run of text with its link count, link text length and the number of tags since the previous line.

    `is_widget` is true if all of its text is inside inline elements marked as boilerplate.
    """

    text: str
    links: int
    linked: int
    tags: int
    element: Element
    is_widget: bool

    @property
    def is_only_links(self) -> bool:
        """Whether the line consists almost entirely of links and the separators between them."""
        return self.links > 0 and self.linked >= 0.8 * (
            len(self.text) - 3 * (self.links - 1)
        )


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the visible lines and block elements in document order. The first element is the page root."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    """Non-recursive parser that tolerates missing and unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("", (), None, 0)
        root.container = root
        self.lines: list[Line] = []
        self.elements = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._only_widgets = True
        self._links = self._linked = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while self._open_blocks[-1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._leave(self._open_blocks[-1].tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._leave("a")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._only_widgets &= self._open[-1].in_widget or data.isspace()
            if self._open_tags["a"] and not data.isspace():
                self._links += 1
                self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "a" and "href" not in attributes:
            return
        parent = self._open_blocks[-1]
        element = Element(
            tag,
            () if tag in ("html", "body") else _extract_element_names(attributes),
            parent,
            len(self.lines),
        )
        # Syntax-highlighted code uses classes such as "comment" that do not indicate boilerplate.
        is_inline_prose = (
            tag not in _BLOCK_TAGS
            and not self._open_tags["pre"]
            and not self._open_tags["code"]
        )
        element.in_widget = is_inline_prose and (
            self._open[-1].in_widget or element.is_furniture
        )
        element.unseen = (
            self._open[-1].unseen
            or tag in _NON_TEXT_TAGS
            or tag in _FORM_CONTROL_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            element.container = element if tag in _CONTAINER_TAGS else parent.container
            element.classes = element.names[
                : len((attributes.get("class") or "").split())
            ]
            parent.opens_with_heading |= (
                element.is_heading and element.first == parent.first
            )
            self._open_blocks.append(element)
            self.elements.append(element)

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self._end_line()
                self._open_blocks.pop().end = len(self.lines)

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if text:
            link_chars = min(self._linked, len(text))
            self.lines.append(
                Line(
                    text,
                    self._links,
                    link_chars,
                    self._tags,
                    self._open_blocks[-1],
                    self._only_widgets,
                )
            )
            self._links = self._linked = self._tags = 0
            self._only_widgets = True


def _find_boilerplate_names(names: tuple[str, ...]) -> list[set[str]]:
    """Return the word set of each name that contains a boilerplate word, skipping names that describe page layout."""
    word_sets = (set(name.split()) for name in names if not _LAYOUT_NAME.search(name))
    return [words for words in word_sets if words & _BOILERPLATE_WORDS]


def _extract_element_names(attributes: dict[str, str | None]) -> tuple[str, ...]:
    """Return the class, id, role and itemprop values as lowercase words.

    For example, `postBody` and `post-body` both become `post body`.
    """
    raw_names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    ).split()
    return tuple(
        " ".join(re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)).lower() for name in raw_names
    )
