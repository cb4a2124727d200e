"""Main-text extraction from HTML using tag ratios, based on Weninger, Hsu and Han, "CETR" (2010).

Each line of the page (`html_lines`) is scored by its text-to-tag ratio. The ratios are smoothed with a Gaussian kernel
and split into two clusters; lines in the upper cluster are considered dense. This runs in two passes. In the first,
dense lines vote for the element that contains the article. In the second, that element and its continuations are
weighted above the rest of the page, and every region that still has a dense line is kept as content, along with the
surrounding headings and short paragraphs.

Element names only adjust the weights of the ratios, and an element containing the article is never boilerplate.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf

from cohortlens.llm.batches import sanitize_utf8
from cohortlens.llm.html_lines import Element, Line, parse_lines

SIGMA = 1.0

# Weights applied to the log ratio of lines in explicit boilerplate, in elements whose name only suggests boilerplate,
# and outside the article, respectively.
_BOILERPLATE_WEIGHT = 0.03
_AMBIGUOUS_WEIGHT = 0.8
_OUTSIDE_WEIGHT = 0.05
# Minimum threshold for the upper cluster on pages that contain only boilerplate.
_MIN_DENSITY = 0.15
_HEADLINE_VOTES = 4
_POST_HEADER = re.compile("(?:article|entry|post|story) header")
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:reader |leave a )?(?:comments?|repl(?:y|ies)|responses)[\W\d]*",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add `blocks`, the ordered main-text paragraphs of the full `html`, and `text`, the blocks joined by spaces.

    Character references are decoded and whitespace is collapsed. `sigma` is the smoothing width, in lines.
    Null, empty and boilerplate-only pages produce no blocks and an empty text. Malformed markup is parsed on a
    best-effort basis. If two dissimilar parts tie on votes, the earlier one is chosen as the article. All rows,
    including duplicates, keep their other columns. Empty input produces empty output.
    """

    @arrow_udf("array<string>")
    def extract_blocks(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_blocks(html.as_py() or "", sigma) for html in html_batch],
            pa.list_(pa.string()),
        )

    return pages.withColumn("blocks", extract_blocks(sanitize_utf8("html"))).withColumn(
        "text", array_join("blocks", " ")
    )


def main_blocks(html: str, sigma: float = SIGMA) -> list[str]:
    """Extract the main-text blocks from a single page."""
    lines, elements = parse_lines(html)
    if not any(len(line.text) > line.linked for line in lines):
        return []
    return [
        line.text
        for line, is_content in zip(lines, _Page(lines, elements, sigma).content())
        if is_content
    ]


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def split_point(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at zero (markup without text)."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


class _Page:
    """A parsed page, with the tag ratios and markup hints used to classify its lines."""

    def __init__(self, lines: list[Line], elements: list[Element], sigma: float):
        self._lines = lines
        self._elements = elements
        self._sigma = sigma
        self._own_text = np.array(
            [len(line.text) - line.linked for line in lines], np.float64
        )
        self._ratios = np.log1p(self._own_text / [max(line.tags, 1) for line in lines])
        self._headings = np.array([line.element.is_heading for line in lines])
        self._headlines = np.array([line.element.tag == "h1" for line in lines])
        self._widgets = np.array([line.is_widget for line in lines])
        self._link_lines = np.array(
            [line.is_only_links and not line.element.is_paragraph for line in lines]
        )
        self._declared = [
            element
            for element in elements
            if element.is_article and element.end > element.first
        ]
        self._headers = self._own_headers()
        self._boxes = [
            elem for elem in elements if elem.is_furniture and elem not in self._headers
        ] + [*self._comments()]

    def content(self) -> np.ndarray:
        """Return a boolean mask of the lines that belong to the main text."""
        weights = self._hinted_weights()
        articles = self._believed_articles(self._own_text * weights)
        if articles:
            weights[~self._covered(articles)] *= _OUTSIDE_WEIGHT
        votes = self._own_text * weights * self._dense(weights)
        if not votes.any():
            return np.zeros(len(votes), bool)
        holders = self._holders(articles)
        best, parts = self._parts(holders, votes)
        is_boilerplate = (
            self._covered(element for element in self._boxes if not element.holds(best))
            | self._widgets
        )
        weights = np.where([holder in parts for holder in holders], 1, _OUTSIDE_WEIGHT)
        weights[is_boilerplate] *= _BOILERPLATE_WEIGHT
        is_dense = self._dense(weights)
        is_content = np.zeros(len(votes), bool)
        for (holder, _), indices in _group_lines_by_owner(
            zip(holders, is_boilerplate)
        ).items():
            if is_dense[indices].any():
                body = (
                    slice(holder.first, holder.end)
                    if holder in articles
                    else self._body(holder, indices, is_dense)
                )
                is_content[body] |= is_boilerplate[body] == is_boilerplate[indices[0]]
        if best.tag != "article" and not (is_content & self._headlines).any():
            is_content |= self._title_before(int(is_content.argmax())) & ~is_boilerplate
        # Drop link lists as navigation, except inside a trusted article, where they cite sources.
        return is_content & (~self._link_lines | self._covered(articles))

    def _dense(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of the lines in the upper cluster of the weighted ratios.

        Down-weighted lines are smoothed separately, so that an advert neither lowers the score of the surrounding prose
        nor is boosted by it.
        """
        values = self._ratios * weights
        is_high_weight = weights > weights.max() / 2
        for mask in (is_high_weight, ~is_high_weight):
            if mask.any():
                values[mask] = smoothed(values[mask], self._sigma)
        all_boilerplate = weights.max() <= _BOILERPLATE_WEIGHT and not self._declared
        return values >= max(split_point(values), _MIN_DENSITY * all_boilerplate)

    def _covered(self, elements: Iterable[Element]) -> np.ndarray:
        """Return a mask of the lines inside any of the given elements."""
        deltas = np.zeros(len(self._lines) + 1, np.int64)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return deltas[:-1].cumsum() > 0

    def _own_headers(self) -> set[Element]:
        """Find article headers, as opposed to site headers: those inside an `article`, or with a title and no menu."""
        in_article = self._covered(
            element for element in self._declared if element.tag == "article"
        )

        def is_title_only(header: Element) -> bool:
            span = slice(header.first, header.end)
            eligible = (header.tag == "header" and not header.names) or any(
                map(_POST_HEADER.fullmatch, header.names)
            )
            return (
                eligible
                and not header.parent.is_page
                and self._headings[span].any()
                and not self._link_lines[span].any()
            )

        headers = (
            element
            for element in self._elements
            if element.is_header and element.end > element.first
        )
        return {
            header
            for header in headers
            if in_article[header.first] or is_title_only(header)
        }

    def _comments(self) -> Iterator[Element]:
        """Yield comment sections: containers under a heading like "Comments", and any nested `article` after prose."""
        lines = self._lines
        for first in np.flatnonzero(self._headings):
            if _COMMENTS_HEADING.fullmatch(lines[first].text):
                parent = lines[first].element.container
                end = first + 1
                while (
                    end < parent.end
                    and lines[end].element.container is not parent
                    and lines[end].element.tag != "pre"
                ):
                    end += 1
                if end > first + 1:
                    yield Element("aside", (), parent, first, end)
        prose_cumsum = np.append(0, np.cumsum(self._own_text * ~self._headings))
        outer = None
        body_end = 0
        for article in (
            element for element in self._declared if element.tag == "article"
        ):
            if not (outer and outer.holds(article)):
                outer, body_end = article, article.end
            elif (
                prose_cumsum[body_end := min(body_end, article.first)]
                > prose_cumsum[outer.first]
            ):
                yield Element(
                    "aside",
                    (),
                    outer,
                    article.first - int(self._headings[article.first - 1]),
                    article.end,
                )

    def _hinted_weights(self) -> np.ndarray:
        """Compute initial line weights from markup hints, before the article is identified.

        Forms, and plain containers around a headline or a declared article, are not treated as boilerplate here because
        they may wrap the whole page.
        """
        headlines, declared = (
            np.append(0, mask.cumsum())
            for mask in (self._headlines, self._covered(self._declared))
        )

        def may_wrap_page(elem: Element) -> bool:
            has_article = declared[elem.end] > declared[elem.first] and not any(
                map(_COMMENTS_HEADING.search, elem.names)
            )
            is_plain = elem.container is elem and not elem.is_header
            return elem.tag == "form" or (
                is_plain
                and (has_article or headlines[elem.end] > headlines[elem.first])
            )

        is_ambiguous = self._covered(
            element for element in self._elements if element.hints_at_furniture
        )
        is_boilerplate = (
            self._covered(
                element for element in self._boxes if not may_wrap_page(element)
            )
            | self._widgets
        )
        return np.select(
            [is_boilerplate, is_ambiguous],
            [_BOILERPLATE_WEIGHT, _AMBIGUOUS_WEIGHT],
            1.0,
        )

    def _believed_articles(self, text: np.ndarray) -> list[Element]:
        """Return trusted articles: the outermost `article` elements, falling back to the outermost marked as content.

        Teasers are often marked up as articles too, so the candidates are trusted only if one of them contains the
        headline, or has at least half as much weighted text as lies outside all candidates.
        """
        for candidates in (
            [element for element in self._declared if element.tag == "article"],
            self._declared,
        ):
            outermost = []
            for element in candidates:
                if not outermost or element.first >= outermost[-1].end:
                    outermost.append(element)
            in_article = self._covered(outermost)
            max_length = max(
                (text[element.first : element.end].sum() for element in outermost),
                default=0,
            )
            if (
                self._headlines[in_article].any()
                or 2 * max_length >= text[~in_article].sum()
            ):
                return outermost
        return []

    def _holders(self, articles: list[Element]) -> list[Element]:
        """Return each line's holder: its trusted article, or else its nearest container with more than one line."""
        holders = []
        for line in self._lines:
            holder = line.element.container
            while (
                holder.end - holder.first == 1
                and holder.parent
                and not holder.parent.container.is_page
            ):
                holder = holder.parent.container
            holders.append(holder)
        for article in articles:
            holders[article.first : article.end] = [article] * (
                article.end - article.first
            )
        return holders

    def _parts(
        self, holders: list[Element], votes: np.ndarray
    ) -> tuple[Element, set[Element]]:
        """Return the top-scoring holder and all elements that may contain part of the article.

        Updates `holders` in place, so that a sibling continuing the article becomes the holder of its own lines.
        """
        regions = _group_lines_by_owner(holders)
        headline_holders = {holders[index] for index in np.flatnonzero(self._headlines)}
        scores = {holder: votes[indices].sum() for holder, indices in regions.items()}
        best = max(
            scores,
            key=lambda holder: scores[holder]
            * (_HEADLINE_VOTES if holder in headline_holders else 1),
        )
        # A tag alone is a weak signal, so if the best holder is unnamed and has a headline, only siblings can continue it.
        match_anywhere = bool(best.names) or best not in headline_holders
        parts = {
            best,
            *(
                holder
                for holder in regions
                if match_anywhere and scores[holder] and holder.kind == best.kind
            ),
        }
        top_line = self._lines[max(regions[best], key=lambda index: votes[index])]
        for wrapper in _get_wrapper_elements(top_line, best):
            for part in self._continuations(wrapper, votes):
                if match_anywhere or part.tag != "article":
                    holders[part.first : part.end] = [part] * (part.end - part.first)
                    parts.add(part)
        return best, parts

    def _continuations(self, part: Element, votes: np.ndarray) -> Iterator[Element]:
        """Yield the siblings of `part` that have matching markup and so may continue the article.

        Unnamed siblings other than sections must also share its text layout, which distinguishes them from comments,
        and must not be navigation elements.
        """

        def get_layouts(
            element: Element, line_weights: np.ndarray
        ) -> set[tuple[bool, bool]]:
            blocks = (
                self._lines[index].element
                for index in range(element.first, element.end)
                if line_weights[index]
            )
            return {(block.is_prose, block.container is element) for block in blocks}

        def is_navigation(element: Element) -> bool:
            link_only = [
                line.is_only_links for line in self._lines[element.first : element.end]
            ]
            return link_only[0] and 2 * sum(link_only) > len(link_only)

        part_layouts = get_layouts(part, votes)
        is_named = bool(part.names) or part.tag == "section"
        for element in self._elements:
            if (
                element.parent is part.parent
                and element is not part
                and element.kind == part.kind
            ):
                if is_named or (
                    get_layouts(element, self._own_text) & part_layouts
                    and not is_navigation(element)
                ):
                    yield element

    def _body(self, holder: Element, places: list[int], is_dense: np.ndarray) -> slice:
        """Return the slice from the first to the last of a region's dense lines and paragraphs.

        If most of the dense text sits directly in the holder, nested containers before and after it are excluded.
        """
        lines = self._lines
        dense_lengths = self._own_text * is_dense
        direct_indices = [
            index for index in places if lines[index].element.container is holder
        ]
        body_indices = [
            index
            for index in (
                direct_indices
                if 2 * dense_lengths[direct_indices].sum() > dense_lengths[places].sum()
                else places
            )
            if is_dense[index]
            or (lines[index].element.is_prose and not lines[index].is_only_links)
        ]
        return slice(body_indices[0], body_indices[-1] + 1)

    def _title_before(self, start: int) -> np.ndarray:
        """Return a mask of the header or headline immediately before the content.

        The header is skipped if the content starts with its own heading.
        """
        if headers := [header for header in self._headers if header.end == start]:
            return self._covered([] if self._headings[start] else headers)
        return self._headlines & (np.arange(len(self._lines)) == start - 1)


def _get_wrapper_elements(line: Line, holder: Element) -> list[Element]:
    """Return the line's holder and, if there is one, the outermost container inside it that wraps only this line."""
    wrappers, element = [], line.element
    while element is not holder and element.end - element.first == 1:
        if element.container is element:
            wrappers = [element]
        element = element.parent
    return [holder, *wrappers]


def _group_lines_by_owner[T](owners: Iterable[T]) -> dict[T, list[int]]:
    """Group line indices by owner, in page order."""
    indices_by_owner = defaultdict(list)
    for index, owner in enumerate(owners):
        indices_by_owner[owner].append(index)
    return dict(indices_by_owner)
