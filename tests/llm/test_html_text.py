"""Round-trip tests for main-text extraction, using known articles embedded in a range of page layouts."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import html_text
from cohortlens.llm.html_text import main_blocks, smoothed, split_point
from cohortlens.llm.queries import page_texts, read_table
from tests.llm.corpus import words

LAYOUTS = {
    "semantic": """
        <header><h1>{short}</h1>{menu}</header><main><article>{head}{first}<aside>{long}</aside>{rest}
        <footer>{short}</footer></article><section id="comments"><article><p>{long}</p></article></section></main>
        <form><label>{short}</label><textarea>{long}</textarea></form><footer>{long}</footer>""",
    "named": """
        <div class="cookieNotice">{long}</div><div class="page has-sidebar"><div class="post">{head}{first}
        <div class="ad-slot">{long}</div>{rest}<span class="share">{short}</span></div><div id="sidebar"><p>{long}</p>
        </div></div><div class="comment"><p>{long}</p><p>{long}</p></div><p style="display: none">{long}</p>""",
    "anonymous": """
        <div>{menu}</div><div>{short} <a href="/">{word}</a></div><div>{head}{first}{menu}{rest}</div>
        <div><div><b><a href="/u">{word}</a></b><p>{short}</p></div></div><div>{menu}<p>{short}</p></div>""",
    "one wrapper": """
        <div><div>{short}</div><div><a href=/>{word}</a> | <a href=/>{word}</a> | <a href=/>{word}</a></div>
        {head}{first}{rest}<div><h3>{word}</h3><div><p>{short}</p></div></div><div><p>{short}</p></div></div>""",
    "long comments": """
        <div>{head}{first}{rest}</div><div><div><p>{long}</p></div><div><p>{long}</p></div></div><div>{long}</div>""",
    "comments as articles": "<div>{head}{first}{rest}</div><article>{short}</article><article>{short}</article>",
    "sections": "{menu}<section>{head}{first}</section><section>{rest}</section><div>{short}</div>",
    "table": "<table><tr><td>{menu}<td>{head}{first}{rest}<td>{menu}<p>{short}</table>",
    "whole form": "<form>{menu}<div>{head}<div class=text>{first}{rest}</div></div>{menu}</form>",
    "bare": "{menu}{head}{first}{rest}{menu}<div>{word}</div>",
    "own header": "<header>{menu}</header><article><header>{head}{first}</header>{rest}</article>",
    "topics as ids": """
        <article>{head}<section id="related-work">{first}</section>
        <section id="social-impact"><div id="market-share">{rest}</div></section></article>""",
    "lesser title in a form": "<form>{menu}<article>{title}{first}{rest}</article></form><div>{short}</div>",
    "wrapper beside long comments": """
        <div class="content-sidebar-wrap"><article>{title}{first}{rest}</article><aside>{short}</aside></div>
        <div id="comments"><p>{long}<p>{long}<p>{long}<p>{long}<p>{long}<p>{long}</div>""",
    "wrapper around long comments": """
        <div class="content-sidebar-wrap"><div>{head}{first}{rest}</div>
        <div id="comments"><p>{long}<p>{long}<p>{long}</div></div><div>{short}</div>""",
    "comments nested in the article": """
        <article>{head}{first}{rest}<section><h2>Comments</h2>
        <article><p>{long}</p></article><article><p>{long}</p></article></section></article>""",
    "comments after the article": """
        <main><article>{title}{first}{rest}</article><h3>2 replies</h3>
        <article><p>{long}<p>{long}</article><article><p>{long}</article></main>""",
    "comments in plain boxes": """
        <article>{head}{first}{rest}<section><h2>Comments (2)</h2>
        <div><b>{word}</b><p>{long}</p></div><div><b>{word}</b><p>{short}</p></div></section></article>""",
    "own header outside an article": """
        <div id=top><header><h1>{word}</h1>{menu}</header></div>
        <div class=post><div class=post-header>{head}</div><div class=text>{first}{rest}</div></div>""",
    "vendors' names": """
        <div id=acme-consent-sdk><p>{long}<p>{long}<p>{long}</div><div>{title}{first}
        <div class=acme-ad-leaderboard>{short}</div><div class=newsletter-cta><h3>{word}</h3></div>{rest}</div>""",
    "title as id": "{menu}<div id=history-of-advertising>{title}{first}{rest}</div><div>{short}</div>",
    "teasers": "<article>{head}{first}{rest}</article><article><h2><a href=/>{short}</a></h2><p>{short}</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(5))
def test_extracts_exact_article_text(layout, seed):
    rng = random.Random(seed)
    blocks = [
        " ".join(words(rng, count)) for count in (4, 60, 2, 45, rng.randint(1, 90), 1)
    ]
    blocks[1] += ' <b> & "é"'
    heading, first, *rest = map(html.escape, blocks)
    body = LAYOUTS[layout].format(
        head=f"<h1>{heading}</h1>",
        title=f"<h2>{heading}</h2>",
        first=f"<p>\n  <a href=/x>{first[:20]}</a>{first[20:]}</p>",
        rest="".join(
            f"<p><em>{block[:2]}</em>{block[2:].replace(' ', '<br>', 1)}</p>"
            for block in rest
        ),
        menu=f"<ul>{''.join(f'<li><a href=/{word}>{word}</a>' for word in words(rng, 6))}</ul>",
        word=words(rng, 1)[0],
        short=" ".join(words(rng, 7)),
        long=" ".join(words(rng, 120)),
    )
    page = f"<!DOCTYPE html><html><head><title>t</title><script>a = '</p>'</script></head><body><!-- c -->{body}"
    assert main_blocks(page) == blocks


@pytest.mark.parametrize("wrapper", ["{}", "<div>{}</div>"])
@pytest.mark.parametrize(("before", "after"), [(10, 2), (10, 1), (1, 2)])
@pytest.mark.parametrize(
    "names", ["class=article-body", "class=text", "class=text id={}", ""]
)
def test_extracts_full_article_split_unevenly_by_advert(names, before, after, wrapper):
    rng = random.Random(0)
    first = [" ".join(words(rng, 460 // before)) for _ in range(before)]
    second = [" ".join(words(rng, 90 // after)) for _ in range(after)]
    boilerplate = " ".join(words(rng, 60))
    body = f"""
        <div {names.format("start")}><h1>A title</h1><p>{"<p>".join(first)}</div><div class=advert>{boilerplate}</div>
        <div {names.format("more")}><p>{"<p>".join(second)}</div><div class=comments><p>{boilerplate}</div>"""
    assert main_blocks(wrapper.format(body)) == ["A title", *first, *second]


def test_includes_shorter_continuation_after_single_paragraph():
    rng = random.Random(0)
    blocks = [" ".join(words(rng, count)) for count in (460, 45, 45)]
    page = "<div><div class=text><p>{}</div><div class=advert>Buy</div><div class=text><p>{}<p>{}</div></div>"
    assert main_blocks(page.format(*blocks)) == blocks


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("", []),
        ("plain\ttext &amp more", ["plain text & more"]),
        ("<nav><a href=/>home</a></nav><footer>small print</footer>", []),
        (
            "<article><h1>Hi.</h1><p><b>Hi.<br></article><div>" + "a notice " * 15,
            ["Hi.", "Hi."],
        ),
        (
            "<article><p>See <a href=/>this</a>.<p><a href=/>One link</a><p>End",
            ["See this.", "One link", "End"],
        ),
        (
            "<article><pre><code><span class=comment># note</span>\nx = 1</code></pre>",
            ["# note x = 1"],
        ),
        ("</div></p><p>one</b><p>two<![odd]><?x?>", ["one", "two"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<article>" + "<p>many words here" * 30_000, ["many words here"] * 30_000),
        (
            '<article><p>Use <span class="menu">File</span> then save.',
            ["Use File then save."],
        ),
        (
            "<nav><a href=/>home</a></nav><div class=cookie-notice>"
            + "we use cookies " * 20,
            [],
        ),
        (
            "<section><p>equal one<p>equal two</p></section><div><p>equal six<p>equal ten",
            ["equal one", "equal two"],
        ),
    ],
    ids=range(12),
)
def test_handles_edge_case_pages(page, blocks):
    assert main_blocks(page) == blocks


FRAGMENTS = "<div>|</div>|<p>|</p>|<article>|<a href=x>|</a>|<li>|<td>|<h1>|</body>|<body>|<nav>|<![|<!--|&#x|&|<|a b"


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS.split("|")), max_size=25).map("".join))
def test_malformed_html_never_raises(page):
    assert all(block == " ".join(block.split()) != "" for block in main_blocks(page))


def test_smoothing_raises_short_line_between_dense_lines_above_threshold():
    ratios = smoothed(np.array([0, 0, 1.5, 0, 0, 0, 5, 5, 1.5, 5, 5, 0, 0]), sigma=1)
    assert np.flatnonzero(ratios >= split_point(ratios)).tolist() == [6, 7, 8, 9, 10]


@pytest.mark.parametrize("count", [1, 2, 3, 40])
def test_preserves_article_source_list_of_any_length(count):
    prose = " ".join(words(random.Random(0), 80))
    sources = [f"Source {i}" for i in range(count)]
    links = f"<ul>{''.join(f'<li><a href=/s>{source}</a>' for source in sources)}</ul>"
    assert main_blocks(
        f"{links}<article><h1>Title</h1><p>{prose}</p>{links}</article>"
    ) == ["Title", prose, *sources]


def test_disabling_smoothing_drops_trailing_short_line(monkeypatch):
    rng = random.Random(0)
    blocks = [*(" ".join(words(rng, 70)) for _ in range(3)), "So it ended."]
    links = "".join(f"<div><a href=/>{word}</a></div>" for word in words(rng, 6))
    page = (
        f"<div>{links}{''.join(f'<div>{block}</div>' for block in blocks)}{links}</div>"
    )
    assert main_blocks(page) == blocks
    monkeypatch.setattr(html_text, "smoothed", lambda values, sigma: values)
    assert main_blocks(page) == blocks[:3]


def test_disabling_clustering_retains_boilerplate_in_sample_pages(
    data_dir, monkeypatch
):
    pages = pq.read_table(data_dir / "sf0.01" / "pages.parquet")["html"].to_pylist()
    articles = list(map(main_blocks, pages))
    monkeypatch.setattr(html_text, "split_point", lambda values: 0.0)
    assert all(
        len(main_blocks(page)) > len(article) for page, article in zip(pages, articles)
    )


def test_report_returns_article_text_for_sample_pages(spark, data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    path = str(data_dir / "sf0.1")
    pages = read_table(spark, path, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert sorted(page_texts(spark, path).collect()) == sorted(expected)
