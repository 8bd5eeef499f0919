"""Tests for main-text extraction on synthetic sites and a stored crawl."""

import html
import re

import pytest

from deskcast.llm import queries
from deskcast.llm.extraction import extract_main_text, build_site_style_tree
from tests.llm.support import make_random_text, stored
from tests.support import collect_sorted_tuples

SCHEMA = "page_id long, url string, html string"

# No semantic markup: boilerplate can only be detected by comparing pages from the same site.
NON_SEMANTIC_PAGE = """<div class=a>Welcome to the best site on all things made up</div>
<div class=b><div>{title}</div><p>{first}</p><p>{second}</p><div>Tell your friends</div></div>
<div class=c><div>We are a small team of writers.</div><div>We have been at it for ten years now,
and we are not done.</div><div>{day} May</div></div>"""

# The boilerplate text differs on every page, so it can only be detected from the markup.
SEMANTIC_PAGE = """<html><head><title>{x}</title><style>p {{}}</style></head>
<body class=has-sidebar>
<header><h1>{x}</h1></header><div id=cookieNotice><p>{x}</div><div role=navigation>{x}</div>
<div class="post tag-social"><h1>{title}</h1><p>{first}<div class="ad-slot">{x}</div><p>{second}
<form><label>{x}<input></label></form><p style="display: none">{x}</p>
<ul><li><a href=/a>{x}</a><li><a href=/b>{x}</a></ul></div>
<section id=comments><article><p>{x} {x} {x} {x}</p></article></section><aside>{x}</aside>
<footer>{x}</footer><script>document.write("<p>{x}</p>")</script>"""

# Deliberately malformed markup, mapped to the expected text.
SNIPPETS = {
    None: "",
    "": "",
    "plain   text": "plain text",
    "<p>a&amp;lt;b &#233;&#x41; &copy &nosuch; 1 < 2": "a&lt;b éA © &nosuch; 1 < 2",
    "<P><b>one<br>line<br><p>t<i>w</i>o</b></p>three</span></div>": "one line\n\ntwo\n\nthree",
    '<p title="a>b">x<!-- <p>y --></p><script>"</p>"</SCRIPT >z<svg><text>w</text></svg>': "x\n\nz",
    "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><th>f</table>": "\n\n".join(
        "abcdef"
    ),
    "<form><div class=sidebar-layout><h1>a</h1><p>b</p></div></form>": "a\n\nb",
    "x<article><header><h1><a href=/>a</a></h1></header>b<footer>y</footer></article>": "a\n\nb",
    "<article><h2><a href=#a>a</a></h2><p>b</article>": "a\n\nb",
    "<nav><a href=/>only a menu</a></nav>": "",
    "<p hidden>x<p>a<hr>b<!-- never closed": "a\n\nb",
    "<div>" * 5000 + "deep": "deep",
    f"<p>&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
    "<p>again" * 20_000: "\n\n".join(["again"] * 20_000),
}


def make_site_pages(template, host, seeds):
    """Return page rows and the expected article text for each page."""
    rows, articles = [], []
    for page_id, seed in enumerate(seeds):
        parts = {
            "title": make_random_text(4, seed),
            "first": make_random_text(30, seed + 1000),
            "second": make_random_text(9, seed + 2000),
        }
        page = template.format(
            **parts, x=make_random_text(12, page_id + 3000), day=page_id
        )
        rows.append((page_id, f"http{'s' * (page_id % 2)}://{host}/{page_id}", page))
        articles.append("\n\n".join(parts.values()))
    return rows, articles


def texts(spark, rows, **options):
    return [
        row[2]
        for row in collect_sorted_tuples(
            extract_main_text(spark.createDataFrame(rows, SCHEMA), **options)
        )
    ]


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_entropy_detects_boilerplate_without_semantic_markup(
    spark, max_broadcast_nodes
):
    rows, articles = make_site_pages(NON_SEMANTIC_PAGE, "Mute.example", range(12))
    single_page_site = (99, "https://other.example/", rows[0][2])
    *actual, single_page_text = texts(
        spark, [*rows, single_page_site], max_broadcast_nodes=max_broadcast_nodes
    )
    assert actual == articles
    assert single_page_text.startswith("Welcome") and articles[0] in single_page_text


@pytest.mark.parametrize("size", [1, 12])
def test_semantic_markup_identifies_varying_boilerplate(spark, size):
    rows, articles = make_site_pages(SEMANTIC_PAGE, "labelled.example", range(size))
    assert texts(spark, rows) == articles


@pytest.mark.parametrize(
    "template, keys", [(NON_SEMANTIC_PAGE, [0] * 60 + [1, 2]), (SEMANTIC_PAGE, [0] * 9)]
)
def test_duplicated_article_is_not_treated_as_boilerplate(spark, template, keys):
    rows, articles = make_site_pages(template, "copies.example", keys)
    assert texts(spark, rows) == articles


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_handles_malformed_pages_with_null_urls(spark, max_broadcast_nodes):
    rows = [
        (page_id or None, None, source, "x") for page_id, source in enumerate(SNIPPETS)
    ]
    pages = spark.createDataFrame([*rows, rows[-1]], f"{SCHEMA}, text string")
    actual = collect_sorted_tuples(
        extract_main_text(pages, max_broadcast_nodes=max_broadcast_nodes)
    )
    assert [text for *_, text in actual] == [*SNIPPETS.values(), SNIPPETS[rows[-1][2]]]


def test_importance_is_one_minus_text_entropy_across_pages(spark):
    rows = [(n, "//h.example", f"<p>text {n % 2}</p>") for n in range(8)]
    tree = build_site_style_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    content_importance = 1 - 0.6309298
    assert sorted(row.importance for row in tree) == pytest.approx(
        [0.9 * content_importance] * 2 + [content_importance]
    )
    assert {row.parent for row in tree} < {None, *(row.node for row in tree)}


def test_handles_empty_input(spark):
    assert texts(spark, []) == []


def test_page_texts_query_matches_article_text(spark, extract):
    expected = []
    for page_id, url, source in stored(extract, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, extract)) == sorted(expected)
