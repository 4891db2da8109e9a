"""Tests for main-text extraction. The inline HTML pages are synthetic."""

import html
import re
import time

import pytest

from fragledger.llm import queries
from fragledger.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import sort_rows, read_sample_rows, with_conflicting_columns

LONG_PARAGRAPH = (
    "The council met on Monday to discuss the bridge, and agreed on nothing. " * 2
    + "End."
)
MENU_HTML = (
    "<div><ul>" + "<li><a href='/x'>A section of this site</a>" * 12 + "</ul></div>"
)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"{MENU_HTML}<div>Log in</div><div><h1>Title</h1><p>{LONG_PARAGRAPH}<p>No.<p>{LONG_PARAGRAPH}<p>Yes.</div>"
            f"<div>Buy now</div>{MENU_HTML}<div>&copy; 2025</div>",
            ["Title", LONG_PARAGRAPH, "No.", LONG_PARAGRAPH, "Yes."],
        ),
        (
            f"<div>{LONG_PARAGRAPH}</div>{MENU_HTML}<div>Short aside</div>{MENU_HTML}<div>{LONG_PARAGRAPH}</div>",
            [LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"<header>{LONG_PARAGRAPH}</header><div class='cookie-notice'>{LONG_PARAGRAPH}</div><div id=sideBar2 "
            f"role=complementary>{LONG_PARAGRAPH}</div><div class='has-sidebar'><p>Brief.</div>"
            f"<section id='comments'><article>{LONG_PARAGRAPH}</article></section><form>{LONG_PARAGRAPH}</form>",
            ["Brief."],
        ),
        (
            f"<div>{LONG_PARAGRAPH}</div><article><header><h1><a href=/>T</a></h1></header><p>A.</p>"
            f"<div class=ad><div>{LONG_PARAGRAPH}</div></div><aside>{LONG_PARAGRAPH}</aside><p>B.</p>{MENU_HTML}</article>",
            ["T", "A.", "B."],
        ),
        (
            f"<form><nav>{LONG_PARAGRAPH}</nav><main><p>Inside.</main></form>",
            ["Inside."],
        ),
        (
            "<title>T</title><script>s='</p><p>no'</script><style>p{}</style><!-- <p>no -->"
            "<P title='a>b'> x &lt;b&gt;\n&amp;amp;&nbsp;&#233;&#x1F600; 1 < 2 <b>bo</b>ld<br>on"
            "<br> <br>next<span hidden>no</span><svg/>!",
            ["x <b> &amp; é😀 1 < 2 bold on", "next!"],
        ),
        ("<ul><li class=ad>no<li>one<li>two</ul>", ["one", "two"]),
        ("no markup at all", ["no markup at all"]),
        (MENU_HTML, []),
        ("<p>cut off <a href='", ["cut off"]),
    ],
)
def test_extracts_only_article_text(page, blocks):
    assert extract_page_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "<script>", "</b>", "<", "&#9", "9"]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text("&#" + piece * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_null_duplicate_and_long_pages(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (3, f"<p>{LONG_PARAGRAPH}</p>" * 5000),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id LONG, html STRING"), "text"
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join([LONG_PARAGRAPH] * 5000)),
    ]
    assert sort_rows(
        extract_main_text(pages_df).select("page_id", "text").collect()
    ) == sort_rows(expected)


def extract_article(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n\n".join(filter(None, blocks))


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    pages = read_sample_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sort_rows(queries.page_texts(spark, medium_dir).collect()) == sort_rows(
        expected
    )


def test_extracts_articles_without_semantic_markup(medium_dir):
    def strip_semantic_markup(page):
        return re.sub(r"<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>" * 2, page)

    pages = [page for (page,) in read_sample_rows(medium_dir, "pages", "html")]
    assert sum(
        extract_page_text(strip_semantic_markup(page)) == extract_article(page)
        for page in pages
    ) > 0.9 * len(pages)
