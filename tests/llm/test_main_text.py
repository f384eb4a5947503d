"""Tests for article extraction from synthetic pages with a variety of layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, read_table_rows
from tickloom.llm.jobs import page_texts
from tickloom.llm.main_text import extract_main_text, extract_article_text

FIRST_PARAGRAPH = "The river rose all night and by morning the lower streets of the town were under water."
SECOND_PARAGRAPH = "Boats were brought from the harbour, and the school on the hill took in forty families."
PARAGRAPHS_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{PARAGRAPHS_HTML}"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page of this site</a>" * 6 + "</ul>"
COMMENTS_HTML = (
    "<p>A reader has a great deal to say about this, and says it at some length.</p>"
    * 9
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>(c)",
    "bare divs": f"<div>{LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>(c) Site</div>",
    "wrapped divs": f"<div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights kept</div></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now</table>",
    "title apart": f"<div>{LINKS_HTML}</div><div><h1>Flood</h1><div>{PARAGRAPHS_HTML}</div></div><div>Ad</div>",
    "sections": f"<main><section><h1>Flood</h1><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</main>",
    "own header": f"<article><header><h1>Flood</h1></header><div>{PARAGRAPHS_HTML}</div></article>",
    "named header": f"<div><div class=post-header><h1>Flood</h1></div><div>{PARAGRAPHS_HTML}</div></div>",
    "long comments": f"<div>{ARTICLE_HTML}</div><div id='readerComments'>{COMMENTS_HTML}</div>",
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
    "inner furniture": (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class='top ad'>Buy</div><aside>See</aside>"
        f"<form>Mail <input></form><p hidden>No</p><p>{SECOND_PARAGRAPH}</p><div>{LINKS_HTML}</div></article>"
    ),
    "page in a form": f"<form class=has-sidebar><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "no container": f"<title>T</title><script>'<p>x'</script><!-- <p> --><style>p</style>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_article_text(LAYOUTS[layout])
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_prefers_block_with_headline_unless_another_is_much_longer():
    short_article = (
        "<div><h1>Flood</h1><p>The river rose all night and all day.</p></div>"
    )
    extracted_text = extract_article_text(
        f"<div>{LINKS_HTML}</div>{short_article}<div><p>{SECOND_PARAGRAPH}</p></div>"
    )
    assert extracted_text == "Flood The river rose all night and all day."
    banner = "<div><h1>Gazette</h1><p>News every day</p></div>"
    assert (
        extract_article_text(
            f"{banner}<div>{LINKS_HTML}</div><div>{PARAGRAPHS_HTML}</div>"
        )
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a&amp;lt;b &#x41;&copy; 1 < 2</p>", "a&lt;b A© 1 < 2"),
        ("<p> un<b>bro</b>ken\n\t line<br>break<p>next", "unbroken line break next"),
        (
            "<p title='a>b'>See <a href=x>this very long link</a>.</p>",
            "See this very long link.",
        ),
        (
            "<div><p>Buy:</p><ul><li>eggs<li>plenty of milk</ul></div>",
            "Buy: eggs plenty of milk",
        ),
        ("</div></p>plain<!-- never closed", "plain"),
        ("<p>&#" + "9" * 5_000 + ";</p>", "�"),
        ("<div>" * 30_000 + "deep", "deep"),
        ("<p>x</p>" + '<a b="' * 30_000, "x"),
        (f"<nav>{LINKS_HTML}</nav>", ""),
    ],
    ids=range(9),
)
def test_extracted_text_matches_browser_rendering(markup, text):
    assert extract_article_text(markup) == text


TAGS = "p div a li ul td tr b article nav h1 script select option".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<a href>",
    "<!",
    "x ",
    *"<&",
]


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_normalizes_whitespace_in_malformed_html(markup):
    text = extract_article_text(markup)
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>𝄞</p>"),
        (None, "<p>𝄞</p>"),
        (3, "<p>ab</p>" * 40_000),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows)
    )
    actual = extract_main_text(pages_df.withColumn("text", lit("old"))).collect()
    expected_texts = ["", "", "𝄞", "𝄞", " ".join(["ab"] * 40_000)]
    assert_same_rows(
        [(row["page_id"], row["text"], row["n_chars"]) for row in actual],
        [
            (page_id, text, len(text))
            for (page_id, _), text in zip(rows, expected_texts)
        ],
    )
    assert_conflicting_columns_preserved(actual)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def extract_expected_article(markup):
    article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages")
    expected = [
        (page_id, extract_expected_article(markup)) for page_id, _, markup in pages
    ]
    assert_same_rows(page_texts(spark, sample_dir).select("page_id", "text"), expected)


def test_text_density_identifies_articles_without_semantic_markup(sample_dir):
    pages = [markup for *_, markup in read_table_rows(sample_dir, "pages")]
    stripped_pages = (
        re.sub(r"<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    )
    matches = [
        extract_article_text(stripped) == extract_expected_article(page)
        for stripped, page in zip(stripped_pages, pages)
    ]
    assert sum(matches) >= 0.97 * len(matches)
