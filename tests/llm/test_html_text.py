"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    get_physical_plan,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.frames import create_local_df
from txrisk.llm import queries
from txrisk.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    two_means_threshold,
)

FIRST = random_text(1, 60)
SECOND = random_text(2, 80)
OTHER = random_text(3, 70)
NOTE = random_text(4, 25)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}\nThe end."
LINKS_HTML = "<ul>" + "<li><a href='/x'>Section</a></li>" * 6 + "</ul>"
NAV_HTML = f"<nav>{LINKS_HTML}</nav>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER}</header>{NAV_HTML}<article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<span>Imprint</span></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}</table>",
        f"<div class='cookieNotice'>{OTHER}</div><div class='page has-sidebar'>{ARTICLE_HTML}</div>",
        f"<main>{ARTICLE_HTML}<section id='comments'><article><p>{OTHER}</p></article></section></main>",
        f"<main><article>{ARTICLE_HTML}</article><div><p>{OTHER}</p></div></main>",
        f"<article>{ARTICLE_HTML}<div class='ad'>{OTHER}</div><form>{OTHER}</form>{LINKS_HTML}</article>",
        f"<title>{OTHER}</title><script>var a='<p>{OTHER}</p>'</script><!-- {OTHER} -->{ARTICLE_HTML}",
        f"<article>{ARTICLE_HTML}<p hidden>{OTHER}</p><aside>{OTHER}</aside><button>Share</button>",
        f"<form>{NAV_HTML}<div>{ARTICLE_HTML}<div class='ad'>Buy</div></div><footer>Imprint</footer></form>",
        f"<div class='a'>{NOTE}</div><div class='b'>{ARTICLE_HTML}</div><div class='c'><p>{NOTE}</div>",
        f"<div>{LINKS_HTML}</div><div>{NOTE}</div>{ARTICLE_HTML}<div><h3>More</h3>{LINKS_HTML}<p>{NOTE}</div>",
        f"<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div><div>{NOTE}</div></div>",
        f"<div>{ARTICLE_HTML.replace('<p>', '</section><section><p>')}</div><p>{NOTE}</p>",
        f"<div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<article>{NOTE}</article></div>",
        f"<article class='comments-open'>{ARTICLE_HTML}</article><article><p>{NOTE}</p></article>",
    ],
    ids="""semantic bare table notice comments beside inside unseen unclosed wrapped unnamed flat
        divisions sections teaser reply""".split(),
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp;\n\t b&nbsp;&#233;&#x1F642; </p>", "a &amp; b é🙂"),
        (
            "<p>in<b>line</b> <a href='x'>link</a> stays<br>next<p>last",
            "inline link stays\nnext\nlast",
        ),
        (
            "<article><header><h1>Own title</h1></header><p>Hi.</p></article>",
            "Own title\nHi.",
        ),
        (
            f"<nav>{LINKS_HTML}</nav><article><p>A.</p></article><footer>{OTHER}</footer>",
            "A.",
        ),
        ("<![if x]><p>1 < 2</p></div></b><![nonsense", "1 < 2"),
        ("plain text", "plain text"),
        (f"<nav>{LINKS_HTML}</nav><footer>{OTHER}</footer>", ""),
    ],
    ids="references inline title short broken plain furniture".split(),
)
def test_decodes_entities_and_emits_one_line_per_block(page, text):
    assert extract_page_text(page) == text


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 1.0) == pytest.approx([2, 2, 2])
    impulse_response = gaussian_smooth(np.eye(9)[4], 1.0)
    assert (
        impulse_response[3]
        == impulse_response[5]
        == pytest.approx(impulse_response[4] * np.exp(-0.5))
    )
    assert two_means_threshold(np.array([0, 0.5, 4, 6, 6, 8])) == 3


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#!-[]= x",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "<nav>",
                "<script>",
                "&#99999999;",
            ]
        )
    )
)
def test_extraction_tolerates_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    large_html = "<p>Some sentence here.</p>" * 30_000
    nested_html = "<div>" * 20_000 + FIRST
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", ARTICLE_HTML),
        (3, "u", large_html),
        (4, "u", nested_html),
        (4, "u", nested_html),
    ]
    rows.append((5, "u", f"<p>a &#{'9' * 5_000}; b</p>"))
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    )
    result = extract_main_text(pages).collect()
    assert len(result) == len(rows) and all(
        row.n_chars == len(row.text) for row in result
    )
    large_text = "\n".join(["Some sentence here."] * 30_000)
    expected = {
        1: "",
        2: "",
        None: ARTICLE_TEXT,
        3: large_text,
        4: FIRST,
        5: "a \ufffd b",
    }
    assert {row.page_id: row.text for row in result} == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_text_of_each_article_element(spark, small_data):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", page[page.index("<article>") : page.index("</article>")]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    result = queries.html_extraction(spark, small_data)
    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_rows(small_data, "pages")
    }
    assert {row.page_id: row.text for row in result.collect()} == expected
    assert "Exchange" not in get_physical_plan(result)
