"""Tests for extracting article text from HTML. All pages are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm.main_text import extract_main_text, main_text
from tests.llm.support import get_physical_plan, generate_text, with_clashing_columns

A, B, C, NOISE = (
    generate_text(seed, 40).replace(" the ", ", the ") for seed in range(4)
)
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 9)}</a>' for i in range(12))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
EXPECTED_TEXT = f"Title\n\n{A}\n\nShort.\n\n{B}"
COMMENTS = f"<article><p>{NOISE}</p></article>" * 9
POSTS = f'<div class="k"><p><a href="/u">reader</a> on 3 May<p>{NOISE}</div>' * 9
FRAGMENTS = ["<div>x", "<b>", "<a ", '<a b="', "<!--", "</p>", "<script>", "<"]

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</aside><footer>{NOISE}</footer>",
    "no hints at all": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint, terms</div>",
    "comments longer than the story": f'<main><div>{ARTICLE_HTML}</div><div id="userComments">{COMMENTS}',
    "comments known only by their shape": f"<div>{ARTICLE_HTML}</div><div>{POSTS}</div>",
    "comments within the story": f"<article>{ARTICLE_HTML}<div><h3>Talk</h3>{POSTS}</div></article>",
    "clutter known by its title": f"<div><div>{ARTICLE_HTML}<div>Advertisement</div></div>"
    f"<div><h3>9 Comments</h3>{f'<p>{NOISE}' * 9}</div></div>",
    "an advert before the story": f"<div><div>Advertisement</div>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
    "a notice beside the story": f'<div id="main"><div><p>We count visits, anonymously.</div>'
    f"<div>{ARTICLE_HTML}</div></div>",
    "clutter within the story": f'<article><header><h1>Title</h1></header><p>{A}<div class="ad">'
    f'{NOISE}</div><p>Short.<span class="sponsored">{NOISE}</span><form><p>{NOISE}</form>'
    f'<p hidden>{NOISE}<p style="display: none">{NOISE}<p>{B}<ul>{LINKS}</ul></article>',
    "wrappers with misleading names": f'<body class="sidebar"><form><div class="with-sidebar">'
    f'<div>{ARTICLE_HTML}</div><div class="sidebar"><p>{NOISE}</div></div></form>',
    "sections": f"<article><h1>Title</h1><section><p>{A}</section><section><p>Short.</section>"
    f"<section><p>{B}</section></article><div><p>Other.</div>",
    "split over siblings": f'<ul>{LINKS}</ul><h1>Title</h1><div class="x"><p>{A}<p>Short.</div>'
    f'<div>Buy now</div><div class="x"><p>{B}</div>',
    "table layout": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "line breaks only": f"<ul>{LINKS}</ul><td>Title<br><br>{A}<br> <br/>Short.<br><br><br>{B}",
    "divs as paragraphs": f"<ul>{LINKS}</ul><div><div>Title</div><div>{A}</div><div>Short.</div>"
    f"<div>{B}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = (
        '<!DOCTYPE html><title>no</title><SCRIPT>x="</p><p>no"</SCRIPT ><style>p{}</style><article>'
        '<p title="a>b"> 1 < 2 &amp;lt; &#x1F600;&copy;\n\t<b>in</b><i>line</i><!-- <p>no --><br>on'
        f"<p><b>{C}<p>&#{'9' * 5000};"
    )
    assert main_text(page) == f"1 < 2 &lt; \U0001f600© inline on\n\n{C}\n\n�"


@pytest.mark.parametrize(
    "page", ["", "<p>", f"<ul>{LINKS}</ul>", f"<footer><p>{A}</footer>"]
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


@pytest.mark.parametrize("piece", FRAGMENTS)
def test_parses_malformed_and_deeply_nested_markup_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, *">/=&! ", "li", "<td>", "<h1>", "</a>", "<main>"])
    )
)
def test_parses_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_extraction_preserves_rows_and_columns(spark):
    long_page = "<article>" + f"<p>{A}" * 5000
    rows = [
        (1, ARTICLE_HTML, "old"),
        (1, ARTICLE_HTML, "old"),
        (None, None, None),
        (3, long_page, None),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "n long, html string, text string")
    )
    extracted_df = extract_main_text(pages)
    assert (
        extracted_df.columns == pages.columns
        and "Exchange" not in get_physical_plan(extracted_df)
    )
    texts = [row.text for row in extracted_df.collect()]
    assert texts == [EXPECTED_TEXT, EXPECTED_TEXT, "", "\n\n".join([A] * 5000)]
    assert extract_main_text(pages.limit(0)).isEmpty()
