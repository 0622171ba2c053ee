"""Tests for main-text extraction on synthetic pages and the sample dataset."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopclock.llm.html_text import extract_main_text, extract_article
from stopclock.llm.queries import html_extraction
from tests.llm.corpora import index_by_id, pages, stored

FIRST_PARAGRAPH = "The night bus, which had left on time, lost ten minutes at the bridge, as it often does."
SECOND = "Riders, crews and planners agree on the cause, though not on who should pay for a cure."
BOILERPLATE_TEXT = "Lorem, ipsum, dolor, sit, amet, and a great many other words, none of them about any bus."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{n}">{BOILERPLATE_TEXT}</a>' for n in range(9))
BOILERPLATE_HTML = (
    f"<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><nav><ul>{LINKS}</ul></nav>"
    f'<aside><p>{BOILERPLATE_TEXT}</aside><div class="cookieNotice"><p>{BOILERPLATE_TEXT}</div>'
    f"<form><label>{BOILERPLATE_TEXT}</label></form><div id=comments>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 20}"
    f'</div><p hidden>{BOILERPLATE_TEXT}</p><p style="display: none">{BOILERPLATE_TEXT}</p><footer>{BOILERPLATE_TEXT}</footer>'
)


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"{FIRST_PARAGRAPH}<br> <br>{SECOND}",
        f"<body>{BOILERPLATE_HTML}<article>{BODY}</article>{BOILERPLATE_HTML}</body>",
        f"<body>{BOILERPLATE_HTML}<div>{BODY}</div></body>",
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Short note</div>",
        f"<main>{BODY}<div class='ad-slot'>{BOILERPLATE_TEXT}</div><ul>{LINKS}</ul></main><p>{BOILERPLATE_TEXT}",
        f"<div><div class=post><p>{FIRST_PARAGRAPH}</div><div>Buy</div><div class=post><p>{SECOND}</div>",
        f"<div><div class=story><p>{FIRST_PARAGRAPH}</p></div><p>{SECOND}</p><p><a href=x>More.</a></div>",
        f"<article><header><h1>{FIRST_PARAGRAPH}</h1></header><div class=content><p>{SECOND}</div></article>",
        f"<form><div class='layout has-sidebar'><main>{BODY}</main></div></form>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
        f'<title>T</title><script>"<p>{BOILERPLATE_TEXT}</p>"</script><p title="a>b">{FIRST_PARAGRAPH}<!-- <p>x -->'
        f"<STYLE>p {{}}</STYLE><P>{SECOND}<a href='cut off",
        "<div>" * 30_000 + BODY,
    ],
    ids=lambda page: str(len(page)),
)
def test_extracts_article_without_boilerplate(page):
    assert extract_article(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND}"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = (
        "<article><h2> A &amp;amp; B </h2><p>un<b>bro</b>ken <i> caf&eacute;</i>\n\t&#x1F642;"
        "<br>1 < 2<ul><li>one<li>two <a href=x>link</a> here</ul>after<pre>a\n  b</pre></article>"
    )
    blocks = [
        "A &amp; B",
        "unbroken café 🙂 1 < 2",
        "one",
        "two link here",
        "after",
        "a b",
    ]
    assert extract_article(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a x="', "<!--", "<b>x", "</p>", "<p><b>x", "<ul><li>x", "1"]
)
def test_terminates_on_long_malformed_markup(piece):
    assert isinstance(extract_article("<p>&#" + piece * 20_000), str)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from('< > </ p div a li br article h1 svg / = " x &'.split() + [" "])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_article("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = {}
    for page_id, page in stored(sample_dir, "pages", "page_id", "html").items():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected[page_id] = (text, len(text))
    assert index_by_id(html_extraction(spark, sample_dir).drop("url")) == expected


def test_preserves_row_count(spark):
    rows = [(None, None, None), (1, "u", ""), (2, None, "<p>x"), (2, None, "<p>x")]
    actual = sorted(
        map(tuple, extract_main_text(pages(spark, rows)).collect()), key=str
    )
    assert actual == [(1, "u", ""), (2, None, "x"), (2, None, "x"), (None, None, "")]
    assert extract_main_text(pages(spark, [])).count() == 0
