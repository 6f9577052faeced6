"""Tests for main text extraction across page layouts. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.extraction import extract_main_text, extract_text_from_html
from tests.compare import assert_same_rows
from tests.llm.corpus import make_pages, make_prose, sample

A, B, C, OTHER = (
    ", ".join(make_prose(10 * seed + clause, 8) for clause in range(5))
    for seed in range(4)
)
LINKS = "".join(f'<li><a href="/{i}">{make_prose(i, 9)}, more</a>' for i in range(20))
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>Home</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div><div>We use cookies.</div></div><div>© Us</div>",
    "comments": f"<div>{ARTICLE_HTML}</div><div id=userComments>{f'<article><p>{OTHER}</article>' * 9}</div>",
    "inner furniture": (
        f"<main><p>{A}<div class='ad-slot'>Buy</div><p>{B}<b class=ad>Buy</b><aside>{OTHER}</aside>"
        "<form>Mail <input></form><h2 class=share-title>Share</h2>"
        f"<p hidden>x<p>{C}<script>s = '<p>x</p>'</script><style>p {{}}</style><!-- x --><ul>{LINKS}</ul></main>"
    ),
    "split": f"<div class=part><p>{A}<p>{B}</div><div class=promo>{OTHER}</div><div class=part><p>{C}</div>",
    "sections": f"<article><section><p>{A}</section><section><div><p>{B}<p>{C}</div></section></article>",
    "unnamed sections": f"<div><section><p>{A}</section><section><p>{B}</section><section><p>{C}</section></div>",
    "lead": f"<div><p>{A}</p><div><p>{B}<p>{C}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}<br>{C}<tr><td>Imprint</table>",
    "wrapped in a form": f"<form><div class='has-sidebar'><main>{ARTICLE_HTML}</main></div></form>",
    "wrapped in a layout": f"<div class='sidebar-layout'><div class=post>{ARTICLE_HTML}</div><div id=sidebar>x</div></div>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2><a href=/>Next</a></h2><p>Read on.</article>",
    "a form around all": f"<a href=#c>Skip</a><form><nav>Home</nav><div id=content>{ARTICLE_HTML}</div><footer>x</form>",
    "named for its sidebar": f"<div class='page sidebar-right'><div class=post>{ARTICLE_HTML}</div><div id=sidebar>{OTHER}",
    "named for its header": f"<div class=fixed-header><article>{ARTICLE_HTML}</article></div>",
    "a long sidebar": f"<div>{ARTICLE_HTML}</div><div class=sidebar-right><div class=text>{f'<p>{OTHER}' * 9}</div></div>",
    "declared by role": f"<div class=navPusher><div role=main>{ARTICLE_HTML}</div></div>",
    "open for comments": f"<div class='post comments-open'>{ARTICLE_HTML}</div>",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3>{f'<h4>Ana</h4><p>{OTHER}' * 12}</div>",
    "inner comments": f"<article>{ARTICLE_HTML}<h2>Kommentare <b>(2)</b></h2><div>{OTHER}</div><p>{OTHER}</article>",
    "declared comments": f"<div>{ARTICLE_HTML}</div><div itemprop=comment>{f'<p>{OTHER}' * 9}</div>",
    "labelled": f"<div aria-label='A social history'>{ARTICLE_HTML}<div aria-label=Advertisement>{OTHER}</div></div>",
    "a long notice": f"<div>{ARTICLE_HTML}</div><div role=alertdialog>{f'<p>{OTHER}' * 9}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_text_from_html(
            f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
        )
        == f"{A} {B} {C}"
    )


def test_extracts_full_article_as_rendered():
    page = """<article><header><h1 id=search>A&nbsp;title</h1></header>
        <p><b>Un<i class=comment>broken</i> &amp;amp; &#233;&lt;p&gt;<br>line
        <p><a href=/>Source</a><ul><li>one<li>two</ul>loose<pre>a\t b</pre><table><tr><td>1<td>2</table></article>"""
    assert (
        extract_text_from_html(page)
        == "A title Unbroken &amp; é<p> line Source one two loose a b 1 2"
    )


def test_keeps_article_section_titled_comments():
    page = f"<article><h1>Comments</h1><p>{A}<h2>Comments</h2><p>{B}<h2>Strings</h2><p>{C}</article>"
    assert extract_text_from_html(page) == f"Comments {A} Comments {B} Strings {C}"


@pytest.mark.parametrize(
    "box",
    [
        "div class=sidebar",
        "div class=cookie-banner",
        "form id=newsletter",
        "form hidden",
    ],
)
def test_boilerplate_only_page_returns_empty_text(box):
    assert extract_text_from_html(f"<{box}><div class=content>{ARTICLE_HTML}") == ""


HTML_FRAGMENTS = [
    *"<>&\"'=/ a",
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<a>",
    "</div>",
    "<div",
    "<![x",
    "<!--",
    "<?",
    "&#",
    "<svg/>",
]


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<article>", "<header>", "<h1>", "<script>", "9" * 5000]
        )
    ).map("".join)
)
@settings(deadline=None, database=None, max_examples=300)
def test_malformed_html_returns_whitespace_normalized_text(page):
    assert extract_text_from_html(page) == " ".join(
        extract_text_from_html(page).split()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav>", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("𝒵 bare", "𝒵 bare"),
    ] * 2
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{A}" * 5000, " ".join([A] * 5000)),
    ]
    result = extract_main_text(
        make_pages(spark, [(None, None, page) for page, _ in cases])
    )
    assert_same_rows(
        result.collect(), [(None, None, text, len(text)) for _, text in cases]
    )
    assert extract_main_text(make_pages(spark, [])).isEmpty()


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in sample(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, sample_dir).collect(), expected)
