"""Test main text extraction on synthetic pages with various layouts and on the sample pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, table, collect_sorted_tuples
from topicsieve.llm.main_text import Page, extract_main_text
from topicsieve.llm.queries import extract_articles

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The river rose by two metres overnight, and the old bridge was closed to all traffic until further notice."
SECOND_PARAGRAPH = "Crews expect to reopen it on Friday, once divers have looked at the piers and the mud has been cleared."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Flood {FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>I have lived here for forty years and I have never seen anything like it, believe me.</p>"
    * 9
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header><h1>Flood</h1></header>"
    f"{ARTICLE_HTML}<footer>Filed under news</footer></article><section id=comments><article>{COMMENTS_HTML}</article></section>"
    f"</main><aside>{COMMENTS_HTML}</aside><footer>Imprint</footer>",
    "named": f'<div class="wrap has-sidebar"><div id="siteHeader">Daily</div><div class="post"><h1>Flood</h1>{ARTICLE_HTML}'
    f'<div class="ad-slot">Buy boots</div></div><div class="comment-list">{COMMENTS_HTML}</div></div>'
    '<div class="cookie-bar">We use cookies to count our readers.</div>',
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div><div><h1>Flood</h1>{ARTICLE_HTML}<div>{NAV_LINKS_HTML}</div></div><div>{NAV_LINKS_HTML}"
    "<p>About us</p></div></div><div>All rights reserved by the publisher</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Flood</h1>{FIRST_PARAGRAPH}<br>Short.<br><br>{SECOND_PARAGRAPH}<td>Advert</table>",
    "form around all": f"<form><div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML}</div></form><form>Your name</form>",
    "parts": f'<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1><div><div class="x"><p>{FIRST_PARAGRAPH}<p>Short.</div><div>Buy</div>'
    f'<div class="x"><p>{SECOND_PARAGRAPH}</p><img><img><img></div><div class="x">{NAV_LINKS_HTML}</div></div></div>',
    "paragraphs as divs": f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Legal</div>",
    "teasers": f"<article><h2>Other</h2><p>Also today.</p></article><article><h1>Flood</h1>{ARTICLE_HTML}</article>",
    "unnamed comments": f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML}</div><div><h3>Readers</h3>{COMMENTS_HTML}</div>",
    "own header": f"<header>Daily</header><div><header><h1>Flood</h1></header>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div>",
    "misleading class": f'<article class="has-comments"><h1>Flood</h1>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>',
    "lead": f'<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1><p class="lead">{FIRST_PARAGRAPH}</p><div class="text"><p>Short.</p>'
    f'<p>{SECOND_PARAGRAPH.replace(", ", ",<p>")}</div></div>',
    "unnamed parts": f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>Short.</div><div>{NAV_LINKS_HTML}</div>"
    f"<div><p>{SECOND_PARAGRAPH}</p></div></div>",
    "microdata": f'<article><h1>Flood</h1>{ARTICLE_HTML}<div itemprop="comment">{COMMENTS_HTML}</div></article>',
    "bare": f"<title>Tab</title><h1>Flood</h1>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        Page(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>").main_text()
        == EXPECTED_TEXT
    )


def test_keeps_siblings_of_long_block_with_inline_markup():
    page = f"<div>{NAV_LINKS_HTML}</div><div><div>Short.</div><div>{f'{FIRST_PARAGRAPH} <i>so</i> ' * 9}</div></div>"
    assert Page(page).main_text() == "Short." + f" {FIRST_PARAGRAPH} so" * 9


def test_prefers_short_article_over_longer_boilerplate():
    page = f"<div>{FIRST_PARAGRAPH}</div><div><h1>Flood</h1><p>Yes.<p>Again.<p>More soon.</div><div>{SECOND_PARAGRAPH}</div>"
    assert Page(page).main_text() == "Flood Yes. Again. More soon."


def test_long_section_keeps_lead_and_continuation_but_excludes_comments():
    body = f"<p>{FIRST_PARAGRAPH}</p><div>{ARTICLE_HTML * 9}</div><div>Buy</div><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>{COMMENTS_HTML}</div>"
    body = f'{body}<p><a href="/">Home</a></p>'
    article_text = f" {FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH}"
    assert (
        Page(f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{body}</div>").main_text()
        == f"Flood {FIRST_PARAGRAPH}{article_text * 10}"
    )


def test_excludes_boilerplate_in_page_wrapper():
    page = f"<div><div>{NAV_LINKS_HTML}</div><h1>Flood</h1><div>{ARTICLE_HTML * 9}</div><div><p>{FIRST_PARAGRAPH}</p></div><p>Legal</p></div>"
    assert (
        Page(page).main_text()
        == "Flood" + f" {FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH}" * 9
    )


def test_heading_anchors_and_code_comments_are_not_boilerplate():
    page = '<article><h2 id="related-work">Related work</h2><pre><code>x = 1 <span class="comment"># one</span></code>'
    assert Page(page).main_text() == "Related work x = 1 # one"


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = (
        '<article><script>var t = "</p>";</script><style>p {}</style><!-- note --><p>Fi<b>sh</b>\n &amp;\t'
        '<a href="/c">chips</a> &lt;3 &#x1F600; &amp;lt;<p hidden>no<p style="display: none">no</p><ul><li>a<li>b</ul>'
    )
    assert Page(page).main_text() == "Fish & chips <3 😀 &lt; a b"


def test_links_reduce_text_density():
    page = Page(
        f'<p>{FIRST_PARAGRAPH}<b>more</b></p><p>{FIRST_PARAGRAPH}<a href="/">more</a></p><p><a href="/">{FIRST_PARAGRAPH}more</a></p>'
    )
    plain, with_link, only_link = (
        page.densities[element.number]
        for element in page.elements
        if element.tag == "p"
    )
    assert plain > with_link > only_link


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values()))
            + [*"<>&#![-/ x9", "<![", "<!--"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    text = Page("".join(fragments)).main_text()
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_text = " ".join([FIRST_PARAGRAPH] * 10_000)
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (None, "u", "plain 😀"),
        (4, "u", nested_html),
    ]
    rows += [(5, "u", "<div><p>one</div><nav></nav><aside></aside>")] * 2 + [
        (6, "u", f"<p>{long_text}")
    ]
    rows += [
        (7, "u", "<article>one</article><article>two</article>"),
        (8, "u", f"a &#{'9' * 5000}; b"),
    ]
    expected_texts = [
        "",
        "",
        "",
        "plain 😀",
        "deep",
        "one",
        "one",
        long_text,
        "one",
        "a � b",
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).selectExpr(
            "*", "1 AS text"
        )
    )
    assert_same_rows(
        collect_sorted_tuples(extracted_df),
        (
            (*row[:2], text, len(text))
            for row, text in zip(rows, expected_texts, strict=True)
        ),
    )
    assert (
        collect_sorted_tuples(extract_main_text(table(spark, PAGES_SCHEMA, []))) == []
    )


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def build_expected_row(page: dict) -> tuple:
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        collect_sorted_tuples(extract_articles(spark, sample_dir)),
        map(build_expected_row, read_sample_rows(sample_dir, "pages")),
    )
