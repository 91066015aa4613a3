"""Tests for main-text extraction from synthetic HTML pages with various layouts."""

import html
import random
import re

import pytest

from tagtide.llm import queries
from tagtide.llm.html_extraction import extract_main_text, main_text
from tests.llm.samples import LONG_TEXT, with_conflicting_columns
from tests.support import create_df, collect_sorted

FIRST_PARAGRAPH = "The river rose overnight, slowly at first, and by morning the lower road was closed."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, while the ferry, unusually, stayed at its mooring."
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = (
    "<p>Well, I think, honestly, that this is, all in all, a long remark, really.</p>"
    * 9
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, from today</a>' for n in range(9)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article><h1>Flood</h1>{BODY}</article>"
        f"<aside>{COMMENTS_HTML}</aside><section id='comments'><article>{COMMENTS_HTML}</article></section>",
        f"<div class='cookie-notice'>{COMMENTS_HTML}</div><div class='x'><h1>Flood</h1>{BODY}</div>"
        f"<div><ul>{LINKS_HTML}</ul></div><div class='siteFooter'>{COMMENTS_HTML}</div>",
        f"<main><article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</section>"
        f"<div class='ad'>Buy, buy, buy</div><section>Yes.</section><ul>{LINKS_HTML}</ul>"
        f"<section><p>{SECOND_PARAGRAPH}</section><form>{COMMENTS_HTML}</form></article><p>Imprint</p></main>",
        f"<body class='sidebar-left'><form id='page'><div class='post has-comments'><h1>Flood</h1>"
        f"<div><div class='entry'>{BODY}</div></div></div></form>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}"
        "<td>Weather: fine</table>",
        f"<h1>Flood</h1><div class='col'><p>{FIRST_PARAGRAPH}</div><div class='promo'>{COMMENTS_HTML}</div>"
        f"<div class='col'><p>Yes.</div><div class='col'><p>{SECOND_PARAGRAPH}</div><div>© 2020</div>",
        f"<title>Site</title><style>p{{}}</style><script>a='</p><p>no'</script><!-- <p>no -->"
        f"<div><h1>Flood</h2><p><b>{FIRST_PARAGRAPH}<p hidden>no<p>Yes.</b><button>no</button><p>{SECOND_PARAGRAPH}",
        f"{'<div>' * 5000}<h1>Flood</h1>{BODY}{'</span>' * 5000}",
    ],
    ids=[
        "semantic",
        "classes",
        "sections",
        "wrapped",
        "table",
        "siblings",
        "broken",
        "deep",
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "comments",
    [
        f"<div><h2>Comments</h2><div>{COMMENTS_HTML}</div></div>",
        f"<section><h3>12 replies to this story</h3><article>{COMMENTS_HTML}</article></section>",
        f"<section aria-label='Reader comments'>{COMMENTS_HTML}</section>",
        f"<div itemprop='comment'>{COMMENTS_HTML}</div>",
        f"<ol class='commentlist'><li>{COMMENTS_HTML}</ol>",
        f"<div id='related-posts'><h3>Related posts</h3>{COMMENTS_HTML}</div>",
    ],
    ids=["heading", "counted", "label", "microdata", "list", "related"],
)
@pytest.mark.parametrize("layout", ["<article>{}{}</article>", "<div>{}</div>{}"])
def test_removes_comments_and_related_posts_across_markup_variants(layout, comments):
    assert main_text(layout.format(f"<h1>Flood</h1>{BODY}", comments)) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post comments-open'><h1>Flood</h1>{BODY}</article>",
        f"<div class='content-sidebar-wrap'><article><h1>Flood</h1>{BODY}</article></div>"
        f"<div id='comments'>{COMMENTS_HTML}</div>",
        f"<div class='layout sidebar-left'><div><h2>Flood</h2>{BODY}</div>"
        f"<div class='sidebar'><h3>About</h3>{COMMENTS_HTML}</div></div>",
        f"<form><div><h2>Flood</h2>{BODY}</div></form>",
        f"<header>Site</header><div class='post'><header><h1>Flood</h1></header>{BODY}</div>",
    ],
    ids=["state", "beside-comments", "layout", "form", "header"],
)
def test_keeps_article_when_wrapper_looks_like_boilerplate(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("long_one", range(3))
def test_keeps_short_siblings_of_long_section(tag, long_one):
    parts = [
        ["Part", *([FIRST_PARAGRAPH] * 20 if n == long_one else ["Yes."])]
        for n in range(3)
    ]
    sections = "".join(
        f"<{tag}><h2>{heading}</h2><ul><li>{'<li>'.join(items)}</ul></{tag}>"
        for heading, *items in parts
    )
    page = (
        f"<div><h1>Flood</h1><p>{SECOND_PARAGRAPH}</p>{sections}</div><div>© 2020</div>"
    )
    assert main_text(page).split("\n") == sum(parts, ["Flood", SECOND_PARAGRAPH])


def test_anchors_titles_and_highlighted_code_are_not_treated_as_boilerplate():
    page = (
        f"<div><h1>Comments</h1><h2 id='social-history'>Social history</h2><p>{FIRST_PARAGRAPH}</p>"
        f"<section id='side-effects'><h2>Side effects</h2><p>{SECOND_PARAGRAPH}</p></section>"
        "<h2>Related work</h2><pre>x = 1 <span class='code-comment'># one</span></pre></div>"
    )
    lines = [
        "Comments",
        "Social history",
        FIRST_PARAGRAPH,
        "Side effects",
        SECOND_PARAGRAPH,
        "Related work",
    ]
    assert main_text(page).split("\n") == [*lines, "x = 1 # one"]


def test_keeps_article_with_comment_label_above_title():
    assert main_text(f"<div><h4>Comment</h4><h1>Flood</h1>{BODY}</div>") == ARTICLE


def test_falls_back_to_content_score_and_link_density_without_markup_hints():
    menu = f"<div><div><ul>{LINKS_HTML}</ul></div></div>"
    footer = "<div><div><p>Printed on a Tuesday</p></div></div>"
    page = f"{menu}<div><div><h2>Flood</h2>{BODY}</div></div>{footer}"
    assert main_text(page) == ARTICLE


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<div><p> a&amp;lt;b \n\t<i>c</i><a href=x>d</a>&nbsp;&#233;&#x4e2d; <pre>x\n y</pre>"
    assert main_text(page) == "a&lt;b cd é中\nx y"


def test_malformed_html_yields_words_in_order_without_duplicates():
    tags = "a article aside div form h1 h2 header li main p pre section span table td ul".split()
    attrs = [
        "",
        "",
        " class=sidebar",
        " id=comments",
        " class=post",
        " href=x",
        " hidden",
    ]
    markup = [
        *(f"<{tag}{attr}>" for tag in tags for attr in attrs),
        *map("</{}>".format, 5 * tags),
    ]
    rng = random.Random(0)
    for _ in range(3000):
        page = "".join(rng.choice([rng.choice(markup), f" {n} "]) for n in range(40))
        numbers = list(map(int, main_text(page).split()))
        assert numbers == sorted(set(numbers))


def test_extracts_expected_text_from_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        f"<nav>{LINKS_HTML}</nav><div class=ad>{COMMENTS_HTML}</div><article></article>": "",
        "<![bogus[ <p>x</p> <a href='": "x",
        f"<p>&#{'9' * 5000};": "�",
        f"<p>{LONG_TEXT}": LONG_TEXT,
    }
    rows = [(None, page, "old") for page in 2 * list(cases)]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, html string, text string")
    )
    actual = collect_sorted(extract_main_text(pages_df), "html", "text")
    assert len(actual) == len(rows) and dict(actual) == cases
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_blocks_from_sample_pages(spark, small_data):
    expected = []
    for page_id, url, page in collect_sorted(
        queries.read_table(spark, small_data, "pages")
    ):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.page_texts(spark, small_data)) == expected
