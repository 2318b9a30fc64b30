"""Test article extraction on semantic, non-semantic and malformed HTML. All pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from splicemill.llm import queries
from splicemill.llm.extraction import extract_main_text, main_text
from tests.comparing import collect_tuples
from tests.made_up import make_df

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower fields, and the ferry stayed at its mooring."
SECOND_PARAGRAPH = (
    "By noon, however, the water had fallen, and the first carts crossed again."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = (
    "<p>Well, yes, no, maybe, I read this twice, and, frankly, I still disagree.</p>"
    * 9
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a></li>' for n in range(9)
)

PAGES = {
    "marked": f"""<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article>{ARTICLE_HTML}<div class="share-bar">Share this</div><form>Sign up</form></article>
        <section id="readerComments"><article>{COMMENTS_HTML}</article></section></main>
        <aside>{COMMENTS_HTML}</aside><div role="dialog">Cookies?</div><footer>Imprint</footer>""",
    "unmarked": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
    "split": f"""<div><div><p>{FIRST_PARAGRAPH}</p></div><div class="ad">Buy, buy, buy</div>
        <div><p>{SECOND_PARAGRAPH}</p></div><div><ul>{LINKS_HTML}</ul></div></div>""",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
    "wrapped": f'<body class="menu-open"><form><div class="ads-layout"><main>{ARTICLE_HTML}</main>',
    "tagged": f'<div class="page-with-sidebar"><div class="post tag-social has-comments">{ARTICLE_HTML}',
    "layout": f"""<div class="layout sidebar-left">{ARTICLE_HTML}<div class="sidebar">{COMMENTS_HTML}</div></div>
        <div><div>Imprint</div></div>""",
    "setting": f"""<article class="post comments-open">{ARTICLE_HTML}<ol class="comment-list">{COMMENTS_HTML}
        </ol><div class="ad-leaderboard">Buy, buy</div></article>""",
    "misnamed": f'<nav>Home</nav><div><div id="sidebar">{ARTICLE_HTML}</div></div>',
    "unclosed": f"<head><title>Site</title><article><p><b>{FIRST_PARAGRAPH}<br><p></i></div>{SECOND_PARAGRAPH}",
    "hidden": f"""<article><script>x = "</p>"</script><style>p {{}}</style><!-- <p>no</p> -->
        {ARTICLE_HTML}<p hidden>no</p><p style="display: none">no</p><![unknown]><ul>{LINKS_HTML}</ul>""",
}


@pytest.mark.parametrize("kind", PAGES)
def test_removes_boilerplate(kind):
    assert main_text(PAGES[kind]) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_all_article_blocks_in_order():
    page = f"""<article><header><h1>Flood &amp; ferry</h1><p>Posted today</p></header>
        Lead\t in<section><h2>Night</h2>{ARTICLE_HTML}<ul><li>a<li>b &lt;i&gt;&#233;&amp;amp;</ul>
        </section><section><p>No <a href="x">li</a>nk&nbsp; lost.</p><p>No link lost.</p>"""
    assert main_text(page).split("\n") == [
        "Flood & ferry",
        "Lead in",
        "Night",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "a",
        "b <i>é&amp;",
        "No link lost.",
        "No link lost.",
    ]


def test_keeps_headings_and_content_with_boilerplate_like_attributes():
    page = f"""<article><div class="entry-header"><h1>Flood</h1><p>Posted today</p></div>{ARTICLE_HTML}
        <section id="related-work"><p>Others wrote of it.</p></section>
        <section><header><h2>Night</h2></header>
        <p>It rose to <span class="share-price">42</span> today.</p></section>
        <aside><section><header><h2>More</h2></header></section></aside></article>"""
    expected = [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Others wrote of it.",
        "Night",
        "It rose to 42 today.",
    ]
    assert main_text(page).split("\n") == expected


def test_breaks_container_ties_by_document_order():
    html_a, html_b = (
        f"<div>-<article><p>Story {n}, told.</p></article></div>" for n in ("A", "B")
    )
    assert (main_text(html_a + html_b), main_text(html_b + html_a)) == (
        "Story A, told.",
        "Story B, told.",
    )


def test_page_texts_query_matches_article_elements(spark, medium_study):
    expected = []
    for row in (
        pq.read_table(f"{medium_study}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_tuples(queries.page_texts(spark, medium_study)) == expected


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert main_text(f"<article>{ARTICLE_HTML * 10_000}").count("\n") == 19_999
    assert main_text("<div><b>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<?", "<a href='"])
def test_drops_unterminated_markup_in_one_pass(opening):
    assert main_text(f"<p>{FIRST_PARAGRAPH}{opening * 50_000}") == FIRST_PARAGRAPH


def test_malformed_html_does_not_raise():
    rng = random.Random(1)
    tags = "p li td tr a b div article main h1 svg nav body br script".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        *"<>&;! x,",
        "<![",
        "&#",
    ]
    for _ in range(3000):
        assert "  " not in main_text("".join(rng.choices(fragments, k=30)))
    assert main_text(f"<p>a &#{'9' * 5000}; b") == "a � b"


def test_pages_without_main_content_return_empty_text(spark):
    pages = [
        None,
        "",
        "<nav>Home</nav><footer>Imprint</footer>",
        "bare text",
        "bare text",
    ]
    pages_df = make_df(
        spark, [(None, page) for page in pages], "page_id bigint, html string"
    )
    assert (
        collect_tuples(extract_main_text(pages_df), "text")
        == [("",)] * 3 + [("bare text",)] * 2
    )
