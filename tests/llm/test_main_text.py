"""Test article extraction on hand-written layouts, malformed HTML and the full pages table.

The pages and reader comments are synthetic.
"""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proteotally.llm import queries
from proteotally.llm.main_text import extract_main_text, extract_article_text
from tests.llm.support import PAGES_SCHEMA, read_table_as_dict, table
from tests.support import rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, with its mill, stood in water."
SECOND_PARAGRAPH = "Engineers, farmers and volunteers then built a wall of sandbags, which held all week."
BOILERPLATE_TEXT = (
    "Well, I think, to be honest, that this, like everything else, is nonsense, really. "
    * 9
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED_BLOCKS = ["Flood", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]
NAV_LINKS_HTML = "".join(
    f'<a href="/{n}">Another section, number {n}, of this site</a> ' for n in range(30)
)

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</p></aside></main><footer><p>{BOILERPLATE_TEXT}</p></footer>",
    "named divisions": f'<div id="topMenu">Home</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="right-sidebar"><p>{BOILERPLATE_TEXT}</p></div><div class=cookie_notice>{BOILERPLATE_TEXT}</div>',
    "no names": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Copyright 2020 Somebody</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "longer comments": f'<article>{ARTICLE_HTML}<section id="comments"><h2>Replies</h2>'
    f"<article><p>{BOILERPLATE_TEXT}</p></article></section></article>",
    "inserts": f'<article><h1>Flood</h1><div class="ad">Buy, now</div><p>{FIRST_PARAGRAPH}<button>Like'
    f"</button></p><form><p>Your name</p><input></form><p hidden>Unseen</p><p>Yes.<p>{SECOND_PARAGRAPH}"
    f'<ul><li><a href="/1">More</a><li><a href="/2">Even more</a></ul></article>',
    "page inside a form": f'<form><div class="nav">{NAV_LINKS_HTML}</div><div id="content">{ARTICLE_HTML}</div>',
    "misleading wrapper": f'<body class="sidebar"><div class="sidebar-layout"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div></div>',
    "sections": f'<div><h1>Flood</h1><div class="part"><p>{FIRST_PARAGRAPH}</p></div><div class="part">Yes.'
    f'</div><div class="part"><div><p>{SECOND_PARAGRAPH}</p></div></div><div>{NAV_LINKS_HTML}</div></div>',
    "article header": "<article><header><h1>Flood</h1><p>By A. Writer</p></header>"
    f"<div><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div><footer>Tags</footer></article>",
    "header beside the text": '<header><h1>Site</h1></header><section id="content"><header>'
    f"<h1>Flood</h1>By A. Writer</header><div><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div><div>{NAV_LINKS_HTML}",
    "site header beside the text": f'<div id="main"><header><h1>Site</h1></header><article>{ARTICLE_HTML}',
    "headed menus": f"<article><h1>Flood</h1><ul>{NAV_LINKS_HTML}</ul><p>{FIRST_PARAGRAPH}<h2>Yes.</h2>"
    f"<ul>{NAV_LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}<h2>See also</h2><ul>{NAV_LINKS_HTML}</ul><h2>More</h2><ul>{NAV_LINKS_HTML}</ul>",
    "line breaks": f"<div>Flood<br><br>{FIRST_PARAGRAPH.replace(' ', '<br>', 1)}<br> <br>Yes.<hr>{SECOND_PARAGRAPH}",
    "broken": f"</div><ARTICLE><h1>Flood</h2><P><b>{FIRST_PARAGRAPH}<p title='a>b'>Y<i>es</b>.</span>"
    f'<script>a = "</p><p>code"</SCRIPT ><!-- <p>note --><p>{SECOND_PARAGRAPH}<img src="x',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n\n") == EXPECTED_BLOCKS


def test_ranks_distant_containers_by_comma_count_and_link_density():
    def build_page(*bodies: str) -> str:
        return "".join(
            f"<td>{i}<div>{i}<div><p>{body}</p></td>" for i, body in enumerate(bodies)
        )

    without_commas = BOILERPLATE_TEXT.replace(",", "")
    link_heavy = f'<a href="/x">{BOILERPLATE_TEXT}</a> {FIRST_PARAGRAPH}'
    assert (
        extract_article_text(build_page(without_commas, BOILERPLATE_TEXT))
        == BOILERPLATE_TEXT.strip()
    )
    assert (
        extract_article_text(build_page(link_heavy, FIRST_PARAGRAPH * 3))
        == FIRST_PARAGRAPH * 3
    )


def test_handles_html_entities_whitespace_lists_and_tables():
    page = """<article><p> a&amp;lt;  &quot;b&quot;\n&#233;&#x1F600;&nbsp;1 < 2 &bogus; &copy </p>
        <ul><li>one<li>two <a href=/>linked</a> words</ul><table><tr><th>x<td>y</table>
        <pre><span class="comment"># kept</span>\n  code</pre><p>&#0000000000065;</article>"""
    expected = ['a&lt; "b" é😀 1 < 2 &bogus; ©', "one", "two linked words", "x", "y"]
    assert extract_article_text(page).split("\n\n") == [*expected, "# kept code", "A"]


@pytest.mark.parametrize(
    "page",
    [
        " ",
        "<title>T</title><nav>Home</nav><div class=ad>Buy it</div>",
        f"<div>{NAV_LINKS_HTML}",
    ],
)
def test_returns_empty_string_when_page_has_no_article(page):
    assert extract_article_text(page) == ""


@pytest.mark.parametrize(
    "noise",
    [
        "<div>",
        "<b>",
        "</p>",
        "<",
        "<a href='",
        "<!--",
        "<li><ul>",
        "<p><i>x",
        "<x y=",
        "9",
    ],
)
def test_parses_pathological_markup_in_linear_time(noise):
    start_time = time.process_time()
    assert extract_article_text(
        f"<article>{ARTICLE_HTML}&#" + noise * 100_000
    ).startswith("Flood")
    assert time.process_time() - start_time < 10


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text().filter(lambda text: text.split()), min_size=1, max_size=8))
def test_escaped_paragraphs_round_trip(paragraphs):
    body = "".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs)
    actual = extract_article_text(
        f"<nav>{NAV_LINKS_HTML}</nav><article>{body}</article><footer>{BOILERPLATE_TEXT}</footer>"
    )
    assert actual == "\n\n".join(
        " ".join(paragraph.split()) for paragraph in paragraphs
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(re.findall(r"<[^>]*>|\w+", "".join(LAYOUTS.values())))))
def test_strips_markup_for_any_tag_order(tokens):
    assert "<" not in extract_article_text(" ".join(tokens))


def test_main_text_query_matches_article_element_text(spark, medium_study):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table_as_dict(medium_study, "pages", "page_id", "html")
    expected = [
        (page_id, text, len(text))
        for page_id in sorted(pages)
        for text in [get_expected_text(pages[page_id])]
    ]
    result_df = queries.page_main_text(spark, medium_study)
    assert result_df.columns == ["page_id", "url", "text", "n_chars"]
    assert rows(result_df, "page_id", "text", "n_chars") == expected


def test_handles_edge_cases_and_empty_input(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "😀"),
        (3, "u", "😀"),
        (None, "u", "<p>a"),
    ]
    pages.append((4, "u", f"<p>{FIRST_PARAGRAPH}</p>" * 40_000))
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, pages))
    long_page_chars = 40_000 * (len(FIRST_PARAGRAPH) + 2) - 2
    assert rows(result_df, "page_id", "n_chars", "score") == [
        (page_id, n_chars, "extra")
        for page_id, n_chars in [
            (None, 1),
            (1, 0),
            (2, 0),
            (3, 1),
            (3, 1),
            (4, long_page_chars),
        ]
    ]
    assert rows(extract_main_text(table(spark, PAGES_SCHEMA, []))) == []
