"""All pages, adverts and reader comments in this module are synthetic test data."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm import queries
from moodline.llm.main_text import find_dense_lines, extract_main_text, main_text
from tests.compare import get_physical_plan, rows, read_table_rows
from tests.llm.samples import generate_text, table, with_conflicting_columns

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    "A heading",
    generate_text(2, 90),
    "One",
    "Two",
    "The end.",
]
BODY = "<p>{1}</p><p>{2}<h2>{3}</h2><p>{4}</p><ul><li>{5}<li>{6}</ul><p>{7}</p>".format(
    *BLOCKS
)
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{BODY}"
MENU = "<ul>" + "<li><a href='/'>Section name</a></li>" * 8 + "</ul>"
BOILERPLATE_TEXT = generate_text(3, 30)
COMMENTS = (
    f"<div><div><a href='/u'>Name</a> today</div><p>{generate_text(4, 70)}</p></div>"
    * 6
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}"
    f"<footer>{BOILERPLATE_TEXT}</footer></article><section id=comments>{COMMENTS}</section></main>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside><form><label>{BOILERPLATE_TEXT}</label></form><footer>{BOILERPLATE_TEXT}",
    "classes": f"<div class=cookieNotice>{BOILERPLATE_TEXT}</div><div class=has-sidebar><div class=post>"
    f"{ARTICLE_HTML.replace('<h2>', f'<div class=ad-slot><p>{BOILERPLATE_TEXT}</div><h2>')}</div>"
    f"<div id=sidebar><p>{BOILERPLATE_TEXT}</p></div><div class=comment-list>{COMMENTS}</div></div>",
    "no hints": f"<div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div><h3>About</h3><p>{BOILERPLATE_TEXT}</p>{MENU}"
    f"</div><div>{COMMENTS}</div></div><div>© Site</div>",
    "title apart": f"<div>{MENU}</div><div><h1>{BLOCKS[0]}</h1><div>{BODY}</div><div>{COMMENTS}",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td><b>Elsewhere</b>{MENU}<tr><td>© Site</table>",
    "all in a form": f"<form><div>{MENU}</div><div>{ARTICLE_HTML}</div><div>© Site</div></form>",
    "article header": f"<article><header><h1>{BLOCKS[0]}</h1><p class=byline>A name</header>{BODY}"
    f"<h3>More</h3>{MENU}<h3>6 comments</h3>{COMMENTS}</article>",
    "parts": f"<div>{MENU}</div><div><div class=part>"
    f"{ARTICLE_HTML.replace('<h2>', '</div><div class=part><h2>')}</div></div><div>{BOILERPLATE_TEXT}</div>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(name):
    head = "<head><title>Site</title><style>p{}</style><script>x = '<p>no</p>'</script></head>"
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[name]}").split("\n\n")
        == BLOCKS
    )


def test_extracts_text_from_flat_page_by_density():
    lines = [
        "Home",
        "News",
        "Sport",
        "Shop",
        "Help",
        *BLOCKS[1:5],
        "Imprint",
        "Jobs",
        "© Site",
    ]
    page = "".join(f"<div><span><i>{line}</i></span></div>" for line in lines)
    assert main_text(page).split("\n\n") == BLOCKS[1:5]


def test_smoothing_keeps_short_line_between_long_lines():
    ratios = np.array([2, 2, 2, 2, 0, 0, 300, 2, 400, 0, 0, 2, 2])
    assert np.flatnonzero(find_dense_lines(ratios)).tolist() == [6, 7, 8]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> Fish\n&amp;\t<b>ch</b>ips<!-- no --><br>&#233;&#x20AC; &amp;lt; <i hidden>no</i>"
    assert main_text(page) == "Fish & chips é€ &lt;"
    assert main_text("first<br> <br>second <a href='cut") == "first\n\nsecond"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <h2> <li> <td> <article> </article> <nav> </html> "
            "<section> "
            '<a href=x> </a> <script> <![ <!-- < > & &# " <br> <button> words Comments'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 20) for n in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        ("plain &#" + "9" * 5000 + ";", "plain �"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ] * 2
    records = [(None, page, "old") for page, _ in cases]
    pages_df = table(spark, records, "url string, html string, text string")
    result_df = extract_main_text(with_conflicting_columns(pages_df)).select(
        "text", "n_chars"
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert rows(result_df) == rows((text, len(text)) for _, text in cases)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_query_extracts_every_article(spark, medium_dir):
    expected = []
    for page_id, url, page in read_table_rows(medium_dir, "pages"):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (re.sub("<[^>]*>", "", block) for block in article.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_texts(spark, medium_dir)) == rows(expected)
