"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest

from firstsight.llm.html_extraction import extract_main_text, extract_page_text
from firstsight.llm.queries import page_texts
from tests.llm.corpora import collect_by_id, make_documents, read_sample_table
from tests.llm.page_layouts import NAMING_STYLES, PageGenerator

TITLE = "The harbour opens again"
PARAGRAPHS = [
    "After two years of repairs, the harbour opened on Monday. Ships had waited since dawn, and crowds lined the quay.",
    "It rained.",
    "The mayor, who had promised the work in spring, thanked the builders. She spoke briefly, then cut the ribbon.",
    "Ferries will run daily from June, the council said, and fares stay as they were. A second pier may follow.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "<ul>{}</ul>".format(
    "".join(
        f'<li><a href="/">More about {word}</a></li>'
        for word in ("us", "sport", "jobs")
    )
)
COOKIE_NOTICE = "We use cookies to improve this site. By staying, you agree."
READER_COMMENT = "I was there, and I must say, it was a fine day. Still, who pays for all this? Nobody asked us, as usual."

LAYOUTS = {
    "semantic tags": f"""<header><h1><a href="/">The Daily</a></h1></header><nav>{LINKS}</nav><main><article><header>
        <h1>{TITLE}</h1><p class="byline">By our staff</p></header>{BODY}<footer>Filed under ports.</footer></article>
        <section id="comments">{f"<article><p>{READER_COMMENT}</p></article>" * 30}</section></main>
        <aside><p>{READER_COMMENT * 9}</p></aside><form><p>{COOKIE_NOTICE}</p><input></form><footer><p>{COOKIE_NOTICE}</p></footer>""",
    "telling names": f"""<body class="has-sidebar"><div id="cookieBar"><p>{COOKIE_NOTICE}</p></div>
        <div class="sidebar-layout"><div class="post"><h1>{TITLE}</h1>
        <div class="text with-ads">{BODY}<div class="ad-slot">{READER_COMMENT}</div></div></div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>""",
    "meaningless names": f"""<div class="qa">{LINKS}</div><div class="qb"><p>{COOKIE_NOTICE}</p></div><div class="qc">
        <h1>{TITLE}</h1>{BODY}<div class="qd">Buy boats now!</div>{LINKS}</div>
        <div class="qe"><h3>Readers say</h3>{f'<div class="qf"><p>{READER_COMMENT}</p></div>' * 30}</div>""",
    "no names": f"<div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div><div><p>{COOKIE_NOTICE}</p></div>",
    "table and breaks": f"""<table><tr><td colspan=2>The Daily<tr><td>{LINKS}<td><h1>{TITLE}</h1>
        {"<br><br>".join(PARAGRAPHS)}<tr><td>{COOKIE_NOTICE}</table>""",
    "one form around all": f"<form><div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div></form>",
    "unclosed tags": f"<NAV>{LINKS}</NAV><ARTICLE><H1>{TITLE}"
    + "".join(f"<P><b>{text}" for text in PARAGRAPHS),
    "a box per paragraph": f"<div>{COOKIE_NOTICE}</div><div id=x><h1>{TITLE}</h1>"
    + "".join(f'<div class="para">{text}</div>' for text in PARAGRAPHS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == [TITLE, *PARAGRAPHS]


@pytest.mark.parametrize("naming", NAMING_STYLES)
def test_exact_match_rate_on_generated_pages_meets_threshold(naming):
    pages = [PageGenerator(seed, naming).page() for seed in range(1000, 1300)]
    assert sum(
        extract_page_text(page.html).split("\n") == page.blocks for page in pages
    ) >= 0.97 * len(pages)


def test_keeps_body_when_header_has_long_lead_paragraph():
    lead = " ".join([PARAGRAPHS[0]] * 3)
    page = f"<div><div><h1>{TITLE}</h1><p>{lead}</p></div><div>{BODY}</div></div><div><p>{COOKIE_NOTICE}</p></div>"
    assert extract_page_text(page).split("\n") == [TITLE, lead, *PARAGRAPHS]


def test_prefers_short_article_over_long_comments():
    comments = (
        f'<div><p><a href="/">A reader</a></p><p>{READER_COMMENT * 5}</p></div>' * 20
    )
    page = f"<div><div><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}</p></div><div><h3>Readers say</h3>{comments}</div></div>"
    assert extract_page_text(page).split("\n") == [TITLE, PARAGRAPHS[0]]


def test_keeps_short_blocks_inside_article():
    short_blocks = "<h2>Costs</h2><ul><li>Stone<li>Steel</ul><blockquote><p>At last</p></blockquote>"
    short_blocks += (
        '<table><tr><td>9<td>10</table><div class="code"><pre>x  = 1</pre></div>'
    )
    page = (
        f'<div class="a">{BODY}{short_blocks}</div><div class="b"><h2>Else</h2></div>'
    )
    assert extract_page_text(page).split("\n") == [
        *PARAGRAPHS,
        "Costs",
        "Stone",
        "Steel",
        "At last",
        "9",
        "10",
        "x = 1",
    ]


def test_strips_markup_and_decodes_html_entities():
    page = """<title>No</title><script>if (a < b) s = "</p><p>no";</script><style>p > a {}</style><!-- <p>no</p> -->
        <p title="a > b">Fish&nbsp;&amp; ch<i>ips</i>, 3 < 4,\n\t&lt;b&gt; &#233;&#x41;<span hidden>no</span>.</p>"""
    assert extract_page_text(page) == "Fish & chips, 3 < 4, <b> éA."


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<",
        "<p",
        "<!-- open",
        f"<nav>{LINKS}</nav><footer>{COOKIE_NOTICE}</footer>",
        LINKS,
    ],
)
def test_handles_pages_without_an_article(page):
    assert extract_page_text(page) == ("<" if page == "<" else "")


def test_extracts_deeply_nested_unclosed_sections_as_one_article():
    assert extract_page_text("<section><p>On, and on.</p>" * 30_000) == "\n".join(
        ["On, and on."] * 30_000
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "Deep down." + "</b>" * 20_000
    long_html = "<p>Again, and again.</p>" * 50_000
    rows = [
        (1, None, "old"),
        (None, "<p>Hi.", None),
        (2, nested_html, "old"),
        (2, nested_html, "old"),
        (3, long_html, "old"),
    ]
    schema = "page_id bigint, html string, text string"
    texts = [
        row.text
        for row in extract_main_text(make_documents(spark, rows, schema)).collect()
    ]
    assert texts == [
        "",
        "Hi.",
        "Deep down.",
        "Deep down.",
        "\n".join(["Again, and again."] * 50_000),
    ]
    assert extract_main_text(make_documents(spark, [], schema)).collect() == []


def test_sample_page_text_matches_article_element(spark, large_sample_dir):
    actual = collect_by_id(page_texts(spark, large_sample_dir), "page_id")
    for page in read_sample_table(large_sample_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected_text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert actual[page["page_id"]][1:] == (
            page["url"],
            expected_text,
            len(expected_text),
        )
