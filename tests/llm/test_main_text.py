"""Tests for main text extraction. All pages defined here, including malformed ones, are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from squallmark.llm import queries
from squallmark.llm.main_text import (
    extract_main_text,
    find_dense_regions,
    with_main_text,
)
from tests.llm.corpus import (
    sort_rows,
    random_text,
    collect_tuples,
    with_clashing_columns,
)

FIRST = random_text(1, 70)
SECOND = random_text(2, 50)
NOISE = random_text(3, 25)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} {SECOND} End."
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 4)}</a>' for n in range(9))
COMMENTS = (
    f"<div><div><b>Sam</b><p>{NOISE}</p></div><div><b>Al</b><p>{NOISE}</p></div></div>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section><h2>Readers say</h2>{COMMENTS}</section></main><aside>{NOISE}</aside>
        <footer>{NOISE}</footer>""",
    "named": f"""<div id="header"><h1>Site</h1></div><div class="cookieNotice">{NOISE}</div>
        <div class="post">{BODY}</div><div id="comments"><p>{random_text(4, 900)}</p></div>""",
    "unnamed": f"""<div>Site</div><div><ul>{LINKS}</ul></div><div>Buy now</div>
        <div><div>{BODY}</div></div>{COMMENTS}<div>Small print</div>""",
    "flat and meaningless": f"""<div class="a1">{NOISE}</div><div class="a2">{BODY}</div>
        <div class="a3"><h3>About</h3><p>{random_text(6, 99)}</p></div>
        <div class="a4">{COMMENTS * 9}</div><div class="a5">{NOISE}</div>""",
    "one long comment": f"<div>{BODY}</div><div><p>Sam</p><p>{random_text(7, 400)}</p></div>",
    "in sections": f"""<div><h1>Title</h1><section><p>{FIRST.replace(" ", "<p>", 1)}</section>
        <aside>{NOISE}</aside><section><p>{SECOND}<p>End.</section></div><div>{NOISE}</div>""",
    "comments in the same box": f"<div>{BODY}{COMMENTS}</div>",
    "tables": f"<table><tr><td>{LINKS}<td>{BODY}<td>Weather: fine</table>",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{FIRST}
        <div class="ad-slot"><div>{NOISE}</div></div><ul>{LINKS}</ul><p>{SECOND}
        <form><label>{NOISE}</label><input name=a></form><p hidden>{NOISE}</p><p>End.
        <footer>Tags</footer></article>""",
    "a div per paragraph": f"<div>Site</div><div>{BODY.replace('p>', 'div>')}</div><div>Legal",
    "line breaks": f"<div>Home</div><div>Title<br>{FIRST}<br><br>{SECOND}<br/>End.</div>",
    "inside a form": f'<form><div class="layout has-sidebar"><div>{BODY}</div></div></form>',
    "a header of its own": f"""<div id="header"><h1>Site</h1></div><div class="post">
        <div class="post-header"><h1>Title</h1></div><p>{FIRST}<p>{SECOND}<p>End.</div>""",
    "teasers": f"<article><p>{NOISE}</p></article><article>{BODY}</article><article>More</article>",
    "code": f"""<title>{NOISE}</title><style>p>a{{}}</style><SCRIPT>x="</p><p>{NOISE}"</SCRIPT>
        <!-- <p>{NOISE}</p> --><div title="a > b">{BODY}</div><script>never closed {NOISE}""",
}
WRAPPERS = [
    '<form id="page"><div id="menu">{links}</div><div>{body}</div><div id="footer">{noise}</form>',
    '<div class="content-sidebar-wrap"><article>{body}</article><div class="sidebar">{noise}',
    '<div>Site</div><div class="widget"><div class="widget-container">{body}</div></div>',
    '<div class="page nav-closed"><nav>{links}</nav><div>{body}</div><div id="comments">{noise}',
]
PAGE_TEMPLATES = [
    "<div>{noise}</div><main><h1>Title</h1>{parts}</main><div><p>{noise}</p></div>",
    "<div>{noise}</div><div><h1>Title</h1>{parts}{comments}</div><div>{noise}</div>",
    "<div>Site</div><h1>Title</h1>{parts}{comments}<div>Small print</div>",
    "<div>Site</div><div>{titled_parts}</div>{comments}<div>{noise}</div>",
]
TAGS_AND_WORDS = [*re.findall("<[^>]*>", " ".join(LAYOUTS.values())), *FIRST.split()]
PATHOLOGICAL_FRAGMENTS = [
    "<div>x ",
    "<a ",
    "<b>y</i>",
    "<!--",
    '<p a="',
    "<title ",
    "&#1",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_extracts_article_from_boilerplate_like_wrapper(wrapper):
    page = wrapper.format(
        links=LINKS, body=BODY.replace("h1", "h2"), noise=random_text(8, 300)
    )
    assert extract_main_text(page) == ARTICLE


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
@pytest.mark.parametrize("names", [("intro", "body", "conclusion"), ("", "", "")])
@pytest.mark.parametrize(
    "lengths",
    [
        [(36, 36), (115, 115, 115), (30, 30)],
        [(15, 15), (300, 300, 300), (30, 30)],
        [(5,), (300, 300), (3, 2)],
        [(90, 90), (200,), (40,)],
    ],
)
def test_extracts_full_article_split_across_dissimilar_containers(
    frame, names, lengths
):
    blocks = [
        [f"{random_text(n + size, size)}." for n, size in enumerate(sizes)]
        for sizes in lengths
    ]
    parts = "".join(
        f'<div class="{name}"><p>{"<p>".join(block)}</div>'
        for name, block in zip(names, blocks)
    )
    titled_parts = parts.replace("<p>", "<h1>Title</h1><p>", 1)
    page = frame.format(
        parts=parts, titled_parts=titled_parts, noise=NOISE, comments=COMMENTS
    )
    assert extract_main_text(f"<body>{page}") == " ".join(
        ["Title", *map(" ".join, blocks)]
    )


def test_includes_continuation_in_sibling_container_after_caption():
    continuation = f'<div>Photo</div><div class="more"><p>{SECOND}<p>{FIRST}</div>'
    page = f"<body><div>Site</div><div>{BODY}</div>{continuation}{COMMENTS}<div>Small print</div>"
    assert extract_main_text(page) == f"{ARTICLE} Photo {SECOND} {FIRST}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b&nbsp;c </p><p>un<b>bro</b>ken</p>", "a b c unbroken"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy 1 < 2</p>",
            "<p> &amp; é😀 © 1 < 2",
        ),
        (
            '<p>See <a href="x">this</a>.</p><p><a href="y">Source</a></p>',
            "See this. Source",
        ),
        (
            f'<div class="ad">{NOISE}</div><article>Hi.</article><div>{NOISE}</div>',
            "Hi.",
        ),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
        (
            f'<div class="sidebar-left">{FIRST}</div><div class="comment-wrap">{FIRST}</div>',
            "",
        ),
        (f"<form><p>{FIRST}</p><div><label>{FIRST}</label></div></form>", ""),
        (f'<article></article><div class="sidebar-wrap">{FIRST}</div>', ""),
        (f'<div><h1>Hi</h1>Bye.</div><div class="widget">{FIRST}</div>', "Hi Bye."),
        (
            '<h2 id="related-work">Work</h2><pre>x <i class="comment"># y</i></pre>',
            "Work x # y",
        ),
        ("plain text", "plain text"),
        ('<p>cut off <a href="', "cut off"),
    ],
)
def test_text_extraction_rules(page, text):
    assert extract_main_text(page) == text


def test_dense_region_spans_from_density_rise_to_next_drop():
    weights = [5, 0, 0, 0, 10, 90, 0, 40, 0, 0, 7, 0, 0, 60, 50]
    assert list(find_dense_regions(weights, 2, 100)) == [(4, 8), (13, 15)]
    assert list(find_dense_regions([0, 0, 9], 2, 100)) == [(1, 3)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TAGS_AND_WORDS) | st.text()))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("piece", PATHOLOGICAL_FRAGMENTS)
def test_parses_pathological_pages_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 30_000 + "9" * 30_000)
    assert time.process_time() - start_time < 5


def test_preserves_edge_case_and_long_rows(spark):
    long_text = random_text(5, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", BODY)] * 2,
        (3, "u", f"<p>{long_text}"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    result = with_main_text(with_clashing_columns(pages).withColumn("text", pages.url))
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, long_text, len(long_text)),
        *[(None, ARTICLE, len(ARTICLE))] * 2,
    ]
    assert collect_tuples(result, "page_id", "text", "n_chars") == expected
    assert collect_tuples(with_main_text(pages.limit(0))) == []


def test_query_returns_full_text_of_each_sample_article(spark, larger_folder):
    expected = []
    for page in pq.read_table(f"{larger_folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_tuples(queries.page_texts(spark, larger_folder)) == sort_rows(
        expected
    )
