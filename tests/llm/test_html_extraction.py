"""Tests for main-text extraction on layouts held out from training. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import get_physical_plan
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tidetable.llm.html_blocks import BlockFeatures, text_blocks
from tidetable.llm.html_examples import generate_example_pages
from tidetable.llm.html_extraction import (
    DecisionNode,
    extract_main_text,
    fit_block_tree,
    label_blocks,
)
from tidetable.llm.queries import page_main_texts

MENU = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(6))
LAYOUTS = {
    "sections": """<body class="has-sidebar"><header><h1>{3}</h1></header><nav><ul>MENU</ul></nav>
        <div role="dialog">{30}<button>{1}</button></div><main><article><header>TITLE</header>BODY
        <aside>{25}</aside></article><section class="comments"><article><p>{300}</p></article>
        </section></main><footer>{20}</footer>""",
    "named": """<form id="page"><div class="topBar"><ul>MENU</ul></div><div class="with-sidebar">
        <div class="post-body">TITLE<div class="advert">{14}</div>BODY</div><div id="sidebar">
        <p>{40}</p></div></div><div id="footer">{12}</div></form>""",
    "anonymous": """<div class="x1"><ul>MENU</ul></div><div class="x2"><p>{22}</p></div>
        <div class="x3"><div class="x4">TITLE BODY</div><div class="x5"><div><p>{18}</p></div>
        <div><p>{27}</p></div></div></div><div class="x6">{9}</div>""",
    "long comments": """<div><ul>MENU</ul></div><div>TITLE BODY</div><div><h3>{2}</h3><p>{150}</p>
        <p>{60}</p><p>{90}</p></div><div>{9}</div>""",
    "misnamed": """<ul>MENU</ul><article class="tag-social">TITLE BODY</article><p>{500}</p>""",
    "line breaks": """<div><ul>MENU</ul></div><div>{24}</div><div>LINES</div><div>{16}</div>""",
    "one block": """<ul>MENU</ul><div id="a">{24}</div><div id="b">WORDS</div><p>{16}</p>""",
    "table": """<table><tr><td><ul>MENU</ul><td>TITLE BODY<td>{10}<tr><td colspan=3>{7}</table>""",
    "flat": """<ul>MENU</ul><div>{6}</div><ul>MENU</ul>TITLE BODY<ul>MENU</ul><div>{8}</div>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(label_blocks(generate_example_pages(spark)))


def extract_texts(spark, tree, pages: list[str | None]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page,) for page in pages], "html string"
    ).coalesce(1)
    return [row.text for row in extract_main_text(pages_df, tree).collect()]


def test_extracts_exact_article_text_from_corpus_pages(spark, corpus_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    result = page_main_texts(spark, corpus_dir)
    assert sorted(map(tuple, result.collect())) == sorted(
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in read_table_rows(corpus_dir, "pages")
    )
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_held_out_layouts(spark, tree, layout):
    template = re.sub(
        r"\{(\d+)\}",
        lambda match: generate_text(match.start(), int(match[1])),
        LAYOUTS[layout],
    )
    articles = [
        [generate_text(seed + n, n) for n in lengths]
        for seed, lengths in enumerate(
            [(7, 80, 45, 120), (3, 40, 2, 65, 33), (12, 400, 30)]
        )
    ]
    pages = [
        template.replace("MENU", MENU)
        .replace("TITLE", f"<h1>{title}</h1>")
        .replace("LINES", "<br>".join([title, *body]))
        .replace("WORDS", " ".join([title, *body]))
        .replace("BODY", "".join(f"<p>{paragraph}</p>" for paragraph in body))
        for title, *body in articles
    ]
    assert extract_texts(spark, tree, pages) == [
        " ".join(article) for article in articles
    ]


def test_block_features_include_adjacent_blocks():
    page = "<title>t</title><div><a href=/>ab cd</a></div>one <b>t</b>wo x<br><a href=/>ab</a> cd"
    texts, features = zip(*text_blocks(page))
    assert texts == ("ab cd", "one two x", "ab cd")
    assert [block[:6] for block in features] == [
        (2, 1, 0, 0, 3, 0),
        (3, 0, 2, 1, 2, 0.5),
        (2, 0.5, 3, 0, 0, 0),
    ]


def test_fits_tree_on_custom_labelled_blocks(spark):
    zero_features = BlockFeatures(*[0.0] * len(BlockFeatures._fields))
    rows = [
        (
            *zero_features._replace(
                words=float(n_words), previous_link_density=density
            ),
            density == 0,
        )
        for n_words in range(50)
        for density in (0.0, 1.0)
    ]
    blocks = spark.createDataFrame(rows, [*BlockFeatures._fields, "is_content"])
    assert fit_block_tree(blocks, max_blocks=60) == DecisionNode(
        "previous_link_density", 0.5, True, False
    )
    with pytest.raises(ValueError, match="no labelled blocks"):
        fit_block_tree(blocks.limit(0))


MARKUP_FRAGMENTS = """<p> </p> <div> </div> <li> <td> <b> </b> <a/> </a> <nav> <h1> <article> </html> <svg>
    <!-- <![x <![CDATA[ <script> </script> <? < > & &# &#x110000; &#xD800; &#0; word é"""


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*MARKUP_FRAGMENTS.split(), " ", "<i class=ad>", "&#" + "9" * 5000]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        text.encode() and text == " ".join(text.split())
        for text, _ in text_blocks("".join(fragments))
    )


def test_handles_edge_case_pages(spark, tree):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{MENU}</ul></nav><footer>{generate_text(1, 40)}</footer>", ""),
        (
            "<article><p>a &lt;b&gt;\n&amp;amp; &#x1F600;&eacute;<!-- c --><p>d",
            "a <b> &amp; 😀é d",
        ),
        *[("<main>twice</main>", "twice")] * 2,
        (
            '<article><p>a<script>"</p>"</script><style>p{}</style><i hidden>b</i> c</article>',
            "a c",
        ),
        (long_text, long_text),
        ("<div>" * 20_000 + "<article><p>deep", "deep"),
    ]
    pages = spark.createDataFrame(
        [(page,) for page, _ in cases], "html string"
    ).coalesce(1)
    pages = with_conflicting_columns(pages).withColumn("text", lit(0))
    rows = extract_main_text(pages, tree).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for _, text in cases
    ]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert extract_texts(spark, tree, []) == []
