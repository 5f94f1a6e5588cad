"""Test main-text extraction on example pages, held-out pages and malformed HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dispatchlens.llm.html_blocks import (
    FEATURES,
    FURNITURE,
    block_features,
    extract_text_blocks,
)
from dispatchlens.llm.html_extraction import extract_main_text, train_block_tree
from dispatchlens.llm.labelled_pages import generate_labelled_pages
from dispatchlens.llm.queries import page_main_texts
from tests.llm.rows import collect_sorted_by_id, table

FIRST_PARAGRAPH = "The council met on Monday to decide what should become of the old bridge over the river."
SECOND_PARAGRAPH = "After a long debate the members agreed to repair it, and work is to begin in the spring."
THIRD_PARAGRAPH = "Until then a ferry will carry people and bicycles across, twice an hour from six to ten."
BODY = f"<h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p><p>At last.</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE = "\n".join(
    ["Bridge saved", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "At last.", THIRD_PARAGRAPH]
)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>Local news</a><li><a href=/c>Sport</a></ul>"
READER_COMMENT = "<p>I have crossed that bridge every day for thirty years and I am glad that it stays.</p>"

PAGES = {
    "semantic": f"""<header><h1>The Paper</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <aside>{READER_COMMENT}</aside><footer>Filed under news</footer></article><section id=comments>
        <article>{READER_COMMENT}</article></section></main><footer>All of it is ours.</footer>""",
    "named": f"""<div class="cookieBanner">{READER_COMMENT}</div><div class="wrap has-sidebar">
        <div class="post-body">{BODY}<div class="ad-slot">Buy a boat today</div></div>
        <div id="sidebar">{READER_COMMENT}</div></div><div class="comment-list">{READER_COMMENT * 9}</div>""",
    "bare": f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>All of it is ours.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Ours since 1901. <a href=/>About</a>",
    "inside one form": f"<form><div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div></form>",
    "misnamed wrapper": f"""<p>Since 1901</p><div class="layout-sidebar-left"><article>{BODY}
        </article><div class="sidebar">{READER_COMMENT}</div></div>""",
    "lines": f"<div>{LINKS}</div><div>{ARTICLE.replace(chr(10), '<br><br>')}</div><p>Since 1901",
    "a container for each paragraph": f"""<div>{LINKS}</div><div><h1>Bridge saved</h1>
        <div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>At last.</div><div>{THIRD_PARAGRAPH}</div></div>
        <div><div><a href=/u>Kim</a> wrote {READER_COMMENT}</div><div><a href=/v>Al</a> wrote {READER_COMMENT}""",
    "cut off": f"<nav>{LINKS}</nav><article><p hidden>Not shown</p>{BODY}<a href='/unfinis",
}


def extract_texts(spark, tree, pages):
    pages_df = table(spark, enumerate(pages), "doc_id long, html string")
    return [row.text for row in collect_sorted_by_id(extract_main_text(pages_df, tree))]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x1F600;\n c</P>d", ["a &amp; b é😀 c", "d"]),
        ("un<b>broken</b> <!-- <p>no --> word<br>next", ["unbroken word", "next"]),
        ("<title>no</title><script>x='</p>'</script><style>p{}</style>yes", ["yes"]),
        ("<a title='1 > 0' href=x>1 < 2</a><![if x]><?php no ?>", ["1 < 2"]),
        (
            "<svg><text>no</text></svg><svg/><button>no</button>yes<script>never closed",
            ["yes"],
        ),
        ("<p style='display: none'>no<p>yes &#" + "9" * 5_000, ["yes �"]),
    ],
    ids=["references", "inline", "raw text", "brackets", "unread", "hidden"],
)
def test_extracts_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_block_features_include_adjacent_blocks():
    features = block_features(
        extract_text_blocks("<p><a>one</a> two<p>three<p><a>four five six</a>")
    )
    assert dict(zip(FEATURES[:6], features[1])) == {
        "words": 1,
        "link_density": 0,
        "previous_words": 2,
        "previous_link_density": 0.5,
        "next_words": 3,
        "next_link_density": 1,
    }


@given(
    st.lists(
        st.sampled_from([*"<>/='\" x&", *"<p </p> <li> <a <!-- <svg <tr>".split()])
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(parts):
    blocks = extract_text_blocks("".join(parts))
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)
    assert block_features(blocks).shape == (len(blocks), len(FEATURES))


def test_extracts_article_from_every_layout(spark, tree):
    assert dict(
        zip(PAGES, extract_texts(spark, tree, PAGES.values()))
    ) == dict.fromkeys(PAGES, ARTICLE)


@pytest.mark.parametrize("depth", [4, 5, 20_000])
def test_extracts_article_at_any_nesting_depth(spark, tree, depth):
    wrappers = [
        "<form>",
        "<div class=sidebar>",
        "<div class=widget-wrap>",
        "<div class=widget>",
    ]
    content = f"<article>{BODY}</article><aside>{READER_COMMENT}</aside>"
    page = "".join(wrappers[level % 4] for level in range(depth)) + content
    regions = [block.element.region for block in extract_text_blocks(page)]
    assert regions == [block.element.region for block in extract_text_blocks(content)]
    assert regions.count(FURNITURE) == 1
    assert extract_texts(spark, tree, [page]) == [ARTICLE]


def test_handles_edge_case_and_large_pages(spark, tree):
    nested_page = (
        "<article>" + "<div><b>" * 30_000 + f"<p>{FIRST_PARAGRAPH}</p></i>" * 20_000
    )
    pages = [None, "", f"<nav>{LINKS}</nav>", "<a " * 100_000, nested_page]
    assert extract_texts(spark, tree, pages) == [
        "",
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]


def test_held_out_pages_are_extracted_accurately(spark, tree):
    pages = generate_labelled_pages(spark, seed=1).withColumnRenamed("text", "wanted")
    actual, expected = (
        F.array_distinct(F.split(col_name, r"\s")) for col_name in ("text", "wanted")
    )
    f1 = (
        2
        * F.size(F.array_intersect(actual, expected))
        / (F.size(actual) + F.size(expected))
    )
    assert extract_main_text(pages, tree).agg(F.avg(f1)).first()[0] >= 0.97


def test_training_requires_at_least_one_text_block(spark):
    with pytest.raises(ValueError, match="no text block"):
        train_block_tree(
            table(spark, [(None, "x"), ("<p>", "")], "html string, text string")
        )


def test_extracted_text_matches_article_for_sample_pages(spark, medium_dir):
    expected = {}
    for page in spark.read.parquet(f"{medium_dir}/pages.parquet").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (" ".join(html.unescape(part).split()) for part in parts)
        expected[page.page_id] = "\n".join(filter(None, lines))
    rows = page_main_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
