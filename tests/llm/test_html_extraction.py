"""Tests for HTML text extraction. All pages in this file are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortforge.llm import queries
from cohortforge.llm.html_blocks import split_blocks
from cohortforge.llm.html_extraction import (
    BlockLabeller,
    BlockLabellerOptions,
    extract_main_text,
    fit_block_labeller,
)
from cohortforge.session import create_local_df
from tests.llm.corpus import prose

TITLE = prose(1, 5)
FIRST = prose(2, 60) + "."
SECOND = prose(3, 45) + "."
OTHER = prose(4, 40) + "."
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "".join(
    f'<li><a href="/{number}">{prose(number, 1)}</a>' for number in range(5)
)


@pytest.fixture(scope="module")
def labeller():
    """Train a labeller on one simple template; the remaining training data comes from the synthetic layouts."""
    pages = [
        f"<article><h1>{prose(n, 4)}</h1><p>{prose(-n, 10 + 3 * n)}.</p></article>"
        for n in range(10, 50)
    ]
    return BlockLabeller.learned_from(
        [(page, None) for page in pages], BlockLabellerOptions()
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> <i>c</i>\n d<br>e<p>f", ["ab c d e", "f"]),
        ("<p>&lt;b&gt; &amp;amp; &eacute;&#x41;&nbsp;z", ["<b> &amp; éA z"]),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style>x<!-- <p>y -->z',
            ["xz"],
        ),
        (
            '<div>a<span hidden>b</span>c<div style="display: none">d</div></div>',
            ["ac"],
        ),
        ('<a title="1 > 0">a</a> < b</i></div>', ["a < b"]),
        ("<b><p>a</b>b</p>c", ["ab", "c"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><![odd]>d", ["a", "b", "c", "d"]),
    ],
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <div> </div> <br> <svg> < <! <![ & &# x".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(parts):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(parts))
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1><ul>{LINKS}</ul></header><main>{BODY}</main><aside><p>{OTHER}</p></aside>",
        f'<div id="cookieBar">{OTHER}</div><div class="post-body">{BODY}</div><div id="comments"><p>{OTHER}</div>',
        f'<article><h1>{TITLE}</h1><p>{FIRST}<div class="ad-slot">{OTHER}</div><p>{SECOND}<footer>Tags</footer>',
        f'<main><article>{BODY}</article><section class="comments"><article><p>{OTHER}</article></section></main>',
        f'<form id="page"><div class="layout-sidebar"><nav>{LINKS}</nav><article>{BODY}</article></div></form>',
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>© 2020 Someone</div>",
        f"<article>{BODY}<form><label>Name</label><button>Send</button></form></article>",
        BODY,
    ],
    ids=[
        "semantic",
        "named",
        "advert inside",
        "comments",
        "wrapped",
        "unmarked",
        "form inside",
        "bare",
    ],
)
def test_generalises_to_unseen_templates(labeller, page):
    assert labeller.main_texts([page]) == [f"{TITLE} {FIRST} {SECOND}"]


def test_learns_site_specific_boilerplate_from_labelled_pages():
    def make_example(seed):
        text = prose(seed, 30)
        return (
            f"<article><p>{text}</p><p>Read more from us in our daily letter every morning</p></article>",
            text,
        )

    options = BlockLabellerOptions(layouts=0, steps=60)
    site_labeller = BlockLabeller.learned_from(
        [make_example(seed) for seed in range(20)], options
    )
    assert site_labeller.main_texts([make_example(99)[0]]) == [make_example(99)[1]]


def test_query_extracts_every_article(spark, data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row.page_id: extract_article(row.html)
        for row in spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    }
    actual = queries.page_texts(spark, data_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_handles_edge_case_pages_and_empty_input(spark, labeller):
    paragraphs = [prose(seed, 1 + seed % 40) for seed in range(4000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{OTHER}</footer>": "",
        f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>{OTHER}": " ".join(
            paragraphs
        ),
        "<article><p>" + "<b><font>" * 20_000 + FIRST: FIRST,
    }
    schema = "page_id long, html string, text string, _found string"
    pages_df = create_local_df(
        spark, [(None, page, "old", "own") for page in [*expected, *expected]], schema
    )
    actual = extract_main_text(pages_df, labeller).collect()
    assert [(row.html, row.text, row["_found"]) for row in actual] == [
        (*item, "own") for item in expected.items()
    ] * 2

    empty_df = create_local_df(spark, [], schema)
    synthetic_only_labeller = fit_block_labeller(
        empty_df, BlockLabellerOptions(layouts=20, steps=5)
    )
    assert extract_main_text(empty_df, synthetic_only_labeller).collect() == []
