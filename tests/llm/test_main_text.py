"""Tests for main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import main_text
from cartlake.llm.main_text import (
    TokenWeights,
    find_best_region,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import make_prose, with_conflicting_columns

BLOCKS = ["A headline here", make_prose(1, 40), make_prose(2, 60), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"\n<p>{block}</p>" for block in BLOCKS[1:]
)
MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
BOILERPLATE_HTML = f"<p>{make_prose(3, 400)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_HTML}</aside><footer>Bye</footer>",
    "classes": f"<div id='topNav'>{MENU_HTML}</div><div class='post-content'>{ARTICLE_HTML}</div>"
    f"<div class='comments'>{BOILERPLATE_HTML}</div>",
    "no_hints": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table>",
    "in_a_form": f"<form><div class='left-sidebar-layout'><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></div></form>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article><p>{make_prose(4, 30)}</p></article></main>",
    "nested_comments": f"<article class='post tag-social'>{ARTICLE_HTML}"
    f"<section><article>{BOILERPLATE_HTML}</article></section></article>",
    "advert_inside": f"<div class='cookie-notice'>{BOILERPLATE_HTML}</div><article>"
    + ARTICLE_HTML.replace(
        "<p>The end",
        f"<div class='ad'>{MENU_HTML}{BOILERPLATE_HTML}</div><form><button>Go</button></form><p>The end",
    ),
    "scripts": f"<head><title>Title</title><style>p{{}}</style></head>{ARTICLE_HTML}"
    f"<script>x='<p>{make_prose(5, 99)}'</script><!-- <p>no -->",
}


@pytest.fixture(scope="module")
def learned(spark):
    pages_df = spark.createDataFrame(
        [(html,) for html in [*LAYOUTS.values(), None]], "html string"
    ).coalesce(1)
    return fit_token_weights(label_by_markup(pages_df))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_region_is_maximum_subarray(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_best_region(scores)]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout_with_default_and_fitted_weights(
    learned, layout
):
    for weights in (TokenWeights(), learned):
        assert main_text._extract_page_text(
            LAYOUTS[layout], weights.scores()
        ) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "between",
    ["", f"<div class='ad'>{MENU_HTML}{BOILERPLATE_HTML}</div>"],
    ids=["adjacent", "advert"],
)
def test_extracts_full_body_split_across_sibling_blocks(between):
    body_html = between.join(
        f"<div class='article-body'><p>{block}</p></div>" for block in BLOCKS
    )
    html = f"<div>{MENU_HTML}</div>{body_html}<div class='story'><p>{make_prose(4, 30)}</p></div>"
    assert main_text._extract_page_text(html, TokenWeights().scores()) == "\n".join(
        BLOCKS
    )


def test_words_score_positive_and_tags_negative(learned):
    assert learned.counts and all(
        (score > 0) == is_text for (is_text, _, _), score in learned.scores().items()
    )


def test_training_on_labelled_pages_corrects_priors(spark):
    def make_labelled_page(seed):
        return (
            f"<p>{make_prose(seed, 80)}</p><table><tr><td>{make_prose(-seed, 24)}</td></tr></table>",
            make_prose(seed, 80),
        )

    labelled_df = spark.createDataFrame(
        list(map(make_labelled_page, range(1, 40))), "html string, main_text string"
    ).coalesce(1)
    html, expected = make_labelled_page(99)
    assert main_text._extract_page_text(html, TokenWeights().scores()) != expected
    assert (
        main_text._extract_page_text(html, fit_token_weights(labelled_df).scores())
        == expected
    )


def test_extracts_text_from_edge_case_pages(spark, learned):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav><footer>Bye</footer>", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (
            "<article><h1>Hi</h1><p><b>a\n\t b</b>c&nbsp;&#x1F600;&lt;p&gt;<br>d<p>e</i></div>",
            "Hi\na bc 😀<p>\nd\ne",
        ),
        ("<![bad]><p title='a>b'>text</p><a href='", "text"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<article>" + "<p>word" * 20_000, "\n".join(["word"] * 20_000)),
    ]
    pages_df = spark.createDataFrame(
        [(None, *case) for case in cases * 2],
        "page_id long, html string, wanted string",
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df.coalesce(2), "text"), learned
    )
    assert_rows_equal(result_df.select("html", "text"), cases * 2)
