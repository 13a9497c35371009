"""Tests for browser-like HTML block parsing and CRF-based main text extraction."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.crf import ChainModel, compute_pairwise_marginals
from lapsewatch.llm.html_blocks import extract_block_features, extract_leaf_blocks
from lapsewatch.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    extract_marked_main_text,
)
from lapsewatch.llm.inputs import read_corpus_table
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, to_tuples

MARKUP = "<p> </p> <div> </div> <li> <tr> <td> <h1> <a> </a> <b <![x <!-- <script> &# x".split()


def made_up_page(seed):
    """Return a synthetic page with no semantic tags or class name hints, and its main text."""
    rng = random.Random(seed)
    lines = [
        random_text(f"{seed}/{n}", rng.randint(3, 60)) for n in range(rng.randint(3, 9))
    ]
    links = "".join(
        f"<li><a href=/>{random_text(rng.random(), 2)}</a>" for _ in range(4)
    )
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    comments = "".join(
        f"<div><p>{random_text(rng.random(), 30)}</p></div>" for _ in range(seed % 4)
    )
    return (
        f"<ul>{links}</ul><div>{article}</div><div>{comments}</div><p>&copy; us",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        *map(made_up_page, range(120)),
        (None, "text"),
        ("<p>unlabelled", None),
        ("", ""),
    ]
    return fit_extractor(
        make_df(spark, "html string, main_text string", training_rows), max_pages=100
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (None, []),
        ("plain  text", ["plain text"]),
        ("<p> a\n\t<b>b</b>c<br>d&nbsp;</p><p> </p>", ["a bc d"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xE9; &copy", ["<p> &amp; éé ©"]),
        (
            "<p><b>one<p>two</b></i><ul><li>a<li>b</ul>end",
            ["one", "two", "a", "b", "end"],
        ),
        (
            "<div>before<p>within</p>after<hr>last",
            ["before", "within", "after", "last"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->kept',
            ["kept"],
        ),
        (
            "<p hidden>no</p><p style='display: none'>no<p>yes<button>no</button>",
            ["yes"],
        ),
        ("<![if !IE]>a<![bogus b]>c", ["ac"]),
    ],
)
def test_extracts_leaf_block_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_block_features_include_ancestors_and_regions():
    html = "<main class=has-sidebar><p>story<div id=readerComments><ul><li><p class=text>reply"
    story_features, reply_features = map(
        set, extract_block_features(extract_leaf_blocks(html))
    )
    assert {
        "ancestor=main",
        "region=content",
    } <= story_features and "region=sidebar" not in story_features
    assert {"ancestor=main", "ancestor=li", "region=comments"} <= reply_features


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=30))
def test_feature_extraction_handles_malformed_markup(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    assert len(extract_block_features(blocks)) == len(blocks)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    edges = [0, 1, 1, 0, 1, 0]
    emissions = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2, 2))
    potentials = transitions[edges] + emissions[:, None, None] * [0, 1]
    path_indices = {
        path: (range(6), *zip(*pairwise((0, *path))))
        for path in product((0, 1), repeat=6)
    }
    path_weights = {
        path: np.exp(potentials[indices].sum())
        for path, indices in path_indices.items()
    }
    crf = ChainModel(dict(zip("abcdef", emissions)), transitions.tolist())
    assert tuple(crf.decode(list("abcdef"), edges)) == max(
        path_weights, key=path_weights.get
    )
    expected = np.zeros_like(potentials)
    for path, indices in path_indices.items():
        expected[indices] += path_weights[path] / sum(path_weights.values())
    assert compute_pairwise_marginals(potentials[None])[0] == pytest.approx(expected)


def test_generalizes_to_unseen_pages_without_semantic_markup(spark, model):
    pages_df = make_df(
        spark, "html string, expected string", list(map(made_up_page, range(500, 600)))
    )
    assert extract_main_text(pages_df, model).filter("text = expected").count() >= 98


def test_handles_edge_case_pages(spark, model):
    html, text = made_up_page(7)
    lines = [random_text(n, 30) for n in range(5_000)]
    long_page = f"<div><h1>{lines[0]}</h1><p>" + "<p>".join(lines[1:])
    cases = [(None, ""), ("", ""), ("<div>" * 20_000, ""), (html, text), (html, text)]
    cases.append((long_page, "\n".join(lines)))
    pages_df = make_df(
        spark, "html string, text string", [(html, "replaced") for html, _ in cases]
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df), model)
    assert_same_rows(extracted_df.select("html", "text"), cases)
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_keeps_all_blocks_without_training_data(spark):
    pages_df = make_df(
        spark, "html string, main_text string", [("<nav>a</nav><p>b", None)]
    )
    assert to_tuples(
        extract_main_text(pages_df, fit_extractor(pages_df)).select("text")
    ) == [("a\nb",)]


def test_extracts_main_text_from_held_out_sample_pages(spark, inputs):
    pages_df = read_corpus_table(spark, inputs["sample"], "pages")
    labelled_df = pages_df.withColumn("main_text", extract_marked_main_text("html"))
    extractor = fit_extractor(labelled_df.filter("page_id % 2 = 0"))
    held_out = extract_main_text(
        labelled_df.filter("page_id % 2 = 1"), extractor
    ).collect()
    assert held_out and all(
        page.text == page.main_text and "©" not in page.text for page in held_out
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>one <video><p>no player</p></video> two</p>", ["one two"]),
        ("<p>one<noscript><div>scripts are off</div></noscript><p>two", ["one", "two"]),
        ("<ul><li>one<template><li>row</template><li>two</ul>", ["one", "two"]),
        ("<p>one <iframe class=ad></iframe> two", ["one two"]),
        ("<p hidden>none<p>one", ["one"]),
        ("<div>one</p>two</br>three</div>", ["one", "two three"]),
    ],
)
def test_handles_fallback_content_and_unmatched_end_tags(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_decodes_very_long_numeric_character_references():
    (block,) = extract_leaf_blocks(f"<p>a &#{'0' * 5_000}66; &#{'7' * 5_000}; c")
    assert block.text == "a B \N{REPLACEMENT CHARACTER} c"
