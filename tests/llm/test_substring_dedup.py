"""Tests that automaton-based substring deduplication matches a brute-force window comparison."""

import random

import pytest

from lapsewatch.llm.queries import repeated_passages
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    make_documents_df,
    get_physical_plan,
    random_text,
)
from tests.support import large_data_session, assert_same_rows, to_tuples


def brute_force_dedup(rows, window):
    """Yield each row's document ID, word count, removed word count and remaining words."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def get_ngrams(doc_id, words):
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        return [(start, tuple(words[start : start + window])) for start in starts]

    min_doc_id = {}
    for doc_id, words in tokenized:
        for _, ngram in get_ngrams(doc_id, words):
            min_doc_id[ngram] = min(doc_id, min_doc_id.get(ngram, doc_id))
    for doc_id, words in tokenized:
        duplicate_starts = (
            start
            for start, ngram in get_ngrams(doc_id, words)
            if min_doc_id[ngram] < doc_id
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_matches_brute_force(spark, rows, window, **size_options):
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, **size_options
    )
    result_rows = to_tuples(
        deduplicated_df.select(
            "document.doc_id", "n_words", "n_removed", "document.text"
        )
    )
    actual = [(*fields, (text or "").encode().split()) for *fields, text in result_rows]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("window", "vocabulary", "sizes"),
    [
        (13, 2, {}),
        (13, 2, {"block_bytes": 900, "automaton_words": 100, "crowded_anchor": 40}),
        (6, 4, {"anchor_words": 2, "crowded_anchor": 0}),
        (1, 900, {}),
    ],
)
def test_random_repeats_match_brute_force_across_size_options(
    spark, window, vocabulary, sizes
):
    session = large_data_session(spark)
    rng = random.Random(window)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    doc_ids = rng.sample(range(-500, 500), 120)
    rows = [
        (doc_id, random_text(doc_id, rng.randrange(70), vocabulary))
        for doc_id in doc_ids
    ]
    assert_matches_brute_force(session, rows, window, **sizes)


def test_handles_edge_cases_long_texts_and_high_frequency_passage(spark):
    shared = random_text("shared", 55)
    long_text = random_text("long", 80_000)
    duplicate = random_text("twin", 20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (n, f"{random_text(n, 9)} {'' if n % 3 else shared} {random_text(~n, 4)}")
            for n in range(99, 399)
        ),
        (500, long_text),
        (501, long_text[200_000:] + " and an end of its own"),
        (502, "again " * 3_000),
        (503, "again " * 14),
        (504, shared.upper()),
        *[(505, duplicate), (505, duplicate), (None, duplicate), (None, shared)],
    ]
    assert_matches_brute_force(spark, rows, 13, crowded_anchor=50)


def test_reports_removed_spans_and_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b\tc\ny z a b c "),
        (3, None),
        (4, "xa b c a b cx"),
    ]
    docs_df = make_documents_df(spark, rows)
    result_rows = (
        remove_repeated_passages(docs_df, window_words=3)
        .orderBy("document.doc_id")
        .collect()
    )
    assert [row.document.text for row in result_rows] == [
        "a b c",
        " x\n\ny z ",
        None,
        "xa b c a b cx",
    ]
    assert [to_tuples(row.removed_spans) for row in result_rows] == [
        [],
        [(1, 3), (6, 3)],
        [],
        [],
    ]
    assert result_rows[0].document == docs_df.first()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_query_with_single_file_scan(spark, inputs):
    result_df = repeated_passages(spark, inputs["sample"])
    assert_same_rows(
        result_df.collect(), run_reference_query(inputs["sample"], "repeated_passages")
    )
    assert get_physical_plan(result_df).count("FileScan") == 1
