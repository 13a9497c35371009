"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lapsewatch.llm.inputs import SCHEMAS
from lapsewatch.session import run_concurrently, scratch_table
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import make_df, to_tuples

SHARED_PASSAGE = random_text("passage", 60)
CLEAN_DOCS = {n: random_text(n, 150) for n in range(60)} | {
    60: f"{SHARED_PASSAGE} {random_text(60, 3_000)}"
}
# Synthetic test data: deliberately corrupted texts and duplicates of the clean documents.
JUNK_DOCS = {100 + n: random_text(-n, 150).replace(" ", "$$$ ") for n in range(1, 30)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[60] + " w1"}
OVERLAPPING_DOCS = {
    300: f"{random_text(300, 90)}\n{SHARED_PASSAGE}\nw1 w2",
    301: SHARED_PASSAGE,
}


def make_corpus_df(spark, rows):
    full_rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows]
    return make_df(spark, SCHEMAS["documents"], full_rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in CLEAN_DOCS | JUNK_DOCS
    ]
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), path / "labels.parquet")
    texts = CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS
    make_corpus_df(spark, texts.items()).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_removes_expected_content(spark, folder):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = scratch_table(stage(spark, docs_df, folder), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(dict(to_tuples(docs_df.select("doc_id", "text"))))
    assert stage_outputs[0] == CLEAN_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS
    assert stage_outputs[1] == CLEAN_DOCS | OVERLAPPING_DOCS
    assert stage_outputs[2] == CLEAN_DOCS | {300: f"{random_text(300, 90)}\nw1 w2"}
    assert docs_df.filter("n_chars <> length(text)").isEmpty()


def test_end_to_end_run_packs_remaining_documents(spark, folder):
    pieces_df = corpus_pipeline.run(spark, folder)
    token_counts = pieces_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted(
        doc_id for doc_id, total, packed in token_counts if total == packed
    ) == [*CLEAN_DOCS, 300]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("stage", "surviving"),
    [
        (corpus_pipeline.keep_good_documents, {3, 4, None}),
        (corpus_pipeline.keep_one_of_each_group, {1, 3, 4, None}),
        (corpus_pipeline.cut_repeated_passages, {1, 2, 3, 4, None}),
        (corpus_pipeline.pack_sequences, {1, 2, 3, 4, None}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, stage, surviving):
    edge_cases = [
        (1, None),
        (2, ""),
        *[(3, CLEAN_DOCS[3])] * 2,
        (None, CLEAN_DOCS[3]),
        (4, random_text(4, 50_000)),
    ]

    def get_output_ids(rows):
        docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
        return {
            row.doc_id
            for row in stage(spark, docs_df, folder).select("doc_id").collect()
        }

    edge_ids, empty_ids = run_concurrently(
        spark, [partial(get_output_ids, edge_cases), partial(get_output_ids, [])]
    )
    assert edge_ids >= surviving and not empty_ids
