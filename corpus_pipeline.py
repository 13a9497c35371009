"""Build training sequences: quality filtering, near-duplicate removal, substring dedup, packing.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lapsewatch.llm.inputs import read_corpus_table
from lapsewatch.llm.quality import drop_low_quality
from lapsewatch.llm.queries import fit_corpus_quality_model, build_packed_pieces
from lapsewatch.llm.simhash import drop_near_duplicates
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.session import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose full text has a quality score below 0.5, treating null text as empty."""
    return drop_low_quality(docs, fit_corpus_quality_model(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null and blank texts are treated as duplicates of each other. Rows with a null id are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a smaller id.

    Documents emptied by the removal are dropped, and `n_chars` is recomputed for shortened texts.
    All other rows are unchanged, including those with a null id or null or empty text.
    """
    deduped_df = remove_repeated_passages(docs, window_words=13)
    document = col("document")
    updated_document = document.withField(
        "n_chars", length(document["text"]).cast("long")
    )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(
            when(col("n_removed") > 0, updated_document)
            .otherwise(document)
            .alias("document")
        )
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into pieces of 1,024-token sequences; null text yields only EOS."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
