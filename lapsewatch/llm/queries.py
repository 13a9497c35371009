"""Queries that run each operator on its full input table, with checksums for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from lapsewatch.llm.bpe import decode_ids, encode_texts
from lapsewatch.llm.embedding_dedup import find_near_duplicate_vectors
from lapsewatch.llm.inputs import read_corpus_table, resolve_vocabulary_path
from lapsewatch.llm.packing import pack_documents, explode_sequence_pieces
from lapsewatch.llm.quality import (
    MIN_QUALITY_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from lapsewatch.llm.simhash import find_near_duplicate_groups
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.top_k import quantize, top_k_by_inner_product
from lapsewatch.llm.url_filter import fit_url_model, has_unwanted_term, classify_urls

TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
# Crawl allow/block rules, keyed by host (including subdomains) and path prefix.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on `docs`, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 1,024-token sequences and return each piece with its token ids and checksum."""
    pieces = explode_sequence_pieces(
        pack_documents(docs, resolve_vocabulary_path(TOKENIZER), capacity=1024)
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_bytes",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_bytes"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by inner product for every 50th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantize("embedding", scale=256))
    return top_k_by_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, fit_corpus_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a hash of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace("document.text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(docs, window_words=13).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    ranks_file = resolve_vocabulary_path(TOKEN_RANKS)
    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), ranks_file)
    return decode_ids(encoded, ranks_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl rules, falling back to a model of unwanted hosts."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_url_model(pages.withColumn("blocked", has_unwanted_term("url")))
    return classify_urls(pages, URL_RULES, model)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag the ones to keep."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
