"""Classify URLs as allowed or blocked using rules, falling back to gradient-boosted trees.

The trees are trained with Spark ML on a bounded sample and compiled to a single SQL expression, so
parsing, feature extraction, rule matching and scoring all run inside the JVM.
"""

import math
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from lapsewatch.llm.fitting import bounded_sample
from lapsewatch.operators.skew import lookup_join
from lapsewatch.session import materialize, scratch_table

VERDICTS = ("allow", "block")
# Hostname tokens that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_TERMS = (
    "adult ads adserver bet bets betting casino escort gambling lottery malware phishing pills "
    "poker porn scam spam tracker viagra warez xxx"
).split()

# Host suffix lengths, in DNS labels. The block rate of the suffix at each length is a feature.
SUFFIX_LEVELS = (1, 2, 3)
_EXAMPLES_PER_TASK = 50_000
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and a `/`, `?` or `#`, or ""."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and a `?` or `#`, or "" if there is no host part."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def has_unwanted_term(
    url: Column | str, terms: Sequence[str] = UNWANTED_TERMS
) -> Column:
    """Return whether any host token is in `terms`, as a weak label for unlabelled URLs."""
    return arrays_overlap(F.split(url_host(url), "[^a-z]+"), lit(list(terms)))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - length(replace(text, character)) / length(text)
        return acc - frequency * log2(frequency)

    characters = array_distinct(F.split(text, ""))
    return when(text == "", 0.0).otherwise(
        aggregate(characters, lit(0.0), add_entropy_term)
    )


def _lexical_features() -> dict[str, Column]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": count_matches(query, "[^&;]+"),
        "query_length": length(query),
        "extension_length": length(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1)),
    }


def _suffix_hash(level: int) -> Column:
    return xxhash64(lit(level), substring_index("host", ".", -level))


def _parse_url(url_column: str) -> list[Column]:
    text = coalesce(make_valid_utf8(url_column), lit(""))
    return [
        text.alias("url"),
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
    ]


def _url_fold() -> Column:
    return pmod(F.hash("url"), lit(2))


def _compute_suffix_statistics(examples: DataFrame) -> DataFrame:
    """Compute each suffix's block rates (`shares`) for fold 0, fold 1 and all URLs."""
    exploded_df = examples.select(
        explode(array(*map(_suffix_hash, SUFFIX_LEVELS))).alias("suffix"),
        _url_fold().alias("half"),
        "label",
    )
    # Smooth with one negative pseudo-count so that rare suffixes do not get overconfident rates.
    block_rates = [
        count_if(condition & (col("label") == 1)) / (count_if(condition) + 1)
        for condition in (col("half") == 0, col("half") == 1, lit(True))
    ]
    return (
        exploded_df.groupBy("suffix")
        .agg(array(*block_rates).alias("shares"))
        .filter("shares[2] > 0")
    )


def _add_features(
    df: DataFrame, suffix_stats: DataFrame, rate_index: Column
) -> DataFrame:
    for level in SUFFIX_LEVELS:
        df = (
            lookup_join(
                df.withColumn("suffix", _suffix_hash(level)),
                suffix_stats,
                ["suffix"],
                "left",
            )
            .withColumn(
                f"suffix_{level}", coalesce(col("shares")[rate_index], lit(0.0))
            )
            .drop("suffix", "shares")
        )
    return df.withColumns(_lexical_features())


def _tree_to_sql(lines: Iterator[str], features: Sequence[str]) -> str:
    """Convert the next subtree of a Spark ML tree's debug string to nested SQL `IF` expressions."""
    line = next(lines).strip()
    if not (split := _TREE_SPLIT_PATTERN.match(line)):
        return f"{line.removeprefix('Predict: ')}D"
    left_sql = _tree_to_sql(lines, features)
    next(lines)
    return f"IF({features[int(split[1])]} <= {split[2]}D, {left_sql}, {_tree_to_sql(lines, features)})"


def build_probability_sql(
    model: GBTClassificationModel, features: Sequence[str]
) -> str:
    """Build a SQL expression over the `features` columns for the model's probability of label 1."""
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), features)
        for tree in model.trees
    )
    margin = " + ".join(
        f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


@dataclass(frozen=True)
class UrlModel:
    """A SQL expression for a URL's block probability, and the suffix statistics it depends on."""

    score_sql: str
    suffixes: DataFrame


def fit_url_model(
    labelled_urls: DataFrame,
    max_urls: int = 100_000,
    n_trees: int = 20,
    max_depth: int = 4,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlModel:
    """Train a classifier on URLs labelled as blocked or allowed, ignoring null labels.

    Suffix statistics are computed over all URLs; the trees are fitted on a hash-based sample of at
    most `max_urls`. Each example uses out-of-fold statistics (two folds) to prevent target
    leakage. With no training examples, the model blocks nothing.
    """
    label = col(label_column).cast("boolean").cast("double").alias("label")
    examples = labelled_urls.select(*_parse_url(url_column), label).filter(
        "label IS NOT NULL"
    )
    suffix_stats = scratch_table(_compute_suffix_statistics(examples), "url-suffixes")
    # Each level of each tree runs a Spark job, so size partitions for the sample, not the table.
    n_tasks = math.ceil(max_urls / _EXAMPLES_PER_TASK)
    sample = materialize(bounded_sample(examples, "url", max_urls).repartition(n_tasks))
    if sample.isEmpty():
        return UrlModel("0D", suffix_stats)

    feature_names = [
        *_lexical_features(),
        *(f"suffix_{level}" for level in SUFFIX_LEVELS),
    ]
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    vectors = assembler.transform(_add_features(sample, suffix_stats, 1 - _url_fold()))
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, maxBins=64, seed=0
    )
    model = classifier.fit(
        materialize(vectors.select("features", "label").coalesce(n_tasks))
    )
    return UrlModel(build_probability_sql(model, feature_names), suffix_stats)


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the `rule` and `verdict` of the longest rule matching `host` and `path`, or null."""
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        host, slash, path = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(_lower_ascii(lit(f".{host}")))
        result = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        candidates.append(
            when(in_domain & col("path").startswith(slash + path), result)
        )
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    block_threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matched `rule`, `verdict` and model `score`.

    `rules` maps a host and path prefix, such as `example.org/en/`, to `allow` or `block`. A rule
    matches its host and all subdomains if the URL's path starts with the prefix. The longest rule
    wins, with ties going to `block`. If no rule matches, a score of at least `block_threshold`
    blocks the URL.

    A URL that is null or has no `://` gets an empty host and path and falls back to the model. URLs
    are never truncated. Every row is classified, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    if unknown := set(rules.values()) - set(VERDICTS):
        raise ValueError(f"the verdicts {sorted(unknown)} are not among {VERDICTS}")
    urls = pages.select(col(id_column).alias("page_id"), *_parse_url(url_column))
    scored_df = _add_features(urls, model.suffixes, lit(2)).withColumns(
        {"score": expr(model.score_sql), "decided": _longest_matching_rule(rules)}
    )
    model_verdict = when(col("score") >= block_threshold, "block").otherwise("allow")
    verdict = coalesce("decided.verdict", model_verdict).alias("verdict")
    return scored_df.select("page_id", "host", "path", "decided.rule", verdict, "score")
