"""Tests for rule-based URL filtering with a gradient-boosted tree fallback. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from lapsewatch.llm.queries import URL_RULES, url_verdicts
from lapsewatch.llm.url_filter import (
    entropy,
    fit_url_model,
    classify_urls,
    build_probability_sql,
)
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import large_data_session, assert_same_rows, make_df, to_tuples

LONG_PATH = "/en/1" + "x" * 100_000
RULE_MATCH_CASES = [
    ("https://a.org/x", "a.org", "/x", "org/", "allow"),
    ("https://a.org/x", "a.org", "/x", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    (
        "HTTP://M.Example.ORG/es/7?a=/b#c",
        "m.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    (
        "https://example.org/en/19#x",
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    (
        f"ftp://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://É.com/de/a\nb", "É.com", "/de/a\nb", "com/de/", "block"),
    ("https://a.net/?to=http://b.com/de/", "a.net", "/", None, "allow"),
    ("https://a.org?x=/", "a.org", "", None, "allow"),
    ("https://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("https://telecom/de/", "telecom", "/de/", None, "allow"),
    *((url, "", "", None, "allow") for url in ("a.com/de/", "://", "", None)),
]


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string", list(enumerate(urls)))
    )


def generate_urls(seed):
    """Yield (url, blocked) pairs for benign domains, a few blocked domains and single-use hosts."""
    rng = random.Random(seed)
    for _ in range(300):
        yield f"https://www.site{rng.randrange(5, 10)}.net/news/{rng.randrange(999)}", False
        yield f"https://www.site{rng.randrange(5)}.net/news/{rng.randrange(999)}", True
        yield f"http://{rng.getrandbits(60):x}.net/a?b={rng.random()}&c=1&d=2", True


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_url_model(
        make_df(spark, "url string, blocked boolean", [("http://a.net/", None)])
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, untaught):
    classified_df = classify_urls(
        make_pages_df(spark, [url for url, *_ in RULE_MATCH_CASES]), URL_RULES, untaught
    )
    assert_same_rows(
        classified_df.drop("score"),
        [(n, *case[1:]) for n, case in enumerate(RULE_MATCH_CASES)],
    )


def test_handles_tied_rules_empty_inputs_and_invalid_verdict(spark, untaught):
    pages_df = make_pages_df(spark, ["http://a.com/x/"])
    tied_df = classify_urls(pages_df, {"a.com/": "allow", "com/x/": "block"}, untaught)
    assert to_tuples(tied_df.select("rule", "verdict")) == [("com/x/", "block")]
    assert to_tuples(
        classify_urls(pages_df, {}, untaught).select("rule", "verdict")
    ) == [(None, "allow")]
    assert classify_urls(make_pages_df(spark, []), URL_RULES, untaught).count() == 0
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages_df, {"com/": "maybe"}, untaught)


def test_entropy_in_bits(spark):
    texts_df = make_df(
        spark, "text string", [("",), ("aaa",), ("abab",), ("aabc",), ("é\U0001f642",)]
    )
    assert [bits for (bits,) in to_tuples(texts_df.select(entropy(col("text"))))] == [
        0,
        0,
        1,
        1.5,
        1,
    ]


def test_probability_sql_matches_gbt_predictions(spark):
    columns = ("sin(id) / 1e5 AS a", "id % 7 AS b", "double(a * b > 1e-5) AS label")
    training_df = spark.range(300).selectExpr(*columns)
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        training_df
    )
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(features_df)
    scores_df = model.transform(features_df).selectExpr(
        "probability", build_probability_sql(model, ["a", "b"])
    )
    assert all(
        probabilities[1] == pytest.approx(score)
        for probabilities, score in scores_df.collect()
    )


def test_held_out_accuracy_without_python_udfs_or_broadcast(spark):
    session = large_data_session(spark)
    labelled_df = make_df(
        session, "url string, blocked boolean", [*generate_urls(0), (None, False)]
    )
    model = fit_url_model(labelled_df, max_urls=600, n_trees=4, max_depth=3)
    urls, blocked = zip(*generate_urls(1))
    classified_df = classify_urls(make_pages_df(session, urls), {}, model)
    n_correct = sum(
        (row.verdict == "block") == blocked[row.page_id]
        for row in classified_df.collect()
    )
    assert n_correct >= 0.99 * len(urls)
    assert not re.search(
        "Python|Arrow|Pandas|UDF|Broadcast", get_physical_plan(classified_df)
    )


def test_model_blocks_spam_hosts_in_sample(spark, inputs):
    unmatched_rows = (
        url_verdicts(spark, inputs["large"]).where("rule IS NULL").collect()
    )
    spam_pattern = re.compile("casino|bets|pills|adult|spam|ads-")
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}
    assert all(
        (row.verdict == "block") == bool(spam_pattern.search(row.host))
        for row in unmatched_rows
    )
