"""Test helpers and small corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from lapsewatch.definitions import build_sql_definition
from lapsewatch.llm.inputs import SCHEMAS
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor block bucket code component component_id content copies copy_no document draw "
    "fingerprint host id ids key node offset parent partition path place rank rest result row rule "
    "score side size start state stretch suffix table tile turn_no vector verdict"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "  Leading and trailing  \n",
    "it's they're we'll I'M 'tis ''s",
    "tabs\t\tand \n\n lines\r\n\r\nhere \t x",
    "no\xa0break \N{EM SPACE} \N{IDEOGRAPHIC SPACE}  next\x85 line\N{LINE SEPARATOR} \x1c \x1f.",
    "voilà à Ça İSTANBUL ß 東京 \U0001f642\U0001f642 e\N{COMBINING ACUTE ACCENT} \x00",
    "12345678901234567890 3.14 ½ ①",
    "<|endoftext|> !!!!!!!!!!!!!!!!! ------------------------------------",
]


def random_text(seed, n_words, vocabulary=5000):
    """Generate random words. Texts with different seeds share no long word sequence."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    extra_cols = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (id, text) pairs, with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(rows))
    )


def read_corpus_rows(data_dir, table_name):
    """Read a corpus table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_query(data_dir, query_name):
    """Run a reference SQL definition against the corpus tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(build_sql_definition(query_name)).to_arrow_table()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = {node: [] for node in nodes}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def get_physical_plan(df):
    """Return the physical plan. Once `df` has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
