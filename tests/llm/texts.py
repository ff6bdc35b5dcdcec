"""Helpers for building and checking small text DataFrames. All test data is synthetic."""

import random
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal, table

SYLLABLES = [
    "an",
    "ble",
    "er",
    "ha",
    "ing",
    "on",
    "qué",
    "re",
    "sch",
    "st",
    "th",
    "tion",
    "ü",
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "node",
    "count",
    "spans",
    "score",
    "kept",
    "n_words",
    "ids",
    "_key_hash",
]

# Null, empty and blank texts, a duplicate row, an ID with two different texts, and a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t"),
    (904, "twice"),
    (904, "twice"),
    (904, "else"),
]
EDGE_CASE_ROWS += [(None, "no id \U0001f600")]


def random_prose(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds are unlikely to share word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def random_texts(
    seed: int, parts: list[str], count: int, longest: int = 25
) -> list[str]:
    """Generate texts by concatenating up to `longest` randomly chosen parts."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, longest))) for _ in range(count)
    ]


def make_docs_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return table(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions, each holding its own name as a literal."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def read_corpus_texts(corpus_dir: str) -> dict[int, str]:
    """Read the corpus texts into a dict keyed by doc_id."""
    documents = pq.read_table(Path(corpus_dir, "documents.parquet")).to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result_df: DataFrame, sql_name: str, corpus_dir: str) -> None:
    """Assert that the result matches the named SQL query, run in DuckDB, on the query's columns."""
    sql_file = resources.files("cartlake.llm") / "sql" / f"{sql_name}.sql"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.read_parquet(
                str(Path(corpus_dir, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(sql_file.read_text(encoding="utf-8"))
        assert_rows_equal(result_df.select(expected.columns), expected.fetchall())
