"""Helpers that build small corpora for testing the text operators. All words and texts are synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc variant row key start end spans print root words gram cell draw kept score salt task count a.b".split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    """Generate random words from a vocabulary large enough that different seeds share no phrase."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def make_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


# Null and blank texts; extreme, null and duplicate ids; duplicate rows; and very long texts with and without spaces.
EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n"),
    (1003, "12 + 30 = 42 \x00"),
    (-(2**63), "ÉCOLE 🙂 Straße İ"),
    (2**63 - 1, "éCOLE 🙂 Straße İ"),
    (None, make_text(90, "unnamed")),
    (None, make_text(90, "also unnamed")),
    (None, None),
    (1004, make_text(90, "repeated")),
    (1004, make_text(90, "repeated")),
    (1004, make_text(90, "same id")),
    (1005, make_text(60_000, "long")),
    (1006, "xy" * 20_000),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [f"map('{name}', 1) AS `{name}`" for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-insensitive comparison, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def collect_texts(result_df: DataFrame, docs: DataFrame) -> Counter:
    """Count ``(doc_id, text)`` pairs, asserting that the schema matches ``docs`` and the extra columns are unchanged."""
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert all(row[name] == {name: 1} for row in rows for name in CONFLICTING_COLUMNS)
    return Counter((row["doc_id"], row["text"]) for row in rows)


def run_duckdb_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` and ``benchmark`` tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(query))


def read_sample_rows(data_dir: str) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` for each document in ``data_dir``, ordered by id."""
    return [
        tuple(row.values())
        for row in run_duckdb_sql(
            data_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
        ).to_pylist()
    ]
