"""Execution of analyst-written SQL templates with placeholders such as ``{db}.feed_actions``."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from liftlab.functions.expressions import quote_identifier

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def register_temp_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> str:
    """Register DataFrames as global temporary views and return the name of their database.

    Nothing is persisted to the metastore.
    """
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)
    return spark.conf.get("spark.sql.globalTempDatabase")


def find_referenced_tables(template: str, placeholder: str) -> set[str]:
    """Return the lowercased names of the tables that ``template`` references in the ``placeholder`` database."""
    return {
        name.lower() for name in re.findall(rf"\{{{placeholder}\}}\.`?(\w+)", template)
    }


def run_sql(
    spark: SparkSession,
    template: str,
    identifiers: Mapping[str, str],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a single templated query and return its result.

    Each ``{name}`` found in ``identifiers`` is replaced with its value, quoted as an identifier; other braces are
    left unchanged. ``:name`` markers are bound from ``parameters``. The query is wrapped in a subquery, so
    Spark's parser rejects any statement that would modify data.
    """

    def substitute_placeholder(match: re.Match) -> str:
        return (
            quote_identifier(identifiers[match[1]])
            if match[1] in identifiers
            else match[0]
        )

    query = _PLACEHOLDER.sub(substitute_placeholder, template).strip().rstrip(";")
    return spark.sql(f"SELECT * FROM (\n{query}\n)", args=dict(parameters or {}))
