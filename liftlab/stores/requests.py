"""Stored results of impact requests. A request is reprocessed until its result is final, and skipped after that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.functions.expressions import exprs, is_in
from liftlab.operators.impact.local_level import LocalLevel, total_effects
from liftlab.operators.impact.studies import (
    build_request_studies,
    collect_series_histories,
    null_unless_ok,
)
from liftlab.scratch import checkpoint
from liftlab.sources.tables import Table

_ESTIMATE_COLUMNS = {
    "pre_days": "bigint",
    "post_days": "bigint",
    **dict.fromkeys(
        ("actual", "predicted", "predicted_lower", "predicted_upper", "effect"),
        "double",
    ),
}
# All other statuses are caused by missing readings, which may still arrive, so those requests are retried.
_FINAL_STATUSES = ("ok", "bad_periods")


class RequestResults:
    """One row per request, with either its estimate or a rejection reason in ``status``."""

    def __init__(self, spark: SparkSession, folder: str):
        columns = {
            "request_id": "bigint",
            "status": "string",
            **_ESTIMATE_COLUMNS,
            "final": "int",
        }
        self.table = Table(
            spark, folder, "request_results", columns, ["final"], in_order=True
        )

    def read(self) -> DataFrame:
        """Return the stored results."""
        return self.table.read().drop("final")

    def work_off(
        self, requests: DataFrame, readings: DataFrame, model: LocalLevel = LocalLevel()
    ) -> None:
        """Process the requests that do not have a final result yet."""
        pending = checkpoint(
            requests.join(self.table.read(["1"]), "request_id", "anti")
        )
        effects = total_effects(
            build_request_studies(pending, collect_series_histories(readings, pending)),
            model,
        )
        estimate_exprs = null_unless_ok(**{name: name for name in _ESTIMATE_COLUMNS})
        results = effects.withColumns(
            exprs(**estimate_exprs, final=f"int({is_in('status', _FINAL_STATUSES)})")
        )
        results = checkpoint(results.select(*self.table.columns))
        not_resubmitted = self.table.read(["0"]).join(pending, "request_id", "anti")
        self.table.replace_partitions(
            results.filter("final = 0").unionByName(not_resubmitted), ["0"]
        )
        self.table.append(results.filter("final = 1"))
