"""Event tables loaded from the second collector's export lines, with quarantine tables for invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.concurrency import run_concurrently
from liftlab.functions.expressions import exprs, aliased_columns, struct, sum_columns
from liftlab.operators.skew import join_lookup, prefilter_by_keys
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import event_log
from liftlab.sources.export_lines import IS_VALID, parse_lines
from liftlab.sources.schemas import EVENT_COLUMNS, TABLE_COLUMNS
from liftlab.sources.tables import Table
from liftlab.stores.loads import IncrementalLoader

_LOADED_COLUMNS = {"line_id": "bigint", **EVENT_COLUMNS, "day": "date"}
_QUARANTINE_COLUMNS = {**TABLE_COLUMNS["action_lines"], "status": "string"}

# SQL predicate for each possible outcome of a line in a delivered file.
_OUTCOME_CONDITIONS = {
    "loaded": f"received_at = first_received_at AND {IS_VALID}",
    "quarantined": f"received_at = first_received_at AND NOT {IS_VALID}",
    "skipped": "received_at != first_received_at",
}


def _parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse the lines and checkpoint the result for reuse. The raw text is kept only for invalid lines."""
    return checkpoint(
        parse_lines(lines).withColumns(exprs(line=f"if({IS_VALID}, NULL, line)"))
    )


class LoadedLines:
    """Stores each ``line_id`` once: as an event in a day-partitioned table, or in quarantine with its raw text."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = Table(spark, folder, "line_events", _LOADED_COLUMNS, ["day"])
        self.quarantine = Table(spark, folder, "quarantined_lines", _QUARANTINE_COLUMNS)

    def read(self) -> DataFrame:
        """Return one row per stored line, with its ``status`` and, if that is ``ok``, its event columns."""
        events = self.events.read().selectExpr(
            "line_id", "'ok' AS status", *EVENT_COLUMNS
        )
        return events.unionByName(
            self.quarantine.read().select("line_id", "status"), allowMissingColumns=True
        )

    def load(self, lines: DataFrame) -> None:
        """Insert the lines that are not already stored."""
        parsed = _parse_and_materialize(lines)
        run_concurrently(
            self.events.spark,
            lambda: self.events.append_missing(
                parsed.filter(IS_VALID).select(*_LOADED_COLUMNS), ["line_id"]
            ),
            lambda: self.quarantine.append_missing(
                parsed.filter(f"NOT {IS_VALID}"), ["line_id"]
            ),
        )


class MergedLog:
    """A day-partitioned copy of the event log, backfilled with the exported events that are missing from it."""

    def __init__(self, spark: SparkSession, folder: str):
        columns = {
            **TABLE_COLUMNS["feed_actions"],
            "from_export": "boolean",
            "day": "date",
        }
        self._folder = folder
        self.log = Table(spark, folder, "merged_log", columns, ["day"], in_order=True)
        self.quarantine = Table(spark, folder, "quarantined_lines", _QUARANTINE_COLUMNS)

    def catch_up(self, events: DataFrame) -> None:
        """Copy missing rows from the event log, keeping duplicates. A log row replaces an identical exported event."""
        loader = IncrementalLoader(events, "loaded_at", self.log, self._folder)

        def restate_days(batch_id: str, changed_events: DataFrame) -> None:
            self._copy(batch_id, loader.whole_days(changed_events), whole_days=True)

        loader.catch_up(self._copy, restate_days)

    def _copy(self, batch_id: str, events: DataFrame, whole_days: bool = False) -> None:
        incoming = (
            event_log(events)
            .withColumns(exprs(from_export="false"))
            .select(*self.log.columns)
        )

        def merge_events(existing: DataFrame) -> DataFrame:
            existing_keyed, incoming_keyed = (
                df.withColumns(exprs(event=struct(*EVENT_COLUMNS)))
                for df in (existing, incoming)
            )
            unmatched_exports = existing_keyed.filter("from_export").join(
                incoming_keyed.select("event").distinct(), "event", "anti"
            )
            log_rows = (
                incoming
                if whole_days
                else incoming.unionByName(existing.filter("NOT from_export"))
            )
            return log_rows.unionByName(unmatched_exports.drop("event"))

        self.log.apply(batch_id, merge_events, self.log.partitions_of(incoming))

    def merge(self, lines: DataFrame) -> DataFrame:
        """Deduplicate the exported events, insert those missing from the log, and return daily row and line counts."""
        parsed = _parse_and_materialize(lines)
        by_event = parsed.filter(IS_VALID).groupBy(*EVENT_COLUMNS, "day")
        exported_events = checkpoint(
            by_event.agg(
                *aliased_columns(
                    lines="count(*)", loaded_at="min(received_at)", from_export="true"
                )
            )
        )
        run_concurrently(
            self.log.spark,
            lambda: self.log.append(
                self.log.gathered(
                    self.log.missing(exported_events, list(EVENT_COLUMNS))
                )
            ),
            lambda: self.quarantine.append_missing(
                parsed.filter(f"NOT {IS_VALID}"), ["line_id"]
            ),
        )
        return self._report(exported_events)

    def _report(self, exported_events: DataFrame) -> DataFrame:
        row_counts = (
            self.log.read()
            .groupBy("day")
            .agg(
                *aliased_columns(
                    rows_added="count_if(from_export)", rows_after="count(*)"
                )
            )
        )
        daily_counts = row_counts.filter("day IS NOT NULL").join(
            exported_events.groupBy("day").agg(*sum_columns("lines")), "day", "left"
        )
        derived_cols = aliased_columns(
            rows_before="rows_after - rows_added", valid_lines="coalesce(lines, 0)"
        )
        return daily_counts.select("day", *derived_cols, "rows_added", "rows_after")


class DeliveredFiles:
    """Ingests export files as they arrive. Only the first delivery of a file is loaded, even if it spans batches.

    Each batch writes its own partitions and reads only those of earlier batches, so a retry overwrites its output
    with identical data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        batch_column = {"batch": "bigint"}
        count_columns = dict.fromkeys(_OUTCOME_CONDITIONS, "bigint")
        receipt_columns = {
            "file_name": "string",
            "first_received_at": "timestamp_ntz",
            **count_columns,
            **batch_column,
        }
        self.events = Table(
            spark,
            folder,
            "delivered_events",
            {**_LOADED_COLUMNS, **batch_column},
            ["day", "batch"],
        )
        self.quarantine = Table(
            spark,
            folder,
            "refused_lines",
            {**_QUARANTINE_COLUMNS, **batch_column},
            ["batch"],
            in_order=True,
        )
        self._receipts = Table(
            spark, folder, "file_receipts", receipt_columns, ["batch"], in_order=True
        )

    def read(self) -> DataFrame:
        """Return one row per file, with its first arrival time and its loaded, quarantined and skipped line counts."""
        by_file = self._receipts.read().groupBy("file_name")
        return by_file.agg(
            *aliased_columns(first_received_at="min(first_received_at)"),
            *sum_columns(*_OUTCOME_CONDITIONS),
        )

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Load the next batch of lines. Batch ids must increase from 0, with batches in ``received_at`` order."""
        batch_files = checkpoint(
            lines.groupBy("file_name").agg(
                *aliased_columns(earliest="min(received_at)")
            )
        )
        prior_receipts = prefilter_by_keys(
            self._receipts.read().filter(f"batch < {batch_id}"),
            batch_files,
            ["file_name"],
        )
        known_files = prior_receipts.groupBy("file_name").agg(
            *aliased_columns(known="min(first_received_at)")
        )
        first_deliveries = batch_files.join(known_files, "file_name", "left").select(
            "file_name",
            *aliased_columns(
                first_received_at="coalesce(known, earliest)", batch=str(batch_id)
            ),
        )

        parsed = _parse_and_materialize(
            join_lookup(lines, first_deliveries, ["file_name"])
        )
        count_aggs = aliased_columns(
            **{
                outcome: f"count_if({condition})"
                for outcome, condition in _OUTCOME_CONDITIONS.items()
            }
        )
        run_concurrently(
            self.events.spark,
            lambda: self.events.overwrite_partitions(
                parsed.filter(_OUTCOME_CONDITIONS["loaded"])
            ),
            lambda: self.quarantine.overwrite_partitions(
                parsed.filter(_OUTCOME_CONDITIONS["quarantined"])
            ),
            lambda: self._receipts.overwrite_partitions(
                parsed.groupBy(*first_deliveries.columns).agg(*count_aggs)
            ),
        )
