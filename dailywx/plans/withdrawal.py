"""Undo a faulty delivery: the daily records as if one landing batch had never arrived.

The in-order ingest rejects files that hold a stored station-day, so a batch also keeps out later files.  Without it
these may load, and in turn keep out others.  Only files of the same station meet, so only stations of which the batch
loaded something are judged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.operators.admission import admitted_records, file_days
from dailywx.operators.lines import discover
from dailywx.plans.ingest import judge_in_order, stage_lines
from dailywx.plans.store import RecordsTable, YearlyTable
from dailywx.schemas import FILE_KEY, LOADED, MEASURES, RECORD_COLUMNS, RECORD_KEY, RECORDS_SCHEMA
from dailywx.session import checkpoint
from dailywx.sources.tables import Landing

REMOVED, ADDED, CHANGED = "removed", "added", "changed"


def _deliveries_of(landing: Landing, stations: DataFrame, without: int) -> Landing:
    """The files of some stations in all batches but one."""
    files = landing.files.where(F.col("batch_id") != without)
    wanted = discover(files).join(stations, "station_id", "left_semi").select(*FILE_KEY)
    return Landing(
        landing.batches.where(F.col("batch_id") != without),
        files.join(wanted, FILE_KEY, "left_semi"),
        landing.lines.join(wanted, FILE_KEY, "left_semi"),
    )


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Station-days that were removed, added or changed between two tables, with the measures afterwards."""
    row = F.struct(*MEASURES)
    old, new = before.select(*RECORD_KEY, row.alias("old")), after.select(*RECORD_KEY, row.alias("new"))
    change = (
        F.when(F.col("new").isNull(), F.lit(REMOVED)).when(F.col("old").isNull(), F.lit(ADDED))
        .when(~F.col("old").eqNullSafe(F.col("new")), F.lit(CHANGED))
    )
    return old.join(new, RECORD_KEY, "full").select(*RECORD_KEY, change.alias("change"), "new.*").where("change IS NOT NULL")


def apply_differences(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored rows after ``changes``."""
    kept = stored.join(changes.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(changes.where(F.col("change") != REMOVED).select(*RECORD_COLUMNS))


def withdraw_batch(
    landing: Landing, table: RecordsTable, outcomes: DataFrame, batch_id: int, root: str
) -> tuple[YearlyTable, DataFrame]:
    """Write the records without ``batch_id`` under ``root``; returns that table and the station-days that differ.

    ``table`` has been loaded from all batches of ``landing`` with these ``outcomes``; it stays as it is, and so do the
    rows that it had before any batch.  Only years with differences are written; the others are read from ``table``.
    """
    loaded = outcomes.where((F.col("batch_id") == batch_id) & (F.col("status") == LOADED) & (F.col("n_records") > 0))
    stations = checkpoint(loaded.select("station_id").distinct(), "withdrawn-stations")
    others = _deliveries_of(landing, stations, batch_id)
    staged = stage_lines(others)
    earlier = table.seed if table.seed is not None else table.spark.createDataFrame([], RECORDS_SCHEMA)
    after = admitted_records(staged, judge_in_order(others, earlier.select(*RECORD_KEY), checkpoint(file_days(staged))))
    before = table.loaded().join(stations, "station_id", "left_semi")
    changes = checkpoint(differences(before, after), "withdrawal")
    corrected = YearlyTable(table.spark, f"{root}/records", RECORDS_SCHEMA, RECORD_KEY, F.year("date"), seed=table.records()).ensure()
    corrected.update(changes, apply_differences)
    return corrected, changes
