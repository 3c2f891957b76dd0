"""Jobs that let re-delivered station files correct the daily records.

The all-or-nothing ingest rejects a file that holds a stored station-day.  Here every readable file counts instead: its
records are inserted, or replace those of earlier batches.  A file with a bad value, or with a date given twice, is
left out whole.  Batches are ordered by opening time, then id, and a row remembers its batch.  So a late run over an old
batch doesn't undo newer corrections, and running a job again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailywx.operators.admission import file_days, file_facts
from dailywx.plans.ingest import stage_lines
from dailywx.plans.store import CorrectedRecordsTable, HistoryTable
from dailywx.schemas import FILE_KEY, MEASURES, RECORD_COLUMNS, RECORD_KEY
from dailywx.session import checkpoint
from dailywx.sources.tables import Landing


def delivered_records(landing: Landing) -> DataFrame:
    """The records of all usable files, with their batch: public columns, source_batch_id, source_opened_at."""
    staged = stage_lines(landing)
    facts = file_facts(file_days(staged))
    unusable = facts.where(F.col("first_bad_line").isNotNull() | (F.col("n_repeated_lines") > 0)).select(*FILE_KEY)
    batches = landing.batches.select("batch_id", F.col("opened_at").alias("source_opened_at"))
    return (
        staged.where("four")
        .join(checkpoint(unusable, "unusable"), FILE_KEY, "left_anti")
        .join(batches, "batch_id")
        .select(*RECORD_COLUMNS, F.col("batch_id").alias("source_batch_id"), "source_opened_at")
    )


def latest_records(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per station-day, from the latest batch that has it; stored rows without a batch are older than all."""
    in_order = Window.partitionBy(*RECORD_KEY).orderBy("source_opened_at", "source_batch_id")
    rows = stored.unionByName(delivered).withColumn("_replaced", F.lead(F.lit(True)).over(in_order))
    return rows.where(F.col("_replaced").isNull()).drop("_replaced")


def merge_corrected_files(landing: Landing, table: CorrectedRecordsTable) -> None:
    """Bring the landing batches' new and corrected station-days into ``table``; no station-day is ever removed."""
    table.ensure()
    table.update(delivered_records(landing), latest_records)


def record_versions(known: DataFrame, delivered: DataFrame) -> DataFrame:
    """The versions of each station-day after ``delivered`` has been added to the ``known`` ones.

    A delivery that repeats the values before it opens no version, and null is a value like any other.  A window holds
    the deliveries of one station-day.
    """
    sources = [F.col("source_batch_id").alias("from_batch_id"), F.col("source_opened_at").alias("from_opened_at")]
    values = known.select(*RECORD_COLUMNS, "from_batch_id", "from_opened_at").unionByName(delivered.select(*RECORD_COLUMNS, *sources))
    in_order = Window.partitionBy(*RECORD_KEY).orderBy("from_opened_at", "from_batch_id")
    same = F.lag(F.struct(*MEASURES)).over(in_order).eqNullSafe(F.struct(*MEASURES))
    opened = values.withColumn("_same", same).where(~F.col("_same")).drop("_same")
    return opened.select(
        "*", F.row_number().over(in_order).alias("version"), F.lead("from_batch_id").over(in_order).alias("to_batch_id")
    )


def extend_history(landing: Landing, table: HistoryTable) -> None:
    """Add the versions that the landing batches open to ``table``."""
    table.ensure()
    table.update(delivered_records(landing), record_versions)
