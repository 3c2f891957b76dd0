"""The ingest job: landing batches into the records table, file by file.

A run takes the pending landing batches (those the records table has not
committed), judges their station files in batch order against the records
already stored, and commits:

0. the run's lines, parsed once into a typed staging table;
1. the per-file outcome report, the malformed-line report and per-batch run
   totals, each under the run's own ``run_id`` partition;
2. the admitted records, as one load of the records table, whose commit log
   marks every covered batch as done.

A stopped run leaves its batches pending, and the next run judges them again
from the same stored state, so a restart ends exactly where an uninterrupted
run would.  Outcomes are read back from the written report before records
are appended, so appending cannot change what was decided.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailywx.operators import admission, lines
from dailywx.operators.ordering import resolve_in_order
from dailywx.operators.quality import batch_order
from dailywx.plans.store import RecordsTable, new_id
from dailywx.schemas import DUPLICATE_KEY, FILE_KEY, LOADED
from dailywx.session import checkpoint
from dailywx.sources.tables import Landing

log = logging.getLogger(__name__)


def classified_lines(landing: Landing) -> DataFrame:
    """Every line of every discovered file, stripped, split and parsed (lazy)."""
    return lines.classify_lines(lines.station_lines(landing.files, landing.lines))


def stage_lines(landing: Landing, folder: str | None = None) -> DataFrame:
    """Parse the landing lines once into a typed staging table.

    With ``folder`` the stage is written there and read back; otherwise it is
    a reliable checkpoint in the shared folder.  It isn't partitioned by batch:
    each task would then write a file for every batch.
    Every later check, report and append reads the stage, so the text is
    parsed exactly once per run.
    """
    compact = lines.stage_columns(classified_lines(landing))
    if folder is None:
        return checkpoint(compact)
    compact.write.mode("errorifexists").parquet(folder)
    # Without rows there are no files to take a schema from.
    return compact.sparkSession.read.schema(compact.schema).parquet(folder)


def judge_batches_alone(landing: Landing, store_keys: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Verdicts when every batch is its own run against the same store."""
    days = checkpoint(admission.file_days(classified_lines(landing) if staged is None else staged))
    return admission.file_verdicts(landing.files, days, store_keys)


def file_order(landing: Landing, by: str) -> DataFrame:
    """A sortable ``ord`` per discovered file.

    ``by="batch"``: batch order (opened_at, then batch_id).
    ``by="landing"``: landing order (landed_at, then batch_id, then path).
    """
    found = lines.discover(landing.files)
    if by == "batch":
        return found.join(landing.batches.select("batch_id", "opened_at"), "batch_id").select(
            *FILE_KEY, F.struct("opened_at", "batch_id").alias("ord")
        )
    if by == "landing":
        return found.select(*FILE_KEY, F.struct("landed_at", "batch_id", "path").alias("ord"))
    raise ValueError(f"unknown order {by!r}")


def judge_in_order(landing: Landing, store_keys: DataFrame, all_days: DataFrame, by: str = "batch") -> DataFrame:
    """Verdicts when files are admitted one after another in ``by`` order.

    Each file is checked against ``store_keys`` plus the records of every file
    admitted before it.  Files that fail on their own or against the start
    store keep that verdict; the rest are resolved in order per station.
    ``all_days`` is the written ``file_days`` of the lines.
    """
    base = checkpoint(admission.file_verdicts(landing.files, all_days, store_keys))
    candidates = base.where((F.col("status") == LOADED) & (F.col("n_records") > 0)).select(*FILE_KEY, "station_id")
    ordered = candidates.join(file_order(landing, by), FILE_KEY)
    days = all_days.where(F.col("block").isNotNull()).join(candidates.select(*FILE_KEY), FILE_KEY, "left_semi")
    decided = resolve_in_order(ordered, days, FILE_KEY)
    blocked = F.coalesce(~F.col("admitted"), F.lit(False))
    return base.join(decided, FILE_KEY, "left").select(
        *[c for c in base.columns if c not in ("status", "n_records")],
        F.when(blocked, F.lit(DUPLICATE_KEY)).otherwise(F.col("status")).alias("status"),
        F.when(blocked, F.lit(0).cast("bigint")).otherwise(F.col("n_records")).alias("n_records"),
    )


@dataclass
class IngestRun:
    """Where one run's reports live; ``outcomes`` etc. read them back.

    ``days`` is the written ``file_days`` of the run's lines.
    """

    spark: SparkSession
    reports_root: str
    run_id: str
    days: DataFrame
    schemas: dict[str, StructType] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame) -> None:
        """Add this run's part of a report."""
        df = df.withColumn("run_id", F.lit(self.run_id))
        self.schemas[name] = df.schema
        df.write.mode("append").partitionBy("run_id").parquet(f"{self.reports_root}/{name}")

    def _read(self, name: str) -> DataFrame:
        # A report without rows has no files, so the schema can't come from them.
        report = self.spark.read.schema(self.schemas[name]).parquet(f"{self.reports_root}/{name}")
        return report.where(F.col("run_id") == self.run_id).drop("run_id")

    def outcomes(self) -> DataFrame:
        return self._read("outcomes")

    def malformed(self) -> DataFrame:
        return self._read("malformed_lines")

    def totals(self) -> DataFrame:
        return self._read("run_totals")


def ingest(
    spark: SparkSession,
    landing: Landing,
    table: RecordsTable,
    reports_root: str,
    batch_ids: DataFrame | None = None,
    skip_committed: bool = True,
    abort_when=None,
) -> IngestRun:
    """Load pending landing batches in order; see the module docstring.

    ``batch_ids`` limits the run to some batches (the rest stay pending).
    ``skip_committed=False`` judges committed batches again, as a rerun over
    the same directories does; their files then meet their own records.
    """
    table.ensure()
    batches = landing.batches
    if batch_ids is not None:
        batches = batches.join(batch_ids.select("batch_id"), "batch_id", "left_semi")
    if skip_committed:
        batches = batches.join(table.committed_batches(), "batch_id", "left_anti")
    run_id = new_id()
    pending = landing.only_batches(batches)
    staged = stage_lines(pending, f"{reports_root}/_stage/run_id={run_id}")
    days = checkpoint(admission.file_days(staged))
    verdicts = judge_in_order(pending, table.keys(), days, by="batch")
    run = IngestRun(spark, reports_root, run_id, days)
    run.write("outcomes", admission.outcomes(verdicts))
    decided = run.outcomes()
    run.write("malformed_lines", lines.malformed_lines(staged, admission.file_facts(days).where("first_bad_line IS NOT NULL")))
    order = batch_order(landing.batches).select("batch_id", "run_order")
    totals = admission.run_totals(batches.select("batch_id"), decided).join(order, "batch_id", "left")
    run.write("run_totals", totals)
    admitted = admission.admitted_records(staged, decided)
    loads = run.totals().select("batch_id", F.col("records_ingested").alias("n_records"))
    table.append(admitted, loads, abort_when=abort_when)
    summary = decided.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("status") == LOADED).alias("processed"),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("records"),
    ).first()
    log.info(
        "ingest run %s: %s files found, %s processed, %s records ingested",
        run_id, summary["found"], summary["processed"], summary["records"],
    )
    return run
