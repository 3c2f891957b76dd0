"""The two tables the jobs own, with commits that readers see whole or not at all.

Plain Parquet has no transactions, so each table keeps a small commit log
next to its data and readers only see data the log names:

* ``RecordsTable`` is append-only.  Every load writes its rows into a new
  ``load_id=...`` partition, then appends one log row per landing batch it
  covers.  A load stopped before its log rows are written leaves an orphan
  partition that no reader sees, and the batches it covered stay pending.
  Records that existed before the first load (an earlier system's table) are
  read in place as the seed; they are never copied.
* ``YearlyTable`` holds rows that change: statistics, corrected records and
  their history.  A change writes the years it touches into a folder of its
  own (the staged write) and then appends a log row for each, naming that
  folder (the replace).  Until then readers keep the previous years, and a
  stopped change can simply run again.  Years without a log row are read from
  the seed.

Logs are small: one row per batch, or per year and change.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.schemas import RECORD_COLUMNS, RECORD_KEY, RECORDS_SCHEMA, STATISTICS_KEY, STATISTICS_SCHEMA

_LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

_YEAR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# The delivery that a row is from; null for rows from before all deliveries.
SOURCE_FIELDS = [
    T.StructField("source_batch_id", T.LongType()),
    T.StructField("source_opened_at", T.TimestampNTZType()),
]

HISTORY_SCHEMA = T.StructType(
    [
        *RECORDS_SCHEMA.fields,
        T.StructField("version", T.IntegerType()),
        T.StructField("from_batch_id", T.LongType()),
        T.StructField("from_opened_at", T.TimestampNTZType()),
        T.StructField("to_batch_id", T.LongType()),
    ]
)

# Rows that one task of a load sorts and writes, so that its memory doesn't grow with the load.
ROWS_PER_FILE = 1_000_000

# Commit tag of loads made by batch runs.
BATCH_UNIT = "batch"

_LOADS_SCHEMA = T.StructType([*RECORDS_SCHEMA.fields, T.StructField("load_id", T.StringType())])


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def new_id() -> str:
    """A sortable unique id: UTC time, then random hex."""
    return _now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


class RecordsTable:
    """Daily records: an optional seed table plus committed loads."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.loads_path = f"{self.root}/loads"
        self.log_path = f"{self.root}/_commits"

    def ensure(self) -> "RecordsTable":
        """Create the table if absent (an empty load folder and an empty log)."""
        self.spark.createDataFrame([], _LOADS_SCHEMA).write.mode("ignore").partitionBy("load_id").parquet(
            self.loads_path
        )
        self.spark.createDataFrame([], _LOAD_LOG_SCHEMA).write.mode("ignore").parquet(self.log_path)
        return self

    def commits(self) -> DataFrame:
        """One row per committed (load, batch)."""
        return self.spark.read.schema(_LOAD_LOG_SCHEMA).parquet(self.log_path)

    def committed_batches(self) -> DataFrame:
        """Landing batches committed by batch runs."""
        return self.commits().where(F.col("unit") == BATCH_UNIT).select("batch_id").distinct()

    def has_unit(self, unit: str) -> bool:
        """Whether a load tagged ``unit`` (e.g. one stream micro-batch) is committed."""
        return self.commits().where(F.col("unit") == unit).limit(1).count() > 0

    def loaded(self) -> DataFrame:
        """Rows of committed loads, with their load_id."""
        loads = self.spark.read.schema(_LOADS_SCHEMA).parquet(self.loads_path)
        return loads.join(self.commits().select("load_id").distinct(), "load_id", "left_semi")

    def records(self) -> DataFrame:
        """The public five columns: seed rows and every committed load."""
        rows = self.loaded().select(*RECORD_COLUMNS)
        if self.seed is not None:
            rows = self.seed.select(*RECORD_COLUMNS).unionByName(rows)
        return rows

    def keys(self) -> DataFrame:
        return self.records().select("station_id", "date")

    def append(self, rows: DataFrame, batches: DataFrame, abort_when=None, unit: str = "batch") -> str:
        """Append ``rows`` (public columns) as one load covering ``batches`` (batch_id, n_records).

        ``unit`` tags the commit: ``"batch"`` for batch runs (their batches then
        count as committed), or a stream's own tag for one micro-batch.

        The rows are written first, sorted by key inside each file so that
        row-group statistics can skip on station and date; the log rows are
        written last.  ``abort_when`` (a row predicate) makes the data write
        fail when a row matches, which recovery drills use to stop a load
        midway.
        """
        load_id = new_id()
        total = batches.agg(F.sum("n_records")).first()[0] or 0
        data = rows.select(*RECORD_COLUMNS)
        if abort_when is not None:
            data = data.withColumn(
                "station_id", F.when(abort_when, F.raise_error(F.lit("load stopped"))).otherwise(F.col("station_id"))
            )
        (
            data.select(*RECORD_COLUMNS, F.lit(load_id).alias("load_id"))
            .repartitionByRange(1 + total // ROWS_PER_FILE, "station_id", "date")
            .sortWithinPartitions("station_id", "date")
            .write.mode("append")
            .partitionBy("load_id")
            .parquet(self.loads_path)
        )
        log = batches.select(
            F.lit(load_id).alias("load_id"),
            F.lit(unit).alias("unit"),
            F.col("batch_id").cast("bigint"),
            F.col("n_records").cast("bigint"),
            F.lit(_now()).alias("committed_at"),
        )
        log.coalesce(1).write.mode("append").parquet(self.log_path)
        return load_id


class YearlyTable:
    """A table kept by calendar year: a change rewrites the years that it touches and no others."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str], year: Column,
                 seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.year = year
        self.seed = seed
        self.versions_path = f"{self.root}/versions"
        self.log_path = f"{self.root}/_commits"

    def ensure(self) -> "YearlyTable":
        """Create the table if absent (an empty log)."""
        self.spark.createDataFrame([], _YEAR_LOG_SCHEMA).write.mode("ignore").parquet(self.log_path)
        return self

    def live_versions(self) -> dict[int, str]:
        """The newest committed version of each year that was ever rewritten."""
        log = self.spark.read.schema(_YEAR_LOG_SCHEMA).parquet(self.log_path)
        newest = log.groupBy("year").agg(F.max_by("version", F.struct("committed_at", "version")).alias("version"))
        return {row["year"]: row["version"] for row in newest.collect()}

    def current(self, years: list[int] | None = None) -> DataFrame:
        """The table as of the last commit, or only its rows of some years."""
        live = self.live_versions()
        wanted = sorted(live if years is None else live.keys() & set(years))
        rows = self.spark.createDataFrame([], self.schema)
        if wanted:
            paths = [f"{self.versions_path}/version={live[y]}/of_year={y}" for y in wanted]
            rows = self.spark.read.schema(self.schema).parquet(*paths)
        if self.seed is not None:
            seed = self.seed.where(~self.year.isin(*live)) if live else self.seed
            seed = seed if years is None else seed.where(self.year.isin(*years))
            rows = seed.select(*self.schema.names).unionByName(rows)
        return rows

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], abort_when=None) -> None:
        """Replace every year that ``changes`` has rows of by ``merge(its stored rows, changes)``.

        The new years are written first, then one log row for each; until then readers see the old ones, and a stopped
        change can simply run again.  ``changes`` is read twice, but merged once: the rows are dealt out by year without
        looking at them first, and Spark splits large years.  ``abort_when`` (a row predicate) makes the write fail when a
        row matches, which recovery drills use.
        """
        years = [row["year"] for row in changes.select(self.year.cast("int").alias("year")).distinct().collect()]
        if not years:
            return
        rows = merge(self.current(years), changes).select(*self.schema.names)
        if abort_when is not None:
            first = self.key[0]
            stop = F.raise_error(F.lit("update stopped"))
            rows = rows.withColumn(first, F.when(abort_when, stop).otherwise(F.col(first)))
        version = new_id()
        (
            rows.withColumn("of_year", self.year)
            .hint("rebalance", "of_year")
            .sortWithinPartitions("of_year", *self.key)
            .write.mode("errorifexists")
            .partitionBy("of_year")
            .parquet(f"{self.versions_path}/version={version}")
        )
        log = self.spark.createDataFrame([(year, version, _now()) for year in years], _YEAR_LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self.log_path)


class StatisticsTable(YearlyTable):
    """Yearly statistics, one row per station and year."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        super().__init__(spark, root, STATISTICS_SCHEMA, STATISTICS_KEY, F.col("year"), seed)


class CorrectedRecordsTable(YearlyTable):
    """Daily records of which later deliveries replace earlier ones, with the batch that last wrote each."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        if seed is not None:
            seed = seed.select(*RECORD_COLUMNS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_FIELDS])
        super().__init__(spark, root, T.StructType([*RECORDS_SCHEMA.fields, *SOURCE_FIELDS]), RECORD_KEY, F.year("date"), seed)


class HistoryTable(YearlyTable):
    """Every value that a station-day ever had: one row per version, the first from before all deliveries or from one."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        if seed is not None:
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields[6:]]
            seed = seed.select(*RECORD_COLUMNS, F.lit(1).alias("version"), *nothing)
        super().__init__(spark, root, HISTORY_SCHEMA, [*RECORD_KEY, "version"], F.year("date"), seed)
