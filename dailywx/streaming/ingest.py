"""Event-driven ingest: admit station files as they land.

The source is a stream of landing-listing rows (batch_id, path, size_bytes,
landed_at), for instance the file source over a folder that receives listing
files.  Each micro-batch is judged in landing order (landed_at, batch_id,
path) against the records committed so far, with the same rules as the
batch ingest, and committed with ``foreachBatch``:

* the outcome of each file is written into the micro-batch's partition of
  the outcome report (overwritten if the micro-batch runs again);
* the admitted records are appended as one load tagged with the stream name
  and micro-batch id.

Structured Streaming's checkpoint records which listing rows were consumed.
If a micro-batch is re-run after a stop, a load already committed under its
tag is not written again, so no file is admitted twice and none is skipped.
Late files are simply processed in the order they arrive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from dailywx.operators import admission
from dailywx.plans.ingest import judge_in_order, stage_lines
from dailywx.plans.store import RecordsTable
from dailywx.schemas import LANDING_FILES_SCHEMA, OUTCOME_SCHEMA
from dailywx.session import checkpoint
from dailywx.sources.tables import Landing


def listing_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landing-listing rows as a stream.

    ``path`` is a folder of listing files, or a pattern that matches folders or
    files.  All files waiting at a trigger form one micro-batch, so that their
    rows are judged in landing order however the listing was written.
    """
    return spark.readStream.schema(LANDING_FILES_SCHEMA).parquet(path)


class StreamIngest:
    """The foreachBatch body and the reports of one named ingest stream."""

    def __init__(self, spark: SparkSession, name: str, lines: DataFrame, table: RecordsTable, reports_root: str,
                 abort_when=None):
        self.spark = spark
        self.name = name
        self.lines = lines
        self.table = table
        self.outcomes_path = f"{reports_root.rstrip('/')}/stream_outcomes"
        self.abort_when = abort_when

    def process(self, listing: DataFrame, epoch_id: int) -> None:
        unit = f"{self.name}/{epoch_id}"
        if self.table.has_unit(unit):
            return
        files = listing.select("batch_id", "path", "size_bytes", "landed_at")
        landing = Landing(batches=None, files=files, lines=self.lines)
        staged = stage_lines(landing)
        verdicts = judge_in_order(landing, self.table.keys(), checkpoint(admission.file_days(staged)), by="landing")
        (
            admission.outcomes(verdicts)
            .withColumn("epoch", F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(self.outcomes_path)
        )
        decided = self._report().where(F.col("epoch") == epoch_id)
        admitted = admission.admitted_records(staged, decided)
        loads = decided.groupBy("batch_id").agg(F.sum("n_records").alias("n_records"))
        self.table.append(admitted, loads, abort_when=self.abort_when, unit=unit)

    def start(self, source: DataFrame, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
        self.table.ensure()
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_location)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def outcomes(self) -> DataFrame:
        """Outcome of every file the stream has processed."""
        return self._report().drop("epoch")

    def _report(self) -> DataFrame:
        schema = StructType(OUTCOME_SCHEMA.fields + [StructField("epoch", LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.outcomes_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # no micro-batch yet
