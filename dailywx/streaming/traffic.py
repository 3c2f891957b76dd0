"""Monitoring of the lookup service from its request log as it grows.

The log may hold a request twice, however far apart.  A stream drops every request id that it has seen before (its
state, kept with the checkpoint, has all ids) and adds up the new ones of each micro-batch.  These partial counts are
written to the micro-batch's own partition, so that one that runs again after a stop replaces its counts instead of
adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, DateType, LongType, StringType, StructField, StructType

from dailywx.operators.requests import with_status

TRAFFIC_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("endpoint", StringType()),
        StructField("status", IntegerType()),
        StructField("n_requests", LongType()),
    ]
)


def count_requests(requests: DataFrame) -> DataFrame:
    """Requests per UTC day, endpoint (as logged) and response status; ``requests`` has each request once."""
    day = F.to_date("requested_at").alias("day")
    return with_status(requests).groupBy(day, "endpoint", "status").agg(F.count(F.lit(1)).alias("n_requests"))


class TrafficMonitor:
    """Request counts of one log, in ``folder``, which also holds the stream's checkpoint.

    On a busy service set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which keeps the
    ids seen on disk.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.counts_path = f"{self.folder}/counts"
        spark.createDataFrame([], self._schema()).write.mode("ignore").partitionBy("epoch").parquet(self.counts_path)

    @staticmethod
    def _schema() -> StructType:
        return StructType([*TRAFFIC_SCHEMA.fields, StructField("epoch", LongType())])

    def _add(self, requests: DataFrame, epoch: int) -> None:
        counts = count_requests(requests).withColumn("epoch", F.lit(epoch).cast("bigint"))
        (
            # A few files; coalesce() would instead sum up all partitions within as many tasks, each with its own memory.
            counts.repartition(4, "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(self.counts_path)
        )

    def start(self, log: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Follow ``log``, a stream of logged requests; by default until all that is there has been counted."""
        once = log.dropDuplicates(["request_id"])
        writer = once.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def traffic(self) -> DataFrame:
        """day, endpoint, status and n_requests of everything counted so far."""
        counts = self.spark.read.schema(self._schema()).parquet(self.counts_path)
        return counts.groupBy("day", "endpoint", "status").agg(F.sum("n_requests").alias("n_requests"))
