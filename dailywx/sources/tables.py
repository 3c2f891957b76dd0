"""Parquet tables of a tables folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Landing:
    """The landing area: batches (directories), their file listing and file lines.

    ``batches``: batch_id, landing_dir, opened_at.
    ``files``: batch_id, path, size_bytes, landed_at.
    ``lines``: batch_id, path, line_no, line (1-based, terminator removed).
    """

    batches: DataFrame
    files: DataFrame
    lines: DataFrame

    @staticmethod
    def from_tables(spark: SparkSession, tables_dir: str) -> "Landing":
        return Landing(
            batches=read_table(spark, tables_dir, "landing_batches"),
            files=read_table(spark, tables_dir, "landing_files"),
            lines=read_table(spark, tables_dir, "landing_lines"),
        )

    def only_batches(self, batch_ids: DataFrame) -> "Landing":
        """Restrict all three parts to the batches listed in ``batch_ids``."""
        ids = batch_ids.select("batch_id")
        return Landing(
            batches=self.batches.join(ids, "batch_id", "left_semi"),
            files=self.files.join(ids, "batch_id", "left_semi"),
            lines=self.lines.join(ids, "batch_id", "left_semi"),
        )


def records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_records")


def statistics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_statistics")
