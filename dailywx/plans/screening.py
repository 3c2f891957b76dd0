"""The screening job: a cleaned copy of the daily records and a quarantine of what was taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.operators.screening import screen_records
from dailywx.schemas import MEASURES


def screen(records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``folder/cleaned`` and ``folder/quarantine`` and return both, read back.

    The records are judged once.  ``cleaned`` has a row for every record, with ``n_withdrawn``; ``quarantine`` has one
    for every value withdrawn: station_id, date, measure, value and the checks that it failed.  Neither folder may
    exist yet, so a run that was stopped is repeated into a new one.
    """
    spark = records.sparkSession
    judged = screen_records(records)
    judged.write.mode("errorifexists").parquet(f"{folder}/cleaned")
    written = spark.read.schema(judged.schema).parquet(f"{folder}/cleaned")
    quarantine = written.select("station_id", "date", F.explode("withdrawn").alias("w")).select("station_id", "date", "w.*")
    quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    cleaned = written.select("station_id", "date", *MEASURES, F.size("withdrawn").alias("n_withdrawn"))
    return cleaned, spark.read.schema(quarantine.schema).parquet(f"{folder}/quarantine")
