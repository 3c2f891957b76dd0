"""All-or-nothing admission of station files.

A file is judged as a whole:

* ``parse_error`` if any four-field line is bad (this outranks duplicates);
* ``duplicate_key`` if a date repeats among its parsed lines, or if any of its
  station-days is already in the records store;
* ``loaded`` otherwise, with one record per parsed line.

Files with no usable line are loaded with zero records.  Files never affect
each other when judged against a fixed store (one batch run); in-order runs
over several batches or a stream add the rule that an earlier loaded file of
the same station blocks a later one, see ``dailywx.operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.functions.days import block_of, day_bit
from dailywx.operators.lines import discover
from dailywx.schemas import DUPLICATE_KEY, FILE_KEY, LOADED, PARSE_ERROR
from dailywx.session import checkpoint


def file_days(classified: DataFrame) -> DataFrame:
    """The lines of each file summed up by blocks of 64 days, in one pass.

    ``days`` is the set of dates (see ``dailywx.functions.days``) and ``n_lines`` the number of parsed lines that give
    them.  Lines without a date count in the row whose ``block`` is null; ``first_bad_line`` is the first four-field line
    there that doesn't parse.  Every file check works on this table, which callers write down first.
    """
    return classified.groupBy(*FILE_KEY, "station_id", block_of(F.col("date")).alias("block")).agg(
        F.bit_or(day_bit(F.col("date"))).alias("days"),
        F.count_if(F.col("ok")).alias("n_lines"),
        F.min(F.when(F.col("four") & ~F.col("ok"), F.col("line_no"))).alias("first_bad_line"),
    )


def file_facts(days: DataFrame) -> DataFrame:
    """Per file with lines: first bad line, parsed lines, and those that repeat a date."""
    return days.groupBy(*FILE_KEY).agg(
        F.min("first_bad_line").alias("first_bad_line"),
        F.sum("n_lines").alias("n_parsed"),
        F.coalesce(F.sum(F.col("n_lines") - F.bit_count("days")), F.lit(0)).alias("n_repeated_lines"),
    )


def clean_days(days: DataFrame) -> DataFrame:
    """The day sets of files free of parse errors."""
    bad = file_facts(days).where(F.col("first_bad_line").isNotNull()).select(*FILE_KEY)
    return days.where(F.col("block").isNotNull()).drop("first_bad_line").join(bad, FILE_KEY, "left_anti")


def duplicate_date_files(staged: DataFrame, days: DataFrame) -> DataFrame:
    """Files that give some date more than once, with how many dates repeat.

    Dates are only counted in the blocks that have more lines than dates.
    """
    block = [*FILE_KEY, "block"]
    repeating = checkpoint(clean_days(days).where(F.col("n_lines") > F.bit_count("days")).select(*block))
    return (
        staged.select(*FILE_KEY, "station_id", "date", block_of(F.col("date")).alias("block"))
        .join(repeating, block, "left_semi")
        .groupBy(*FILE_KEY, "station_id", "date")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") > 1)
        .groupBy(*FILE_KEY, "station_id")
        .agg(F.count(F.lit(1)).alias("n_repeated_dates"))
    )


def stored_days(store_keys: DataFrame) -> DataFrame:
    """The day sets of a records store: station_id, block, stored."""
    return store_keys.groupBy("station_id", block_of(F.col("date")).alias("block")).agg(
        F.bit_or(day_bit(F.col("date"))).alias("stored")
    )


def stored_day_counts(days: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Per file: distinct dates already stored and distinct dates that are new; ``days`` as of ``clean_days``."""
    known = F.bit_count(F.col("days").bitwiseAND(F.coalesce("stored", F.lit(0))))
    return (
        days.join(stored_days(store_keys), ["station_id", "block"], "left")
        .groupBy(*FILE_KEY, "station_id")
        .agg(F.sum(known).alias("n_stored_days"), F.sum(F.bit_count("days") - known).alias("n_new_days"))
    )


def already_loaded_files(days: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Files holding at least one station-day that the store already has."""
    return stored_day_counts(clean_days(days), store_keys).where(F.col("n_stored_days") > 0)


def file_verdicts(files: DataFrame, days: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Judge every discovered file against a fixed store.

    ``days`` is the written ``file_days`` of their lines.  Returns batch_id,
    path, station_id, status, n_records plus the evidence columns
    first_bad_line, n_parsed, n_repeated_lines and n_stored_days.  Every
    per-file table here has one row per file, so the final joins are between
    small tables.
    """
    stored = stored_day_counts(clean_days(days), store_keys).select(*FILE_KEY, "n_stored_days")
    judged = (
        discover(files)
        .select(*FILE_KEY, "station_id")
        .join(file_facts(days), FILE_KEY, "left")
        .join(stored, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "station_id",
            "first_bad_line",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_parsed", "n_repeated_lines", "n_stored_days")],
        )
    )
    status = (
        F.when(F.col("first_bad_line").isNotNull(), F.lit(PARSE_ERROR))
        .when((F.col("n_repeated_lines") > 0) | (F.col("n_stored_days") > 0), F.lit(DUPLICATE_KEY))
        .otherwise(F.lit(LOADED))
    )
    return judged.withColumn("status", status).withColumn(
        "n_records", F.when(F.col("status") == LOADED, F.col("n_parsed")).otherwise(F.lit(0)).cast("bigint")
    )


def outcomes(verdicts: DataFrame) -> DataFrame:
    """The public outcome columns of a verdict table."""
    return verdicts.select("batch_id", "path", "station_id", "status", "n_records")


def admitted_records(classified: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Records of loaded files: batch_id, station_id, date and the three measures.

    A loaded file has no bad line, so its four-field lines are its records.
    """
    loaded = verdicts.where(F.col("status") == LOADED).select(*FILE_KEY)
    return (
        classified.where(F.col("four"))
        .join(loaded, FILE_KEY, "left_semi")
        .select("batch_id", "station_id", "date", "max_temp", "min_temp", "precipitation")
    )


def run_totals(batches: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per batch: files found, files loaded and records ingested; zeros for an empty batch."""
    per_batch = verdicts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("status") == LOADED).alias("files_processed"),
        F.sum("n_records").alias("records_ingested"),
    )
    return batches.select("batch_id").join(per_batch, "batch_id", "left").select(
        "batch_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files_found", "files_processed", "records_ingested")],
    )
