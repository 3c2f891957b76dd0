"""Discovery of station files and classification of their lines.

A landing file is a station file when its path has no ``/`` and ends in
``.txt`` (case-sensitive).  Its station id is the path without that suffix,
kept byte for byte.  Each line is stripped of outer white space and split on
tabs; a line with other than four fields is malformed and skipped, and a
four-field line either parses into a typed daily record or is bad, which
rejects its whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailywx.functions.text import split_fields, strip_space
from dailywx.functions.values import missing_to_null, parse_compact_date, parse_int32
from dailywx.schemas import FILE_KEY


def is_station_file(path: Column) -> Column:
    """Top-level ``*.txt`` name; case counts."""
    return ~path.contains("/") & path.endswith(".txt")


def station_of(path: Column) -> Column:
    """The station id: the file name without its final ``.txt``."""
    return F.left(path, F.char_length(path) - F.lit(4))


def discover(files: DataFrame) -> DataFrame:
    """The station files of a listing: batch_id, path, station_id, size_bytes, landed_at."""
    return files.where(is_station_file(F.col("path"))).select(
        "batch_id",
        "path",
        station_of(F.col("path")).alias("station_id"),
        "size_bytes",
        "landed_at",
    )


def discovered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Station files with their line count (0 for an empty file) and size."""
    found = discover(files)
    counts = (
        lines.where(is_station_file(F.col("path")))
        .groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return found.join(counts, FILE_KEY, "left").select(
        "batch_id", "path", "station_id", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), "size_bytes"
    )


def station_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of discovered files, tagged with the station: batch_id, path, station_id, line_no, line.

    The path test is applied to the lines themselves so the scan filters before
    the semi-join with the (much smaller) listing.
    """
    listed = discover(files).select(*FILE_KEY, "station_id")
    return (
        lines.where(is_station_file(F.col("path")))
        .join(listed, FILE_KEY, "inner")
        .select("batch_id", "path", "station_id", "line_no", "line")
    )


def classify_lines(tagged: DataFrame) -> DataFrame:
    """Strip, split and parse every line in one projection.

    Adds ``stripped``, ``n_fields``, ``four`` (exactly four fields), ``f1``..``f4``,
    ``_d``/``_max``/``_min``/``_prcp`` (each field parsed on its own, null when
    it does not parse), ``ok`` (a four-field line that parses), ``date`` and the
    three measures with the missing-value marker as null.  Non-four-field lines
    have null ``ok``.
    A line is split once, and all its fields are parsed in one pass through
    Python.
    """
    staged = tagged.withColumn("stripped", strip_space(F.col("line")))
    staged = staged.withColumn("_split", split_fields(F.col("stripped")))
    staged = staged.withColumn("n_fields", F.size("_split")).withColumn("four", F.col("n_fields") == 4)
    staged = staged.withColumn("_fields", F.when(F.col("four"), F.col("_split")))
    parsed = staged.select(
        *tagged.columns,
        "stripped",
        "n_fields",
        "four",
        *[F.get("_fields", F.lit(i)).alias(f"f{i + 1}") for i in range(4)],
        parse_compact_date(F.get("_fields", F.lit(0))).alias("_d"),
        *[parse_int32(F.get("_fields", F.lit(i))).alias(name) for i, name in enumerate(("_max", "_min", "_prcp"), 1)],
    )
    ok = (
        F.col("_d").isNotNull() & F.col("_max").isNotNull() & F.col("_min").isNotNull() & F.col("_prcp").isNotNull()
    )
    return parsed.select(
        *parsed.columns,
        F.when(F.col("four"), ok).alias("ok"),
        F.when(ok, F.col("_d")).alias("date"),
        F.when(ok, missing_to_null(F.col("_max"))).alias("max_temp"),
        F.when(ok, missing_to_null(F.col("_min"))).alias("min_temp"),
        F.when(ok, missing_to_null(F.col("_prcp"))).alias("precipitation"),
    )


# Columns of the typed staging copy of the lines: enough for every check,
# report and append, without the raw text of well-formed lines.
STAGE_COLUMNS = [
    "batch_id",
    "path",
    "station_id",
    "line_no",
    "four",
    "ok",
    "date",
    "max_temp",
    "min_temp",
    "precipitation",
]


def stage_columns(classified: DataFrame) -> DataFrame:
    """The compact per-line result of classification.

    ``stripped`` is kept only for lines that are not four fields, the only
    ones reported as text.
    """
    return classified.select(
        *STAGE_COLUMNS, F.when(~F.col("four"), F.col("stripped")).alias("stripped")
    )


def well_formed_lines(classified: DataFrame) -> DataFrame:
    """Lines with exactly four fields, as split and untrimmed."""
    return classified.where("four").select("batch_id", "path", "line_no", "f1", "f2", "f3", "f4")


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Every four-field line as a typed record or flagged not ``ok``."""
    return classified.where("four").select(
        "batch_id", "path", "line_no", "station_id", "ok", "date", "max_temp", "min_temp", "precipitation"
    )


def first_bad_lines(classified: DataFrame) -> DataFrame:
    """Files with a bad four-field line and the first such line number.

    Written as an aggregate over every line rather than a filter on ``ok``:
    a filter would be pushed into the scan and re-run the parse per use.
    """
    first = F.min(F.when(F.col("four") & ~F.col("ok"), F.col("line_no")))
    return (
        classified.groupBy(*FILE_KEY, "station_id")
        .agg(first.alias("first_bad_line"))
        .where(F.col("first_bad_line").isNotNull())
    )


def malformed_lines(classified: DataFrame, bad_files: DataFrame | None = None) -> DataFrame:
    """Skipped lines, stripped, up to each file's first bad line.

    The per-file cutoff is a small table (one row per rejected file), joined
    back to the lines.  A caller that has it already passes it as
    ``bad_files``, which saves a pass over the lines.
    """
    cutoff = (first_bad_lines(classified) if bad_files is None else bad_files).select(*FILE_KEY, "first_bad_line")
    return (
        classified.where(~F.col("four"))
        .join(cutoff, FILE_KEY, "left")
        .where(F.col("first_bad_line").isNull() | (F.col("line_no") < F.col("first_bad_line")))
        .select("batch_id", "path", "line_no", F.col("stripped").alias("line"))
    )


def malformed_line_counts(classified: DataFrame) -> DataFrame:
    """Per file with reported malformed lines: how many, how many blank, and the first."""
    return (
        malformed_lines(classified)
        .groupBy(*FILE_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_malformed"),
            F.count_if(F.col("line") == "").alias("blank_lines"),
            F.min("line_no").alias("first_line_no"),
        )
    )
