"""Yearly statistics per station and the checks around them.

Only complete days count: a day whose three measures are all present (not
null and not the ``-9999`` marker).  A day missing any one measure counts in
none of the three statistics, and a station-year without a complete day has
no statistics row.  Means and sums are taken over the integers and divided
last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.functions.values import is_missing, scaled
from dailywx.schemas import (
    MEASURES,
    MISSING,
    PRECIPITATION_DIVISOR,
    RECORD_COLUMNS,
    STATISTICS_COLUMNS,
    STATISTICS_KEY,
    STATISTICS_MEASURES,
    TEMPERATURE_DIVISOR,
)


def is_complete(measures=MEASURES):
    """All measures present: each is not null and not the marker.

    Written as plain comparisons (null compares to null, which a filter and
    ``count_if`` treat as false) so the scan can take them as pushed filters.
    """
    cond = None
    for m in measures:
        c = F.col(m).isNotNull() & (F.col(m) != F.lit(MISSING))
        cond = c if cond is None else cond & c
    return cond


def complete_days(records: DataFrame) -> DataFrame:
    """Days whose three measures are all present; rows copied unchanged."""
    return records.where(is_complete()).select(*RECORD_COLUMNS)


def yearly_statistics(records: DataFrame) -> DataFrame:
    """Mean daily max/min temperature (degC) and total precipitation (cm) per station-year.

    One partial aggregate per task, one shuffle on (station_id, year).
    """
    days = complete_days(records)
    return (
        days.groupBy("station_id", F.year("date").alias("year"))
        .agg(
            F.sum(F.col("max_temp").cast("bigint")).alias("_smax"),
            F.sum(F.col("min_temp").cast("bigint")).alias("_smin"),
            F.sum(F.col("precipitation").cast("bigint")).alias("_sprcp"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            "station_id",
            F.col("year").cast("int").alias("year"),
            (F.col("_smax") / (F.col("_n") * TEMPERATURE_DIVISOR)).alias("avg_max_temp"),
            (F.col("_smin") / (F.col("_n") * TEMPERATURE_DIVISOR)).alias("avg_min_temp"),
            scaled(F.col("_sprcp").cast("double"), PRECIPITATION_DIVISOR).alias("total_precipitation"),
        )
    )


def missing_measure_counts(records: DataFrame) -> DataFrame:
    """Per station-year: recorded days, complete days and days missing each measure."""
    return records.groupBy("station_id", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(is_complete()).alias("n_complete"),
        F.count_if(is_missing(F.col("max_temp"))).alias("missing_max"),
        F.count_if(is_missing(F.col("min_temp"))).alias("missing_min"),
        F.count_if(is_missing(F.col("precipitation"))).alias("missing_precip"),
    )


def dropped_station_years(records: DataFrame) -> DataFrame:
    """Station-years with records but no complete day; they get no statistics."""
    return (
        missing_measure_counts(records)
        .where(F.col("n_complete") == 0)
        .select("station_id", "year", "n_days", "missing_max", "missing_min", "missing_precip")
    )


def upsert_statistics(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace stored ones with the same key; other stored rows stay.

    Nothing is deleted, so stored rows the fresh results don't cover are kept.
    """
    kept = stored.select(*STATISTICS_COLUMNS).join(fresh.select(*STATISTICS_KEY), STATISTICS_KEY, "left_anti")
    return kept.unionByName(fresh.select(*STATISTICS_COLUMNS))


def stale_statistics(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Stored rows no fresh row backs, with why: ``no_records`` or ``no_complete_day``."""
    fresh_keys = yearly_statistics(records).select(*STATISTICS_KEY)
    present = (
        records.select("station_id", F.year("date").cast("int").alias("year"))
        .groupBy(*STATISTICS_KEY)
        .agg(F.lit(True).alias("_has_records"))
    )
    return (
        stored.select(*STATISTICS_COLUMNS)
        .join(fresh_keys, STATISTICS_KEY, "left_anti")
        .join(present, STATISTICS_KEY, "left")
        .select(
            *STATISTICS_COLUMNS,
            F.when(F.col("_has_records"), F.lit("no_complete_day")).otherwise(F.lit("no_records")).alias("reason"),
        )
    )


def _same(a, b, tolerance: float = 1e-9):
    both_null = a.isNull() & b.isNull()
    close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(close, F.lit(False))


def statistics_reconciliation(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per key in either table: ``insert``, ``update``, ``same`` or ``stale``."""
    s = stored.select(*STATISTICS_KEY, *[F.col(m).alias(f"s_{m}") for m in STATISTICS_MEASURES], F.lit(True).alias("_s"))
    f = fresh.select(*STATISTICS_KEY, *[F.col(m).alias(f"f_{m}") for m in STATISTICS_MEASURES], F.lit(True).alias("_f"))
    joined = s.join(f, STATISTICS_KEY, "full")
    all_same = None
    for m in STATISTICS_MEASURES:
        c = _same(F.col(f"s_{m}"), F.col(f"f_{m}"))
        all_same = c if all_same is None else all_same & c
    state = (
        F.when(F.col("_s").isNull(), F.lit("insert"))
        .when(F.col("_f").isNull(), F.lit("stale"))
        .when(all_same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return joined.select(*STATISTICS_KEY, state.alias("state"))


def legacy_sentinel_records(records: DataFrame) -> DataFrame:
    """Stored rows still holding the ``-9999`` marker, with how many measures do."""
    hits = [F.coalesce((F.col(m) == F.lit(MISSING)).cast("int"), F.lit(0)) for m in MEASURES]
    n = hits[0] + hits[1] + hits[2]
    return records.select(*RECORD_COLUMNS, n.cast("int").alias("n_sentinels")).where(F.col("n_sentinels") > 0)


def inverted_temperature_days(records: DataFrame) -> DataFrame:
    """Per station-year: days whose minimum temperature exceeds the maximum.

    Only days with both temperatures present (not null, not the marker) are
    judged.  The statistics keep such days; this report lets an analyst see
    how many of a year's complete days are physically inconsistent.
    """
    both = ~is_missing(F.col("max_temp")) & ~is_missing(F.col("min_temp"))
    inverted = both & (F.col("min_temp") > F.col("max_temp"))
    return (
        records.groupBy("station_id", F.year("date").cast("int").alias("year"))
        .agg(
            F.count_if(both).alias("n_judged"),
            F.count_if(inverted).alias("n_inverted"),
            F.max(F.when(inverted, F.col("min_temp") - F.col("max_temp"))).alias("max_excess"),
        )
        .where(F.col("n_inverted") > 0)
    )
