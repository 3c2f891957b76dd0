"""Climate results from the daily records: monthly anomalies, trends and outages.

Temperatures are means over complete days (all three measures present).  Sums are taken over the stored integers and
divided last, so an anomaly is exactly 0 where a month is its own normal.  Station ids match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailywx.operators.rollups import complete_days
from dailywx.schemas import TEMPERATURE_DIVISOR


def station_day_gaps(records: DataFrame) -> DataFrame:
    """Outages: the longest runs of days without a record between a station's first and last day.

    One row per run: station_id, gap_start, gap_end, n_days.  A day with a record is no gap, even if it misses every
    measure.  A window holds the days of one station, which the calendar bounds.
    """
    following = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    return (
        records.select("station_id", "date", following.alias("following"))
        .where(F.date_diff("following", "date") > 1)
        .select(
            "station_id",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub("following", 1).alias("gap_end"),
            (F.date_diff("following", "date") - 1).cast("bigint").alias("n_days"),
        )
    )


def monthly_anomalies(records: DataFrame) -> DataFrame:
    """Each station's monthly mean temperatures (degC) and how far they are above its normal for that calendar month.

    The normal is the mean over all complete days of the station in that calendar month, whatever the year, each day
    with equal weight.  Days are first summed up by month; the normals come from those sums.
    """
    months = (
        complete_days(records)
        .groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum(F.col("max_temp").cast("bigint")).alias("max"),
            F.sum(F.col("min_temp").cast("bigint")).alias("min"),
        )
    )
    all_years = Window.partitionBy("station_id", "month")
    normals = months.select(
        "*", *[F.sum(c).over(all_years).alias(f"all_{c}") for c in ("n_days", "max", "min")]
    )
    mean = lambda total, days: F.col(total) / (F.col(days) * TEMPERATURE_DIVISOR)
    return normals.select(
        "station_id", "year", "month", "n_days",
        mean("max", "n_days").alias("avg_max_temp"),
        mean("min", "n_days").alias("avg_min_temp"),
        (mean("max", "n_days") - mean("all_max", "all_n_days")).alias("max_temp_anomaly"),
        (mean("min", "n_days") - mean("all_min", "all_n_days")).alias("min_temp_anomaly"),
    )


def temperature_trends(anomalies: DataFrame) -> DataFrame:
    """How fast each station warms (degC per decade), from its ``monthly_anomalies``.

    The slope of the least-squares line through the anomalies, each month with equal weight; the seasons are out of
    them already.  Stations with months in a single year have no trend.
    """
    month = (F.col("year") * 12 + F.col("month")).cast("double")
    per_decade = lambda anomaly: F.regr_slope(F.col(anomaly), month) * 120
    return (
        anomalies.groupBy("station_id")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(F.lit(1)).alias("n_months"),
            per_decade("max_temp_anomaly").alias("trend_max_temp"),
            per_decade("min_temp_anomaly").alias("trend_min_temp"),
        )
        .where(F.col("first_year") < F.col("last_year"))
    )
