"""What the seasons brought each station: growing seasons, heat waves and cold spells, droughts, and breaks in its series.

A measure counts as missing if it is null or holds the ``-9999`` marker.  Station ids match exactly.  Windows and groups
hold days or months of one station, which the calendar bounds.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dailywx.functions.values import missing_to_null

#: Growing degree days count what lies between these temperatures (10 and 30 degC, in tenths).
GROWTH_RANGE = (100, 300)
#: A day is extreme if at least nine tenths of the values around its calendar day are less extreme.
EXTREME_TENTHS = 9
#: How many calendar days away those values may lie, and how many days make a spell.
AROUND_DAYS, SPELL_DAYS = 7, 3
#: A drought is a run of months drier than usual that somewhere reaches this index.
DROUGHT_INDEX = -1.0
#: A period is split where the shift reaches this value of the test, and each part keeps this many months.
SHIFT_TEST, PART_MONTHS = 10.0, 12


def _present(*measures: str) -> list[Column]:
    return [missing_to_null(F.col(m)).alias(m) for m in measures]


def growing_seasons(records: DataFrame) -> DataFrame:
    """The frost-free season of each station-year with minimum temperatures, and the degree days gathered in it.

    The season lies between the last frost day (minimum of 0 degC or less) before July and the first one from July on;
    without one, it reaches to the end of the year on that side.  Only days with both temperatures count.
    """
    days = records.select("station_id", F.year("date").alias("year"), "date", *_present("max_temp", "min_temp"))
    year, frost = Window.partitionBy("station_id", "year"), F.col("min_temp") <= 0
    days = days.select(
        "*",
        F.max(F.when(frost & (F.month("date") < 7), F.col("date"))).over(year).alias("last_spring_frost"),
        F.min(F.when(frost & (F.month("date") >= 7), F.col("date"))).over(year).alias("first_autumn_frost"),
    )
    in_season = F.coalesce(F.col("date") > F.col("last_spring_frost"), F.lit(True)) & F.coalesce(
        F.col("date") < F.col("first_autumn_frost"), F.lit(True)
    )
    low, high = GROWTH_RANGE
    within = [F.least(F.greatest(F.col(m), F.lit(low)), F.lit(high)) - low for m in ("max_temp", "min_temp")]
    grown = F.when(in_season & F.col("max_temp").isNotNull() & F.col("min_temp").isNotNull(), within[0] + within[1])
    return (
        days.groupBy("station_id", "year")
        .agg(
            F.first("last_spring_frost").alias("last_spring_frost"),
            F.first("first_autumn_frost").alias("first_autumn_frost"),
            F.count(grown).alias("n_days"),
            (F.coalesce(F.sum(grown), F.lit(0)) / 20).alias("growing_degree_days"),
            F.count("min_temp").alias("n_minima"),
        )
        .where("n_minima > 0")
        .drop("n_minima")
    )


def _calendar_day(date: Column) -> Column:
    """1 to 365 in every year; 29 February has the number of the day before it."""
    leap = F.dayofyear(F.make_date(F.year(date), F.lit(12), F.lit(31))) == 366
    return F.dayofyear(date) - F.when(leap & (F.dayofyear(date) >= 60), 1).otherwise(0)


def _limits(days: DataFrame) -> DataFrame:
    """For each station and calendar day, the values that a maximum must be above to be hot and a minimum below to be cold.

    Values are first gathered by calendar day.  The first and last days of the year are repeated beyond its other end,
    so that one sliding window sees all days around each.
    """
    by_day = days.groupBy("station_id", "calendar_day").agg(
        F.collect_list("max_temp").alias("maxima"), F.collect_list("min_temp").alias("minima")
    )
    turns = F.array(F.lit(0), F.when(F.col("calendar_day") <= AROUND_DAYS, 365), F.when(F.col("calendar_day") > 365 - AROUND_DAYS, -365))
    round_year = by_day.select("*", F.explode(F.array_compact(turns)).alias("turn")).withColumn("at", F.col("calendar_day") + F.col("turn"))
    around = Window.partitionBy("station_id").orderBy("at").rangeBetween(-AROUND_DAYS, AROUND_DAYS)
    near = round_year.select(
        "station_id", "calendar_day", "turn",
        *[F.array_sort(F.flatten(F.collect_list(c).over(around))).alias(c) for c in ("maxima", "minima")],
    )
    most = lambda values: F.ceil(F.size(values) * EXTREME_TENTHS / F.lit(10)).cast("int")
    return near.where("turn = 0").select(
        "station_id", "calendar_day",
        F.get("maxima", most("maxima") - 1).alias("hot_above"),
        F.get("minima", F.size("minima") - most("minima")).alias("cold_below"),
    )


def heat_and_cold_spells(records: DataFrame) -> DataFrame:
    """Runs of at least SPELL_DAYS days in a row that are all hot, or all cold, for the place and the time of year.

    A day is compared with the station's values of all years within AROUND_DAYS calendar days.  One row per spell:
    station_id, kind, start_date, end_date, n_days and peak, its most extreme temperature (unscaled).
    """
    days = records.select("station_id", "date", _calendar_day(F.col("date")).alias("calendar_day"), *_present("max_temp", "min_temp"))
    extremes = F.array(
        F.when(F.col("max_temp") > F.col("hot_above"), F.struct(F.lit("hot").alias("kind"), F.col("max_temp").alias("value"))),
        F.when(F.col("min_temp") < F.col("cold_below"), F.struct(F.lit("cold").alias("kind"), F.col("min_temp").alias("value"))),
    )
    found = days.join(_limits(days), ["station_id", "calendar_day"]).select(
        "station_id", "date", F.explode(F.array_compact(extremes)).alias("extreme")
    )
    in_order = Window.partitionBy("station_id", "extreme.kind").orderBy("date")
    runs = found.select("station_id", "date", "extreme.*", F.date_sub("date", F.row_number().over(in_order)).alias("run"))
    return (
        runs.groupBy("station_id", "kind", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_days"),
            F.when(F.col("kind") == "hot", F.max("value")).otherwise(F.min("value")).alias("peak"),
        )
        .where(F.col("n_days") >= SPELL_DAYS)
        .drop("run")
    )


@F.pandas_udf(DoubleType())
def _normal_quantile(shares: pd.Series) -> pd.Series:
    """The standard normal quantile of shares between 0 and 1; what is 0 but for rounding is 0."""
    quantile = NormalDist().inv_cdf
    found = shares.map({share: quantile(share) for share in shares.unique()})
    return found.where(found.abs() >= 1e-6, 0.0)


def drought_months(records: DataFrame) -> DataFrame:
    """How dry the three months up to each month were, against the same season of the station's other years.

    A month counts if it and the two before it have precipitation on half of their days or more.  The index is the
    normal quantile of the month's rank by mean daily precipitation, so negative is dry; equal means share their rank.
    ``in_drought`` marks runs of dry months in a row that somewhere reach DROUGHT_INDEX.
    """
    rain, month_no = missing_to_null(F.col("precipitation")), F.year("date") * 12 + F.month("date") - 1
    months = (
        records.groupBy("station_id", month_no.alias("at"))
        .agg(F.count(rain).alias("n"), F.sum(rain).alias("total"), F.day(F.last_day(F.min("date"))).alias("n_days"))
        .where(F.col("n") * 2 >= F.col("n_days"))
    )
    three = Window.partitionBy("station_id").orderBy("at").rangeBetween(-2, 0)
    seasons = months.select(
        "station_id", "at", F.pmod("at", F.lit(12)).alias("month"), F.count(F.lit(1)).over(three).alias("n_months"),
        (F.sum("total").over(three) / F.sum("n").over(three)).alias("mean"),
    ).where("n_months = 3")
    same_month = Window.partitionBy("station_id", "month")
    equal = F.count(F.lit(1)).over(Window.partitionBy("station_id", "month", "mean"))
    rank = F.rank().over(same_month.orderBy("mean")) + (equal - 1) / 2
    ranked = seasons.select("*", ((rank - 0.44) / (F.count(F.lit(1)).over(same_month) + 0.12)).alias("share"))
    indexed = ranked.select("station_id", "at", "month", "mean", _normal_quantile("share").alias("drought_index"))
    dry = F.col("drought_index") < 0
    runs = indexed.withColumn("dry", dry).withColumn(
        "run", F.col("at") - F.row_number().over(Window.partitionBy("station_id", "dry").orderBy("at"))
    )
    least = F.min("drought_index").over(Window.partitionBy("station_id", "dry", "run"))
    return runs.select(
        "station_id", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("month") + 1).cast("int").alias("month"),
        (F.col("mean") / 10).alias("daily_precipitation"), "drought_index", (F.col("dry") & (least <= DROUGHT_INDEX)).alias("in_drought"),
    )


def periods(differences: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the parts that a series falls into where its mean shifts, by the standard normal homogeneity test."""
    out, todo = [], [(0, len(differences))]
    while todo:
        start, stop = todo.pop()
        own, n = differences[start:stop], stop - start
        k = np.arange(PART_MONTHS, n - PART_MONTHS + 1)
        if len(k) and np.ptp(own) > 1e-9:
            sums = np.cumsum((own - own.mean()) / own.std(ddof=1))
            test = sums[k - 1] ** 2 / k + (sums[-1] - sums[k - 1]) ** 2 / (n - k)
            if test.max() >= SHIFT_TEST:
                cut = start + int(k[np.argmax(test >= test.max() - 1e-9)])
                todo += [(cut, stop), (start, cut)]
                continue
        out.append((start, stop))
    return out


def homogeneous_periods(anomalies: DataFrame) -> DataFrame:
    """Each station's periods without a shift against the other stations, from ``monthly_anomalies``.

    Its maximum-temperature anomalies are compared with the mean of all other stations in the same month; months without
    another station are left out.  A relocation or a new instrument shows as a break between two periods.
    """
    months = anomalies.select(
        "station_id", F.make_date("year", "month", F.lit(1)).alias("month"), F.col("max_temp_anomaly").alias("anomaly")
    )
    everywhere = months.groupBy("month").agg(F.sum("anomaly").alias("total"), F.count(F.lit(1)).alias("n_stations"))
    others = (F.col("total") - F.col("anomaly")) / (F.col("n_stations") - 1)
    differences = months.join(everywhere.where("n_stations > 1"), "month").select(
        "station_id", "month", (F.col("anomaly") - others).alias("difference")
    )

    def split(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("month")
        month, difference = station["month"].to_numpy(), station["difference"].to_numpy()
        found = periods(difference)
        return pd.DataFrame({
            "station_id": station["station_id"].iloc[0],
            "first_month": [month[a] for a, _ in found],
            "last_month": [month[b - 1] for _, b in found],
            "n_months": [b - a for a, b in found],
            "mean_difference": [difference[a:b].mean() for a, b in found],
        })

    return differences.groupBy("station_id").applyInPandas(
        split, "station_id string, first_month date, last_month date, n_months bigint, mean_difference double"
    )
