"""Quality control of single daily values.

A measure counts as missing if it is null or holds the ``-9999`` marker.  Every check judges the values as they are
stored, so the order of the checks doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailywx.functions.values import missing_to_null
from dailywx.schemas import MEASURES

#: The least jump from both neighbouring days that makes a value a spike, in stored units (25 degC, 100 mm).
SPIKE_JUMPS = {"max_temp": 250, "min_temp": 250, "precipitation": 1000}
#: Temperatures outside of this range don't occur on Earth (-90 to 60 degC, in tenths).
TEMPERATURE_RANGE = (-900, 600)

SPIKE, OUT_OF_RANGE, NEGATIVE, MIN_ABOVE_MAX = "spike", "out_of_range", "negative", "min_above_max"


def _with_neighbours(records: DataFrame) -> DataFrame:
    """Each record with its present values and those of the calendar days before and after, as a struct per measure."""
    days = Window.partitionBy("station_id").orderBy("date")

    def beside(measure: str, step: int) -> Column:
        value = F.lag(missing_to_null(F.col(measure)), step).over(days)
        return F.when(F.date_diff("date", F.lag("date", step).over(days)) == step, value)

    return records.select(
        *records.columns,
        *[
            F.struct(
                missing_to_null(F.col(m)).alias("value"), beside(m, 1).alias("previous_value"), beside(m, -1).alias("next_value")
            ).alias(f"_{m}")
            for m in MEASURES
        ],
    )


def _is_spike(measure: str) -> Column:
    """The value is above both neighbours, or below both, by the measure's jump at least; false if one is missing."""
    value, before, after = (F.col(f"_{measure}.{c}").cast("bigint") for c in ("value", "previous_value", "next_value"))
    jump = SPIKE_JUMPS[measure]
    above = (value - before >= jump) & (value - after >= jump)
    below = (before - value >= jump) & (after - value >= jump)
    return F.coalesce(above | below, F.lit(False))


def spike_days(records: DataFrame) -> DataFrame:
    """Values that jump implausibly from the same station's day before and day after.

    One row per value: station_id, date, measure, value, previous_value, next_value, all unscaled.  A value without
    both neighbours isn't judged.
    """
    spikes = F.array(*[
        F.when(_is_spike(m), F.struct(
            F.lit(m).alias("measure"), *[F.col(f"_{m}.{c}").alias(c) for c in ("value", "previous_value", "next_value")]
        ))
        for m in MEASURES
    ])
    found = _with_neighbours(records).select("station_id", "date", F.explode(F.array_compact(spikes)).alias("spike"))
    return found.select("station_id", "date", "spike.*")


def screen_records(records: DataFrame) -> DataFrame:
    """Every record without its implausible values, and what was taken out.

    A value is withdrawn (null) if it is a spike, a temperature out of range, a negative precipitation, or one of the
    two temperatures of a day whose minimum is above its maximum.  Missing values come out as null; all others stay.
    Returns station_id, date, the three measures and ``withdrawn``, an array of (measure, value, checks).
    """
    low, high = TEMPERATURE_RANGE
    inverted = F.coalesce(F.col("_min_temp.value") > F.col("_max_temp.value"), F.lit(False))

    def failed(measure: str) -> Column:
        value = F.col(f"_{measure}.value")
        if measure == "precipitation":
            others = [F.when(value < 0, F.lit(NEGATIVE))]
        else:
            others = [F.when(~value.between(low, high), F.lit(OUT_OF_RANGE)), F.when(inverted, F.lit(MIN_ABOVE_MAX))]
        return F.array_compact(F.array(F.when(_is_spike(measure), F.lit(SPIKE)), *others))

    judged = _with_neighbours(records).select("*", *[failed(m).alias(f"_failed_{m}") for m in MEASURES])
    withdrawn = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_{m}.value").alias("value"), F.col(f"_failed_{m}").alias("checks"))
        for m in MEASURES
    ])
    return judged.select(
        "station_id", "date",
        *[F.when(F.size(f"_failed_{m}") == 0, F.col(f"_{m}.value")).alias(m) for m in MEASURES],
        F.filter(withdrawn, lambda w: F.size(w["checks"]) > 0).alias("withdrawn"),
    )
