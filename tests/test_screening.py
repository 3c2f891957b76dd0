"""Quality control and climate results on made-up days."""

import datetime as dt

import pytest

from dailywx.operators import climate, screening
from dailywx.plans.screening import screen
from dailywx.schemas import RECORDS_SCHEMA

DAY = dt.date(2019, 12, 30)


def _records(spark, rows):
    """(station, days after 30 December 2019, maximum, minimum, precipitation)."""
    return spark.createDataFrame([(s, DAY + dt.timedelta(days=n), *v) for s, n, *v in rows], RECORDS_SCHEMA)


def test_gaps_cross_the_year_and_keep_stations_apart(spark):
    rows = [("A", n, None, None, None) for n in (0, 1, 4, 5, 7)] + [("a", 0, 1, 1, 1), ("a", 400, 1, 1, 1), ("B", 3, 1, 1, 1)]
    gaps = {(r.station_id, r.gap_start, r.gap_end, r.n_days) for r in climate.station_day_gaps(_records(spark, rows)).collect()}
    assert gaps == {
        ("A", dt.date(2020, 1, 1), dt.date(2020, 1, 2), 2), ("A", dt.date(2020, 1, 5), dt.date(2020, 1, 5), 1),
        ("a", dt.date(2019, 12, 31), dt.date(2021, 2, 1), 399),
    }


def test_spikes_over_the_whole_integer_range(spark):
    low, high = -(2**31), 2**31 - 1
    rows = [
        ("A", 0, low, 100, 0), ("A", 1, high, 350, 1000), ("A", 2, low, 101, 0),  # 350 is above 101 by 249 only
        ("B", 0, 0, 0, 0), ("B", 1, -250, -9999, 5), ("B", 2, 0, 0, None), ("B", 4, 900, 0, 0),
    ]
    found = {(r.station_id, r.measure, r.value, r.previous_value, r.next_value) for r in screening.spike_days(_records(spark, rows)).collect()}
    assert found == {("A", "max_temp", high, low, low), ("A", "precipitation", 1000, 0, 0), ("B", "max_temp", -250, 0, 0)}


def test_screening_keeps_every_row_and_says_what_went(spark, tmp_path):
    rows = [("A", 0, 100, 50, 0), ("A", 1, 700, 50, -3), ("A", 2, 100, 50, -9999), ("A", 4, 10, 20, 7), ("A", 6, None, 601, None)]
    cleaned, quarantine = screen(_records(spark, rows), str(tmp_path / "screened"))
    assert [tuple(r)[2:] for r in cleaned.orderBy("date").collect()] == [
        (100, 50, 0, 0), (None, 50, None, 2), (100, 50, None, 0), (None, None, 7, 2), (None, None, None, 1),
    ]
    assert {(r.date.day, r.measure, r.value, tuple(r.checks)) for r in quarantine.collect()} == {
        (31, "max_temp", 700, ("spike", "out_of_range")), (31, "precipitation", -3, ("negative",)),
        (3, "max_temp", 10, ("min_above_max",)), (3, "min_temp", 20, ("min_above_max",)), (5, "min_temp", 601, ("out_of_range",)),
    }


def test_a_constant_added_to_all_temperatures_leaves_the_trend(spark):
    rows = [("A", 31 * n, 100 + n, 40 - 2 * n, 0) for n in range(40)] + [("B", 3, 1, 1, 1)]
    plain = climate.monthly_anomalies(_records(spark, rows))
    shifted = climate.monthly_anomalies(_records(spark, [(s, n, a + 77, b + 77, p) for s, n, a, b, p in rows]))
    one, other = (climate.temperature_trends(x).collect() for x in (plain, shifted))
    assert [r.station_id for r in one] == ["A"] and one[0].n_months == 40
    assert tuple(one[0])[4:] == pytest.approx(tuple(other[0])[4:])
    assert one[0].trend_max_temp > 0 > one[0].trend_min_temp
    assert {r.max_temp_anomaly for r in plain.where("station_id = 'B'").collect()} == {0}
