"""Droughts, spells and breaks in a station's series against plain Python versions."""

import datetime as dt
import os
import random
from collections import defaultdict
from statistics import NormalDist, fmean, stdev

import numpy as np
import pytest

from dailywx import catalog
from dailywx.operators import seasons
from dailywx.schemas import RECORDS_SCHEMA
from replay import load


def _droughts(rows: list[dict]) -> dict:
    rain = defaultdict(list)
    for r in rows:
        if r["precipitation"] not in (None, -9999):
            rain[r["station_id"], r["date"].year * 12 + r["date"].month - 1].append(r["precipitation"])
    length = lambda at: (dt.date((at + 1) // 12, (at + 1) % 12 + 1, 1) - dt.date(at // 12, at % 12 + 1, 1)).days
    full = {k: v for k, v in rain.items() if 2 * len(v) >= length(k[1])}
    means = {(s, at): fmean(full[s, at - 2] + full[s, at - 1] + v) for (s, at), v in full.items() if {(s, at - 1), (s, at - 2)} <= full.keys()}
    index = {}
    for (s, at), own in means.items():
        others = [m for (t, x), m in means.items() if t == s and x % 12 == at % 12]
        rank = sum(m < own - 1e-9 for m in others) + (sum(abs(m - own) <= 1e-9 for m in others) + 1) / 2
        index[s, at] = NormalDist().inv_cdf((rank - 0.44) / (len(others) + 0.12))
    out = {}
    for s, at in index:
        run = []
        for step in (1, -1):
            x = at
            while index.get((s, x), 0) < -1e-6:
                run.append(index[s, x])
                x += step
        out[s, at // 12, at % 12 + 1] = (means[s, at] / 10, index[s, at], min(run, default=0) <= -1)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_droughts_match_ranking_by_hand(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in catalog.drought_months(spark, tables).collect()}
    expected = _droughts(load(tables, "stored_records"))
    assert found.keys() == expected.keys() and found
    for key, (mean, index, dry) in expected.items():
        assert found[key] == (pytest.approx(mean), pytest.approx(index, abs=1e-6), dry), key


def test_spells_reach_over_new_year_and_end_at_a_missing_day(spark):
    rows = [("A", dt.date(y, 1, 1) + dt.timedelta(days=n), 100, 50, 0) for y in range(2001, 2012) for n in range(-10, 10)]
    hot = {dt.date(2005, 12, 30) + dt.timedelta(days=n): 200 + n for n in (0, 1, 2, 3, 5, 6)}  # 4 January keeps its 100
    rows = [(s, d, hot.get(d, high), low, p) for s, d, high, low, p in rows]
    found = [tuple(r) for r in seasons.heat_and_cold_spells(spark.createDataFrame(rows, RECORDS_SCHEMA)).collect()]
    assert found == [("A", "hot", dt.date(2005, 12, 30), dt.date(2006, 1, 2), 4, 203)]


def _parts(values: list[float]) -> list[int]:
    n, best = len(values), (0.0, 0)
    if n >= 24 and max(values) - min(values) > 1e-9:
        mean, spread = fmean(values), stdev(values)
        z = [(v - mean) / spread for v in values]
        for k in range(12, n - 11):
            test = k * fmean(z[:k]) ** 2 + (n - k) * fmean(z[k:]) ** 2
            best = (test, k) if test > best[0] + 1e-9 else best
    return _parts(values[:best[1]]) + _parts(values[best[1]:]) if best[0] >= 10 else [n]


def test_periods_split_where_the_mean_shifts():
    made = random.Random(5)
    for shifts in ([0], [0, 3], [0, 2, -1, 4], [1, 1]):
        values = [made.gauss(s, 0.5) for s in shifts for _ in range(made.randrange(12, 60))]
        assert [b - a for a, b in seasons.periods(np.array(values))] == _parts(values)
    assert seasons.periods(np.array([1.0] * 50)) == [(0, 50)] and seasons.periods(np.zeros(3)) == [(0, 3)]


def test_a_relocated_station_breaks_and_the_months_stay_whole(spark, data_dir):
    month = lambda n: (2000 + n // 12, n % 12 + 1)
    rows = [(s, *month(n), (n % 5) / 10 + (4.0 if s == "A" and n >= 30 else 0.0)) for s in "ABC" for n in range(60)] + [("D", 1950, 1, 1.0)]
    anomalies = spark.createDataFrame(rows, "station_id string, year int, month int, max_temp_anomaly double")
    found = {(r.station_id, r.first_month, r.n_months): r.mean_difference for r in seasons.homogeneous_periods(anomalies).collect()}
    assert found["A", dt.date(2000, 1, 1), 30] == pytest.approx(0) and found["A", dt.date(2002, 7, 1), 30] == pytest.approx(4)
    assert {s for s, *_ in found} == {"A", "B", "C"}
    tables = os.path.join(data_dir, "sf0.001")
    whole = catalog.monthly_anomalies(spark, tables)
    shared = whole.groupBy("year", "month").count().where("count > 1").selectExpr("sum(count)").first()[0] or 0
    assert (catalog.homogeneous_periods(spark, tables).selectExpr("sum(n_months)").first()[0] or 0) == shared
