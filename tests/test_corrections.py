"""Corrections by re-delivered files, on made-up deliveries, and tables that keep untouched years as they are."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from dailywx.operators.rollups import upsert_statistics
from dailywx.plans.corrections import extend_history, latest_records, merge_corrected_files
from dailywx.plans.store import CorrectedRecordsTable, HistoryTable, StatisticsTable
from dailywx.schemas import LANDING_BATCHES_SCHEMA, LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA, RECORDS_SCHEMA, STATISTICS_SCHEMA
from dailywx.sources.tables import Landing

OPENED = dt.datetime(2025, 6, 1)
# Batch 5 opens first, then 3 and 4 at the same time.
FILES = {
    (5, "A.txt"): ["20010101\t1\t1\t1", "20010102\t2\t2\t2"],
    (3, "A.txt"): ["20010101\t-9999\t1\t1", "20030101\t7\t7\t7"],
    (4, "A.txt"): ["20010101\t-9999\t1\t1"],
    (4, "B.txt"): ["20010101\t9\t9\t9", "20010101\t9\t9\t9"],  # a date twice
    (4, "C.txt"): ["20010101\t9\t9\t9", "20010102\tx\t9\t9"],  # a bad value
}


def _landing(spark, *batches: int) -> Landing:
    files = [k for k in FILES if k[0] in batches]
    lines = [(*k, n, text) for k in files for n, text in enumerate(FILES[k], 1)]
    return Landing(
        spark.createDataFrame([(b, "", OPENED + dt.timedelta(days=b < 5)) for b in batches], LANDING_BATCHES_SCHEMA),
        spark.createDataFrame([(*k, 1, OPENED) for k in files], LANDING_FILES_SCHEMA),
        spark.createDataFrame(lines, LANDING_LINES_SCHEMA),
    )


def _seed(spark):
    return spark.createDataFrame([("A", dt.date(2001, 1, 1), 1, 1, -9999), ("Z", dt.date(1999, 1, 1), 0, 0, 0)], RECORDS_SCHEMA)


def _rows(table) -> set:
    return {(r.station_id, r.date.year, r.date.day, r.max_temp, r.precipitation, r.source_batch_id) for r in table.current().collect()}


def _files(table) -> set:
    return {os.path.join(d, f) for d, _, names in os.walk(table.versions_path) for f in names}


@pytest.mark.parametrize("runs", [[(5, 3, 4)], [(5,), (3, 4)], [(3, 4), (5,)], [(4,), (3,), (5,), (3, 5)]])
def test_the_latest_batch_wins_in_whatever_order_runs_come(spark, tmp_path, runs):
    table = CorrectedRecordsTable(spark, str(tmp_path / "records"), seed=_seed(spark))
    for batches in runs:
        merge_corrected_files(_landing(spark, *batches), table)
    expected = {("A", 2001, 1, None, 1, 4), ("A", 2001, 2, 2, 2, 5), ("A", 2003, 1, 7, 7, 3), ("Z", 1999, 1, 0, 0, None)}
    assert _rows(table) == expected
    merge_corrected_files(_landing(spark, 5, 3, 4), table)
    assert _rows(table) == expected


def test_history_has_each_change_once(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "history"), seed=_seed(spark))
    for batches in [(5,), (3, 4), (5, 3, 4)]:
        extend_history(_landing(spark, *batches), table)
        rows = [(r.version, r.max_temp, r.precipitation, r.from_batch_id, r.to_batch_id)
                for r in table.current().where("station_id = 'A' AND date = '2001-01-01'").orderBy("version").collect()]
        assert rows[:2] == [(1, 1, -9999, None, 5), (2, 1, 1, 5, None if batches == (5,) else 3)]
    assert rows[2:] == [(3, None, 1, 3, None)]
    assert table.current().count() == 6


def test_a_refresh_leaves_the_files_of_other_years(spark, tmp_path):
    stats = lambda *rows: spark.createDataFrame([(s, y, v, v, v) for s, y, v in rows], STATISTICS_SCHEMA)
    table = StatisticsTable(spark, str(tmp_path / "statistics"), seed=stats(("A", 1990, 1.0), ("A", 1991, 1.0))).ensure()
    table.update(stats(("A", 1991, 2.0), ("B", 1992, 2.0)), upsert_statistics)
    before = _files(table)
    table.update(stats(("C", 1992, 3.0)), upsert_statistics)
    assert before < _files(table) and all("of_year=1992" in f or "_SUCCESS" in f for f in _files(table) - before)
    assert {(r.station_id, r.year, r.avg_max_temp) for r in table.current().collect()} == {
        ("A", 1990, 1.0), ("A", 1991, 2.0), ("B", 1992, 2.0), ("C", 1992, 3.0),
    }
    table.update(stats(), upsert_statistics)
    assert table.current([1992]).count() == 2


def test_a_change_is_merged_once(spark, tmp_path):
    merged = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(station_id):
        merged.add(1)
        return station_id

    table = StatisticsTable(spark, str(tmp_path / "statistics")).ensure()
    changes = spark.createDataFrame([("A", 1990 + i, 1.0, 1.0, 1.0) for i in range(20)], STATISTICS_SCHEMA)
    table.update(changes, lambda stored, new: new.withColumn("station_id", counted("station_id")))
    assert table.current().count() == merged.value == 20


def test_the_latest_records_take_one_sort(spark, tmp_path, capsys):
    stored = CorrectedRecordsTable(spark, str(tmp_path / "records"), seed=_seed(spark)).ensure().current()
    latest_records(stored, stored).explain()
    assert len(re.findall(r"\bSort \[", capsys.readouterr().out)) == 1
