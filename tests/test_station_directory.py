"""The golden landing directory: real files on disk, judged and loaded."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from dailywx.operators import lookups
from dailywx.plans.store import RecordsTable
from dailywx.schemas import RECORDS_SCHEMA

# Made-up station files covering padding, signs, CRLF, blank and ragged lines,
# bad values, repeated and already stored dates, junk and an empty file.
GOLDEN = {
    "GOOD.txt": "19850101\t  100\t  -20\t   50\n19850102\t200\t40\t0\n19850103\t900\t-9999\t700\n"
    "19860101\t-9999\t-9999\t-09999\n19870101\t-15\t-35\t+5\n",
    "RAGGED.txt": "19850101\t10\t0\t1\r\n\r\n19850102\t10\t0\n19850103\t10\t0\t1\t9\n19850104\t10\t0\t\n\t19850105\t30\t10\t3\t",
    "BADINT.txt": "19850101\t1\t1\t1\n19850102\t1.5\t1\t1\nnever reached\n",
    "BADDATE.txt": "19850101\t1\t1\t1\n19850101\t1\t1\t1\n19850230\t1\t1\t1\n",
    "HOLE.txt": "19850101\t\t1\t1\n",
    "HEADER.txt": "date\tmax\tmin\tprcp\n19850101\t1\t1\t1\n",
    "DUP.txt": "19850101\t1\t1\t1\n19850101\t1\t1\t1\n19850102\t2\t2\t2\n",
    "OVERLAP.txt": "19850101\t99\t99\t99\n19850102\t30\t30\t30\n",
    "EXTEND.txt": "19850102\t30\t30\t30\n",
    "JUNK.txt": "19850101 1 1 1\n\n",
    "EMPTY.txt": "",
    "notes.csv": "19850101\t1\t1\t1\n",
    "sub/DEEP.txt": "19850101\t1\t1\t1\n",
}

EXPECTED = {
    "GOOD": ("loaded", 5),
    "RAGGED": ("loaded", 2),
    "BADINT": ("parse_error", 0),
    "BADDATE": ("parse_error", 0),
    "HOLE": ("parse_error", 0),
    "HEADER": ("parse_error", 0),
    "DUP": ("duplicate_key", 0),
    "OVERLAP": ("duplicate_key", 0),
    "EXTEND": ("loaded", 1),
    "JUNK": ("loaded", 0),
    "EMPTY": ("loaded", 0),
}


def _golden_dir():
    folder = tempfile.mkdtemp(prefix="dailywx-golden-")
    for name, text in GOLDEN.items():
        target = os.path.join(folder, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write(text)
    return folder


def _seed(spark):
    day = dt.date(1985, 1, 1)
    return spark.createDataFrame([("OVERLAP", day, 10, 10, 10), ("EXTEND", day, 10, 10, 10)], RECORDS_SCHEMA)


def test_paging_bounds_are_checked(spark):
    records = spark.createDataFrame([], RECORDS_SCHEMA)
    for kwargs in ({"page": 0}, {"page_size": 0}, {"page_size": 101}):
        try:
            lookups.query_records(records, **kwargs)
        except ValueError:
            continue
        raise AssertionError(f"{kwargs} accepted")


def test_record_lookups_restated(spark):
    day = dt.date(2025, 1, 1)
    one = spark.createDataFrame([("TEST001", day, None, None, None)], RECORDS_SCHEMA)
    assert [r.station_id for r in lookups.query_records(one).collect()] == ["TEST001"]
    ten = spark.createDataFrame([("TEST002", day + dt.timedelta(days=i), None, None, None) for i in range(10)], RECORDS_SCHEMA)
    assert lookups.query_records(ten, page_size=5).count() == 5
    two = spark.createDataFrame([("STATION_A", day, None, None, None), ("STATION_B", day, None, None, None)], RECORDS_SCHEMA)
    assert [r.station_id for r in lookups.query_records(two, station_id="STATION_A").collect()] == ["STATION_A"]
    stats = spark.createDataFrame([("TEST004", 1995, None, None, None), ("TEST004", 2005, None, None, None)],
                                  "station_id string, year int, avg_max_temp double, avg_min_temp double, total_precipitation double")
    assert [r.year for r in lookups.query_statistics(stats, year=1995).collect()] == [1995]
    assert lookups.query_statistics(stats.where(F.col("year") == 1995)).count() == 1
