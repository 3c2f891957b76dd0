"""Runs with nothing to load end quietly; the landing areas are made up for the tests."""

import datetime as dt

import pytest

from dailywx import catalog
from dailywx.operators.lookups import query_records
from dailywx.plans import ingest as plan
from dailywx.plans.store import RecordsTable
from dailywx.schemas import LANDING_BATCHES_SCHEMA, LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA, RECORDS_SCHEMA
from dailywx.sources.tables import Landing

DAY = dt.datetime(2025, 6, 1)


@pytest.fixture
def tables(spark, tmp_path):
    def write(files):
        """One batch of (path, line) files, and a listing in two parts."""
        folder = str(tmp_path / "tables")
        listing = [(1, path, 1, DAY + dt.timedelta(hours=i)) for i, (path, _) in enumerate(files)]
        text = [(1, path, 1, line) for path, line in files]
        spark.createDataFrame([(1, "d1", DAY)], LANDING_BATCHES_SCHEMA).write.parquet(f"{folder}/landing_batches.parquet")
        spark.createDataFrame(listing, LANDING_FILES_SCHEMA).repartition(2).write.parquet(f"{folder}/landing_files.parquet")
        spark.createDataFrame(text, LANDING_LINES_SCHEMA).write.parquet(f"{folder}/landing_lines.parquet")
        spark.createDataFrame([], RECORDS_SCHEMA).write.parquet(f"{folder}/stored_records.parquet")
        return folder

    return write


def test_no_station_file(spark, tables):
    folder = tables([("notes.csv", "x")])
    assert catalog.ingest_station_files(spark, folder).count() == 0
    assert catalog.quarantine_rejected_files(spark, folder).count() == 0
    assert catalog.stream_ingest_station_files(spark, folder).count() == 0
    totals = catalog.sequential_ingest_summary(spark, folder).first().asDict()
    assert {v for k, v in totals.items() if k in ("files_found", "files_processed", "records_ingested")} == {0}


def test_one_batch_and_a_run_after_it(spark, tables, tmp_path):
    folder = tables([("A.txt", "20010101\t1\t0\t2"), ("B.txt", "20010101\t1\t0\t2")])
    assert catalog.ingest_resume_after_stop(spark, folder).count() == 2
    streamed = catalog.stream_ingest_station_files(spark, folder)
    assert sorted(r.status for r in streamed.collect()) == ["loaded", "loaded"]
    quarantine = catalog.quarantine_rejected_files(spark, folder)
    assert quarantine.count() == 0 and dict(quarantine.dtypes)["batch_id"] == "bigint"

    land = Landing(*(spark.read.parquet(f"{folder}/landing_{t}.parquet") for t in ("batches", "files", "lines")))
    table = RecordsTable(spark, str(tmp_path / "records"))
    assert plan.ingest(spark, land, table, str(tmp_path / "reports")).outcomes().count() == 2
    assert plan.ingest(spark, land, table, str(tmp_path / "reports")).outcomes().count() == 0
    assert table.records().count() == 2


def test_pages_at_any_depth(spark):
    rows = [(f"S{i % 3}", dt.date(2001, 1, 1 + i // 3), i, 0, 0) for i in range(30)]
    records = spark.createDataFrame(rows, RECORDS_SCHEMA)
    seen = [[(r.position, r.station_id, r.date) for r in query_records(records, page=p, page_size=7).collect()] for p in range(1, 7)]
    wanted = sorted((r[0], r[1]) for r in rows)
    assert [x[1:] for page in seen for x in sorted(page)] == wanted
    assert [len(page) for page in seen] == [7, 7, 7, 7, 2, 0]
    assert query_records(records, page=30_000_000, page_size=100).count() == 0
