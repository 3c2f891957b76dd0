"""In-order ingest jobs against a sequential Python replay of the same rules."""

import os

import pytest

from dailywx import catalog
from replay import replay

SCALES = ["sf0.001", "sf0.01", "odd"]


def _outcome_map(df):
    return {(r.batch_id, r.path): (r.station_id, r.status, r.n_records) for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_batch_ingest_matches_replay(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    expected, _ = replay(tables, order="batch")
    assert _outcome_map(catalog.ingest_station_files(spark, tables)) == expected


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_stream_ingest_matches_landing_order_replay(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    expected, _ = replay(tables, order="landing")
    assert _outcome_map(catalog.stream_ingest_station_files(spark, tables)) == expected
    assert _outcome_map(catalog.stream_ingest_restart(spark, tables)) == expected


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_resume_after_stop_stores_what_an_uninterrupted_run_stores(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    _, records = replay(tables, order="batch")
    got = catalog.ingest_resume_after_stop(spark, tables)
    rows = sorted(tuple(r) for r in got.select("station_id", "date", "max_temp", "min_temp", "precipitation").collect())
    assert rows == sorted(records)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_rerun_adds_nothing(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    first, records = replay(tables, order="batch")
    rows = [dict(zip(["station_id", "date", "max_temp", "min_temp", "precipitation"], r)) for r in records]
    second, after = replay(tables, order="batch", store_rows=rows)
    assert sorted(after) == sorted(records)
    got = _outcome_map(catalog.ingest_rerun(spark, tables))
    assert got == second
    assert all(n == 0 for _, _, n in got.values())
    for key, (_, status, _) in got.items():
        if first[key][1] == "parse_error":
            assert status == "parse_error"
