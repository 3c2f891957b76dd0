"""Withdrawing a batch against a replay in which it never arrives."""

import datetime as dt
import os

import pytest

from dailywx import catalog
from dailywx.plans.ingest import ingest
from dailywx.plans.store import RecordsTable
from dailywx.plans.withdrawal import withdraw_batch
from dailywx.schemas import LANDING_BATCHES_SCHEMA, LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA, RECORDS_SCHEMA
from dailywx.sources.tables import Landing
from replay import load, replay


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_match_a_replay_without_the_batch(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    first = min(load(tables, "landing_batches"), key=lambda b: (b["opened_at"], b["batch_id"]))["batch_id"]
    before, after = ({r[:2]: r[2:] for r in replay(tables, without=x)[1]} for x in (None, first))
    expected = {(*k, "removed", None, None, None) for k in before.keys() - after.keys()}
    expected |= {(*k, "added" if k not in before else "changed", *v) for k, v in after.items() if before.get(k) != v}
    found = catalog.withdraw_first_batch(spark, tables)
    assert expected and {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_later_files_load_and_keep_out_others(spark, tmp_path):
    day = lambda n: f"2001010{n}\t{n}\t{n}\t{n}"
    # Batch 2 is kept out by batch 1, and without it keeps out batch 3.  Station B has nothing to do with batch 1.
    files = {(1, "A.txt"): [day(1)], (2, "A.txt"): [day(1), day(2)], (3, "A.txt"): [day(2), day(3)], (3, "B.txt"): [day(4)]}
    opened = dt.datetime(2025, 6, 1)
    landing = Landing(
        spark.createDataFrame([(b, "", opened + dt.timedelta(days=b)) for b in (1, 2, 3)], LANDING_BATCHES_SCHEMA),
        spark.createDataFrame([(*k, 1, opened) for k in files], LANDING_FILES_SCHEMA),
        spark.createDataFrame([(*k, n, text) for k, own in files.items() for n, text in enumerate(own, 1)], LANDING_LINES_SCHEMA),
    )
    seed = spark.createDataFrame([("A", dt.date(1999, 1, 1), 0, 0, 0)], RECORDS_SCHEMA)
    table = RecordsTable(spark, f"{tmp_path}/records", seed=seed)
    outcomes = ingest(spark, landing, table, f"{tmp_path}/reports").outcomes()
    days = lambda df: {(r.station_id, r.date.year, r.date.day) for r in df.collect()}
    assert days(table.records()) == {("A", 1999, 1), ("A", 2001, 1), ("A", 2001, 2), ("A", 2001, 3), ("B", 2001, 4)}
    corrected, changes = withdraw_batch(landing, table, outcomes, 1, f"{tmp_path}/without-1")
    assert [(r.date.day, r.change) for r in changes.collect()] == [(3, "removed")]
    assert days(corrected.current()) == {("A", 1999, 1), ("A", 2001, 1), ("A", 2001, 2), ("B", 2001, 4)}
    corrected, changes = withdraw_batch(landing, table, outcomes, 2, f"{tmp_path}/without-2")
    assert changes.count() == 0 and days(corrected.current()) == days(table.records())
    corrected, changes = withdraw_batch(landing, table, outcomes, 3, f"{tmp_path}/without-3")
    assert {r.change for r in changes.collect()} == {"removed"} and days(corrected.current()) == {("A", 1999, 1), ("A", 2001, 1)}
