"""Re-delivery chains across many batches, against the sequential replay.

The landing area is made up for the test: one station re-delivered in five
batches with overlapping date ranges, so that admission depends on which
earlier files were themselves admitted.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from dailywx import catalog
from replay import replay


def _day(n):
    return (dt.date(2000, 1, 1) + dt.timedelta(days=n)).strftime("%Y%m%d")


def _write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


def _make_tables():
    folder = tempfile.mkdtemp(prefix="dailywx-chain-")
    t0 = dt.datetime(2025, 1, 1)
    batches = [{"batch_id": b, "landing_dir": f"d{b}", "opened_at": t0 + dt.timedelta(days=b)} for b in range(1, 6)]
    # Station A: b1 days 0-2, b2 days 2-3 (blocked by b1), b3 days 3-4 (free once b2 is out),
    # b4 day 4 (blocked by b3), b5 days 9-10 (new).  Station B repeats one stored day in b1 and
    # loads in b2.  Station C gives a bad value in b1 and loads in b3.
    deliveries = {
        1: {"A": range(0, 3), "B": range(0, 2), "C": None},
        2: {"A": range(2, 4), "B": range(5, 6)},
        3: {"A": range(3, 5), "C": range(0, 2)},
        4: {"A": range(4, 5)},
        5: {"A": range(9, 11), "B": range(5, 6)},
    }
    files, lines = [], []
    for b, stations in deliveries.items():
        for station, days in stations.items():
            path = f"{station}.txt"
            files.append({"batch_id": b, "path": path, "size_bytes": 10, "landed_at": t0 + dt.timedelta(days=b, hours=1)})
            text = [f"{_day(d)}\t10\t5\t1" for d in days] if days is not None else ["20000101\t1.5\t1\t1"]
            for i, line in enumerate(text, 1):
                lines.append({"batch_id": b, "path": path, "line_no": i, "line": line})
    stored = [{"station_id": "B", "date": dt.date(2000, 1, 1), "max_temp": 1, "min_temp": 1, "precipitation": 1}]
    _write(folder, "landing_batches", batches, pa.schema([("batch_id", pa.int64()), ("landing_dir", pa.string()), ("opened_at", pa.timestamp("us"))]))
    _write(folder, "landing_files", files, pa.schema([("batch_id", pa.int64()), ("path", pa.string()), ("size_bytes", pa.int64()), ("landed_at", pa.timestamp("us"))]))
    _write(folder, "landing_lines", lines, pa.schema([("batch_id", pa.int64()), ("path", pa.string()), ("line_no", pa.int32()), ("line", pa.string())]))
    _write(folder, "stored_records", stored, pa.schema([("station_id", pa.string()), ("date", pa.date32()), ("max_temp", pa.int32()), ("min_temp", pa.int32()), ("precipitation", pa.int32())]))
    return folder


def test_chains_resolve_like_a_sequential_run(spark):
    folder = _make_tables()
    expected, _ = replay(folder, order="batch")
    got = {(r.batch_id, r.path): (r.station_id, r.status, r.n_records) for r in catalog.ingest_station_files(spark, folder).collect()}
    assert got == expected
    status = {k: v[1] for k, v in got.items()}
    assert status[(1, "A.txt")] == "loaded"
    assert status[(2, "A.txt")] == "duplicate_key"
    assert status[(3, "A.txt")] == "loaded"
    assert status[(4, "A.txt")] == "duplicate_key"
    assert status[(5, "A.txt")] == "loaded"
    assert status[(1, "B.txt")] == "duplicate_key"
    assert status[(2, "B.txt")] == "loaded"
    assert status[(5, "B.txt")] == "duplicate_key"
    assert status[(1, "C.txt")] == "parse_error"
    assert status[(3, "C.txt")] == "loaded"
