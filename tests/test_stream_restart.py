"""The streaming ingest stopped between micro-batches and restarted.

The landing listing arrives as two listing files in a feed folder; the second
lands only after the first run has stopped.  The landing area is made up for
the test.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from dailywx.plans.store import RecordsTable
from dailywx.sources.tables import read_table
from dailywx.streaming.ingest import StreamIngest, listing_stream
from replay import replay

_FILES = pa.schema([("batch_id", pa.int64()), ("path", pa.string()), ("size_bytes", pa.int64()), ("landed_at", pa.timestamp("us"))])
_LINES = pa.schema([("batch_id", pa.int64()), ("path", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])


def _day(n):
    return (dt.date(2001, 1, 1) + dt.timedelta(days=n)).strftime("%Y%m%d")


def _tables():
    folder = tempfile.mkdtemp(prefix="dailywx-stream-")
    t0 = dt.datetime(2025, 6, 1)
    plan = [  # (batch, path, landed hour, days)
        (1, "A.txt", 1, range(0, 3)),
        (1, "B.txt", 2, range(0, 2)),
        (2, "A.txt", 30, range(2, 5)),   # overlaps A from batch 1
        (2, "C.txt", 31, range(0, 1)),
        (1, "D.txt", 40, range(0, 1)),   # lands late, after batch 2 files
        (3, "A.txt", 50, range(5, 7)),
    ]
    files, lines = [], []
    for b, path, hour, days in plan:
        files.append({"batch_id": b, "path": path, "size_bytes": 1, "landed_at": t0 + dt.timedelta(hours=hour)})
        for i, d in enumerate(days, 1):
            lines.append({"batch_id": b, "path": path, "line_no": i, "line": f"{_day(d)}\t1\t0\t2"})
    pq.write_table(pa.Table.from_pylist(files, schema=_FILES), os.path.join(folder, "landing_files.parquet"))
    pq.write_table(pa.Table.from_pylist(lines, schema=_LINES), os.path.join(folder, "landing_lines.parquet"))
    pq.write_table(pa.Table.from_pylist([{"batch_id": b, "landing_dir": f"d{b}", "opened_at": t0 + dt.timedelta(hours=24 * (b - 1))} for b in (1, 2, 3)],
                                        schema=pa.schema([("batch_id", pa.int64()), ("landing_dir", pa.string()), ("opened_at", pa.timestamp("us"))])),
                   os.path.join(folder, "landing_batches.parquet"))
    pq.write_table(pa.Table.from_pylist([], schema=pa.schema([("station_id", pa.string()), ("date", pa.date32()), ("max_temp", pa.int32()),
                                                            ("min_temp", pa.int32()), ("precipitation", pa.int32())])),
                   os.path.join(folder, "stored_records.parquet"))
    return folder, files


def test_stream_resumes_from_its_checkpoint(spark):
    tables, files = _tables()
    expected, records = replay(tables, order="landing")
    feed = tempfile.mkdtemp(prefix="dailywx-feed-")
    ordered = sorted(files, key=lambda f: (f["landed_at"], f["batch_id"], f["path"]))
    pq.write_table(pa.Table.from_pylist(ordered[:3], schema=_FILES), os.path.join(feed, "part-1.parquet"))

    root = tempfile.mkdtemp(prefix="dailywx-stream-run-")
    table = RecordsTable(spark, f"{root}/records", seed=read_table(spark, tables, "stored_records")).ensure()
    lines = read_table(spark, tables, "landing_lines")
    first = StreamIngest(spark, "feed", lines, table, f"{root}/reports")
    first.start(listing_stream(spark, feed), f"{root}/checkpoint").awaitTermination()
    assert first.outcomes().count() == 3

    pq.write_table(pa.Table.from_pylist(ordered[3:], schema=_FILES), os.path.join(feed, "part-2.parquet"))
    second = StreamIngest(spark, "feed", lines, table, f"{root}/reports")
    second.start(listing_stream(spark, feed), f"{root}/checkpoint").awaitTermination()

    got = {(r.batch_id, r.path): (r.station_id, r.status, r.n_records) for r in second.outcomes().collect()}
    assert got == expected
    stored = sorted(tuple(r) for r in table.records().collect())
    assert stored == sorted(records)

    # Re-running a micro-batch that already committed writes nothing new.
    listing = spark.read.parquet(os.path.join(feed, "part-1.parquet"))
    second.process(listing, 0)
    assert sorted(tuple(r) for r in table.records().collect()) == stored
