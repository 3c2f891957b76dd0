"""The traffic monitor on a made-up request log that arrives in parts."""

import datetime as dt

from dailywx.streaming.traffic import TrafficMonitor

SCHEMA = ("request_id bigint, endpoint string, station_id string, date string, year string, page string, page_size string, "
          "requested_at timestamp_ntz")


def _log(spark, folder, requests):
    rows = [(i, path, None, None, None, page, None, dt.datetime(2025, 1, day, 23, 59)) for i, path, page, day in requests]
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(folder)


def _counts(monitor):
    return {(r.day.day, r.endpoint, r.status): r.n_requests for r in monitor.traffic().collect()}


def test_restarts_and_late_copies_count_no_request_twice(spark, tmp_path):
    log, folder = str(tmp_path / "log"), str(tmp_path / "traffic")
    _log(spark, log, [(1, "/api/weather", None, 9), (1, "/api/weather", None, 9), (2, "/api/weather", "0", 9), (3, "/x/", None, 8)])
    first = TrafficMonitor(spark, folder)
    assert _counts(first) == {}
    first.start(spark.readStream.schema(SCHEMA).parquet(log)).awaitTermination()
    expected = {(9, "/api/weather", 200): 1, (9, "/api/weather", 422): 1, (8, "/x/", 404): 1}
    assert _counts(first) == expected

    _log(spark, log, [(1, "/api/weather", None, 9), (4, "/x/", None, 1), (5, "/x/", None, 8)])  # a copy, and late ones
    for _ in range(2):
        again = TrafficMonitor(spark, folder)
        again.start(spark.readStream.schema(SCHEMA).parquet(log)).awaitTermination()
        assert _counts(again) == expected | {(1, "/x/", 404): 1, (8, "/x/", 404): 2}


def test_counts_of_a_repeated_micro_batch_are_replaced(spark, tmp_path):
    _log(spark, str(tmp_path / "log"), [(1, "/", None, 9), (2, "/", None, 9)])
    monitor = TrafficMonitor(spark, str(tmp_path / "traffic"))
    requests = spark.read.parquet(str(tmp_path / "log"))
    for epoch in (0, 0, 1):
        monitor._add(requests, epoch)
    assert _counts(monitor) == {(9, "/", 200): 4}
