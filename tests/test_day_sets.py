"""Day sets against plain dates, and how much one task of a job gets to do, on tables made up for the test."""

import datetime as dt
import re

import pyarrow as pa
from pyspark.sql import functions as F

from dailywx.functions import values
from dailywx.functions.days import block_of, dates_in, day_bit
from dailywx.functions.values import parse_compact_date, parse_int32
from dailywx.operators import admission
from dailywx.operators.lines import stage_columns
from dailywx.plans import store
from dailywx.plans.ingest import classified_lines, stage_lines
from dailywx.sources.tables import Landing
from dailywx.schemas import LANDING_BATCHES_SCHEMA, LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA, MEASURES

T0 = dt.datetime(2025, 1, 1)


def _landing(spark, files):
    """``files``: the days (as yyyyMMdd) of each (batch, path)."""
    lines = [(b, p, i, f"{day}\t1\t1\t1") for (b, p), days in files.items() for i, day in enumerate(days, 1)]
    return Landing(
        spark.createDataFrame([(b, f"d{b}", T0) for b in {b for b, _ in files}], LANDING_BATCHES_SCHEMA),
        spark.createDataFrame([(b, p, 1, T0) for b, p in files], LANDING_FILES_SCHEMA),
        spark.createDataFrame(lines, LANDING_LINES_SCHEMA),
    )


def test_sets_hold_every_date(spark):
    dates = [dt.date(1, 1, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 3, 5), dt.date(1970, 3, 6), dt.date(9999, 12, 31)]
    sets = spark.createDataFrame([(d,) for d in dates * 2], "date date").groupBy(block_of(F.col("date")).alias("block")).agg(
        F.bit_or(day_bit(F.col("date"))).alias("days")
    )
    found = sets.select(F.explode(dates_in(F.col("block"), F.col("days"))).alias("date")).collect()
    assert sorted(r.date for r in found) == dates


def test_repeats_and_stored_days_are_counted_by_date(spark):
    landing = _landing(spark, {(1, "A.txt"): ["20200101", "20200102", "20200102", "20200102", "20210101", "20210101"], (1, "B.txt"): ["20200101", "20200102"]})
    staged = stage_lines(landing)
    days = admission.file_days(staged)
    assert [(r.path, r.n_repeated_dates) for r in admission.duplicate_date_files(staged, days).collect()] == [("A.txt", 2)]
    stored = spark.createDataFrame([("B", dt.date(2020, 1, 2)), ("B", dt.date(2020, 1, 2)), ("B", dt.date(2020, 1, 3))], "station_id string, date date")
    assert [(r.path, r.n_stored_days, r.n_new_days) for r in admission.already_loaded_files(days, stored).collect()] == [("B.txt", 1, 1)]


def test_a_stage_has_no_file_for_each_batch(spark, tmp_path):
    landing = _landing(spark, {(b, "A.txt"): ["20200101"] for b in range(40)})
    folder = tmp_path / "stage"
    lines = landing.lines.coalesce(1)
    assert stage_lines(Landing(landing.batches, landing.files, lines), str(folder)).count() == 40
    assert len(list(folder.rglob("*.parquet"))) < 40


def test_unusual_fields_parse_as_before(spark):
    ints = {"7": 7, "+007": 7, "-09999": -9999, " 7 ": 7, "": None, "+": None, "+-7": None, "1.5": None, "7\x01": None, "2147483648": None, "٧": None}
    dates = {"20200229": dt.date(2020, 2, 29), "20210229": None, "-1234567": None, "00010101": dt.date(1, 1, 1), "00000101": None, "2020010": None, " 2020010": None, "2020010a": None}
    rows = spark.createDataFrame([(k,) for k in [*ints, *dates]], "t string").select("t", parse_int32(F.col("t")).alias("i"), parse_compact_date(F.col("t")).alias("d")).collect()
    assert {r.t: r.i for r in rows if r.t in ints} == ints
    assert {r.t: r.d for r in rows if r.t in dates} == dates


def test_plain_and_padded_fields_parse_by_value(spark):
    ints = {"  227": 227, "227  ": 227, " -64": -64, "-0": 0, "00": 0, "+178": 178, "\t5 ": 5, " 12.5": None, "1e3": None, "2 7": None, "-2147483648": -2147483648}
    dates = {"99991231": dt.date(9999, 12, 31), "10000101": dt.date(1000, 1, 1), "09991231": dt.date(999, 12, 31), "20201301": None, "20200100": None, "20200431": None, "+2020010": None, "2020010.": None}
    rows = spark.createDataFrame([(k,) for k in [*ints, *dates]], "t string").select("t", parse_int32(F.col("t")).alias("i"), parse_compact_date(F.col("t")).alias("d")).collect()
    assert {r.t: r.i for r in rows if r.t in ints} == ints
    assert {r.t: r.d for r in rows if r.t in dates} == dates


def test_repeated_measures_are_parsed_once(monkeypatch):
    parsed, extract = [], values.pc.extract_regex
    monkeypatch.setattr(values.pc, "extract_regex", lambda texts, pattern: parsed.append(len(texts)) or extract(texts, pattern))
    assert parse_int32.func(pa.array(["-5", None, " 7", "x"] * 100)).to_pylist() == [-5, None, 7, None] * 100
    assert parsed == [3]


def test_a_large_load_is_sorted_in_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_FILE", 100)
    table = store.RecordsTable(spark, str(tmp_path / "records")).ensure()
    rows = spark.range(1000).select(F.lit("A").alias("station_id"), F.date_from_unix_date(F.col("id").cast("int")).alias("date"), *[F.lit(1).alias(c) for c in MEASURES])
    table.append(rows, spark.createDataFrame([(1, 1000), (2, 0)], "batch_id long, n_records long"))
    assert table.records().count() == 1000 and table.committed_batches().count() == 2
    assert len(list((tmp_path / "records" / "loads").glob("load_id=*/*.parquet"))) > 5


def test_the_line_parse_makes_no_long_generated_method(spark, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # a plan shows its code only when it is final
    try:
        stage_columns(classified_lines(_landing(spark, {(1, "A.txt"): ["20200101"]}))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 3000, sizes
