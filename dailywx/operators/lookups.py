"""Filtered, paged lookups over the records and statistics tables.

Filters are ANDed and optional: an absent or empty station id, an absent or
empty date and a year of 0 apply no filter.  Station ids match exactly (case
and spaces count).  A date filters only when written exactly ``YYYY-MM-DD``
and real; any other text matches nothing and is not an error.  Pages follow
the table key order, skip ``(page - 1) * page_size`` rows and return
``page_size``, numbered from 1.  ``page`` must be at least 1 and
``page_size`` between 1 and 100.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailywx.schemas import RECORD_COLUMNS, RECORD_KEY, STATISTICS_COLUMNS, STATISTICS_KEY

MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 10

_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def check_paging(page: int, page_size: int) -> None:
    """Reject out-of-range paging before any work starts."""
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}, got {page_size}")


def parse_iso_date(text: str) -> _dt.date | None:
    """The day written exactly as ``YYYY-MM-DD``, or None."""
    if not _ISO_DATE.fullmatch(text):
        return None
    try:
        return _dt.date.fromisoformat(text)
    except ValueError:
        return None


def page_of(df: DataFrame, order: list[str], page: int, page_size: int) -> DataFrame:
    """One page in ``order``, with a 1-based ``position``.

    Row counts per station (the first column of ``order``) tell which stations
    hold the page; only their rows are sorted and numbered.  So a page costs the
    same at any depth, and one past the end is empty.
    """
    offset = (page - 1) * page_size
    station, *rest = order
    counts = df.groupBy(station).agg(F.count(F.lit(1)).alias("_n"))
    after = F.sum("_n").over(Window.orderBy(station).rowsBetween(Window.unboundedPreceding, 0))
    holding = counts.select(station, "_n", after.alias("_after")).where(
        (F.col("_after") > offset) & (F.col("_after") - F.col("_n") < offset + page_size)
    )
    rank = F.row_number().over(Window.partitionBy(station).orderBy(*rest)) + F.col("_after") - F.col("_n") - offset
    numbered = df.join(holding, station).select(rank.cast("bigint").alias("position"), *df.columns)
    return numbered.where(F.col("position").between(1, page_size)).withColumn("position", F.col("position").cast("int"))


def query_records(records: DataFrame, station_id: str | None = None, date: str | None = None,
                  page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """A page of daily records, raw and unscaled, ordered by (station_id, date)."""
    check_paging(page, page_size)
    df = records.select(*RECORD_COLUMNS)
    if station_id:
        df = df.where(F.col("station_id") == F.lit(station_id))
    if date:
        day = parse_iso_date(date)
        df = df.where(F.col("date") == F.lit(day)) if day is not None else df.where(F.lit(False))
    return page_of(df, RECORD_KEY, page, page_size)


def query_statistics(statistics: DataFrame, station_id: str | None = None, year: int | None = None,
                     page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """A page of stored yearly statistics, never recomputed, ordered by (station_id, year)."""
    check_paging(page, page_size)
    df = statistics.select(*STATISTICS_COLUMNS)
    if station_id:
        df = df.where(F.col("station_id") == F.lit(station_id))
    if year:
        df = df.where(F.col("year") == F.lit(int(year)))
    return page_of(df, STATISTICS_KEY, page, page_size)
