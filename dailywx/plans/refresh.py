"""The statistics refresh: recompute yearly statistics and upsert them.

Fresh rows replace stored rows with the same (station_id, year) and every
other stored row is kept, so nothing is ever deleted.  Only the years that have
fresh rows are written again (staged write, then replace).  The refresh
reports how many station-years it wrote, unchanged ones included.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.operators.rollups import upsert_statistics, yearly_statistics
from dailywx.plans.store import StatisticsTable
from dailywx.session import checkpoint

log = logging.getLogger(__name__)


def refresh(records: DataFrame, table: StatisticsTable, abort_when=None) -> int:
    """Full refresh from ``records``; returns the refreshed count."""
    table.ensure()
    fresh = checkpoint(yearly_statistics(records))
    n = fresh.count()
    table.update(fresh, upsert_statistics, abort_when=abort_when)
    log.info("statistics refresh: %s station-years written", n)
    return n


def touched_station_years(new_records: DataFrame) -> DataFrame:
    """The (station_id, year) pairs that received records."""
    return new_records.select("station_id", F.year("date").cast("int").alias("year")).distinct()


def refresh_touched(records: DataFrame, touched: DataFrame, table: StatisticsTable) -> int:
    """Recompute only the touched station-years and upsert them.

    Records are filtered to the touched pairs before aggregating, so the work
    grows with the new data, not with the whole history.  A touched pair
    without a complete day produces no fresh row and its stored row stays.
    """
    table.ensure()
    keyed = records.withColumn("_year", F.year("date").cast("int"))
    scoped = keyed.join(
        touched.select("station_id", F.col("year").alias("_year")), ["station_id", "_year"], "left_semi"
    ).drop("_year")
    fresh = checkpoint(yearly_statistics(scoped))
    n = fresh.count()
    table.update(fresh, upsert_statistics)
    log.info("incremental statistics refresh: %s station-years written", n)
    return n
