"""Answering a log of raw lookup requests in bulk.

Every logged request is validated the way the lookup service validates its
query string, then answered.  Instead of running one lookup per request, the
requests are answered together: each request asks for at most 100
consecutive ranks of one ordered slice of a table (all rows, one station,
one day or one year), so it is expanded into the ranks it wants and
equi-joined with the table numbered within that slice.  No request is ever
paired with rows it does not return.

Slices by station are bounded by the number of days (or years) a station can
have; slices by day or year by the number of stations; the global numbering
adds each station's offset, computed from one count per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailywx.functions.params import integer_text, integer_value, is_positive_integer, is_zero_integer, iso_date, present
from dailywx.operators.lookups import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from dailywx.schemas import RECORD_COLUMNS, STATISTICS_COLUMNS

RECORDS_PATH = "/api/weather"
STATISTICS_PATH = "/api/weather/stats"
ROOT_PATH = "/"
# Paths with a trailing slash that the service redirects.
REDIRECTED_PATHS = ["/api/weather/", "/api/weather/stats/"]


def distinct_requests(api_requests: DataFrame) -> DataFrame:
    """One row per request_id; the log may hold a request twice."""
    return api_requests.dropDuplicates(["request_id"])


def with_status(requests: DataFrame) -> DataFrame:
    """Add the HTTP status the service gives each request.

    ``/`` is 200; the two lookup paths with a trailing slash are 307; any other
    path except the two lookups is 404.  A lookup is 422 when ``page`` is
    given but not an integer of at least 1, when ``page_size`` is given but
    not an integer from 1 to 100, or (statistics only) when ``year`` is given
    but not an integer.  Undeclared parameters are ignored.
    """
    ep = F.col("endpoint")
    page, size, year = F.col("page"), F.col("page_size"), F.col("year")
    bad_page = page.isNotNull() & ~is_positive_integer(page)
    size_value = integer_value(size)
    bad_size = size.isNotNull() & ~F.coalesce(size_value.between(1, MAX_PAGE_SIZE), F.lit(False))
    bad_year = (ep == STATISTICS_PATH) & year.isNotNull() & ~integer_text(year)
    status = (
        F.when(ep == ROOT_PATH, 200)
        .when(ep.isin(*REDIRECTED_PATHS), 307)
        .when(~ep.isin(RECORDS_PATH, STATISTICS_PATH), 404)
        .when(bad_page | bad_size | bad_year, 422)
        .otherwise(200)
    )
    return requests.withColumn("status", status.cast("int"))


def validate_requests(api_requests: DataFrame) -> DataFrame:
    """request_id and status for every distinct logged request."""
    return with_status(distinct_requests(api_requests)).select("request_id", "status")


def _accepted(api_requests: DataFrame, path: str) -> DataFrame:
    """Valid requests to one lookup path, with page_no, size and offset parsed.

    ``offset`` is null when the page lies beyond any table (too wide a number).
    """
    reqs = with_status(distinct_requests(api_requests)).where((F.col("endpoint") == path) & (F.col("status") == 200))
    page_no = F.when(F.col("page").isNull(), F.lit(1).cast("bigint")).otherwise(integer_value(F.col("page")))
    size = F.when(F.col("page_size").isNull(), F.lit(DEFAULT_PAGE_SIZE).cast("bigint")).otherwise(
        integer_value(F.col("page_size"))
    )
    return reqs.withColumn("page_no", page_no).withColumn("size", size).withColumn(
        "offset", F.try_multiply(F.col("page_no") - F.lit(1), F.col("size"))
    )


def _wanted_ranks(reqs: DataFrame) -> DataFrame:
    """Each request expanded into the (at most 100) ranks of its page."""
    return reqs.where(F.col("offset").isNotNull()).select(
        "*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("size"))).alias("position")
    ).withColumn("rank", F.try_add(F.col("offset"), F.col("position")))


def _ranked(table: DataFrame, slice_col: str, order_col: str, alias: str) -> DataFrame:
    return table.withColumn(alias, F.row_number().over(Window.partitionBy(slice_col).orderBy(order_col)).cast("bigint"))


def _global_ranked(table: DataFrame, key: list[str]) -> DataFrame:
    """Number all rows in key order: station offset + rank within the station."""
    station, inner = key
    within = _ranked(table, station, inner, "_in_station")
    offsets = (
        table.groupBy(station)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            station,
            (F.sum("_n").over(Window.orderBy(station).rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        )
        .select(station, F.coalesce("_before", F.lit(0)).cast("bigint").alias("_before"))
    )
    return within.join(offsets, station).withColumn("_global", F.col("_before") + F.col("_in_station"))


def _answer(reqs: DataFrame, table: DataFrame, key: list[str], second_value: str, columns: list[str]) -> DataFrame:
    """Pages for requests with station / second-key filters over ``table``.

    ``second_value`` names the request column holding the parsed second key
    (null = no filter); ``_impossible`` marks filters that match nothing.
    """
    station, inner = key
    want = _wanted_ranks(reqs.where(~F.col("_impossible")))
    has_station = present(F.col("station_id"))
    has_second = F.col(second_value).isNotNull()
    out_cols = ["request_id", F.col("position").cast("int").alias("position"), *[F.col(f"t.{c}").alias(c) for c in columns]]
    t = table.select(*columns).alias("t")

    both = want.where(has_station & has_second & (F.col("rank") == 1)).alias("r")
    by_both = both.join(
        t, (F.col(f"r.station_id") == F.col(f"t.{station}")) & (F.col(f"r.{second_value}") == F.col(f"t.{inner}"))
    ).select(*out_cols)

    st = want.where(has_station & ~has_second).alias("r")
    ranked_st = _ranked(table.select(*columns), station, inner, "_rank").alias("t")
    by_station = st.join(
        ranked_st, (F.col("r.station_id") == F.col(f"t.{station}")) & (F.col("r.rank") == F.col("t._rank"))
    ).select(*out_cols)

    sec = want.where(~has_station & has_second).alias("r")
    ranked_sec = _ranked(table.select(*columns), inner, station, "_rank").alias("t")
    by_second = sec.join(
        ranked_sec, (F.col(f"r.{second_value}") == F.col(f"t.{inner}")) & (F.col("r.rank") == F.col("t._rank"))
    ).select(*out_cols)

    everything = want.where(~has_station & ~has_second).alias("r")
    ranked_all = _global_ranked(table.select(*columns), key).alias("t")
    by_all = everything.join(ranked_all, F.col("r.rank") == F.col("t._global")).select(*out_cols)

    return by_both.unionByName(by_station).unionByName(by_second).unionByName(by_all)


def _record_requests(api_requests: DataFrame) -> DataFrame:
    reqs = _accepted(api_requests, RECORDS_PATH)
    day = iso_date(F.col("date"))
    return reqs.withColumn("_day", day).withColumn("_impossible", present(F.col("date")) & day.isNull()).withColumn(
        "_day", F.when(present(F.col("date")), F.col("_day"))
    )


def _statistics_requests(api_requests: DataFrame) -> DataFrame:
    reqs = _accepted(api_requests, STATISTICS_PATH)
    year = F.col("year")
    filtering = year.isNotNull() & ~is_zero_integer(year)
    value = integer_value(year)
    # A non-zero year too wide for any table matches nothing.
    impossible = filtering & (value.isNull() | ~value.between(-(2**31), 2**31 - 1))
    return reqs.withColumn("_year", F.when(filtering, value.cast("int"))).withColumn("_impossible", impossible)


def answer_record_requests(api_requests: DataFrame, records: DataFrame) -> DataFrame:
    """request_id, position and the five record columns for every valid records lookup."""
    reqs = _record_requests(api_requests)
    return _answer(reqs, records, ["station_id", "date"], "_day", RECORD_COLUMNS)


def answer_statistics_requests(api_requests: DataFrame, statistics: DataFrame) -> DataFrame:
    """request_id, position and the five statistics columns for every valid statistics lookup."""
    reqs = _statistics_requests(api_requests)
    return _answer(reqs, statistics, ["station_id", "year"], "_year", STATISTICS_COLUMNS)


def _match_counts(reqs: DataFrame, table: DataFrame, key: list[str], second_value: str) -> DataFrame:
    """Number of rows matching each request's filters, from per-slice counts."""
    station, inner = key
    has_station = present(F.col("station_id"))
    has_second = F.col(second_value).isNotNull()
    per_station = table.groupBy(station).agg(F.count(F.lit(1)).alias("_n_station"))
    per_second = table.groupBy(inner).agg(F.count(F.lit(1)).alias("_n_second"))
    per_both = table.groupBy(station, inner).agg(F.count(F.lit(1)).alias("_n_both"))
    total = table.agg(F.count(F.lit(1))).scalar()
    r = reqs.select("request_id", "endpoint", "station_id", "offset", "size", "_impossible", F.col(second_value).alias("_v"))
    joined = (
        r.join(per_both.withColumnRenamed(station, "_s1").withColumnRenamed(inner, "_v1"),
               (F.col("station_id") == F.col("_s1")) & (F.col("_v") == F.col("_v1")), "left")
        .join(per_station.withColumnRenamed(station, "_s2"), F.col("station_id") == F.col("_s2"), "left")
        .join(per_second.withColumnRenamed(inner, "_v2"), F.col("_v") == F.col("_v2"), "left")
        .withColumn("_n_all", total)
    )
    has_station = present(F.col("station_id"))
    has_second = F.col("_v").isNotNull()
    n = (
        F.when(F.col("_impossible"), F.lit(0))
        .when(has_station & has_second, F.coalesce("_n_both", F.lit(0)))
        .when(has_station, F.coalesce("_n_station", F.lit(0)))
        .when(has_second, F.coalesce("_n_second", F.lit(0)))
        .otherwise(F.col("_n_all"))
    ).cast("bigint")
    returned = F.when(
        F.col("offset").isNull(), F.lit(0)
    ).otherwise(F.least(F.col("size"), F.greatest(F.lit(0), F.col("n_matches") - F.col("offset"))))
    return joined.select("request_id", "endpoint", n.alias("n_matches"), "offset", "size").select(
        "request_id", "endpoint", "n_matches", returned.cast("bigint").alias("n_returned")
    )


def request_row_counts(api_requests: DataFrame, records: DataFrame, statistics: DataFrame) -> DataFrame:
    """For each accepted lookup: rows matching its filters and rows on its page."""
    rec = _match_counts(_record_requests(api_requests), records, ["station_id", "date"], "_day")
    sta = _match_counts(_statistics_requests(api_requests), statistics, ["station_id", "year"], "_year")
    return rec.unionByName(sta)


def render_request_responses(api_requests: DataFrame, records: DataFrame, statistics: DataFrame) -> DataFrame:
    """request_id, status and the JSON body of every distinct request.

    A 200 lookup gets a JSON array of its page rows in position order, with
    explicit nulls and ISO dates; an empty page is ``[]``.  Other requests have
    a null body.  Each body holds at most 100 rows.
    """
    rec_rows = answer_record_requests(api_requests, records).select(
        "request_id", F.struct(F.col("position"), F.struct(*RECORD_COLUMNS).alias("row")).alias("item")
    )
    sta_rows = answer_statistics_requests(api_requests, statistics).select(
        "request_id", F.struct(F.col("position"), F.struct(*STATISTICS_COLUMNS).alias("row")).alias("item")
    )
    rec_bodies = rec_rows.groupBy("request_id").agg(
        F.to_json(F.transform(F.sort_array(F.collect_list("item")), lambda x: x["row"]), {"ignoreNullFields": "false"}).alias("_rec")
    )
    sta_bodies = sta_rows.groupBy("request_id").agg(
        F.to_json(F.transform(F.sort_array(F.collect_list("item")), lambda x: x["row"]), {"ignoreNullFields": "false"}).alias("_sta")
    )
    reqs = with_status(distinct_requests(api_requests)).select("request_id", "endpoint", "status")
    lookup = (F.col("status") == 200) & F.col("endpoint").isin(RECORDS_PATH, STATISTICS_PATH)
    return (
        reqs.join(rec_bodies, "request_id", "left")
        .join(sta_bodies, "request_id", "left")
        .select(
            "request_id",
            "status",
            F.when(lookup, F.coalesce("_rec", "_sta", F.lit("[]"))).alias("body"),
        )
    )
