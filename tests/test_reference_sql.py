"""Every job with a closed form against its DuckDB reference SQL."""

import json
import os

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from dailywx import catalog
from dailywx.operators.reference_sql import BY_QUERY

JOBS = {name: getattr(catalog, name, None) for name in BY_QUERY}
JOBS["query_records"] = catalog.sample_records_lookup
JOBS["query_statistics"] = catalog.sample_statistics_lookup


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    df = JOBS[name](spark, tables)
    columns = df.columns
    ok, message = same_rows(rows_of_spark(df, columns), rows_of_duck(duck(tables), BY_QUERY[name], columns))
    assert ok, message


def test_rendered_bodies_hold_the_answered_pages(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    bodies = {r.request_id: (r.status, r.body) for r in catalog.render_request_responses(spark, tables).collect()}
    pages: dict = {}
    for r in catalog.answer_record_requests(spark, tables).collect():
        pages.setdefault(r.request_id, []).append((r.position, r.station_id, r.date.isoformat(), r.max_temp))
    for request_id, rows in pages.items():
        status, body = bodies[request_id]
        assert status == 200
        parsed = json.loads(body)
        assert [(e["station_id"], e["date"], e["max_temp"]) for e in parsed] == [r[1:] for r in sorted(rows)]
        assert all(set(e) == {"station_id", "date", "max_temp", "min_temp", "precipitation"} for e in parsed)
    validated = {r.request_id: r.status for r in catalog.validate_api_requests(spark, tables).collect()}
    assert {k: v[0] for k, v in bodies.items()} == validated
    assert all(body is None for status, body in bodies.values() if status != 200)
