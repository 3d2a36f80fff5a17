"""Columns that follow the records: types, widening, nesting, restarts. All pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from fieldlake.plans import jobs
from fieldlake.sources.inferred import InferredBronze
from fieldlake.sources.raw import API_PAGES
from tests.conftest import data_dir

AT = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def page(page_id, run_id, payload, feed="checklist", status=200):
    payload = payload if isinstance(payload, str) else json.dumps(payload)
    return (page_id, run_id, feed, "e", "US-TX", "{}", 0, 300, status, AT, payload)


@pytest.fixture
def bronze(spark, tmp_path):
    return lambda depth=0: InferredBronze(spark, str(tmp_path), "checklist", depth)


def load(spark, table, *rows):
    return table.load(spark.createDataFrame(rows, API_PAGES))


def changes(table):
    return sorted((r["run_id"], r["field"], r["type_before"], r["type_after"], r["non_null"]) for r in table.changes().collect())


def test_types_widen_and_earlier_loads_stay_readable(spark, bronze):
    table = bronze()
    first = [page(1, 1, '[{"subId": "S1", "howMany": 3, "valid": true, "lat": 1, "none": null, "big": 12345678901234567890},'
                        ' {"subId": "S2", "valid": false, "exp": 1e3}]'),
             page(2, 2, '[{"subId": "S3", "lat": 1.0}]'), page(2, 2, '[{"subId": "S3", "lat": 1.0}]'), page(3, 2, '[{"subId": 1', status=200),
             page(4, 3, "error", status=503)]
    assert load(spark, table, *first) == [1, 2, 3]
    assert changes(table) == [(1, "big", None, "double", 1), (1, "exp", None, "double", 1), (1, "howMany", None, "bigint", 1),
                              (1, "lat", None, "bigint", 1), (1, "subId", None, "string", 2), (1, "valid", None, "boolean", 2),
                              (2, "lat", "bigint", "double", 1)]
    assert load(spark, table, *first) == []
    assert load(spark, table, page(5, 4, [{"subId": "S4", "howMany": "X", "valid": 1, "issues": ["a"], "none": 0}])) == [4]
    assert changes(table)[7:] == [(4, "howMany", "bigint", "string", 1), (4, "issues", None, "string", 1), (4, "none", None, "bigint", 1),
                                  (4, "valid", "boolean", "string", 1)]
    rows = {r["sub_id"]: r for r in table.table().collect()}
    assert (rows["S1"]["how_many"], rows["S1"]["valid"], rows["S1"]["lat"], rows["S3"]["lat"]) == ("3", "true", 1.0, 1.0)
    assert (rows["S4"]["how_many"], rows["S4"]["issues"], rows["S4"]["_load_id"], rows["S4"]["_region_code"]) == ("X", '["a"]', 4, "US-TX")
    assert len(rows) == 4
    with pytest.raises(ValueError, match="older"):
        load(spark, table, page(6, 0, [{"subId": "S5"}]))


def test_nested_fields_by_depth(spark, tmp_path):
    record = [{"site": {"name": "Pond", "at": {"lat": 1.5}}, "tags": [{"a": 1}], "none": {}}]
    found = {}
    for depth in (0, 1, 2):
        table = InferredBronze(spark, f"{tmp_path}/{depth}", "checklist", depth)
        load(spark, table, page(1, 1, record))
        found[depth] = table.table().drop("_load_id", "_region_code").first().asDict()
    assert found == {0: {"none": "{}", "site": '{"at":{"lat":1.5},"name":"Pond"}', "tags": '[{"a":1}]'},
                     1: {"site_at": '{"lat":1.5}', "site_name": "Pond", "tags": '[{"a":1}]'},
                     2: {"site_at_lat": 1.5, "site_name": "Pond", "tags": '[{"a":1}]'}}


def test_colliding_columns_are_refused_before_anything_is_written(spark, bronze):
    table = bronze()
    with pytest.raises(ValueError, match="share the column sub_id"):
        load(spark, table, page(1, 1, [{"subId": "S1", "sub_id": "S2"}]))
    assert table.changes().count() == table.table().count() == 0
    assert load(spark, table, page(1, 1, [{"subId": "S1"}])) == [1]


def kind(values):
    kinds = {"boolean" if isinstance(v, bool) else "bigint" if isinstance(v, int) and -2**63 <= v < 2**63
             else "double" if isinstance(v, (int, float)) else "string" for v in values}
    return None if not kinds else kinds.pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"


def test_changes_match_brute_force(spark):
    folder = data_dir("sf0.1")
    pages, seen, expected = {}, {}, []
    for r in spark.read.parquet(f"{folder}/api_pages.parquet").collect():
        pages[r["page_id"]] = r
    for r in sorted(pages.values(), key=lambda r: r["run_id"]):
        try:
            body = json.loads(r["payload"]) if r["http_status"] == 200 else None
        except ValueError:
            continue
        records = body.get("results") if isinstance(body, dict) and r["feed"] == "occurrence" else body if r["feed"] == "checklist" else None
        for record in records if isinstance(records, list) else []:
            for field, value in record.items():
                if value is not None:
                    seen.setdefault((r["feed"], field), {}).setdefault(r["run_id"], []).append(value)
    for (feed, field), runs in seen.items():
        values, before = [], None
        for run, own in runs.items():
            values += own
            after = kind(values)
            if after != before:
                expected.append((feed, run, field, before, after, len(own)))
            before = after
    assert Counter(map(tuple, jobs.ingest_inferred_schema(spark, folder).collect())) == Counter(expected)
