"""Late and repeated pages, damaged input, failed reads, and checks that must catch planted faults.

The pages, lines and rows here are made up for the tests, many of them damaged on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldlake.functions import dates, text
from fieldlake.operators import checks
from fieldlake.plans import gold, jobs, silver
from fieldlake.plans.lake import Lake
from fieldlake.plans.upsert import MonthlyChecklists
from fieldlake.sources import rest
from fieldlake.sources.raw import API_PAGES, CHECKLIST_BRONZE
from fieldlake.sources.tables import read_or_empty
from fieldlake.streaming import pages as page_stream


def page(page_id, fetched, payload, feed="checklist", status=200):
    own = {"page_id": page_id, "run_id": 1, "feed": feed, "endpoint": "e", "region_code": "US-TX", "request_params": "{}",
           "http_status": status, "fetched_at": fetched, "payload": payload}
    return tuple(own.get(f.name) for f in API_PAGES.fields)


def test_stream_loads_late_pages_and_no_page_twice(spark):
    root = tempfile.mkdtemp(prefix="fieldlake-late-")
    day = dt.datetime(2026, 3, 10)
    one = page(1, day, '[{"subId":"S1"}]')
    arrivals = [[one], [page(2, day - dt.timedelta(days=5), '[{"subId":"S2"}]'), page(3, day + dt.timedelta(days=3), '[{"subId":"S3"}]')],
                [one, one]]
    for number, rows in enumerate(arrivals):
        spark.createDataFrame(rows, API_PAGES).write.parquet(f"{root}/in/part-{number}.parquet")
        page_stream.run_page_ingest(spark, f"{root}/in", f"{root}/bronze", f"{root}/bad", f"{root}/checkpoint")
    landed = page_stream.read_landed(spark, f"{root}/bronze")
    assert sorted(r["sub_id"] for r in landed.collect()) == ["S1", "S2", "S3"]


def test_csv_fields_of_any_length(spark):
    long = "x," * 500_000
    line = spark.createDataFrame([(f'a,"{long}""q""",,b',)], "line string")
    fields = line.select(text.csv_fields("line").alias("f")).first()["f"]
    assert fields == ["a", f'{long}"q"', None, "b"]


def test_header_of_a_file_with_carriage_returns(spark):
    names = spark.createDataFrame([("PutMoreFoodOn\r",), ("\tPreference? Notes ",)], "name string")
    assert [r[0] for r in names.select(text.normalized_header("name")).collect()] == ["putmorefoodon", "preference_notes_"]


def test_times_don_t_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    values = ["2025-03-09 02:30", "2025-03-09T02:30:01", "2025-03-09", "2025-03", "2025", "2025-02-30", "2025-01-01/2025-01-02", "25"]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(v,) for v in values], "v string").select(dates.mixed_timestamp("v").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in rows] == ["2025-03-09 02:30:00", "2025-03-09 02:30:01", "2025-03-09 00:00:00", "2025-03-01 00:00:00",
                                    "2025-01-01 00:00:00", None, None, None]


def test_failed_read_is_not_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="fieldlake-broken-")
    assert read_or_empty(spark, f"{root}/none", "a int").count() == 0
    table = MonthlyChecklists(spark, root)
    row = {"sub_id": "S1", "obs_dt": "2026-03-01", "lat": 1.0, "lng": 1.0, "_load_id": 1, "_loaded_at": dt.datetime(2026, 3, 2)}
    load = lambda key, number: spark.createDataFrame(
        [tuple({**row, "sub_id": key, "_load_id": number}.get(f.name) for f in CHECKLIST_BRONZE.fields)], CHECKLIST_BRONZE)
    table.merge(load("S1", 1))
    assert table.table().count() == 1
    with open(f"{root}/months/version=1/year=2026/month=3/part-damaged.parquet", "w") as file:
        file.write("this is no Parquet file")
    with pytest.raises(Exception):
        table.merge(load("S2", 2))
    assert [r["load_id"] for r in table.changes().collect()] == [1]


def test_counts_beyond_the_integer_range(spark):
    rows = spark.createDataFrame([(None,), (3,), (3_000_000_000,)], "how_many long")
    assert [r[0] for r in rows.select(silver._count("how_many")).collect()] == [1, 3, None]


def test_pages_without_a_count_are_an_error():
    assert rest.plan_offsets(601, 300, 99_700) == [0, 300, 600]
    assert rest.plan_offsets(0, 300, 99_700) == [0]
    with pytest.raises(ValueError):
        rest.plan_offsets(None, 300, 99_700)


class Recorded:
    """A transport that answers from memory: 700 records in pages, or no count at all."""

    def __init__(self, count=700):
        self.count = count

    def get(self, url, params, headers):
        if self.count is None:
            return 503, "busy"
        some = range(params["offset"], min(params["offset"] + params["limit"], self.count))
        return 200, json.dumps({"count": self.count, "results": [{"key": i} for i in some]})


@pytest.mark.parametrize("count, sizes", [(700, [300, 300, 100]), (0, [0]), (300, [300])])
def test_fetch_reads_every_page(count, sizes):
    reader = rest._OffsetReader({"url": "u", "transport": "tests.test_robustness:Recorded",
                                 "transport_options": json.dumps({"count": count})})
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    assert [len(json.loads(r[-1])["results"]) for r in sorted(rows, key=lambda r: r[1])] == sizes


def test_fetch_stops_when_the_first_request_fails():
    reader = rest._OffsetReader({"url": "u", "transport": "tests.test_robustness:Recorded", "transport_options": '{"count": null}'})
    with pytest.raises(ValueError):
        reader.partitions()


def test_every_check_catches_a_planted_fault(spark):
    fact = spark.createDataFrame(
        [("a", "1", "GBIF"), ("a", "2", "eBird"), (None, "3", "GBIF"), ("b", None, "GBIF"), ("c", "5", None), ("d", "6", "other")],
        "observation_id string, sighting_id string, data_source string")
    curves = spark.createDataFrame([(0.5,), (1.5,), (None,)], "cumulative_success_rate double")
    results = checks.run_checks({"fct_observations": fact, "mart_subject_learning_curves": curves}, gold.GOLD_RULES).collect()
    assert len(results) == 7 and not any(r["passed"] for r in results)


def test_stored_lake_is_replaced_and_reused(spark, small_dir):
    out = tempfile.mkdtemp(prefix="fieldlake-lasting-")
    first = sorted(map(str, jobs.full_refresh(spark, small_dir, out).collect()))
    assert sorted(map(str, jobs.full_refresh(spark, small_dir, out).collect())) == first
    stored = Lake(spark, small_dir, out).silver("silver_occurrences")
    plan = stored.where(F.col("year") == 2020)._jdf.queryExecution().toString()
    assert "year=2020" in plan.replace(" ", "") or "(year" in plan.split("PartitionFilters")[1][:200]
    assert "occurrence_bronze" not in plan


def test_refresh_that_is_cut_off_leaves_the_old_lake(spark, small_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="fieldlake-cut-")
    jobs.full_refresh(spark, small_dir, out)
    tables = ["fct_observations", "mart_monthly_sighting_trends"]
    before = {name: Lake(spark, small_dir, out).path("gold", name) for name in tables}
    rows = spark.table(tables[1]).count()
    write, written = Lake.write_gold, []

    def cut_off(self, name, df):
        if name == tables[1]:
            raise RuntimeError("cut off")
        written.append(name)
        return write(self, name, df)

    monkeypatch.setattr(Lake, "write_gold", cut_off)
    with pytest.raises(RuntimeError, match="cut off"):
        jobs.full_refresh(spark, small_dir, out)
    assert tables[0] in written
    left = Lake(spark, small_dir, out)
    assert {name: left.path("gold", name) for name in tables} == before
    assert left.silver("silver_occurrences").count() == left.stored_gold(tables[0]).where("data_source = 'GBIF'").count()
    assert spark.table(tables[1]).count() == rows


def test_jobs_read_the_stored_lake(spark, small_dir):
    out = tempfile.mkdtemp(prefix="fieldlake-reports-")
    jobs.full_refresh(spark, small_dir, out)
    plan = lambda df: df._jdf.queryExecution().toString()
    one_year = plan(jobs.occurrences_species_year(spark, small_dir, year=2020, out=out))
    assert "occurrence_bronze" not in one_year and "2020" in one_year.split("PartitionFilters")[1][:200]
    for job in (jobs.stage_occurrences, jobs.gold_check_suite, jobs.checklists_trailing_days, jobs.bird_roster):
        stored = job(spark, small_dir, out=out)
        assert "_bronze" not in plan(stored) and "_csv" not in plan(stored)
        assert sorted(map(str, stored.collect())) == sorted(map(str, job(spark, small_dir).collect()))
