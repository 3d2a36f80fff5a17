"""Jobs that keep tables across loads: merges, fetches, summaries and refreshes, against brute-force versions.

The answers and rows written here are made up for the tests, some of them damaged on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldlake.plans import fetching, gold, jobs
from fieldlake.plans.upsert import MonthlyChecklists
from fieldlake.sources import rest
from fieldlake.sources.raw import API_RESPONSES, CHECKLIST_BRONZE
from tests.compare import row_multiset
from tests.conftest import data_dir
from tests.rawdata import checklist, write_raw


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def changes_by_hand(copies):
    """(load, month) -> rows before, added, replaced, removed, merging (load, key, month or None) in order."""
    current, found = {}, {}
    for load in sorted({c[0] for c in copies}):
        own = {key: month for one, key, month in copies if one == load}
        before = Counter(current.values())
        for key, month in own.items():
            old = current.pop(key, None)
            for m, column in ((month, 1 if month != old else 2), (old if old != month else None, 3)):
                if m:
                    found.setdefault((load, m), [before[m], 0, 0, 0])[column] += 1
            if month:
                current[key] = month
    return found


def as_found(changes):
    return {(r.load_id, (r.year, r.month)): [r.rows_before, r.added, r.replaced, r.removed] for r in changes.collect()}


def test_changes_of_each_load(spark, folder):
    rows = spark.read.parquet(f"{folder}/checklist_bronze.parquet").select(
        "_load_id", "sub_id", "lat", "lng", F.expr("try_cast(left(obs_dt, 10) as date)").alias("day")).distinct().collect()
    copies = [(r[0], r.sub_id, (r.day.year, r.day.month) if r.day and r.lat is not None and r.lng is not None else None)
              for r in rows]
    changes = jobs.checklist_upsert_by_month(spark, folder)
    assert as_found(changes) == changes_by_hand(copies)
    assert changes.where("rows_after <> rows_before + added - removed").count() == 0


# Made up: S1 moves to another month and back, S2 loses its date, S3 comes twice in one load.
LOADS = {1: [("S1", "2026-01-05"), ("S2", "2026-01-06")], 2: [("S1", "2026-02-05"), ("S3", "2026-02-01"), ("S3", "2026-02-01")],
         3: [("S2", "no date")], 4: [("S1", "2026-01-05")], 5: [("S9", None)]}


def test_loads_merged_singly_and_together(spark):
    bronze = spark.createDataFrame([checklist(key, -97.0, day, 1, "US-TX", load) for load, rows in LOADS.items()
                                    for key, day in rows], CHECKLIST_BRONZE)
    together = MonthlyChecklists(spark, tempfile.mkdtemp(prefix="fieldlake-merge-"))
    singly = MonthlyChecklists(spark, tempfile.mkdtemp(prefix="fieldlake-merge-"))
    assert together.merge(bronze) == [1, 2, 3, 4, 5] and together.merge(bronze) == []
    for load in LOADS:
        assert singly.merge(bronze.where(F.col("_load_id") <= load)) == [load]
    jan, feb = (2026, 1), (2026, 2)
    assert as_found(singly.changes()) == as_found(together.changes()) == {
        (1, jan): [0, 2, 0, 0], (2, jan): [2, 0, 0, 1], (2, feb): [0, 2, 0, 0], (3, jan): [1, 0, 0, 1],
        (4, jan): [0, 1, 0, 0], (4, feb): [2, 0, 0, 1]}
    assert row_multiset(singly.table().collect()) == row_multiset(together.table().collect())
    assert sorted(r[0] for r in singly.table().select("checklist_id").collect()) == ["S1", "S3"]
    with pytest.raises(ValueError):
        singly.merge(bronze.withColumn("_load_id", F.lit(0).cast("long")))


def test_only_touched_months_are_written(spark):
    root = tempfile.mkdtemp(prefix="fieldlake-merge-")
    table = MonthlyChecklists(spark, root)
    load = lambda number, day: spark.createDataFrame([checklist(f"S{number}", -97.0, day, 1, "US-TX", number)], CHECKLIST_BRONZE)
    table.merge(load(1, "2026-01-05"))
    january = [f for f in table.table().inputFiles()]
    table.merge(load(2, "2026-02-05"))
    assert set(january) < set(table.table().inputFiles()) and table.table().count() == 2


def answer(fetch, offset, attempt, status, payload, feed="occurrence"):
    endpoint = "occurrence/search" if feed == "occurrence" else "data/obs/US-TX/recent/lotmer"
    return fetch, feed, endpoint, "{}", offset, attempt, status, payload if isinstance(payload, str) else json.dumps(payload)


def page(count, ids):
    return {"count": count, "results": [{"gbifID": str(i)} for i in ids]}


def test_fetches_are_loaded_whole_or_not_at_all(spark):
    rows = [
        answer(1, 0, 1, 503, "busy"), answer(1, 0, 2, 200, page(301, range(300))), answer(1, 300, 1, 200, page(301, [300])),
        answer(1, 300, 2, 200, page(301, [999])),  # asked once more than needed
        answer(2, 0, 1, 200, page(301, range(300))), answer(2, 300, 1, 200, '{"count": 301, "resu'),  # second page never comes
        answer(3, 0, 1, 200, page(0, [])), answer(4, 0, 1, 200, {"results": [{"gbifID": "7"}]}),  # no total
        answer(5, 0, 1, 200, page(601, range(300))),  # later pages never asked for
        answer(6, 0, 1, 200, [{"subId": "S1"}, {"subId": "S2"}], "checklist"), answer(7, 0, 1, 200, [], "checklist"),
        answer(8, 0, 1, 200, "[{", "checklist"), answer(8, 0, 2, 429, "{}", "checklist")]
    rows += [answer(9, offset, 1, 200, page(100_000, [offset])) for offset in range(0, 99_901, 300)]
    out = tempfile.mkdtemp(prefix="fieldlake-fetch-")
    answers = spark.createDataFrame(rows, API_RESPONSES)
    report = fetching.load_answers(answers, out, 5, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc))
    assert {r.fetch_id: (r.status, r.pages, r.records, r.truncated, r.reason) for r in report.collect()} == {
        1: ("loaded", 2, 301, False, None), 2: ("failed", 0, 0, False, "unparseable"), 3: ("loaded", 1, 0, False, None),
        4: ("failed", 0, 0, False, "no_total"), 5: ("failed", 0, 0, False, "no_answer"), 6: ("loaded", 1, 2, False, None),
        7: ("loaded", 1, 0, False, None), 8: ("failed", 0, 0, False, "http_status"), 9: ("loaded", 333, 333, True, None)}
    found = spark.read.parquet(f"{out}/bronze/occurrence_bronze")
    assert found.count() == 301 + 333 and found.where("gbif_id = '999' or _load_id <> 5").count() == 0
    lists = spark.read.parquet(f"{out}/bronze/checklist_bronze").select("sub_id", "region_code").collect()
    assert sorted(map(tuple, lists)) == [("S1", "US-TX"), ("S2", "US-TX")]


class Service:
    """Both APIs, answering from memory; one year is always busy."""

    def get(self, url, params, headers):
        if "data/obs" in url:
            return 200, json.dumps([{"subId": url.split("/")[-3]}])
        if params["year"] == 2020:
            return 503, "busy"
        return 200, json.dumps(page(700, range(params["offset"], min(700, params["offset"] + params["limit"]))))


def test_live_answers_are_loaded_alike(spark):
    answers = fetching.live_answers(spark, "https://a", "Merulopsis magnicauda", [2020, 2021], "https://b", "lotmer",
                                    ["US-TX", "US-AZ"], transport="tests.test_loads:Service")
    report = fetching.load_answers(answers, tempfile.mkdtemp(prefix="fieldlake-live-"), 1, jobs.RUN_TS)
    assert sorted((r.endpoint, r.status, r.records) for r in report.collect()) == [
        ("data/obs/US-AZ/recent/lotmer", "loaded", 1), ("data/obs/US-TX/recent/lotmer", "loaded", 1),
        ("occurrence/search", "failed", 0), ("occurrence/search", "loaded", 700)]


def test_approximate_quartiles_keep_their_bound(spark, folder):
    out = tempfile.mkdtemp(prefix="fieldlake-summaries-")
    first = jobs.profile_describe_approx(spark, folder, out).collect()
    # A second run reads the stored summaries; merging them is random, within the bound, so only exact figures are alike.
    again = jobs.profile_describe_approx(spark, folder, out).collect()
    assert {(r.table_name, r.column_name, r["count"], r.min, r.max) for r in again} == {
        (r.table_name, r.column_name, r["count"], r.min, r.max) for r in first}
    exact = {(r.table_name, r.column_name): r for r in jobs.profile_describe(spark, folder).collect()}
    assert len(exact) == len(first)
    for r in first:
        same = exact[r.table_name, r.column_name]
        assert (r["count"], r.min, r.max) == (same["count"], same.min, same.max)
        if r["count"]:
            assert r.mean == pytest.approx(same.mean, rel=1e-9, abs=1e-9)
            assert r.stddev == pytest.approx(same.stddev, rel=1e-6, abs=1e-4)
            column = spark.read.parquet(f"{folder}/{r.table_name}.parquet").select(F.col(r.column_name).cast("double")).dropna()
            values = sorted(v[0] for v in column.collect())
            for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                assert q in values
                assert sum(v < q for v in values) <= (p + 0.01) * len(values)
                assert sum(v <= q for v in values) >= (p - 0.01) * len(values)


def test_revisions_of_monthly_figures(spark, folder):
    revisions = jobs.monthly_trend_revisions(spark, folder).collect()
    totals = defaultdict(int)
    for r in revisions:
        assert r.change == ("new" if r.records_before is None else "withdrawn" if r.records_after is None else "revised")
        totals["grown"] += (r.records_after or 0) - (r.records_before or 0)
    early = jobs.Lake(spark, folder, run_ts=jobs.RUN_TS, loaded_before=jobs.YEARLY_RUN).fact().count()
    assert totals["grown"] == jobs.lake(spark, folder).fact().count() - early
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert jobs.monthly_trend_revisions(spark, folder, late).count() == 0


def test_kinds_of_revision(spark):
    schema = ("year int, month int, data_source string, total_records long, total_individuals long, "
              "avg_flock_size double, states_covered long")
    before = [(None, None, "a", 1, 1, 1.0, 1), (2020, 1, "a", 1, 1, 1.0, 1), (2020, 2, "a", 1, 1, 1.0, 1)]
    after = [(None, None, "a", 1, 1, 1.0, 2), (2020, 1, "a", 1, 1, 1.0, 1), (2020, 3, "a", 2, 4, 2.0, 1)]
    found = gold.trend_revisions(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {tuple(r) for r in found} == {(None, None, "a", "revised", 1, 1, 1, 1, 1.0, 1.0),
                                         (2020, 2, "a", "withdrawn", 1, None, 1, None, 1.0, None),
                                         (2020, 3, "a", "new", None, 2, None, 4, None, 2.0)}
