"""Jobs without reference SQL, checked against brute-force pandas versions,
exact round trips or their documented laws, on the small and odd tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pandas as pd
import pytest

from fieldlake.plans import jobs
from tests.compare import row_multiset
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def raw(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def rows(df, cols=None):
    cols = cols or df.columns
    return row_multiset(df.select(*cols).collect())


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


def test_upsert_equals_silver(spark, folder):
    assert rows(jobs.upsert_checklists(spark, folder)) == rows(jobs.silver_checklists(spark, folder))


def test_streaming_monthly_equals_batch(spark, folder):
    batch = jobs.monthly_sighting_trends(spark, folder).where("data_source = 'eBird'")
    assert rows(jobs.streaming_monthly_checklist_trends(spark, folder)) == rows(batch)


def test_streaming_page_ingest_equals_batch(spark, folder):
    cols = [c for c in jobs.ingest_checklist_pages(spark, folder).columns if not c.startswith("_")]
    stream = jobs.streaming_page_ingest(spark, folder)
    assert rows(stream, cols) == rows(jobs.ingest_checklist_pages(spark, folder), cols)


def test_incremental_emits_first_copies(spark, folder):
    out = jobs.incremental_checklists(spark, folder).toPandas()
    bronze = raw(folder, "checklist_bronze")
    first = bronze.sort_values("_loaded_at", kind="stable").groupby("sub_id").head(1).set_index("sub_id")
    span = bronze.groupby("sub_id")["_loaded_at"].agg(lambda s: s.max() - s.min())
    within = span[span <= pd.Timedelta(days=31)].index
    ok_date = pd.to_datetime(first["obs_dt"].str[:10], format="%Y-%m-%d", errors="coerce").notna()
    valid = first["lat"].notna() & first["lng"].notna() & ok_date
    expected = set(first.index[valid]) & set(within)
    got = Counter(out["checklist_id"])
    assert {k for k in got if k in set(within)} == expected
    assert all(got[k] == 1 for k in expected)
    merged = out.set_index("checklist_id").loc[sorted(expected)]
    assert (merged["location_id"] == first.loc[sorted(expected), "loc_id"]).all()


def test_audit_identity(spark, folder):
    audit = {r.table_name: r for r in jobs.audit_row_loss(spark, folder).collect()}
    for name, r in audit.items():
        assert r.rows_read == r.duplicates_removed + r.invalid_removed + r.rows_kept
        assert r.rows_kept == getattr(jobs, name)(spark, folder).count()
    assert audit["silver_occurrences"].rows_read == len(raw(folder, "occurrence_bronze"))


def test_full_refresh_counts_and_rerun(spark, folder):
    first = {r.table_name: (r.row_count, r.checks_failed) for r in jobs.full_refresh(spark, folder).collect()}
    again = {r.table_name: (r.row_count, r.checks_failed) for r in jobs.full_refresh(spark, folder).collect()}
    assert first == again
    assert first["fct_observations"][0] == first["silver_occurrences"][0] + first["silver_checklists"][0]
    assert first["silver_interaction"][0] == jobs.silver_interaction(spark, folder).count()
    assert all(f == 0 for _, f in first.values())


def test_register_external_tables(spark, folder):
    out = {r.table_name: r for r in jobs.register_external_tables(spark, folder).collect()}
    assert out["silver_occurrences"].partition_columns == "year,month"
    assert out["silver_water_tube"].partition_columns == ""
    assert out["silver_checklists"].row_count == jobs.silver_checklists(spark, folder).count()
    assert spark.table("silver_occurrences").where("year = 2020").count() == \
        jobs.silver_occurrences(spark, folder).where("year = 2020").count()


def test_gold_checks_pass(spark, folder):
    res = jobs.gold_check_suite(spark, folder).collect()
    assert len(res) == 7 and all(r.passed for r in res)


def test_profile_null_counts_and_rates(spark, folder):
    got = {(r.table_name, r.column_name): (r.null_count, r.rows) for r in jobs.profile_null_counts(spark, folder).collect()}
    for name in ["occurrence_bronze", "checklist_bronze", "api_pages", "water_tube_csv"]:
        pdf = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
        for c in pdf.columns:
            nulls = int(pdf[c].isna().sum()) - int(pdf[c].apply(lambda v: isinstance(v, float) and math.isnan(v)).sum()) \
                if pdf[c].dtype == object else int(pdf[c].isna().sum())
            if pdf[c].dtype == float:
                # pandas reads NULL doubles as NaN; count real NaN separately via pyarrow
                import pyarrow.parquet as pq
                nulls = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=[c]).column(0).null_count
            assert got[(name, c)] == (nulls, len(pdf)), (name, c)
    rates = {(r.table_name, r.column_name): r.null_rate for r in jobs.profile_null_rates(spark, folder).collect()}
    for key, rate in rates.items():
        assert rate == pytest.approx(got[key][0] / got[key][1])


def test_profile_describe_matches_pandas(spark, folder):
    got = {(r.table_name, r.column_name): r for r in jobs.profile_describe(spark, folder).collect()}
    for name in ["occurrence_bronze", "checklist_bronze"]:
        pdf = raw(folder, name)
        for c in pdf.columns:
            if c == "_load_id" or not pd.api.types.is_numeric_dtype(pdf[c]) or pdf[c].dtype == bool:
                continue
            s = pdf[c].dropna().astype(float)
            r = got[(name, c)]
            assert r["count"] == len(s)
            if len(s):
                assert r.mean == pytest.approx(s.mean())
                assert r.q1 == pytest.approx(s.quantile(0.25))
                assert r.median == pytest.approx(s.quantile(0.5))
                assert r.q3 == pytest.approx(s.quantile(0.75))
                assert r.min == s.min() and r.max == s.max()
            if len(s) > 1:
                assert r.stddev == pytest.approx(s.std(ddof=1))


def test_profile_uniformity_matches_pandas(spark, folder):
    pdf = raw(folder, "occurrence_bronze")
    got = {r.column_name: r for r in jobs.profile_uniformity(spark, folder).collect()}
    for c in pdf.columns:
        assert got[c].distinct_values == pdf[c].dropna().nunique(), c
        assert got[c].uniform == (got[c].distinct_values <= 1)


def test_bronze_load_summary_matches_pandas(spark, folder):
    out = {(r.data_source, r.load_id): r for r in jobs.bronze_load_summary(spark, folder).collect()}
    for source, name, key in [("GBIF", "occurrence_bronze", "gbif_id"), ("eBird", "checklist_bronze", "sub_id")]:
        pdf = raw(folder, name)
        loads = pdf.groupby("_load_id")["_loaded_at"].min()
        order = sorted(loads.index, key=lambda i: (loads[i], i))
        seen = set()
        for lid in order:
            part = pdf[pdf._load_id == lid]
            keys = set(part[key].dropna())
            r = out[(source, lid)]
            assert r.rows == len(part)
            assert r.distinct_keys == len(keys)
            assert r.new_keys == len(keys - seen)
            assert r.repeated_rows == len(part) - len(part.astype(str).drop_duplicates())
            seen |= keys
        assert sum(out[(source, i)].new_keys for i in loads.index) == pdf[key].nunique()


def test_conflicting_copies_matches_pandas(spark, folder):
    out = {(r.data_source, r.source_key): r for r in jobs.conflicting_copies(spark, folder).collect()}
    for source, name, key in [("GBIF", "occurrence_bronze", "gbif_id"), ("eBird", "checklist_bronze", "sub_id")]:
        pdf = raw(folder, name)
        version_cols = [c for c in pdf.columns if c not in ("_load_id", "_loaded_at")]
        versions = pdf[version_cols].astype(str).drop_duplicates().groupby(key).size()
        conflicted = set(versions[versions >= 2].index)
        assert {k for (s, k) in out if s == source} == conflicted
        for k in list(conflicted)[:50]:
            r = out[(source, k)]
            assert r.copies == int((pdf[key] == k).sum()) and r.versions == versions[k]


def test_csv_header_check_matches_python(spark, folder):
    import csv
    out = {(r.table_name, r.file_name): r for r in jobs.csv_header_check(spark, folder).collect()}
    for name in ["color_test_csv", "interaction_csv"]:
        pdf = raw(folder, name)
        for f, g in pdf.groupby("file_name"):
            head = g[g.line_no == 1]["line"]
            r = out[(name, f)]
            if len(head):
                fields = next(csv.reader([head.iloc[0]]))
                assert r.field_count == len(fields)
                norm = [x.lower().replace(" ", "_").replace("?", "").strip() for x in fields]
                assert r.has_collision == (len(set(norm)) < len(norm))
            else:
                assert r.header is None


def _pages(folder):
    pages = raw(folder, "api_pages").drop_duplicates("page_id")
    good = []
    for p in pages.itertuples():
        try:
            body = json.loads(p.payload)
        except (TypeError, ValueError):
            body = None
        good.append((p, body))
    return good


def test_quarantine_matches_python(spark, folder):
    expected = {}
    for p, body in _pages(folder):
        if p.http_status != 200:
            expected[p.page_id] = "http_status"
        elif body is None and p.payload.strip() != "null":
            expected[p.page_id] = "unparseable"
        elif p.feed == "occurrence" and not (isinstance(body, dict) and isinstance(body.get("results"), list)):
            expected[p.page_id] = "wrong_shape"
        elif p.feed == "checklist" and not isinstance(body, list):
            expected[p.page_id] = "wrong_shape"
    got = {r.page_id: r.reason for r in jobs.quarantine_bad_pages(spark, folder).collect()}
    assert got == expected


def test_ingest_pages_match_python(spark, folder):
    occ, chk = [], []
    for p, body in _pages(folder):
        if p.http_status != 200:
            continue
        if p.feed == "occurrence" and isinstance(body, dict) and isinstance(body.get("results"), list):
            occ += [(r.get("gbifID"), r.get("decimalLatitude"), r.get("eventDate")) for r in body["results"]]
        if p.feed == "checklist" and isinstance(body, list):
            chk += [(r.get("subId"), r.get("howMany"), p.region_code) for r in body]
    got_occ = jobs.ingest_occurrence_pages(spark, folder).select("gbif_id", "decimal_latitude", "event_date")
    got_chk = jobs.ingest_checklist_pages(spark, folder).select("sub_id", "how_many", "region_code")
    assert row_multiset(got_occ.collect()) == row_multiset([(None if a is None else str(a), b, c) for a, b, c in occ])
    assert row_multiset(got_chk.collect()) == row_multiset(chk)


def test_approximate_reports_within_bounds(spark, folder):
    exact = {(r.year, r.month, r.data_source): r for r in jobs.monthly_sighting_trends(spark, folder).collect()}
    for r in jobs.approx_monthly_trends(spark, folder).collect():
        e = exact[(r.year, r.month, r.data_source)]
        for c in ["unique_sightings", "states_covered"]:
            assert abs(getattr(r, c) - getattr(e, c)) <= max(2, 0.05 * getattr(e, c))
        assert (r.total_records, r.avg_flock_size) == (e.total_records, e.avg_flock_size)
    fact = jobs.fact_observations(spark, folder).toPandas()
    for r in jobs.approx_flock_quantiles(spark, folder).collect():
        v = fact[(fact.data_source == r.data_source)]["individual_count"].dropna()
        n = len(v)
        assert r.n == n
        for p, q in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert (v < q).sum() <= p * n + 0.01 * n and (v <= q).sum() >= p * n - 0.01 * n
    chk = jobs.silver_checklists(spark, folder).toPandas()
    occ = jobs.silver_occurrences(spark, folder).toPandas()
    for r in jobs.approx_distinct_per_region(spark, folder).collect():
        if r.data_source == "eBird":
            g = chk[chk.state == r.state]
            exact_n = g.location_id.nunique()
        else:
            g = occ[occ.state.isna()] if r.state is None else occ[occ.state == r.state]
            exact_n = g.observer.nunique()
        assert r.exact_rows == len(g)
        assert abs(r.approx_distinct - exact_n) <= max(2, 0.05 * exact_n)


def test_page_fetch_coverage_matches_python(spark, folder):
    pages = raw(folder, "api_pages")
    pages = pages[pages.feed == "occurrence"]
    got = {r.run_id: r for r in jobs.page_fetch_coverage(spark, folder).collect()}
    for run, g in pages.groupby("run_id"):
        good = []
        for p in g.itertuples():
            try:
                body = json.loads(p.payload)
            except ValueError:
                body = None
            if p.http_status == 200 and isinstance(body, dict) and isinstance(body.get("results"), list):
                good.append((p.request_offset, p.fetched_at, body))
        adv = max((b.get("count") for _, _, b in good), default=None)
        latest = {}
        for off, at, b in sorted(good, key=lambda t: t[1]):
            latest[off] = len(b["results"])
        r = got[run]
        assert r.advertised_count == adv
        assert r.pages_requested == g.request_offset.dropna().nunique()
        assert r.pages_good == len(latest)
        assert r.records_received == sum(latest.values())
        expected_pages = 0 if adv is None else len([o for o in range(0, 99_701, 300) if o < adv])
        assert r.pages_expected == expected_pages
        assert r.complete == (adv is not None and len(latest) == expected_pages
                              and sum(latest.values()) == min(adv, 99_900))
