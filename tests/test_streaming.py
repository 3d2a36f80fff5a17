"""Streams fed in two arrivals give the batch results, and restarts add nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fieldlake.plans import gold, jobs
from fieldlake.plans.lake import Lake
from fieldlake.sources.raw import read_raw
from fieldlake.streaming import incremental, monthly, pages
from tests.compare import row_multiset
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split(spark):
    """Checklist Bronze and API pages split in two arrivals, by load time."""
    folder = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="fieldlake-stream-")
    bronze = read_raw(spark, folder, "checklist_bronze")
    cut = bronze.agg(F.percentile_approx("_loaded_at", 0.5)).first()[0]
    raw_pages = read_raw(spark, folder, "api_pages")
    page_cut = raw_pages.agg(F.percentile_approx("page_id", 0.5)).first()[0]
    parts = {
        "bronze": (bronze.where(F.col("_loaded_at") <= cut), bronze.where(F.col("_loaded_at") > cut)),
        "pages": (raw_pages.where(F.col("page_id") <= page_cut), raw_pages.where(F.col("page_id") > page_cut)),
    }
    return folder, work, parts


def _feed(first, second, target, run):
    first.write.parquet(f"{target}/part-a.parquet")
    run()
    run()   # a restart with nothing new
    second.write.parquet(f"{target}/part-b.parquet")
    run()
    run()


def test_incremental_in_two_arrivals(spark, split):
    folder, work, parts = split
    out, ckpt = f"{work}/inc/out", f"{work}/inc/ckpt"
    _feed(*parts["bronze"], f"{work}/inc/bronze",
          lambda: incremental.run_incremental(spark, f"{work}/inc/bronze", out, ckpt))
    got = incremental.read_emitted(spark, out)
    once = jobs.incremental_checklists(spark, folder)
    # Keys whose copies all lie within the horizon give the same single row.
    bronze = read_raw(spark, folder, "checklist_bronze")
    within = (bronze.groupBy("sub_id").agg((F.max(F.unix_seconds("_loaded_at")) - F.min(F.unix_seconds("_loaded_at")))
                                           .alias("span")).where(F.col("span") <= 31 * 86400)
              .select(F.col("sub_id").alias("checklist_id")))
    a = row_multiset(got.join(within, "checklist_id", "left_semi").collect())
    b = row_multiset(once.join(within, "checklist_id", "left_semi").collect())
    assert a == b and sum(a.values()) > 0


def test_monthly_stream_in_two_arrivals(spark, split):
    folder, work, parts = split
    root = f"{work}/monthly"
    _feed(*parts["bronze"], f"{root}/bronze",
          lambda: monthly.run_monthly_stream(spark, f"{root}/bronze", root, f"{root}/ckpt"))
    batch = gold.monthly_trends(Lake(spark, folder, run_ts=jobs.RUN_TS).fact()).where("data_source = 'eBird'")
    assert row_multiset(monthly.read_monthly(spark, root).collect()) == row_multiset(batch.collect())


def test_page_stream_in_two_arrivals(spark, split):
    folder, work, parts = split
    root = f"{work}/pages"
    _feed(*parts["pages"], f"{root}/in",
          lambda: pages.run_page_ingest(spark, f"{root}/in", f"{root}/bronze", f"{root}/bad", f"{root}/ckpt"))
    got = pages.read_landed(spark, f"{root}/bronze")
    cols = [c for c in got.columns if not c.startswith("_")]
    batch = jobs.ingest_checklist_pages(spark, folder)
    assert row_multiset(got.select(*cols).collect()) == row_multiset(batch.select(*cols).collect())
    assert got.select("_load_id").distinct().count() >= 1
