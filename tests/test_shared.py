"""Distinct counts and overlaps from summaries of loads. All rows are made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fieldlake.operators import profile
from fieldlake.plans import jobs
from tests.conftest import data_dir


def test_large_counts_and_overlaps_are_close(spark):
    ids = spark.range(150_000)
    rows = (ids.where("id < 100000").select(F.lit("a").alias("g"), "id").union(ids.where("id >= 60000").select(F.lit("b"), "id"))
            .withColumn("v", F.concat(F.lit("observer "), "id")).withColumn("_load_id", F.col("id") % 7))
    summaries = profile.distinct_summaries(rows.union(rows.limit(5000)), "g", "v").checkpoint()
    found = {r["g"]: r for r in profile.shared_values(summaries, "g", "a").collect()}
    assert abs(found["a"]["total"] - 100_000) < 3000 and abs(found["b"]["total"] - 90_000) < 2700
    assert found["a"]["shared"] == found["a"]["total"] and abs(found["b"]["shared"] - 40_000) < 0.03 * 150_000
    some = profile.shared_values(summaries.where("load_id < 3"), "g", "a").where("g = 'a'").first()
    assert abs(some["total"] - 300_000 / 7) < 0.03 * 300_000 / 7
    assert {r["shared"] for r in profile.shared_values(summaries, "g", "none").collect()} == {0}


def test_observers_of_the_feed_by_load(spark):
    folder, out = data_dir("sf0.01"), tempfile.mkdtemp(prefix="fieldlake-observers-")
    rows = spark.read.parquet(f"{folder}/occurrence_bronze.parquet").select("state_province", "recorded_by").distinct().collect()
    observers = {}
    for state, observer in rows:
        observers.setdefault(state, set()).update({observer} - {None})
    expected = {state: (len(own), len(own & observers["Texas"])) for state, own in observers.items()}
    for _ in range(2):  # the second time, no load is read
        found = jobs.shared_observers(spark, folder, out=out)
        assert {r["state"]: (r["observers"], r["shared_observers"]) for r in found.collect()} == expected
