"""The version history taken load by load, and Silver rebuilt from it."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fieldlake.plans import history as history_module
from fieldlake.plans import jobs, silver
from fieldlake.plans.history import VersionHistory
from fieldlake.sources.raw import CHECKLIST_BRONZE
from tests.compare import row_multiset
from tests.rawdata import checklist

#: Made-up copies of two checklists, (load, key, count); load 3 lacks S1.
COPIES = [(1, "S1", 5), (2, "S1", 5), (4, "S1", 5), (5, "S1", None), (6, "S1", 5), (2, "S2", 1), (3, "S2", 2), (6, "S2", 2)]


def test_loads_added_singly_or_together_give_one_history(spark):
    bronze = spark.createDataFrame([checklist(key, -97.0, "2026-01-05 07:00", n, "US-TX", load) for load, key, n in COPIES],
                                   CHECKLIST_BRONZE)
    bronze = bronze.union(bronze.where("_load_id = 2"))  # repeated rows count once
    singly, together = (VersionHistory(spark, tempfile.mkdtemp(prefix="fieldlake-history-"), "checklists") for _ in range(2))
    assert together.add(bronze) == [1, 2, 3, 4, 5, 6] and together.add(bronze) == []
    for load in range(1, 7):
        assert singly.add(bronze.where(F.col("_load_id") <= load)) == [load]
    expected = {("S1", 1, 1, 5, 3, ""), ("S1", 2, 5, 6, 1, "how_many"), ("S1", 3, 6, None, 1, "how_many"),
                ("S2", 1, 2, 3, 1, ""), ("S2", 2, 3, None, 2, "how_many")}
    for history in (singly, together):
        assert {tuple(r)[1:] for r in history.report().collect()} == expected
        for load in (2, 5, 6):
            direct = silver.silver_checklists(bronze.where(F.col("_load_id") <= load))
            assert row_multiset(history.as_of(load).collect()) == row_multiset(direct.collect())
    with pytest.raises(ValueError):
        singly.add(bronze.withColumn("_load_id", F.lit(0).cast("long")))


def test_a_cut_off_step_counts_no_copy_twice(spark, monkeypatch):
    rows = lambda *loads: spark.createDataFrame([checklist("S1", -97.0, "2026-01-05 07:00", 1, "US-TX", n) for n in loads], CHECKLIST_BRONZE)
    history = VersionHistory(spark, tempfile.mkdtemp(prefix="fieldlake-history-"), "checklists")
    history.add(rows(1))
    with monkeypatch.context() as broken:
        broken.setattr(history._loads, "commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.add(rows(1, 2))
    assert history.add(rows(1, 2, 3)) == [2, 3]
    assert [(r["version"], r["copies"]) for r in history.report().collect()] == [(1, 3)]


@pytest.mark.parametrize("many", [0, history_module.MANY_COPIES])
def test_copies_without_a_key_and_loads_without_rows(spark, monkeypatch, many):
    """Made-up copies: those without a key are versions of one sighting within the loads that are added together."""
    monkeypatch.setattr(history_module, "MANY_COPIES", many)
    bronze = spark.createDataFrame([checklist(key, -97.0, "2026-01-05 07:00", n, None, load)
                                    for load, key, n in [(1, None, 5), (1, None, 5), (2, None, 6), (2, "S1", None), (3, None, 7)]], CHECKLIST_BRONZE)
    history = VersionHistory(spark, tempfile.mkdtemp(prefix="fieldlake-history-"), "checklists")
    assert history.add(bronze.limit(0)) == [] and history.report().collect() == []
    assert history.add(bronze.where("_load_id < 3")) == [1, 2]
    first = {(None, 1, 1, 2, 1, ""), (None, 2, 2, None, 1, "how_many"), ("S1", 1, 2, None, 1, "")}
    assert {tuple(r)[1:] for r in history.report().collect()} == first
    assert history.add(bronze) == [3]
    assert {tuple(r)[1:] for r in history.report().collect()} == {
        (None, 1, 3, 2, 1, ""), (None, 2, 2, None, 1, "how_many"), ("S1", 1, 2, None, 1, "")}


def test_silver_as_of_any_load_of_the_feeds(spark, small_dir):
    out = tempfile.mkdtemp(prefix="fieldlake-history-")
    jobs.sighting_version_history(spark, small_dir, out)
    bronze = jobs.lake(spark, small_dir).raw("occurrence_bronze")
    history = VersionHistory(spark, out, "occurrences")
    for load in [r[0] for r in bronze.select("_load_id").distinct().orderBy("_load_id").collect()][::8]:
        direct = silver.silver_occurrences(bronze.where(F.col("_load_id") <= load))
        assert row_multiset(history.as_of(load).collect()) == row_multiset(direct.collect())
