"""Tables kept as changes, and the monthly rows built on them. All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.plans import gold, silver
from fieldlake.plans.staging import stage_checklists
from fieldlake.sources.raw import CHECKLIST_BRONZE
from fieldlake.sources.versioned import ChangeLog
from fieldlake.streaming.monthly import MonthlyRows
from tests.compare import row_multiset
from tests.rawdata import checklist


@pytest.fixture
def log(spark, tmp_path):
    newest = lambda changes: changes.groupBy("k").agg(F.max("v").alias("v"))
    return ChangeLog(spark, str(tmp_path), StructType().add("k", "string").add("v", "long"), newest, copy_every=3)


def rows(log, before=None):
    return {r["k"]: r["v"] for r in log.read(before).collect()}


def test_changes_add_up_across_copies(spark, log, tmp_path):
    assert rows(log) == {}
    expected = {}
    for version in range(1, 9):
        before = dict(expected)
        expected |= {"a": version, f"k{version}": version}
        change = spark.createDataFrame([("a", version), (f"k{version}", version)], "k string, v long")
        log.append(change, version)
        log.append(change, version)  # replayed
        assert rows(log) == expected and rows(log, before=version) == before
    assert sorted(os.listdir(tmp_path / "copies")) == ["log", "v=3", "v=6"]


def test_a_copy_that_was_cut_off_loses_nothing(spark, log, monkeypatch):
    for version in (1, 2):
        log.append(spark.createDataFrame([(f"k{version}", version)], "k string, v long"), version)
    commit = log._copies.commit
    monkeypatch.setattr(log._copies, "commit", lambda version: 1 / 0)
    third = spark.createDataFrame([("k3", 3)], "k string, v long")
    with pytest.raises(ZeroDivisionError):
        log.append(third, 3)
    assert rows(log) == {"k1": 1, "k2": 2, "k3": 3}
    monkeypatch.setattr(log._copies, "commit", commit)
    log.append(third, 3)
    assert rows(log) == {"k1": 1, "k2": 2, "k3": 3}


def test_monthly_rows_take_old_copies_back(spark, tmp_path, monkeypatch):
    source = random.Random(2)
    batches = [[checklist(f"S{source.randrange(12)}", source.choice([1.0, 1.0, None]), f"2026-0{source.randint(1, 3)}-0{source.randint(1, 9)}",
                          source.choice([None, 1, 5]), source.choice(["US-TX", "US-AZ"]), load_id=2 * i + source.randint(0, 1)) for _ in range(8)]
               for i in range(1, 5)]
    batches.insert(3, batches[0])  # an older load that comes late
    table = MonthlyRows(spark, str(tmp_path), copy_every=2)
    merged = []
    for version, batch in enumerate(batches, 1):
        # Copies of a key in one load are alike, as the feed promises.
        batch = list({(row[12], row[14]): row for row in batch}.values())
        frame = spark.createDataFrame(batch, CHECKLIST_BRONZE)
        if version == 2:
            with monkeypatch.context() as cut, pytest.raises(ZeroDivisionError):
                cut.setattr(table.checklists, "append", lambda *_: 1 / 0)
                table.merge(frame, version)
        table.merge(frame, version)
        merged += batch
        whole = silver.silver_checklists(spark.createDataFrame(merged, CHECKLIST_BRONZE))
        assert row_multiset(table.read().collect()) == row_multiset(gold.monthly_trends(stage_checklists(whole)).collect())
