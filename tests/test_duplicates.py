"""Counting repeated rows: exact on values that look alike, and no texts in memory. All rows are made up for the tests."""

from __future__ import annotations

from fieldlake.operators import profile
from fieldlake.operators.checks import Rule, check_unique, run_checks


def test_only_identical_rows_are_repeats(spark):
    rows = spark.sql("""
        select * from values
            ('a', null, 0.0D, timestamp '2024-01-01 00:00:00.000001', array('x')),
            ('a', null, -0.0D, timestamp '2024-01-01 00:00:00.000001', array('x')),
            (null, 'a', 0.0D, timestamp '2024-01-01 00:00:00.000001', array('x')),
            ('a', null, 0.0D, timestamp '2024-01-01 00:00:00.000002', array('x')),
            ('a', null, 0.0D, timestamp '2024-01-01 00:00:00.000001', array('x', null)),
            ('ab', 'c', double('NaN'), null, null), ('ab', 'c', double('NaN'), null, null),
            ('a', 'bc', double('NaN'), null, null), ('a', '-', null, null, null), ('a', null, null, null, null),
            (null, null, null, null, null), (null, null, null, null, null), (null, null, null, null, null)
        as t(one, two, number, time, list)""")
    assert profile.duplicate_count(rows, "t").collect() == [("t", 4)]
    assert profile.duplicate_count(rows, "t", ["one"]).collect() == [("t", 10)]
    assert profile.duplicate_count(rows.limit(0), "t").collect() == [("t", 0)]


def test_groups_hold_no_texts(spark, capsys):
    rows = spark.createDataFrame([("a long text", 1)], "payload string, n long")
    capsys.readouterr()
    profile.duplicate_count(rows, "t").explain("formatted")
    keys = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Keys")]
    assert keys and not any("payload" in line for line in keys)


def test_unique_check_passes_nulls(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), (None,)], "id string")
    assert [tuple(r) for r in check_unique(rows, "id").collect()] == [("a", 2)]
    assert check_unique(rows.where("id is null"), "id").count() == check_unique(rows.limit(0), "id").count() == 0
    failures = {r.check_name: r.failures for r in run_checks({"t": rows}, [Rule("t", "id", "unique"), Rule("t", "id", "not_null")]).collect()}
    assert failures == {"unique": 1, "not_null": 3}
