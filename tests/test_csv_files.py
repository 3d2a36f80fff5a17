"""CSV files read by their own headers, and types inferred from all values. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldlake.sources.csvfiles import infer_types, read_csv_header


def test_columns_follow_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Bird,Trial,Preference? Notes\nAda,1,"x, ""y"""\nBo,2,\n')
    (tmp_path / "b c+d%20.csv").write_text('Trial,Bird,Extra\r\n3,Cy,e\r\n')
    (tmp_path / "e.csv").write_text("﻿Trial,,Bird\n4,lost,Di\n")
    (tmp_path / "only header.csv").write_text("Bird,Trial\n")
    (tmp_path / "empty.csv").write_text("")
    rows = read_csv_header(spark, str(tmp_path))
    assert sorted(rows.select("bird", "trial", "preference_notes", "extra").collect()) == [
        ("Ada", "1", 'x, "y"', None), ("Bo", "2", None, None), ("Cy", "3", None, "e"), ("Di", "4", None, None)]
    assert set(rows.columns) == {"bird", "trial", "preference_notes", "extra"}


def test_files_in_several_parts_keep_their_header(spark, tmp_path):
    for name, order in (("a.csv", (0, 1)), ("b.csv", (1, 0))):
        lines = [("n", "text"), *((str(i), f"word {i}") for i in range(3000))]
        (tmp_path / name).write_text("".join(",".join(line[i] for i in order) + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_csv_header(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((int(r["n"]), r["text"]) for r in rows) == [(i, f"word {i}") for i in range(3000) for _ in range(2)]


def test_colliding_names_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Left side,left_side?\n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        read_csv_header(spark, str(tmp_path))


def test_types_are_inferred_from_all_values(spark):
    rows = [("1", "1", "true", "2019-05-01", "2019-05-01 10:00", "Yes", None, "9" * 19),
            (None, "2.5e1", "FALSE", "2019-05-02", "2019-05-01T10:00:01", "no", None, "1")]
    typed = infer_types(spark.createDataFrame(rows, "a string, b string, c string, d string, `e.f` string, g string, h string, i string"))
    assert [kind for _, kind in typed.dtypes] == ["bigint", "double", "boolean", "date", "timestamp", "string", "string", "double"]
    assert typed.first()[:5] == (1, 1.0, True, dt.date(2019, 5, 1), dt.datetime(2019, 5, 1, 10))
