"""Physical plans: columns pruned at the scan, no Python in the hot path,
no single-partition exchange in the windowed jobs, partition pruning."""

from __future__ import annotations

import re

import pytest

from fieldlake.plans import jobs
from fieldlake.plans.history import VersionHistory

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = ["stage_occurrences", "fact_observations", "gold_check_suite", "profile_null_counts",
             "profile_duplicates", "profile_uniformity", "state_monthly_sightings", "color_rolling_success",
             "interaction_share_by_bird", "bronze_load_summary", "conflicting_copies", "late_arrivals",
             "quarantine_bad_pages", "page_fetch_coverage", "hotspot_locations", "approx_monthly_trends",
             "water_tube_success_by_trial", "birds_exclusive_to_experiment", "record_type_share"]


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_silver_scan_reads_only_needed_columns(spark, small_dir, capsys):
    from fieldlake.plans.lake import Lake
    text = plan(Lake(spark, small_dir).silver("silver_occurrences"), capsys)
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("county", "locality", "occurrence_remarks", "taxon_key", "country_code", "_loaded_at"):
        assert unused not in schema
    assert "gbif_id" in schema and "_load_id" in schema


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, small_dir, capsys, name):
    text = plan(getattr(jobs, name)(spark, small_dir), capsys)
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["color_rolling_success", "subject_learning_curves", "monthly_sighting_trends",
                                  "spatial_preference", "interaction_share_by_bird"])
def test_windows_are_partitioned(spark, small_dir, capsys, name):
    from fieldlake.plans.lake import Lake
    lk = Lake(spark, small_dir)
    df = {"subject_learning_curves": lk.learning_curves(), "spatial_preference": lk.spatial_preference(),
          "monthly_sighting_trends": None}.get(name) or getattr(jobs, name)(spark, small_dir)
    assert "SinglePartition" not in plan(df, capsys)


def test_registered_silver_prunes_partitions(spark, small_dir, capsys):
    jobs.register_external_tables(spark, small_dir)
    text = plan(spark.table("silver_occurrences").where("year = 2020 and month = 5"), capsys)
    assert "PartitionFilters" in text and "year" in text.split("PartitionFilters")[1].splitlines()[0]


def test_history_report_shuffles_only_its_columns_and_once_per_feed(spark, small_dir, capsys):
    text = plan(jobs.sighting_version_history(spark, small_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2
    assert not any(c in line for line in text.splitlines() if "ReadSchema" in line for c in ("scientific_name", "com_name"))


def test_first_versions_take_one_shuffle(spark, small_dir, tmp_path, capsys):
    history = VersionHistory(spark, str(tmp_path), "occurrences")
    copies = history._copies(jobs.lake(spark, small_dir).raw("occurrence_bronze"))
    assert len(re.findall(r"^\(\d+\) Exchange", plan(history._changes(copies, 1), capsys), re.M)) == 1


def test_joins_with_a_history_that_is_still_empty_are_left_out(spark, tmp_path, capsys):
    versions = VersionHistory(spark, str(tmp_path), "checklists").versions()
    assert "Join" not in plan(versions.join(spark.range(9).selectExpr("cast(id as string) sub_id"), "sub_id", "left_semi"), capsys)


def test_gold_checks_share_the_shuffles_of_silver(spark, small_dir, capsys):
    suite = jobs.gold_check_suite(spark, small_dir)
    suite.collect()
    final = plan(suite, capsys).split("Initial Plan")[0]
    assert len(re.findall("ReusedExchange", final)) >= 2
