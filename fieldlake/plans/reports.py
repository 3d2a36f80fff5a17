"""Reports over the lake: checks, profiles, feed monitoring and trial
analyses. Each function builds a lazy plan from a ``Lake``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.keys import yes_no_value
from fieldlake.operators import checks, combine, profile, sequences, summarize
from fieldlake.operators.clean import for_subjects, trailing_days, year_slice
from fieldlake.plans import gold, silver
from fieldlake.plans.lake import Lake
from fieldlake.plans.staging import EBIRD, GBIF
from fieldlake.sources.csvlines import headed_records, headerless_records
from fieldlake.sources.raw import CSV_TABLES, RAW_TABLES
from fieldlake.sources.tables import read_or_empty


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Checks on the gold tables.

def gold_check_suite(lake: Lake) -> DataFrame:
    return gold.gold_checks(lake.fact(), lake.learning_curves())


def unique_observation_ids(lake: Lake) -> DataFrame:
    return checks.check_unique(lake.fact(), "observation_id", "occurrences")


def not_null_fact(lake: Lake) -> DataFrame:
    return checks.check_not_null(lake.fact(), ["observation_id", "sighting_id", "data_source"],
                                 ["observation_id", "sighting_id"])


def accepted_sources(lake: Lake) -> DataFrame:
    return checks.check_values(lake.fact(), "data_source", [GBIF, EBIRD], "rows")


def cumulative_rate_range(lake: Lake) -> DataFrame:
    return checks.check_range(lake.learning_curves(), "cumulative_success_rate", 0.0, 1.0,
                              ["bird", "experiment_type", "experiment", "trial"])


def coordinate_problems(lake: Lake) -> DataFrame:
    """Silver sightings off the globe ('out_of_range') or at (0, 0) ('zero_point')."""
    occ = lake.silver("silver_occurrences").select(
        F.lit(GBIF).alias("data_source"), F.col("gbif_id").cast("string").alias("sighting_id"),
        "latitude", "longitude")
    chk = lake.silver("silver_checklists").select(
        F.lit(EBIRD).alias("data_source"), F.col("checklist_id").alias("sighting_id"),
        "latitude", "longitude")
    lat, lon = F.col("latitude"), F.col("longitude")
    problem = (F.when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
               .when((lat == 0) & (lon == 0), F.lit("zero_point")))
    both = occ.unionByName(chk).withColumn("problem", problem)
    return both.where(F.col("problem").isNotNull())


# Profiles of the raw inputs.

def profile_shape(lake: Lake) -> DataFrame:
    return _union([profile.shape(lake.raw(t), t) for t in RAW_TABLES])


def profile_null_counts(lake: Lake) -> DataFrame:
    return _union([profile.null_counts(lake.raw(t), t) for t in RAW_TABLES])


def profile_null_rates(lake: Lake) -> DataFrame:
    return _union([profile.null_rates(lake.raw(t), t) for t in ["occurrence_bronze", "checklist_bronze"]])


def profile_duplicates(lake: Lake) -> DataFrame:
    parts = []
    for t in RAW_TABLES:
        cols = ["file_name", "line"] if t in CSV_TABLES else None
        parts.append(profile.duplicate_count(lake.raw(t), t, cols))
    return _union(parts)


def profile_describe(lake: Lake) -> DataFrame:
    parts = []
    for t in ["occurrence_bronze", "checklist_bronze"]:
        df = lake.raw(t)
        parts.append(profile.describe(df, t, profile.numeric_columns(df, exclude=["_load_id"])))
    return _union(parts)


def _summaries(lake: Lake, name: str, rows: DataFrame, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored summaries of all loads of ``rows``; only loads without one are read."""
    path, schema = lake.path("summaries", name), summarise(rows).schema
    known = [r[0] for r in read_or_empty(lake.spark, path, schema).select("load_id").distinct().collect()]
    new = rows.where(~F.col("_load_id").isin(known)) if known else rows
    summarise(new).write.mode("append").parquet(path)
    return read_or_empty(lake.spark, path, schema)


def profile_describe_approx(lake: Lake) -> DataFrame:
    """Like ``profile_describe``, from a stored summary of each load."""
    parts = []
    for t in ["occurrence_bronze", "checklist_bronze"]:
        rows = lake.raw(t)
        cols = profile.numeric_columns(rows, exclude=["_load_id"])
        summaries = _summaries(lake, t, rows, lambda new: profile.column_summaries(new, cols))
        parts.append(profile.describe_summaries(summaries, cols, t))
    return _union(parts)


def shared_observers(lake: Lake, state: str) -> DataFrame:
    """How many observers report from each state, and how many of them from ``state`` too, by summaries of each load."""
    summaries = _summaries(lake, "observers", lake.raw("occurrence_bronze"),
                           lambda new: profile.distinct_summaries(new, "state_province", "recorded_by"))
    return profile.shared_values(summaries, "state_province", state).select(
        F.col("state_province").alias("state"), F.col("total").alias("observers"), F.col("shared").alias("shared_observers"))


def profile_time_coverage(lake: Lake) -> DataFrame:
    return _union([profile.time_coverage(lake.raw("occurrence_bronze"), "occurrence_bronze", "event_date"),
                   profile.time_coverage(lake.raw("checklist_bronze"), "checklist_bronze", "obs_dt")])


def profile_uniformity(lake: Lake) -> DataFrame:
    return profile.uniformity(lake.raw("occurrence_bronze"))


# Sightings.

def state_record_counts(lake: Lake) -> DataFrame:
    return summarize.value_counts(lake.silver("silver_occurrences"), "state", "records")


def record_type_share(lake: Lake) -> DataFrame:
    return summarize.value_share(lake.silver("silver_occurrences"), "record_type", "records")


def top_states(lake: Lake, k: int = 10) -> DataFrame:
    counts = summarize.value_counts(lake.silver("silver_occurrences"), "state", "records")
    return summarize.top_values(counts, "records", "state", k).select("rank", "state", "records")


def occurrences_species_year(lake: Lake, species: str, year: int | None = None,
                             as_of: dt.date | None = None) -> DataFrame:
    return year_slice(lake.silver("silver_occurrences"), {"species": species}, year=year, as_of=as_of)


def checklists_per_month(lake: Lake) -> DataFrame:
    return summarize.period_counts(lake.silver("silver_checklists"), ["year", "month"], "checklists")


def top_flock_sizes(lake: Lake, k: int = 5) -> DataFrame:
    counts = summarize.value_counts(lake.silver("silver_checklists"), "count", "checklists")
    return summarize.top_values(counts, "checklists", "count", k).select("rank", "count", "checklists")


def lowest_flock_sizes(lake: Lake, k: int = 10) -> DataFrame:
    return summarize.lowest_values(lake.silver("silver_checklists"), "count", k, "sightings")


def preview_checklists(lake: Lake, n: int = 5) -> DataFrame:
    return summarize.preview(lake.silver("silver_checklists"), n, [F.col("checklist_id").asc()])


def checklists_trailing_days(lake: Lake, as_of: dt.date, back: int = 30) -> DataFrame:
    return trailing_days(lake.silver("silver_checklists"), "event_date", as_of, back)


def checklist_distinct_counts(lake: Lake) -> DataFrame:
    return lake.silver("silver_checklists").groupBy("state").agg(
        F.count_distinct("checklist_id").alias("checklists"),
        F.count_distinct("location_id").alias("locations"),
        F.sum("count").cast("bigint").alias("individuals"))


def hotspot_locations(lake: Lake, k: int = 10) -> DataFrame:
    per_loc = (lake.silver("silver_checklists").where(F.col("location_id").isNotNull())
               .groupBy("location_id").agg(F.count(F.lit(1)).alias("checklists"),
                                           F.sum("count").cast("bigint").alias("individuals")))
    top = summarize.top_values(per_loc, "checklists", "location_id", k)
    return top.select("rank", "location_id", "checklists", "individuals")


def location_privacy_share(lake: Lake) -> DataFrame:
    return summarize.value_share(lake.silver("silver_checklists"), "location_private", "checklists")


def region_daily_checklists(lake: Lake) -> DataFrame:
    return lake.silver("silver_checklists").groupBy("state", "event_date").agg(
        F.count(F.lit(1)).alias("checklists"), F.sum("count").cast("bigint").alias("individuals"),
        F.max("count").alias("max_flock"))


def state_monthly_sightings(lake: Lake) -> DataFrame:
    return gold.state_monthly(lake.fact())


def approx_flock_quantiles(lake: Lake, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from mergeable sketches: memory per group is
    bounded by ``accuracy``, not by the number of values."""
    fact = lake.fact().where(F.col("individual_count").isNotNull())
    q = F.percentile_approx("individual_count", [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("data_source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "data_source", "n", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))


def approx_monthly_trends(lake: Lake) -> DataFrame:
    return gold.monthly_trends(lake.fact(), approximate=True)


def approx_distinct_per_region(lake: Lake, rsd: float = 0.015) -> DataFrame:
    chk = lake.silver("silver_checklists").groupBy("state").agg(
        F.approx_count_distinct("location_id", rsd).alias("approx_distinct"),
        F.count(F.lit(1)).alias("exact_rows")).withColumn("data_source", F.lit(EBIRD))
    occ = lake.silver("silver_occurrences").groupBy("state").agg(
        F.approx_count_distinct("observer", rsd).alias("approx_distinct"),
        F.count(F.lit(1)).alias("exact_rows")).withColumn("data_source", F.lit(GBIF))
    return chk.unionByName(occ).select("data_source", "state", "approx_distinct", "exact_rows")


# Trials.

def water_tube_success_by_trial(lake: Lake) -> DataFrame:
    """Mean outcome per (bird, trial) over lines recorded exactly Yes or No."""
    rec = headerless_records(lake.raw("water_tube_csv"), silver.WATER_TUBE_FIELDS)
    value = yes_no_value("choice_correct")
    per = rec.groupBy("bird", F.col("trial").try_cast("int").alias("trial")).agg(
        F.count(value).alias("known_choices"), F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("successes"))
    return per.withColumn("success_rate", F.when(F.col("known_choices") > 0,
                                                 F.col("successes") / F.col("known_choices")))


def color_rolling_success(lake: Lake, size: int = 10, baseline: float = 0.5) -> DataFrame:
    """Each bird's colour-trial lines in file order with a rolling success rate.

    Sequence numbers and the rolling window are computed in bounded blocks,
    so a bird holding a large share of the lines never lands in one task.
    """
    rec = headed_records(lake.raw("color_test_csv"), ["bird", "correct"], keep_position=True)
    rec = rec.withColumn("correct", F.col("correct").try_cast("int"))
    indexed = sequences.sequence_index(rec, ["bird"], ["file_name"], "line_no", name="seq")
    rolled = sequences.rolling_mean(indexed, "correct", ["bird"], "seq", size=size, name="rolling_success")
    return rolled.select("bird", "file_name", "line_no", "seq", "correct", "rolling_success",
                         (F.col("rolling_success") >= F.lit(baseline)).alias("at_or_above_chance"))


def interaction_share_by_bird(lake: Lake) -> DataFrame:
    rec = headed_records(lake.raw("interaction_csv"), ["bird", "approachedfirst"])
    rec = rec.where(F.col("bird").isNotNull()).withColumnRenamed("approachedfirst", "approached_first")
    return summarize.group_share(rec, "bird", "approached_first", "trials", "percent", "total_trials", 1)


def choice_food_crosstab(lake: Lake) -> DataFrame:
    rec = headerless_records(lake.raw("water_tube_csv"), silver.WATER_TUBE_FIELDS)
    return summarize.crosstab(rec, "choice_correct", "extracted_food", "lines")


def _experiments(lake: Lake) -> dict[str, DataFrame]:
    return {"water_tube": lake.silver("silver_water_tube"), "color_test": lake.silver("silver_color_test"),
            "interaction": lake.silver("silver_interaction")}


def bird_roster(lake: Lake) -> DataFrame:
    return combine.keys_by_source(_experiments(lake), "bird").select("table_name", "bird")


def birds_in_all_experiments(lake: Lake) -> DataFrame:
    return combine.keys_in_all(list(_experiments(lake).values()), "bird")


def birds_exclusive_to_experiment(lake: Lake) -> DataFrame:
    return combine.keys_exclusive(_experiments(lake), "bird")


def subject_trials(lake: Lake, names: Sequence[str]) -> DataFrame:
    return for_subjects(lake.silver("silver_interaction"), "bird", names, ignore_case=True)


def bird_final_success(lake: Lake) -> DataFrame:
    return gold.final_success(lake.learning_curves())
