"""Gold: the unified fact table and the marts built on it.

- ``fact_observations``: both sighting feeds in one schema under a hashed key.
- ``monthly_trends``: sightings and flock sizes per year, month and source.
- ``learning_curves``: per-trial success rates and their running mean.
- ``spatial_preference``: approach-direction bias against chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.dates import month_label, month_name, month_start
from fieldlake.functions.keys import surrogate_key
from fieldlake.functions.numeric import mean_half_away, ratio_half_up, ratio_half_up_units
from fieldlake.operators.checks import Rule, run_checks
from fieldlake.operators.combine import union_sources
from fieldlake.plans.staging import EBIRD, GBIF

FACT_COLUMNS = ["observation_id", "sighting_id", "scientific_name", "latitude", "longitude",
                "geo_location", "state", "event_date", "year", "month", "individual_count",
                "sex", "data_source", "staged_at"]

MONTHLY_COLUMNS = ["year", "month", "month_date", "month_name", "month_label", "data_source",
                   "unique_sightings", "total_records", "total_individuals", "avg_flock_size",
                   "states_covered"]


def fact_observations(staged_occurrences: DataFrame, staged_checklists: DataFrame) -> DataFrame:
    """UNION ALL of both staged feeds on their shared columns, no filter and
    no cross-source dedup; ``sex`` is NULL for checklists."""
    shared = [c for c in FACT_COLUMNS if c != "observation_id"]
    occ = staged_occurrences.select(*shared)
    chk = staged_checklists.withColumn("sex", F.lit(None).cast("string")).select(*shared)
    unioned = occ.unionByName(chk)
    return unioned.select(surrogate_key("data_source", "sighting_id").alias("observation_id"), *shared)


def with_month_columns(df: DataFrame) -> DataFrame:
    """Month date and labels, derived after aggregation from year and month."""
    d = month_start("year", "month")
    return df.withColumns({"month_date": d, "month_name": month_name(d), "month_label": month_label(d)})


def monthly_trends(fact: DataFrame, approximate: bool = False, rsd: float = 0.015) -> DataFrame:
    """Per (year, month, data_source): distinct sightings, rows, individuals,
    exact mean flock size (2 decimals, half away from zero) and distinct
    states. NULL year or month forms its own group with NULL labels.

    With ``approximate`` the two distinct counts use HyperLogLog++ sketches
    (``rsd`` relative error), which merge map-side and avoid the row
    expansion exact multi-distinct aggregation needs.
    """
    if approximate:
        uniq = F.approx_count_distinct("sighting_id", rsd)
        states = F.approx_count_distinct("state", rsd)
    else:
        uniq = F.count_distinct("sighting_id")
        states = F.count_distinct("state")
    agg = fact.groupBy("year", "month", "data_source").agg(
        uniq.alias("unique_sightings"), F.count(F.lit(1)).alias("total_records"),
        F.sum("individual_count").alias("total_individuals"),
        mean_half_away(F.sum("individual_count"), F.count("individual_count"), 2).alias("avg_flock_size"),
        states.alias("states_covered"))
    out = with_month_columns(agg)
    return out.select(*[F.col(c).cast("bigint") if c in ("unique_sightings", "states_covered") else F.col(c)
                        for c in MONTHLY_COLUMNS])


def monthly_order(df: DataFrame) -> DataFrame:
    """The intended presentation order: newest year, then month, first."""
    return df.orderBy(F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last(),
                      F.col("data_source").asc_nulls_last())


def state_monthly(fact: DataFrame) -> DataFrame:
    """Rows, individuals and mean flock size per (source, state, year, month)."""
    return fact.groupBy("data_source", "state", "year", "month").agg(
        F.count(F.lit(1)).alias("records"), F.sum("individual_count").alias("individuals"),
        mean_half_away(F.sum("individual_count"), F.count("individual_count"), 2).alias("avg_flock_size"))


def trials_by_type(water_tube: DataFrame, color_test: DataFrame) -> DataFrame:
    """Both experiments pooled as (bird, experiment_type, experiment, trial, outcome)."""
    wt = water_tube.select("bird", F.lit("water_tube").alias("experiment_type"), "experiment", "trial",
                           F.col("choice_correct").alias("outcome"))
    ct = color_test.select("bird", F.lit("color_test").alias("experiment_type"), "experiment", "trial",
                           F.col("is_correct").alias("outcome"))
    return union_sources({"wt": wt, "ct": ct})


def learning_curves(trials: DataFrame) -> DataFrame:
    """Per (bird, experiment_type, experiment, trial): attempts, successes
    (a NULL outcome is a failure) and the rate rounded half up to 4 places;
    then the running mean of those rounded rates per (bird, experiment_type)
    ordered by trial and experiment (NULLs first), capped at 1.

    Rates travel through the window as integer ten-thousandths, so the mean
    and its rounding are exact.
    """
    per_trial = trials.groupBy("bird", "experiment_type", "experiment", "trial").agg(
        F.count(F.lit(1)).alias("total_choices"), F.count_if(F.col("outcome")).alias("correct_choices"))
    per_trial = per_trial.withColumn("_units", ratio_half_up_units("correct_choices", "total_choices", 4))
    w = (Window.partitionBy("bird", "experiment_type")
         .orderBy(F.col("trial").asc_nulls_first(), F.col("experiment").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run_sum = F.sum("_units").over(w)
    run_n = F.count(F.lit(1)).over(w)
    cum_units = F.least(ratio_half_up_units(run_sum, run_n, 0), F.lit(10_000))
    return per_trial.select(
        "bird", "experiment_type", "experiment", "trial",
        F.col("total_choices").cast("bigint"), F.col("correct_choices").cast("bigint"),
        (F.col("_units") / F.lit(10_000.0)).alias("success_rate"),
        (cum_units / F.lit(10_000.0)).alias("cumulative_success_rate"))


def final_success(curves: DataFrame) -> DataFrame:
    """Where each curve ends: rows, last trial and the last cumulative rate
    in (trial, experiment) order, NULLs first."""
    order_key = F.struct(F.col("trial").isNotNull().alias("a"), F.col("trial").alias("t"),
                         F.col("experiment").isNotNull().alias("b"), F.col("experiment").alias("e"))
    return curves.groupBy("bird", "experiment_type").agg(
        F.count(F.lit(1)).alias("curve_rows"), F.max("trial").alias("last_trial"),
        F.max_by("cumulative_success_rate", order_key).alias("final_rate"))


def spatial_preference(interactions: DataFrame, subject: str = "bird", choice: str = "approached_first",
                       factor: float = 1.5) -> DataFrame:
    """Per subject and non-NULL direction: count, subject total, directions
    used (k), rate (half up, 4 places), chance 1/k, most-chosen flag (ties
    included) and whether the unrounded rate exceeds factor / k."""
    counts = (interactions.where(F.col(subject).isNotNull() & F.col(choice).isNotNull())
              .groupBy(subject, choice).agg(F.count(F.lit(1)).alias("approach_count")))
    w = Window.partitionBy(subject)
    total = F.sum("approach_count").over(w)
    k = F.count(F.lit(1)).over(w)
    top = F.max("approach_count").over(w)
    staged = counts.select(subject, choice, "approach_count", total.alias("total"), k.alias("k"),
                           top.alias("top"))
    rate = F.col("approach_count").cast("double") / F.col("total").cast("double")
    return staged.select(
        F.col(subject).alias("bird"), F.col(choice).alias("approach_direction"),
        F.col("approach_count").cast("bigint"),
        F.col("total").cast("bigint").alias("total_bird_interactions"),
        F.col("k").cast("bigint").alias("unique_directions_used"),
        ratio_half_up("approach_count", "total", 4).alias("approach_rate"),
        ratio_half_up(F.lit(1), "k", 4).alias("random_chance_threshold"),
        (F.col("approach_count") == F.col("top")).alias("is_primary_bias"),
        (rate > F.lit(factor) / F.col("k").cast("double")).alias("has_significant_preference"))


# The seven declared checks on the gold tables.
GOLD_RULES = [
    Rule("fct_observations", "observation_id", "unique"),
    Rule("fct_observations", "observation_id", "not_null"),
    Rule("fct_observations", "sighting_id", "not_null"),
    Rule("fct_observations", "data_source", "not_null"),
    Rule("fct_observations", "data_source", "accepted_values", values=(GBIF, EBIRD)),
    Rule("mart_subject_learning_curves", "cumulative_success_rate", "not_null"),
    Rule("mart_subject_learning_curves", "cumulative_success_rate", "accepted_range", lo=0.0, hi=1.0),
]


def gold_checks(fact: DataFrame, curves: DataFrame) -> DataFrame:
    """The seven declared checks, one result row each."""
    return run_checks({"fct_observations": fact, "mart_subject_learning_curves": curves}, GOLD_RULES)


def trend_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose published figures are new, withdrawn or revised between two builds of the monthly trends."""
    keys = ["year", "month", "data_source"]
    figures = F.struct("total_records", "total_individuals", "avg_flock_size", "states_covered")
    none = F.lit(None)
    # Grouping, unlike a join, treats NULL keys as equal; each build has one row for a key.
    both = (before.select(*keys, figures.alias("_b"), none.alias("_a"))
            .union(after.select(*keys, none.alias("_b"), figures.alias("_a")))
            .groupBy(*keys).agg(F.max("_b").alias("_b"), F.max("_a").alias("_a")))
    change = (F.when(F.col("_b").isNull(), "new").when(F.col("_a").isNull(), "withdrawn")
              .when(~F.col("_b").eqNullSafe(F.col("_a")), "revised"))
    names = {"records": "total_records", "individuals": "total_individuals", "flock_size": "avg_flock_size"}
    return both.withColumn("change", change).where("change is not null").select(
        *keys, "change", *[F.col(f"{side}.{field}").alias(f"{name}_{when}") for name, field in names.items()
                           for side, when in (("_b", "before"), ("_a", "after"))])
