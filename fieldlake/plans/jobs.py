"""Runnable jobs: each takes a session and the raw-input folder and returns
its result as a DataFrame.

Jobs that the lake stores (Silver folders, gold catalog tables) write their
output under a fresh run folder in the shared folder named by
``spark.checkpoint.dir`` and return what they read back. Reports and checks
are lazy plans over the same lake. All jobs use one fixed run time, so
reruns on the same inputs give equal tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.operators import checks
from fieldlake.plans import bronze, fetching, gold, history, movement, refresh, reports, silver, upsert
from fieldlake.plans.lake import SILVER_JOBS, Lake
from fieldlake.plans.staging import EBIRD, GBIF
from fieldlake.session import new_run_folder
from fieldlake.sources import csvlines, inferred, pages, tables
from fieldlake.sources.raw import API_RESPONSES, raw_path
from fieldlake.streaming import incremental
from fieldlake.streaming import monthly as monthly_stream
from fieldlake.streaming import pages as stream_pages

log = logging.getLogger(__name__)

# Run time stamped on staged rows by these jobs (reproducible reruns).
RUN_TS = dt.datetime(2026, 5, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
# Load id given to rows landed from raw API pages by these jobs.
LOAD_ID = 1
# Default species of the yearly occurrence slice.
DEFAULT_SPECIES = "Merulopsis magnicauda"
# Default state that others are compared with.
DEFAULT_STATE = "Texas"
# Default reference date of the trailing-days checklist window.
DEFAULT_AS_OF = dt.date(2026, 4, 30)
# Default birds of the approach-trial selection.
DEFAULT_SUBJECTS = ("KAKAKAKA",)
# The yearly run, which the revisions of monthly figures are measured from.
YEARLY_RUN = dt.datetime(2026, 1, 1, 1, tzinfo=dt.timezone.utc)
# The documented header lines of the colour-trial and approach-trial files.
COLOR_TEST_HEADER = ("Bird,Experiment,Batch,Date,Trial,ColorOnLeft,CorrectChoice,Correct,"
                     "NonoverlappingWindow4-trialbins,Criterion,Preference? Notes")
INTERACTION_HEADER = "Bird,Interaction,Trial,Date,OptionOnLeft,ApproachedFirst,PutMoreFoodOn"


def lake(spark: SparkSession, root: str, out: str | None = None) -> Lake:
    """The lake over the raw inputs in ``root``; Silver tables stored in ``out`` are read from there."""
    return Lake(spark, root, out, RUN_TS)


# Silver.

def silver_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Clean occurrence Bronze into Silver, written by year and month."""
    return _write_silver(spark, root, "silver_occurrences")


def silver_checklists(spark: SparkSession, root: str) -> DataFrame:
    """Clean checklist Bronze into Silver, written by year and month."""
    return _write_silver(spark, root, "silver_checklists")


def silver_water_tube(spark: SparkSession, root: str) -> DataFrame:
    """Parse the headerless water-tube lines into distinct typed rows."""
    return _write_silver(spark, root, "silver_water_tube")


def silver_color_test(spark: SparkSession, root: str) -> DataFrame:
    """Parse the colour-trial files into distinct typed rows."""
    return _write_silver(spark, root, "silver_color_test")


def silver_interaction(spark: SparkSession, root: str) -> DataFrame:
    """Parse the approach-trial files into distinct typed rows."""
    return _write_silver(spark, root, "silver_interaction")


def _write_silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    return lake(spark, root).write_silver(name)


def audit_row_loss(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, removed as duplicates, removed as invalid and kept, per Silver job."""
    lk = lake(spark, root)
    parts = [silver.row_audit(lk.silver_keys(name), name) for name in
             ["silver_occurrences", "silver_checklists", "silver_water_tube",
              "silver_color_test", "silver_interaction"]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Staging views.

def stage_occurrences(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Silver occurrences in the shared sighting vocabulary, as a view."""
    return lake(spark, root, out).publish_stage("stg_occurrences")


def stage_checklists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Silver checklists in the shared sighting vocabulary, as a view."""
    return lake(spark, root, out).publish_stage("stg_checklists")


def stage_water_tube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return lake(spark, root, out).publish_stage("stg_water_tube")


def stage_color_test(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return lake(spark, root, out).publish_stage("stg_color_test")


def stage_interaction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return lake(spark, root, out).publish_stage("stg_interaction")


# Gold.

def fact_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both sighting feeds unified under a hashed key, stored as a catalog
    table, with the fact checks run after the build."""
    lk = lake(spark, root, out)
    return _checked("fct_observations", lk.write_gold("fct_observations", lk.fact()))


def _checked(table: str, stored: DataFrame) -> DataFrame:
    """Run the declared checks of a stored table and log those that fail."""
    rules = [r for r in gold.GOLD_RULES if r.table == table]
    failed = checks.run_checks({table: stored}, rules).where(~F.col("passed")).collect()
    if failed:
        log.warning("checks of %s failed: %s", table, [r.asDict() for r in failed])
    return stored


def monthly_sighting_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sightings, individuals, mean flock size and states per year, month and source."""
    lk = lake(spark, root, out)
    stored = lk.write_gold("mart_monthly_sighting_trends", gold.monthly_trends(lk.fact()))
    return gold.monthly_order(stored)


def subject_learning_curves(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-trial success rates and their running mean per bird and experiment type."""
    lk = lake(spark, root, out)
    return _checked("mart_subject_learning_curves", lk.write_gold("mart_subject_learning_curves", lk.learning_curves()))


def spatial_preference(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Approach-direction counts and bias against chance per bird."""
    lk = lake(spark, root, out)
    return lk.write_gold("mart_spatial_preference", lk.spatial_preference())


# Checks.

def gold_check_suite(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The seven declared checks on the fact table and learning-curve mart."""
    return reports.gold_check_suite(lake(spark, root, out))


def check_unique_observation_id(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.unique_observation_ids(lake(spark, root, out))


def check_not_null_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.not_null_fact(lake(spark, root, out))


def check_accepted_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.accepted_sources(lake(spark, root, out))


def check_cumulative_rate_range(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.cumulative_rate_range(lake(spark, root, out))


def coordinate_range_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.coordinate_problems(lake(spark, root, out))


# Profiles.

def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_shape(lake(spark, root))


def profile_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_null_counts(lake(spark, root))


def profile_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_null_rates(lake(spark, root))


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_duplicates(lake(spark, root))


def profile_describe(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_describe(lake(spark, root))


def profile_describe_approx(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Describe the numeric columns of both feeds from summaries kept for each load in ``out``."""
    return reports.profile_describe_approx(Lake(spark, root, out, RUN_TS))


def shared_observers(spark: SparkSession, root: str, state: str = DEFAULT_STATE, out: str | None = None) -> DataFrame:
    """Estimated observers of each state, and those who report from ``state`` too, from summaries kept for each load in ``out``."""
    return reports.shared_observers(Lake(spark, root, out, RUN_TS), state)


def profile_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_time_coverage(lake(spark, root))


def profile_uniformity(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_uniformity(lake(spark, root))


# Sighting reports.

def state_record_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """State values of Silver occurrences, most frequent first."""
    return reports.state_record_counts(lake(spark, root, out)).orderBy(
        F.col("records").desc(), F.col("state").asc_nulls_last())


def record_type_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.record_type_share(lake(spark, root, out))


def top_states(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.top_states(lake(spark, root, out))


def occurrences_species_year(spark: SparkSession, root: str, species: str = DEFAULT_SPECIES,
                             year: int | None = None, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """One species and year of Silver occurrences; by default the year before
    the run date, as the scheduled yearly load takes."""
    if year is None and as_of is None:
        as_of = RUN_TS.date()
    return reports.occurrences_species_year(lake(spark, root, out), species, year=year, as_of=as_of)


def checklists_per_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Silver checklists per year and month, oldest first."""
    return reports.checklists_per_month(lake(spark, root, out)).orderBy("year", "month")


def top_flock_sizes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.top_flock_sizes(lake(spark, root, out))


def lowest_flock_sizes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.lowest_flock_sizes(lake(spark, root, out))


def preview_checklists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.preview_checklists(lake(spark, root, out))


def checklists_trailing_days(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                             back: int = 30, out: str | None = None) -> DataFrame:
    return reports.checklists_trailing_days(lake(spark, root, out), as_of, back)


def checklist_distinct_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.checklist_distinct_counts(lake(spark, root, out))


def hotspot_locations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.hotspot_locations(lake(spark, root, out))


def location_privacy_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.location_privacy_share(lake(spark, root, out))


def region_daily_checklists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.region_daily_checklists(lake(spark, root, out))


def state_monthly_sightings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.state_monthly_sightings(lake(spark, root, out))


def approx_flock_quantiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.approx_flock_quantiles(lake(spark, root, out))


def approx_monthly_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.approx_monthly_trends(lake(spark, root, out))


def approx_distinct_per_region(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.approx_distinct_per_region(lake(spark, root, out))


def range_spread_map(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First and last year of each one-degree cell, and how the species got there."""
    return movement.range_spread(lake(spark, root, out))


def seasonal_movement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Where the centre of the occupied area lies each month, and which cells were gained and lost."""
    return movement.seasonal_movement(lake(spark, root, out))


def cross_source_matches(spark: SparkSession, root: str, radius_km: float = 5.0, out: str | None = None) -> DataFrame:
    """Checklists that the occurrence feed may hold too: same day, nearby point."""
    return movement.cross_source_matches(lake(spark, root, out), radius_km)


# Trial reports.

def bird_session_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each bird's days of trials, with its success and the break before."""
    return movement.bird_sessions(lake(spark, root, out))


def water_tube_success_by_trial(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.water_tube_success_by_trial(lake(spark, root, out))


def color_rolling_success(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.color_rolling_success(lake(spark, root, out))


def interaction_share_by_bird(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.interaction_share_by_bird(lake(spark, root, out))


def choice_food_crosstab(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.choice_food_crosstab(lake(spark, root, out))


def bird_roster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.bird_roster(lake(spark, root, out))


def birds_in_all_experiments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.birds_in_all_experiments(lake(spark, root, out))


def birds_exclusive_to_experiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.birds_exclusive_to_experiment(lake(spark, root, out))


def subject_trials_filter(spark: SparkSession, root: str, names=DEFAULT_SUBJECTS, out: str | None = None) -> DataFrame:
    return reports.subject_trials(lake(spark, root, out), names)


def bird_final_success(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.bird_final_success(lake(spark, root, out))


# Bronze monitoring.

def bronze_load_summary(spark: SparkSession, root: str) -> DataFrame:
    lk = lake(spark, root)
    return bronze.load_summary(lk.raw("occurrence_bronze"), "gbif_id", GBIF).unionByName(
        bronze.load_summary(lk.raw("checklist_bronze"), "sub_id", EBIRD))


def conflicting_copies(spark: SparkSession, root: str) -> DataFrame:
    lk = lake(spark, root)
    return bronze.conflicting_copies(lk.raw("occurrence_bronze"), "gbif_id", GBIF).unionByName(
        bronze.conflicting_copies(lk.raw("checklist_bronze"), "sub_id", EBIRD))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return bronze.late_arrivals(lake(spark, root).raw("checklist_bronze"))


# CSV files.

def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    lk = lake(spark, root)
    return csvlines.header_report(lk.raw("color_test_csv"), "color_test_csv", COLOR_TEST_HEADER).unionByName(
        csvlines.header_report(lk.raw("interaction_csv"), "interaction_csv", INTERACTION_HEADER))


def malformed_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    lk = lake(spark, root)
    return (csvlines.malformed_lines(lk.raw("water_tube_csv"), "water_tube_csv", len(silver.WATER_TUBE_FIELDS))
            .unionByName(csvlines.malformed_lines(lk.raw("color_test_csv"), "color_test_csv"))
            .unionByName(csvlines.malformed_lines(lk.raw("interaction_csv"), "interaction_csv")))


# API pages.

def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.quarantine(lake(spark, root).raw("api_pages"))


def page_fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    return pages.fetch_coverage(lake(spark, root).raw("api_pages"))


def ingest_occurrence_pages(spark: SparkSession, root: str, load_id: int = LOAD_ID,
                            loaded_at: dt.datetime = RUN_TS) -> DataFrame:
    """Land raw occurrence pages as a Bronze load and set bad pages aside."""
    return _ingest(spark, root, pages.OCCURRENCE_FEED, pages.occurrence_records, load_id, loaded_at)


def ingest_checklist_pages(spark: SparkSession, root: str, load_id: int = LOAD_ID,
                           loaded_at: dt.datetime = RUN_TS) -> DataFrame:
    """Land raw per-region checklist pages as a Bronze load, tagged by region."""
    return _ingest(spark, root, pages.CHECKLIST_FEED, pages.checklist_records, load_id, loaded_at)


def _ingest(spark, root, feed, records, load_id, loaded_at) -> DataFrame:
    lk = lake(spark, root)
    raw_pages = lk.raw("api_pages").where(F.col("feed") == feed)
    rows = pages.stamp_load(records(raw_pages), load_id, loaded_at)
    bronze_path = lk.path("bronze", f"{feed}_bronze")
    tables.append_bronze(rows, bronze_path)
    tables.append_bronze(pages.stamp_load(pages.quarantine(raw_pages), load_id, loaded_at),
                         lk.path("quarantine", "api_pages"))
    return spark.read.parquet(bronze_path).select(*rows.columns)


def ingest_inferred_schema(spark: SparkSession, root: str, out: str | None = None, depth: int = 0) -> DataFrame:
    """Load the API pages of both feeds with all fields of their records, and list each run's new and changed column types."""
    out = out or new_run_folder(spark, "ingest_inferred_schema")
    changes = []
    for feed in (pages.OCCURRENCE_FEED, pages.CHECKLIST_FEED):
        bronze_table = inferred.InferredBronze(spark, out, feed, depth)
        bronze_table.load(lake(spark, root).raw("api_pages"))
        changes.append(bronze_table.changes())
    return changes[0].unionByName(changes[1])


def api_to_bronze(spark: SparkSession, root: str, out: str | None = None, load_id: int = LOAD_ID,
                  loaded_at: dt.datetime = RUN_TS) -> DataFrame:
    """Append every complete fetch of the recorded API answers to Bronze and report on all fetches.

    For the live APIs, give ``fetching.live_answers`` to ``fetching.load_answers``.
    """
    answers = spark.read.schema(API_RESPONSES).parquet(raw_path(root, "api_responses"))
    report = fetching.load_answers(answers, out or new_run_folder(spark, "api_to_bronze"), load_id, loaded_at)
    return report.drop("reason")


# Catalog and the full run.

def register_external_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the five Silver folders and name them as catalog tables."""
    lk = lake(spark, root)
    refresh.write_silver_tables(lk)
    parts = []
    for name, (_, _, _, partitions) in SILVER_JOBS.items():
        tables.register_external(spark, name, lk.path("silver", name), silver.SILVER_SCHEMAS[name], partitions)
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(",".join(partitions)).alias("partition_columns"),
            "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild Silver, staging, the fact table and the marts, then run the checks.

    With ``out``, the tables of that folder are replaced, and later jobs on a
    ``Lake`` there read them. Without it, a fresh folder is used.
    """
    return refresh.refresh(Lake(spark, root, out, RUN_TS))


def monthly_trend_revisions(spark: SparkSession, root: str, cutoff: dt.datetime = YEARLY_RUN,
                            out: str | None = None) -> DataFrame:
    """Refresh one lake with the loads before ``cutoff`` and again with all, and list the months whose figures changed."""
    out = out or new_run_folder(spark, "monthly_trend_revisions")
    refresh.refresh_sightings(Lake(spark, root, out, RUN_TS, loaded_before=cutoff))
    published = Lake(spark, root, out, RUN_TS).stored_gold("mart_monthly_sighting_trends")
    return gold.trend_revisions(published, refresh.refresh_sightings(Lake(spark, root, out, RUN_TS)))


# Incremental and streaming loads.

def upsert_checklists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the checklist loads that the table in ``out`` (default: a fresh folder) lacks, in
    increasing load order; merging them again changes nothing."""
    return _merged_checklists(spark, root, out).table()


def checklist_upsert_by_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The same merge, returning what each load changed in each month that it touched."""
    return _merged_checklists(spark, root, out).changes()


def _merged_checklists(spark: SparkSession, root: str, out: str | None) -> upsert.MonthlyChecklists:
    table = upsert.MonthlyChecklists(spark, out or new_run_folder(spark, "upsert_checklists"))
    table.merge(lake(spark, root).raw("checklist_bronze"))
    return table


def sighting_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All versions of each sighting over the Bronze loads; the history in ``out`` (default: a fresh folder)
    takes in the loads that it lacks."""
    raw = lake(spark, root).raw
    return history.version_history(spark, out or new_run_folder(spark, "version_history"),
                                   {"occurrences": raw("occurrence_bronze"), "checklists": raw("checklist_bronze")})


def incremental_checklists(spark: SparkSession, root: str) -> DataFrame:
    """Stream checklist Bronze into its own Silver folder, each checklist once
    per 31-day period; a second run from the checkpoint adds nothing."""
    folder = new_run_folder(spark, "incremental_checklists")
    bronze_path = raw_path(root, "checklist_bronze")
    for _ in range(2):
        incremental.run_incremental(spark, bronze_path, f"{folder}/silver", f"{folder}/checkpoint")
    return incremental.read_emitted(spark, f"{folder}/silver")


def streaming_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land checklist API pages into Bronze as a stream; a restart from the
    checkpoint loads no page twice."""
    folder = new_run_folder(spark, "streaming_page_ingest")
    for _ in range(2):
        stream_pages.run_page_ingest(spark, raw_path(root, "api_pages"), f"{folder}/bronze",
                                     f"{folder}/quarantine", f"{folder}/checkpoint")
    return stream_pages.read_landed(spark, f"{folder}/bronze")


def streaming_monthly_checklist_trends(spark: SparkSession, root: str) -> DataFrame:
    """The eBird monthly rows, kept current by a stream of checklist loads."""
    folder = new_run_folder(spark, "streaming_monthly_checklist_trends")
    for _ in range(2):
        monthly_stream.run_monthly_stream(spark, raw_path(root, "checklist_bronze"), folder, f"{folder}/checkpoint")
    return monthly_stream.read_monthly(spark, folder)
