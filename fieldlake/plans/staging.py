"""Silver tables in the shared sighting and trial vocabularies.

Staging is row-preserving and lazy: each function is a single projection
over Silver, published as a view, so Catalyst inlines it into whatever
reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.keys import geo_point

GBIF = "GBIF"
EBIRD = "eBird"
KNB = "KNB"


def _ts(run_ts: dt.datetime | None):
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def stage_occurrences(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return silver.select(
        F.col("gbif_id").cast("string").alias("sighting_id"), "occurrence_id", "scientific_name",
        "species", "iucn_category", "latitude", "longitude",
        geo_point("longitude", "latitude").alias("geo_location"), "coordinate_uncertainty",
        "state", "event_date", "year", "month", "day",
        F.col("count").cast("bigint").alias("individual_count"), "sex", "status", "record_type",
        F.lit(GBIF).alias("data_source"), "source_dataset", "observer", "license",
        _ts(run_ts).alias("staged_at"))


def stage_checklists(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return silver.select(
        F.col("checklist_id").alias("sighting_id"), "location_id", "location_name",
        "scientific_name", "common_name", "species_code", "latitude", "longitude",
        geo_point("longitude", "latitude").alias("geo_location"), "state", "event_date",
        "year", "month", F.col("count").cast("bigint").alias("individual_count"), "is_valid",
        "is_reviewed", "location_private", F.lit(EBIRD).alias("data_source"),
        _ts(run_ts).alias("staged_at"))


def stage_water_tube(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return silver.select(
        "bird", "experiment", "batch", "trial", "choice_number", "tube_on_left", "choice",
        "water_level", "choice_correct", "extracted_food", F.col("date").alias("experiment_date"),
        F.lit(KNB).alias("data_source"), _ts(run_ts).alias("staged_at"))


def stage_color_test(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return silver.select(
        "bird", "experiment", "batch", "trial", "color_on_left", "is_correct",
        F.col("date").alias("experiment_date"), F.lit(KNB).alias("data_source"),
        _ts(run_ts).alias("staged_at"))


def stage_interaction(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return silver.select(
        "bird", "interaction", "trial", "option_on_left", "approached_first", "put_more_food_on",
        F.col("date").alias("experiment_date"), F.lit(KNB).alias("data_source"),
        _ts(run_ts).alias("staged_at"))
