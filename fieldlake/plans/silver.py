"""Bronze and raw CSV lines to typed, deduplicated Silver tables.

Sighting feeds: one surviving copy per key (the greatest _load_id), chosen
*before* validation, so a key whose latest copy is invalid disappears rather
than falling back to an older copy. Trial files: lines are split into
fields, typed, and identical rows merged after dropping free-text notes.

Each ``*_keys`` builder returns one row per key (or distinct row) with a
``_valid`` flag and the number of input rows it stood for; Silver is its
valid part, and the row-loss audit sums the same frame, so both come from
one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from fieldlake.functions.dates import day_month_year, day_prefix, leading_date
from fieldlake.functions.keys import nonzero_flag, yes_flag
from fieldlake.operators.clean import latest_per_key, present
from fieldlake.sources.csvlines import headed_records, headerless_records

# Bronze occurrence column -> Silver name.
OCCURRENCE_RENAMES = {
    "decimal_latitude": "latitude", "decimal_longitude": "longitude",
    "coordinate_uncertainty_in_meters": "coordinate_uncertainty",
    "iucn_red_list_category": "iucn_category", "state_province": "state",
    "occurrence_status": "status", "basis_of_record": "record_type",
    "dataset_name": "source_dataset", "recorded_by": "observer", "individual_count": "count",
}

# Bronze checklist column -> Silver name.
CHECKLIST_RENAMES = {
    "sub_id": "checklist_id", "loc_id": "location_id", "loc_name": "location_name",
    "lat": "latitude", "lng": "longitude", "how_many": "count", "obs_valid": "is_valid",
    "obs_reviewed": "is_reviewed", "com_name": "common_name", "sci_name": "scientific_name",
    "region_code": "state",
}


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, I, B, DT = StringType(), LongType(), DoubleType(), IntegerType(), BooleanType(), DateType()

SILVER_OCCURRENCES = _schema(
    ("gbif_id", L), ("occurrence_id", S), ("scientific_name", S), ("species", S),
    ("iucn_category", S), ("latitude", D), ("longitude", D), ("coordinate_uncertainty", D),
    ("state", S), ("event_date", DT), ("year", I), ("month", I), ("day", I), ("count", I),
    ("status", S), ("record_type", S), ("sex", S), ("source_dataset", S), ("observer", S),
    ("license", S))

SILVER_CHECKLISTS = _schema(
    ("checklist_id", S), ("location_id", S), ("location_name", S), ("latitude", D),
    ("longitude", D), ("event_date", DT), ("count", I), ("is_valid", B), ("is_reviewed", B),
    ("location_private", B), ("species_code", S), ("common_name", S), ("scientific_name", S),
    ("state", S), ("year", I), ("month", I))

SILVER_WATER_TUBE = _schema(
    ("experiment", S), ("date", DT), ("batch", I), ("bird", S), ("trial", I),
    ("choice_number", I), ("choice_correct", B), ("choice", S), ("extracted_food", B),
    ("water_level", D), ("tube_on_left", S))

SILVER_COLOR_TEST = _schema(
    ("bird", S), ("experiment", S), ("batch", I), ("date", DT), ("trial", I),
    ("color_on_left", S), ("is_correct", B))

SILVER_INTERACTION = _schema(
    ("bird", S), ("interaction", S), ("trial", I), ("date", DT), ("option_on_left", S),
    ("approached_first", S), ("put_more_food_on", S))

SILVER_SCHEMAS = {
    "silver_occurrences": SILVER_OCCURRENCES,
    "silver_checklists": SILVER_CHECKLISTS,
    "silver_water_tube": SILVER_WATER_TUBE,
    "silver_color_test": SILVER_COLOR_TEST,
    "silver_interaction": SILVER_INTERACTION,
}

# Water-tube files have no header; these are their twelve fields in order.
WATER_TUBE_FIELDS = ["experiment", "date", "batch", "bird", "trial", "choice_number",
                     "choice_correct", "choice", "extracted_food", "water_level",
                     "tube_on_left", "notes"]

# Normalised header names read from colour-trial and approach-trial files.
COLOR_TEST_HEADERS = ["bird", "experiment", "batch", "date", "trial", "coloronleft", "correct"]
INTERACTION_HEADERS = ["bird", "interaction", "trial", "date", "optiononleft",
                       "approachedfirst", "putmorefoodon"]

_OCC_INPUT = ["gbif_id", "occurrence_id", "scientific_name", "species", "iucn_red_list_category",
              "decimal_latitude", "decimal_longitude", "coordinate_uncertainty_in_meters",
              "state_province", "event_date", "year", "month", "day", "individual_count",
              "occurrence_status", "basis_of_record", "sex", "dataset_name", "recorded_by", "license"]

_CHK_INPUT = ["sub_id", "loc_id", "loc_name", "lat", "lng", "obs_dt", "how_many", "obs_valid",
              "obs_reviewed", "location_private", "species_code", "com_name", "sci_name", "region_code"]


def _names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def occurrence_keys(bronze: DataFrame) -> DataFrame:
    """One row per gbif_id: the latest copy, typed, with ``_valid`` and
    ``_copies``."""
    latest = latest_per_key(bronze, "gbif_id", "_load_id", _OCC_INPUT, copies_col="_copies")
    event_date = leading_date("event_date")
    gbif_id = F.col("gbif_id").try_cast("bigint")
    valid = (present("decimal_latitude") & present("decimal_longitude")
             & event_date.isNotNull() & gbif_id.isNotNull())
    typed = latest.select(
        gbif_id.alias("gbif_id"), "occurrence_id", "scientific_name", "species",
        F.col("iucn_red_list_category").alias("iucn_category"),
        F.col("decimal_latitude").alias("latitude"), F.col("decimal_longitude").alias("longitude"),
        F.col("coordinate_uncertainty_in_meters").alias("coordinate_uncertainty"),
        F.col("state_province").alias("state"), event_date.alias("event_date"),
        F.col("year").try_cast("int").alias("year"), F.col("month").try_cast("int").alias("month"),
        F.col("day").try_cast("int").alias("day"),
        _count("individual_count").alias("count"),
        F.col("occurrence_status").alias("status"), F.col("basis_of_record").alias("record_type"),
        "sex", F.col("dataset_name").alias("source_dataset"), F.col("recorded_by").alias("observer"),
        "license", valid.alias("_valid"), "_copies")
    return typed


# A written decimal number; casts alone would also take 'NaN' and '8.5d'.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def _count(name: str) -> Column:
    """A missing count is one bird; one beyond the integer range is unknown, not one."""
    return F.when(F.col(name).isNull(), F.lit(1)).otherwise(F.col(name).try_cast("int"))


def valid_rows(keys: DataFrame, schema: StructType) -> DataFrame:
    """The Silver rows of a ``*_keys`` frame: valid keys, Silver columns."""
    return keys.where("_valid").select(*_names(schema))


def silver_occurrences(bronze: DataFrame) -> DataFrame:
    """Silver occurrences: one row per gbif_id whose latest copy is valid."""
    return valid_rows(occurrence_keys(bronze), SILVER_OCCURRENCES)


def checklist_typed(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bronze checklist rows converted to Silver columns plus ``_valid``.

    ``carry`` names extra input columns kept as they are (for example
    ``_load_id`` or ``_copies``).
    """
    event_date = day_prefix("obs_dt")
    valid = present("lat") & present("lng") & event_date.isNotNull()
    return rows.select(
        F.col("sub_id").alias("checklist_id"), F.col("loc_id").alias("location_id"),
        F.col("loc_name").alias("location_name"), F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"), event_date.alias("event_date"),
        _count("how_many").alias("count"),
        F.col("obs_valid").alias("is_valid"), F.col("obs_reviewed").alias("is_reviewed"),
        "location_private", "species_code", F.col("com_name").alias("common_name"),
        F.col("sci_name").alias("scientific_name"), F.col("region_code").alias("state"),
        F.year(event_date).alias("year"), F.month(event_date).alias("month"),
        valid.alias("_valid"), *carry)


def checklist_keys(bronze: DataFrame) -> DataFrame:
    """One row per sub_id: the latest copy, typed, with ``_valid`` and ``_copies``."""
    latest = latest_per_key(bronze, "sub_id", "_load_id", _CHK_INPUT, copies_col="_copies")
    return checklist_typed(latest, ("_copies",))


def checklist_latest_typed(bronze: DataFrame) -> DataFrame:
    """One row per sub_id: the latest copy, typed, with ``_valid`` and ``_load_id``."""
    latest = latest_per_key(bronze, "sub_id", "_load_id", _CHK_INPUT)
    return checklist_typed(latest, ("_load_id",))


def checklist_copies(bronze: DataFrame) -> DataFrame:
    """One row per sub_id and load, typed, with ``_valid`` and ``_load_id``.

    Of differing copies in one load, the one that ``checklist_keys`` would choose counts.
    """
    cols = [c for c in _CHK_INPUT if c != "sub_id"]
    copies = bronze.groupBy("sub_id", "_load_id").agg(F.max(F.struct(*cols)).alias("_copy"))
    return checklist_typed(copies.select("sub_id", "_load_id", "_copy.*"), ("_load_id",))


def silver_checklists(bronze: DataFrame) -> DataFrame:
    """Silver checklists: one row per sub_id whose latest copy is valid."""
    return valid_rows(checklist_keys(bronze), SILVER_CHECKLISTS)


def type_water_tube(rec: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Water-tube records (string fields by name) typed, notes dropped."""
    return rec.select(
        *keep, "experiment", day_month_year("date").alias("date"),
        F.col("batch").try_cast("int").alias("batch"), "bird",
        F.col("trial").try_cast("int").alias("trial"),
        F.col("choice_number").try_cast("int").alias("choice_number"),
        yes_flag("choice_correct").alias("choice_correct"), "choice",
        yes_flag("extracted_food").alias("extracted_food"),
        F.when(F.col("water_level").rlike(_DECIMAL), F.col("water_level").try_cast("double")).alias("water_level"),
        "tube_on_left")


def type_color_test(rec: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Colour-trial records (normalised header names) typed."""
    return rec.select(
        *keep, "bird", "experiment", F.col("batch").try_cast("int").alias("batch"),
        day_month_year("date").alias("date"), F.col("trial").try_cast("int").alias("trial"),
        F.col("coloronleft").alias("color_on_left"), nonzero_flag("correct").alias("is_correct"))


def type_interaction(rec: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Approach-trial records (normalised header names) typed and renamed."""
    return rec.select(
        *keep, "bird", "interaction", F.col("trial").try_cast("int").alias("trial"),
        day_month_year("date").alias("date"), F.col("optiononleft").alias("option_on_left"),
        F.col("approachedfirst").alias("approached_first"),
        F.col("putmorefoodon").alias("put_more_food_on"))


def _position(keep_position: bool) -> tuple[str, ...]:
    return ("file_name", "line_no") if keep_position else ()


def water_tube_rows(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Every water-tube line, typed (notes dropped), repeats kept."""
    return type_water_tube(headerless_records(lines, WATER_TUBE_FIELDS, keep_position), _position(keep_position))


def color_test_rows(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Every colour-trial record line, typed, repeats kept."""
    return type_color_test(headed_records(lines, COLOR_TEST_HEADERS, keep_position), _position(keep_position))


def interaction_rows(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Every approach-trial record line, typed, repeats kept."""
    return type_interaction(headed_records(lines, INTERACTION_HEADERS, keep_position), _position(keep_position))


def silver_from_rows(rows: DataFrame, schema: StructType) -> DataFrame:
    """Silver rows from typed trial rows: identical rows merged."""
    return valid_rows(_distinct_with_copies(rows), schema)


def _distinct_with_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
        "_valid", F.lit(True))


def water_tube_keys(lines: DataFrame) -> DataFrame:
    return _distinct_with_copies(water_tube_rows(lines))


def color_test_keys(lines: DataFrame) -> DataFrame:
    return _distinct_with_copies(color_test_rows(lines))


def interaction_keys(lines: DataFrame) -> DataFrame:
    return _distinct_with_copies(interaction_rows(lines))


def silver_water_tube(lines: DataFrame) -> DataFrame:
    """Silver water-tube choices: one row per distinct typed row."""
    return valid_rows(water_tube_keys(lines), SILVER_WATER_TUBE)


def silver_color_test(lines: DataFrame) -> DataFrame:
    """Silver colour trials: one row per distinct typed row."""
    return valid_rows(color_test_keys(lines), SILVER_COLOR_TEST)


def silver_interaction(lines: DataFrame) -> DataFrame:
    """Silver approach trials: one row per distinct typed row."""
    return valid_rows(interaction_keys(lines), SILVER_INTERACTION)


def audit_metrics():
    """Aggregates over a ``*_keys`` frame giving the row-loss counts."""
    return [F.sum("_copies").alias("rows_read"), F.count(F.lit(1)).alias("keys"),
            F.count_if("_valid").alias("rows_kept")]


def row_audit(keys: DataFrame, table_name: str) -> DataFrame:
    """Rows read, removed as duplicates, removed as invalid, and kept, from a
    ``*_keys`` frame (one row per key with ``_copies`` and ``_valid``)."""
    agg = keys.agg(*audit_metrics())
    read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint")
    return agg.select(
        F.lit(table_name).alias("table_name"), read.alias("rows_read"),
        (read - F.col("keys")).cast("bigint").alias("duplicates_removed"),
        (F.col("keys") - F.col("rows_kept")).cast("bigint").alias("invalid_removed"),
        F.col("rows_kept").cast("bigint").alias("rows_kept"))
