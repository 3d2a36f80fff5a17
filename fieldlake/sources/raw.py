"""Declared schemas and readers for the raw inputs.

Every raw table is read with a declared schema, so a load never pays for
schema inference and a drifting file fails loudly instead of silently
changing types. A raw table lives at ``{root}/{name}.parquet``; that path may
be one file or a folder of appended load files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, I, T = StringType(), LongType(), DoubleType(), BooleanType(), IntegerType(), TimestampType()

OCCURRENCE_BRONZE = _schema(
    ("gbif_id", S), ("occurrence_id", S), ("scientific_name", S), ("species", S),
    ("taxon_key", L), ("iucn_red_list_category", S), ("decimal_latitude", D),
    ("decimal_longitude", D), ("coordinate_uncertainty_in_meters", D), ("country_code", S),
    ("state_province", S), ("county", S), ("locality", S), ("event_date", S), ("year", L),
    ("month", L), ("day", L), ("individual_count", L), ("occurrence_status", S),
    ("basis_of_record", S), ("sex", S), ("dataset_name", S), ("recorded_by", S),
    ("license", S), ("occurrence_remarks", S), ("_load_id", L), ("_loaded_at", T))

CHECKLIST_BRONZE = _schema(
    ("species_code", S), ("com_name", S), ("sci_name", S), ("loc_id", S), ("loc_name", S),
    ("obs_dt", S), ("how_many", L), ("lat", D), ("lng", D), ("obs_valid", B),
    ("obs_reviewed", B), ("location_private", B), ("sub_id", S), ("region_code", S),
    ("_load_id", L), ("_loaded_at", T))

API_PAGES = _schema(
    ("page_id", L), ("run_id", L), ("feed", S), ("endpoint", S), ("region_code", S),
    ("request_params", S), ("request_offset", L), ("page_limit", L), ("http_status", I),
    ("fetched_at", T), ("payload", S))

# Answers of the APIs to the requests of a fetch; loaded into Bronze, not profiled with the other inputs.
API_RESPONSES = _schema(
    ("fetch_id", L), ("feed", S), ("endpoint", S), ("request_params", S), ("request_offset", L),
    ("attempt", L), ("http_status", I), ("payload", S))

CSV_LINES = _schema(("file_name", S), ("line_no", L), ("line", S))

RAW_SCHEMAS = {
    "occurrence_bronze": OCCURRENCE_BRONZE,
    "checklist_bronze": CHECKLIST_BRONZE,
    "api_pages": API_PAGES,
    "water_tube_csv": CSV_LINES,
    "color_test_csv": CSV_LINES,
    "interaction_csv": CSV_LINES,
}

# The raw inputs in their documented order.
RAW_TABLES = list(RAW_SCHEMAS)
CSV_TABLES = ["water_tube_csv", "color_test_csv", "interaction_csv"]


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input by name with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every load in a Parquet folder; merge schemas when none is declared."""
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for one file or one folder.

    The stream source needs a folder or a glob; wrapping the last component
    in a one-item glob ('{name}') matches exactly that file or folder.
    """
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}" if head else f"{{{tail}}}"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None):
    """A file stream over a raw table: one file, or a folder whose load files
    may sit in sub-folders (each appended load written by its own job)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
