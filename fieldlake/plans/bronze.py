"""Bronze feed monitoring: loads, conflicting copies and late arrivals.

All three are chains of aggregations whose inputs shrink at every step
(whole rows -> (load, key) -> key -> load); none needs a window over a
feed-sized partition, and repeated copies of a hot key are combined
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.dates import day_prefix, utc_date
from fieldlake.operators.combine import join_small

LOAD_COLS = ("_load_id", "_loaded_at")


def load_summary(bronze: DataFrame, key: str, source: str) -> DataFrame:
    """Per load: rows, distinct keys, keys never seen in an earlier load, and
    exact repeated rows (NULLs equal)."""
    whole = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_load_key = whole.groupBy("_load_id", key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_whole"),
        F.min("_loaded_at").alias("_lat"))
    per_load = per_load_key.groupBy("_load_id").agg(
        F.min("_lat").alias("loaded_at"), F.sum("_rows").alias("rows"),
        F.count(key).alias("distinct_keys"), F.sum("_whole").alias("_whole"))
    # First load of each key: smallest load time, then smallest load id.
    # One row per load on the small side; a load holding most rows must not
    # be shuffled into one task, so it is broadcast after a size check.
    order = join_small(per_load_key, per_load.select("_load_id", "loaded_at"), "_load_id")
    first = (order.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min(F.struct("loaded_at", "_load_id")).alias("_first"))
             .groupBy(F.col("_first._load_id").alias("_load_id")).agg(F.count(F.lit(1)).alias("new_keys")))
    out = per_load.join(first, "_load_id", "left")
    return out.select(
        F.lit(source).alias("data_source"), F.col("_load_id").alias("load_id"), "loaded_at",
        F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
        F.coalesce(F.col("new_keys"), F.lit(0)).cast("bigint").alias("new_keys"),
        (F.col("rows") - F.col("_whole")).cast("bigint").alias("repeated_rows"))


def conflicting_copies(bronze: DataFrame, key: str, source: str) -> DataFrame:
    """Keys whose copies disagree in any column but the load metadata."""
    version_cols = [c for c in bronze.columns if c not in LOAD_COLS]
    versions = bronze.groupBy(*version_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_loaded_at").alias("_first"),
        F.max("_loaded_at").alias("_last"))
    per_key = versions.groupBy(key).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))
    return per_key.where(F.col("versions") >= 2).select(
        F.lit(source).alias("data_source"), F.col(key).cast("string").alias("source_key"),
        F.col("copies").cast("bigint"), F.col("versions").cast("bigint"),
        "first_loaded_at", "last_loaded_at")


def late_arrivals(bronze: DataFrame, days: int = 30) -> DataFrame:
    """Checklists whose first Bronze copy came more than ``days`` days after
    the observation date (UTC calendar days)."""
    observed = day_prefix("obs_dt")
    first = bronze.groupBy("sub_id").agg(
        F.min(F.struct(F.col("_loaded_at"), observed.isNull().alias("_missing"),
                       observed.alias("_day"))).alias("_f"))
    out = first.select("sub_id", F.col("_f._day").alias("observed_on"),
                       F.col("_f._loaded_at").alias("first_loaded_at"))
    late = F.datediff(utc_date("first_loaded_at"), F.col("observed_on"))
    return (out.where(F.col("observed_on").isNotNull())
            .withColumn("days_late", late.cast("int")).where(F.col("days_late") > days))
