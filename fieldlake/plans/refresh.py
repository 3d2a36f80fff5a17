"""The full refresh: every Silver table, staging view, fact table and mart
rebuilt from the raw inputs in one Spark application, then checked.

Each table is written once and read back, so the marts and checks read the
stored fact table instead of recomputing Silver (lineage is cut at every
stored layer). Later reads of the lake see the new tables once all are written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.plans import gold
from fieldlake.plans.lake import SILVER_JOBS, Lake


def write_silver_tables(lake: Lake, names=None) -> dict[str, DataFrame]:
    """Write Silver tables concurrently: they are independent Spark jobs, so
    submitting them from separate threads lets the scheduler overlap them."""
    names = list(names or SILVER_JOBS)
    with lake.refreshing(), ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(lake.write_silver, names)))


def refresh_sightings(lake: Lake) -> DataFrame:
    """Rebuild Silver of both sighting feeds, the fact table and the monthly trends, which it returns."""
    with lake.refreshing():
        write_silver_tables(lake, ["silver_occurrences", "silver_checklists"])
        fact = lake.write_gold("fct_observations", lake.fact())
        return lake.write_gold("mart_monthly_sighting_trends", gold.monthly_trends(fact))


def refresh(lake: Lake) -> DataFrame:
    """Rebuild everything; one row per written table with its row count and
    the number of failing declared checks on it."""
    spark = lake.spark
    with lake.refreshing():
        stored: dict[str, DataFrame] = write_silver_tables(lake)
        with ThreadPoolExecutor(max_workers=3) as pool:
            fact_f = pool.submit(lake.write_gold, "fct_observations", lake.fact())
            curves_f = pool.submit(lake.write_gold, "mart_subject_learning_curves", lake.learning_curves())
            pref_f = pool.submit(lake.write_gold, "mart_spatial_preference", lake.spatial_preference())
            fact, curves = fact_f.result(), curves_f.result()
            stored["fct_observations"] = fact
            stored["mart_monthly_sighting_trends"] = lake.write_gold(
                "mart_monthly_sighting_trends", gold.monthly_trends(fact))
            stored["mart_subject_learning_curves"] = curves
            stored["mart_spatial_preference"] = pref_f.result()
    lake.publish_staging()
    results = gold.gold_checks(fact, curves).collect()
    failed: dict[str, int] = {}
    for r in results:
        failed[r.table_name] = failed.get(r.table_name, 0) + (0 if r.passed else 1)
    counts = None
    order = list(SILVER_JOBS) + ["fct_observations", "mart_monthly_sighting_trends",
                                 "mart_subject_learning_curves", "mart_spatial_preference"]
    for name, df in ((n, stored[n]) for n in order):
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(failed.get(name, 0)).cast("bigint").alias("checks_failed"))
        counts = one if counts is None else counts.unionByName(one)
    return spark.createDataFrame(counts.collect(), counts.schema)
