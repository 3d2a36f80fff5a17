"""Small helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldlake.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Cuts the lineage and fixes the rows: a lost executor costs a reread, not a
    recomputation, and every later use sees the same rows. The folder stays
    after the run, because the returned frame reads it lazily.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
