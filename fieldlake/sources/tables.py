"""Sinks and catalog entries: Bronze appends, Silver and Gold rewrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def append_bronze(df: DataFrame, path: str) -> None:
    """Append one load to a Bronze Parquet folder."""
    df.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole Parquet table, optionally laid out by partition columns.

    For a partitioned table the rows are first rebalanced by the partition
    columns, so each output folder is written by few tasks (few files) while
    adaptive execution still splits an oversized partition.
    """
    partition_by = list(partition_by)
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_table`` back in its declared column order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure to read is raised: a table that can't be read is not empty.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Like ``read_if_written``, with an empty table where nothing was written."""
    found = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_external(spark: SparkSession, name: str, path: str, schema: StructType,
                      partition_by: Sequence[str] = ()) -> DataFrame:
    """Name a Parquet folder as a catalog table, replacing an earlier entry.

    Partitioned tables have their partition folders discovered, so the
    catalog can prune them.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet{part} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy model as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
