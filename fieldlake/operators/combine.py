"""Unions, joins and set operations over tagged sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(dfs_by_label: Mapping[str, DataFrame], tag_col: str | None = None) -> DataFrame:
    """UNION ALL by column name; a column missing from a branch becomes a
    typed NULL. With ``tag_col`` each branch is labelled."""
    out = None
    for label, df in dfs_by_label.items():
        if tag_col:
            df = df.withColumn(tag_col, F.lit(label))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of a key column."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def keys_in_all(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Keys present in every input (chained INTERSECT)."""
    out = distinct_keys(dfs[0], key)
    for df in dfs[1:]:
        out = out.intersect(distinct_keys(df, key))
    return out


def keys_by_source(dfs_by_label: Mapping[str, DataFrame], key: str, tag_col: str = "table_name") -> DataFrame:
    """Distinct non-NULL keys per labelled input, tagged with the label."""
    return union_sources({label: distinct_keys(df, key) for label, df in dfs_by_label.items()}, tag_col)


def keys_exclusive(dfs_by_label: Mapping[str, DataFrame], key: str, tag_col: str = "table_name") -> DataFrame:
    """For each labelled input, the keys found in no other input.

    One aggregation over the tagged key lists instead of pairwise EXCEPTs:
    a key is exclusive when exactly one label holds it.
    """
    tagged = keys_by_source(dfs_by_label, key, tag_col)
    per_key = tagged.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(tag_col).alias(tag_col))
    return per_key.where(F.col("_n") == 1).select(tag_col, key)


# Largest side, in rows, that ``join_small`` broadcasts.
BROADCAST_MAX_ROWS = 200_000


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join with the small side broadcast only when its size is proven.

    The small side is counted first (one cheap aggregate); at or below
    ``max_rows`` it is broadcast, so a hot key on the large side is never
    shuffled into one task. Above the bound it falls back to a shuffle join,
    where adaptive execution splits skewed partitions.
    """
    if small.count() <= max_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
