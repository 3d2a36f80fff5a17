"""Counting, shares, measures, cross tabs and top-k reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.numeric import mean_half_away, percent_half_even


def value_counts(df: DataFrame, col: str, name: str = "count", dropna: bool = False) -> DataFrame:
    """Frequency per value (NULL kept unless ``dropna``)."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def value_share(df: DataFrame, col: str, name: str = "records", percent: str = "percent") -> DataFrame:
    """Frequency and whole-number percent of all rows, halves to even.

    The total is a scalar subquery: one value, computed once and shipped to
    every task, so the share needs neither a cross join nor a single-task
    window.
    """
    counts = value_counts(df, col, name)
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn(percent, percent_half_even(F.col(name), total).cast("int"))


def group_share(df: DataFrame, group: str, col: str, count_name: str = "trials",
                percent: str = "percent", total_name: str = "total_trials",
                scale: int = 1) -> DataFrame:
    """Per group: each non-NULL category's percent of the group's non-NULL
    rows (halves to even) and the group's total including NULL rows."""
    pairs = df.groupBy(group, col).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(group)
    known = F.sum(F.when(F.col(col).isNotNull(), F.col(count_name))).over(w)
    total = F.sum(count_name).over(w)
    units = percent_half_even(F.col(count_name), known, scale)
    out = pairs.select(group, col, count_name,
                       (units / F.lit(float(10 ** scale))).alias(percent),
                       total.alias(total_name))
    return out.where(F.col(col).isNotNull())


def crosstab(df: DataFrame, row: str, col: str, name: str = "lines") -> DataFrame:
    """Counts per (row, col) pair present, in long form; pairs with a NULL are
    left out and absent pairs read as 0."""
    return (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
            .groupBy(row, col).agg(F.count(F.lit(1)).alias(name)))


def top_values(counts: DataFrame, count_col: str, value_col: str, k: int,
               rank_col: str = "rank", nulls_last: bool = True) -> DataFrame:
    """The k most frequent values, ties broken by the value ascending.

    ``counts`` is already aggregated; sort-then-limit runs as a top-k
    (TakeOrderedAndProject) that keeps only k rows per task.
    """
    tie = F.col(value_col).asc_nulls_last() if nulls_last else F.col(value_col).asc_nulls_first()
    top = counts.orderBy(F.col(count_col).desc(), tie).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), tie)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def lowest_values(df: DataFrame, col: str, k: int, name: str = "sightings") -> DataFrame:
    """Frequencies of the k smallest distinct values (not the most common)."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(col).limit(k))


def preview(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first n rows in a repeatable order."""
    return df.orderBy(*order).limit(n)


def period_counts(df: DataFrame, cols: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per period (for example year and month)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
