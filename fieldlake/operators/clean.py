"""Projection, filtering, casting and deduplication steps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present(c) -> Column:
    """Not NULL and, for floating columns, not NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def latest_per_key(df: DataFrame, key: str, order: str, cols: Iterable[str],
                   copies_col: str | None = None) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` value.

    Ties are broken by the remaining columns, so the survivor is repeatable.
    Implemented as an aggregate, not a window, so copies of a hot key are
    combined map-side before the shuffle and no task ever holds all of them.
    ``copies_col`` optionally records how many rows the key had.
    """
    cols = [c for c in cols if c not in (key, order)]
    aggs = [F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_s")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    out = df.groupBy(key).agg(*aggs)
    extra = [copies_col] if copies_col else []
    return out.select(key, *[F.col(f"_s.{c}").alias(c) for c in [order, *cols]], *extra)


def year_slice(df: DataFrame, equals: Mapping[str, object], year: int | None = None,
               as_of: dt.date | None = None, year_col: str = "year") -> DataFrame:
    """Select one entity and year; with ``as_of`` the year before it, as a
    scheduled yearly run does. Filtering on the partition column prunes files."""
    if year is None:
        if as_of is None:
            raise ValueError("give year or as_of")
        year = as_of.year - 1
    cond = F.col(year_col) == F.lit(year)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def trailing_days(df: DataFrame, col: str, as_of: dt.date, back: int = 30) -> DataFrame:
    """Rows with as_of - back < col <= as_of."""
    end = F.lit(as_of).cast("date")
    return df.where((F.col(col) > F.date_sub(end, back)) & (F.col(col) <= end))


def for_subjects(df: DataFrame, col: str, names: Iterable[str], ignore_case: bool = True) -> DataFrame:
    """Rows whose ``col`` is one of ``names``, ignoring case if asked."""
    names = list(names)
    if ignore_case:
        return df.where(F.lower(F.col(col)).isin([n.lower() for n in names]))
    return df.where(F.col(col).isin(names))
