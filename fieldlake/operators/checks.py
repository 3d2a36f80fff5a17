"""Data checks. Each finder returns the offending rows; empty means pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str, name: str = "occurrences") -> DataFrame:
    """Non-NULL values occurring more than once, with their number of rows.

    The count leaves NULLs out, not a filter, which would change the plan under
    ``df``: other checks of the same table can then share its shuffles.
    """
    return df.groupBy(col).agg(F.count(col).alias(name)).where(F.col(name) > 1)


def check_not_null(df: DataFrame, cols: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per (row, column) holding NULL, carrying ``carry`` columns."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    entries = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                       lambda x: x.isNotNull())
    return df.where(cond).select(F.explode(entries).alias("column_name"), *carry)


def check_values(df: DataFrame, col: str, values: Iterable[str], name: str = "rows") -> DataFrame:
    """Values outside an accepted list (NULL passes), with their row counts."""
    values = list(values)
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias(name)))


def check_range(df: DataFrame, col: str, lo, hi, carry: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-NULL value lies outside inclusive bounds."""
    c = F.col(col)
    return df.where(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))).select(*carry, col)


@dataclass(frozen=True)
class Rule:
    """One declared check on a table column."""
    table: str
    column: str
    check: str                      # unique | not_null | accepted_values | accepted_range
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None


def run_checks(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate declared checks: one result row per rule with the failure count.

    Per table, every not_null, accepted_values and accepted_range rule is
    computed in one conditional aggregation; each unique rule adds one
    grouped count. failures counts NULL rows for not_null, distinct
    non-NULL values outside the list for accepted_values, non-NULL rows out
    of bounds for accepted_range, and non-NULL values occurring more than
    once for unique.
    """
    parts = []
    for table, df in tables.items():
        mine = [r for r in rules if r.table == table]
        aggs, labels = [], []
        for i, r in enumerate(mine):
            c = F.col(r.column)
            if r.check == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"r{i}"))
            elif r.check == "accepted_values":
                aggs.append(F.count_distinct(F.when(~c.isin(list(r.values)), c)).alias(f"r{i}"))
            elif r.check == "accepted_range":
                aggs.append(F.count_if(c.isNotNull() & ((c < F.lit(r.lo)) | (c > F.lit(r.hi)))).alias(f"r{i}"))
            elif r.check == "unique":
                dup = check_unique(df, r.column, "_n").agg(F.count(F.lit(1)).alias("failures"))
                parts.append(dup.select(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                        F.lit(r.check).alias("check_name"), "failures"))
                continue
            else:
                raise ValueError(f"unknown check {r.check}")
            labels.append((i, r))
        if aggs:
            wide = df.agg(*aggs)
            entries = F.array(*[F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                         F.lit(r.check).alias("check_name"),
                                         F.col(f"r{i}").cast("bigint").alias("failures"))
                                for i, r in labels])
            parts.append(wide.select(F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "check_name", F.col("failures").cast("bigint"),
                      (F.col("failures") == 0).alias("passed"))
