"""Distributed profiling: shape, missing values, duplicates, statistics.

Each profile is one aggregation pass (or one pass plus a grouped count),
returned in long form with one row per column, and never collects input
rows to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, DataType, DoubleType, FloatType, IntegerType, LongType, MapType, ShortType, StructType,
    TimestampType, VariantType)

from fieldlake.functions.dates import mixed_timestamp

NUMERIC_TYPES = (IntegerType, LongType, ShortType, DoubleType, FloatType)
QUARTILES = [0.25, 0.5, 0.75]


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count (repeats included) and column count of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """NULLs per column (NaN and empty text are not NULL), plus the row count.

    One aggregation computes every column's count; the one-row result is then
    turned into one row per column.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)])
    return wide.select(F.lit(table_name).alias("table_name"), "rows",
                       F.inline(entries)).select("table_name", "column_name", "null_count", "rows")


def null_rates(df: DataFrame, table_name: str) -> DataFrame:
    """Fraction of rows holding NULL in each column (NaN is not missing)."""
    counts = null_counts(df, table_name)
    return counts.select("table_name", "column_name",
                         F.when(F.col("rows") > 0, F.col("null_count") / F.col("rows"))
                         .cast("double").alias("null_rate"))


def _exact_text(column: Column, kind: DataType) -> Column:
    """A value as text that differs for different values; NULL is a text of its own, and zeros have no sign."""
    if isinstance(kind, TimestampType):
        column = F.unix_micros(column)
    elif isinstance(kind, (DoubleType, FloatType)):
        column = column + F.lit(0.0).cast(kind)
    text = column if isinstance(kind, BinaryType) else column.cast("string")
    # The length in front keeps neighbouring values apart.
    return F.coalesce(F.concat(F.octet_length(text).cast("string").cast("binary"), F.lit(b":"), text.cast("binary")), F.lit(b"-"))


def duplicate_count(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows that repeat an earlier identical row: sum over groups of (size - 1).

    Rows are grouped by a SHA-256 digest of their values, so a task holds a few
    bytes for each row however long its texts are. NULLs count as equal, so
    rows holding NULLs still count; a hot group of repeats is combined map-side
    before the shuffle. Nested values are compared as they are.
    """
    fields = [df.schema[c] for c in cols or df.columns]
    nested = [f.name for f in fields if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType))]
    flat = [_exact_text(F.col(f.name), f.dataType) for f in fields if f.name not in nested]
    digest = F.unhex(F.sha2(F.concat(F.lit(b""), *flat), 256))
    groups = df.groupBy(digest.alias("_digest"), *nested).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")
                      ).select(F.lit(table_name).alias("table_name"), "duplicate_rows")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


#: Size of the quantile summaries: ranks are off by under 0.3% of the rows, at 99% confidence.
SUMMARY_SIZE = 1600
#: Different values of a column between two bounds from which they are counted one by one.
FEW_VALUES = 20_000
#: Share of the values on either side of a rank that its first bounds take in; well above the error of the summaries.
MARGIN = 0.01


@dataclass(frozen=True)
class _Bounds:
    """Two values of a column with the wanted ranks between them, and what lies below and between them."""
    low: float
    high: float
    below: int
    inside: int
    different: int
    quantiles: bytes | None


def _described(value: Column, below: Column) -> list[Column]:
    """The fields of ``_Bounds`` after the two values."""
    return [below.cast("long").alias("below"), F.count(value).alias("inside"), F.approx_count_distinct(value).alias("different"),
            F.kll_sketch_agg_double(value, SUMMARY_SIZE).alias("quantiles")]


def _inside(value: Column, low: float, high: float) -> Column:
    return F.when(value.between(low, high), value)


def _narrowed(values: DataFrame, wanted: dict[tuple[str, float], _Bounds], first: dict, last: dict) -> dict[tuple[str, float], _Bounds]:
    """Closer bounds around the same ranks, from the summaries of the values between the old ones."""
    edges = []
    for key, b in wanted.items():
        ways = ((first[key] - b.below) / b.inside - MARGIN, (last[key] - b.below) / b.inside + MARGIN)
        edges.append(F.array(*(F.kll_sketch_get_quantile_double(F.lit(bytes(b.quantiles)), F.lit(min(max(share, 0.0), 1.0))) for share in ways)))
    edges = values.sparkSession.range(1).select(F.array(*edges)).first()[0]
    stats = []
    for i, (column, _) in enumerate(wanted):
        value = _inside(F.col(column), *edges[i])
        stats.append(F.struct(*_described(value, F.count_if(F.col(column) < edges[i][0]))))
    found = values.agg(F.array(*stats)).first()[0]
    closer = {key: _Bounds(*edges[i], *found[i]) for i, key in enumerate(wanted)}
    # Should a summary be further off than its margin, the old bounds stay.
    return {key: b if b.below <= first[key] and last[key] < b.below + b.inside else wanted[key] for key, b in closer.items()}


def exact_quantiles(values: DataFrame, probs: Sequence[float], passes: int = 8) -> dict[tuple[str, float], float]:
    """Exact quantiles of every column, with linear interpolation at (n - 1) * p; none for a column without values.

    Quantile summaries bound the values at each wanted rank; what lies between
    the bounds is summarised again until few different values are left, which
    are then counted. Each pass is one aggregation over all columns and cuts
    the rows in question to about a fiftieth, so nothing is sorted but the last
    few values. Nulls are left out; columns are doubles without NaN.
    """
    names = values.columns
    stats = [F.struct(F.min(c).alias("low"), F.max(c).alias("high"), *_described(F.col(c), F.lit(0))) for c in names]
    whole = {c: _Bounds(*row) for c, row in zip(names, values.agg(F.array(*stats)).first()[0] if names else [])}
    place = {(c, p): (b.inside - 1) * p for c, b in whole.items() if b.inside for p in probs}
    first, last = ({key: int(way(at)) for key, at in place.items()} for way in (math.floor, math.ceil))
    bounds = {(c, p): whole[c] for c, p in place}
    for _ in range(passes):
        wide = {key: b for key, b in bounds.items() if b.different > FEW_VALUES}
        if not wide:
            break
        bounds |= _narrowed(values, wide, first, last)
    if not bounds:
        return {}
    keys = list(bounds)
    counted = (values.select(F.inline(F.array(*(F.struct(F.lit(i).alias("i"), _inside(F.col(c), bounds[c, p].low, bounds[c, p].high).alias("v"))
                                                for i, (c, p) in enumerate(keys))))).where("v is not null")
               .groupBy("i", "v").agg(F.count("*").alias("n"))
               .withColumn("end", F.sum("n").over(Window.partitionBy("i").orderBy("v"))))
    ranks = values.sparkSession.createDataFrame(
        [(i, first[key] - bounds[key].below, last[key] - bounds[key].below) for i, key in enumerate(keys)], "i int, first long, last long")
    at = lambda rank: F.max(F.when((F.col(rank) < F.col("end")) & (F.col(rank) >= F.col("end") - F.col("n")), F.col("v")))
    rows = counted.join(F.broadcast(ranks), "i").groupBy("i").agg(at("first"), at("last")).collect()
    return {keys[i]: low + (high - low) * (place[keys[i]] - first[keys[i]]) for i, low, high in rows}


def describe(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per column.

    NULL and NaN are missing. Moments are one aggregation over all columns; the
    quartiles come from ``exact_quantiles``, so no task holds or sorts all
    values of a column.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    plain = [f"c{i}" for i in range(len(cols))]
    values = df.select(*(F.col(c).cast("double").alias(name) for c, name in zip(cols, plain)))
    values = values.select(*(F.when(~F.isnan(c), F.col(c)).alias(c) for c in plain))
    found = exact_quantiles(values, QUARTILES)
    entries = [F.struct(F.lit(column).alias("column_name"), F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
                        F.min(c).alias("min"), *(F.lit(found.get((c, p))).cast("double").alias(name) for p, name in zip(QUARTILES, ("q1", "median", "q3"))),
                        F.max(c).alias("max")) for column, c in zip(cols, plain)]
    return values.agg(F.array(*entries).alias("columns")).select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def time_coverage(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """Earliest and latest readable event time and the missing or unreadable count."""
    t = F.col("_t")
    return df.select(mixed_timestamp(col).alias("_t")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(t).alias("earliest"), F.max(t).alias("latest"),
        F.count_if(t.isNull()).alias("missing")).select(
        F.lit(table_name).alias("table_name"), "rows", "earliest", "latest",
        F.col("missing").cast("bigint").alias("missing"))


def _as_text(df: DataFrame, c: str) -> Column:
    """A column as exact text; -0.0 is folded into 0.0 so text equality
    matches value equality for floating columns."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def uniformity(df: DataFrame) -> DataFrame:
    """Distinct non-NULL values and NULLs per column; uniform when at most one
    distinct value. Distinct pairs (column, value) are found with one
    grouped aggregation over the unpivoted table."""
    cols = df.columns
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"))
                        for c in cols])
    long = df.select(F.inline(entries)).where(F.col("value").isNotNull())
    distinct = long.select("column_name", "value").distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    nulls = null_counts(df, "_").select("column_name", "null_count")
    out = nulls.join(distinct, "column_name", "left")
    dv = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    return out.select("column_name", dv.alias("distinct_values"), "null_count",
                      (dv <= 1).alias("uniform"))


def column_summaries(df: DataFrame, cols: Sequence[str], load: str = "_load_id") -> DataFrame:
    """Per load and column, counts, moments, extremes and a quantile summary that can be merged.

    One aggregation over the rows as they are; NULL and NaN are missing.
    """
    def summary(c: str) -> Column:
        value = F.col(c).cast("double")
        value = F.when(~F.isnan(value), value)
        return F.struct(F.lit(c).alias("column_name"), F.count(value).alias("n"), F.avg(value).alias("mean"),
                        F.var_pop(value).alias("variance"), F.min(value).alias("min"), F.max(value).alias("max"),
                        F.kll_sketch_agg_double(value, SUMMARY_SIZE).alias("quantiles"))

    wide = df.groupBy(load).agg(*[summary(c).alias(f"c{i}") for i, c in enumerate(cols)])
    return wide.select(F.col(load).alias("load_id"), F.inline(F.array(*[f"c{i}" for i in range(len(cols))])))


def describe_summaries(summaries: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """``describe`` from the summaries of all loads: exact but for the quartiles.

    Those are values of the column near the quartile ranks; which ones may differ from run to run.
    """
    column = Window.partitionBy("column_name")
    mean = F.sum(F.col("n") * F.col("mean")).over(column) / F.sum("n").over(column)
    merged = summaries.withColumn("_mean", mean).groupBy("column_name").agg(
        F.sum("n").alias("count"), F.first("_mean").alias("mean"),
        F.sum(F.col("n") * (F.col("variance") + F.pow(F.col("mean") - F.col("_mean"), 2))).alias("_squares"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("quantiles", SUMMARY_SIZE).alias("_quantiles"))
    names = summaries.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("_quantiles", F.lit(p))).alias(name)
                 for p, name in zip(QUARTILES, ("q1", "median", "q3"))]
    return names.join(merged, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", F.when(F.col("count") > 1, F.sqrt(F.col("_squares") / (F.col("count") - 1))).alias("stddev"),
        "min", *quartiles, "max")


#: Binary logarithm of the values that a distinct summary keeps: counts up to it are exact, larger ones off by under 3% at 99.9% confidence.
DISTINCT_BITS = 14


def distinct_summaries(df: DataFrame, group: str, value: str, load: str = "_load_id") -> DataFrame:
    """Per load and group, a summary of the different values, of fixed size, that can be merged and intersected."""
    return df.groupBy(F.col(load).alias("load_id"), group).agg(F.theta_sketch_agg(value, DISTINCT_BITS).alias("distinct"))


def shared_values(summaries: DataFrame, group: str, chosen: str) -> DataFrame:
    """For each group, about how many different values it has (``total``) and shares with the ``chosen`` group (``shared``).

    Takes the summaries of any set of loads; no row is read again. An overlap is
    off by the same share of both groups' values together as their count is.
    """
    merged = summaries.groupBy(group).agg(F.theta_union_agg("distinct", DISTINCT_BITS).alias("distinct"))
    other = merged.where(F.col(group) == chosen).select("distinct").scalar()
    return merged.select(group, F.theta_sketch_estimate("distinct").alias("total"),
                         F.coalesce(F.theta_sketch_estimate(F.theta_intersection("distinct", other)), F.lit(0).cast("long")).alias("shared"))
