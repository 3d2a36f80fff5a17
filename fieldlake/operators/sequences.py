"""Ordered sequences: running means, rolling windows and sequence numbers.

Groups such as one bird's trials can be very uneven: a single subject may
hold a large share of all rows. A plain ``Window.partitionBy(group)`` would
send that whole group to one task. The operators here therefore split every
group into bounded blocks:

- ``sequence_index`` numbers rows from per-block counts and a prefix sum over
  blocks, then a row number inside each bounded block.
- ``rolling_mean`` copies the last ``size - 1`` rows of each block into the
  next block (a halo), so a window over (group, block) sees every row it
  needs while no partition exceeds ``block + size - 1`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 100_000


def _key(cols: Sequence[str]) -> Column:
    # A struct compares NULL fields as equal, so NULL groups join correctly.
    return F.struct(*[F.col(c) for c in cols])


def sequence_index(df: DataFrame, by: Sequence[str], order_prefix: Sequence[str], order_num: str,
                   name: str = "seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Number each group's rows from 0 in (order_prefix..., order_num) order.

    ``order_num`` must be an integer column; rows are cut into blocks of
    ``block`` consecutive values of it within each prefix, so the work per
    task is bounded however large a group is.
    """
    blk = F.floor(F.col(order_num) / F.lit(block)).cast("long")
    tagged = df.withColumns({"_g": _key(by), "_b": F.struct(*[F.col(c) for c in order_prefix], blk.alias("_n"))})
    counts = tagged.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_blocks = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_g", "_b", F.coalesce(F.sum("_c").over(w_blocks), F.lit(0)).alias("_off"))
    joined = tagged.join(offsets, ["_g", "_b"])
    w_rows = Window.partitionBy("_g", "_b").orderBy(*[F.col(c) for c in order_prefix], F.col(order_num))
    seq = F.col("_off") + F.row_number().over(w_rows) - 1
    return joined.withColumn(name, seq.cast("long")).drop("_g", "_b", "_off")


def rolling_mean(df: DataFrame, value: str, by: Sequence[str], seq: str, size: int = 10,
                 name: str = "rolling", count_name: str | None = None,
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Mean of the non-NULL ``value`` over each row and the ``size - 1`` rows
    before it in the same group, ordered by the consecutive index ``seq``.

    NULL when all of those values are NULL. Exact for any group size.
    """
    if block < size:
        raise ValueError("block must be at least the window size")
    b = F.floor(F.col(seq) / F.lit(block)).cast("long")
    in_halo = F.pmod(F.col(seq), F.lit(block)) >= F.lit(block - (size - 1))
    copies = F.when(in_halo, F.array(b, b + 1)).otherwise(F.array(b))
    spread = df.withColumn("_home", b).withColumn("_blk", F.explode(copies))
    w = (Window.partitionBy(*[F.col(c) for c in by], F.col("_blk")).orderBy(seq)
         .rowsBetween(-(size - 1), 0))
    out = spread.withColumn(name, F.avg(value).over(w))
    if count_name:
        out = out.withColumn(count_name, F.count(value).over(w))
    return out.where(F.col("_blk") == F.col("_home")).drop("_home", "_blk")
