"""Stream checklist Bronze into its own Silver folder, each checklist once.

Daily loads each cover the last 30 days, so a checklist arrives in many
loads. Every micro-batch of new Bronze rows is handled with set operations:

1. the first copy of each key in the batch (smallest ``_loaded_at``) is
   found with one aggregation, so a hot key's copies are combined map-side;
2. it is joined to the stored period starts: a key without an open period,
   or whose copy comes more than the horizon after its period start, opens
   a period and its copy is emitted if valid (converted as in Silver);
3. the opened periods are appended to the state, so a batch writes in
   proportion to its new keys. Now and then the state is written in full
   without periods older than two horizons, so it follows the keys of the last
   loads, not the whole feed.

Outputs and state are written per batch id and the state is committed last,
so a batch replayed after a failure rewrites the same files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from fieldlake.plans.silver import SILVER_CHECKLISTS, checklist_typed
from fieldlake.sources.raw import CHECKLIST_BRONZE, read_stream
from fieldlake.sources.tables import read_or_empty
from fieldlake.sources.versioned import ChangeLog

PERIODS = StructType([StructField("sub_id", StringType(), True),
                      StructField("period_start", TimestampType(), True)])
BATCH_COLUMN = "batch"


def first_copies(batch: DataFrame) -> DataFrame:
    """The earliest copy of every key in a batch (ties broken by the row)."""
    cols = [c for c in batch.columns if c not in ("sub_id", "_loaded_at")]
    first = batch.groupBy("sub_id").agg(F.min(F.struct("_loaded_at", *cols)).alias("_f"))
    return first.select("sub_id", *[F.col(f"_f.{c}").alias(c) for c in ["_loaded_at", *cols]])


def open_periods(firsts: DataFrame, periods: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """Copies that open a new period: no open period, or past its horizon."""
    joined = firsts.join(periods, "sub_id", "left")
    horizon_s = int(horizon.total_seconds())
    late = F.unix_seconds("_loaded_at") > F.unix_seconds("period_start") + F.lit(horizon_s)
    return joined.where(F.col("period_start").isNull() | late).drop("period_start")


def run_incremental(spark: SparkSession, bronze_path: str, out_path: str, checkpoint: str,
                    horizon_days: int = 31, max_files_per_trigger: int | None = None) -> None:
    """Process the Bronze files that are new since the last run, then stop."""
    horizon = dt.timedelta(days=horizon_days)

    def newest(changes: DataFrame) -> DataFrame:
        """Each key's newest period, without those that no later copy can fall into."""
        last = changes.agg(F.max("period_start")).scalar()
        return (changes.where(F.col("period_start") >= last - F.expr(f"INTERVAL {2 * horizon_days} DAYS"))
                .groupBy("sub_id").agg(F.max("period_start").alias("period_start")))

    periods = ChangeLog(spark, f"{checkpoint}/periods", PERIODS, newest)

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        opened = open_periods(first_copies(batch), periods.read(before=version), horizon).persist()
        emitted = checklist_typed(opened).where("_valid").select(*[f.name for f in SILVER_CHECKLISTS.fields])
        emitted.write.mode("overwrite").parquet(f"{out_path}/{BATCH_COLUMN}={batch_id}")
        periods.append(opened.select("sub_id", F.col("_loaded_at").alias("period_start")), version)
        opened.unpersist()

    stream = read_stream(spark, bronze_path, CHECKLIST_BRONZE, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{checkpoint}/stream").trigger(availableNow=True).start())
    query.awaitTermination()


def read_emitted(spark: SparkSession, out_path: str) -> DataFrame:
    """The Silver rows emitted so far."""
    return read_or_empty(spark, out_path, SILVER_CHECKLISTS).select(*[f.name for f in SILVER_CHECKLISTS.fields])
