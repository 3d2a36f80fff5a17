"""Land checklist API pages into Bronze continuously as they are fetched.

Every page_id is loaded once, however late the page or a repeat of it arrives;
the stream's state keeps the ids of all pages seen, one small row each (use the
RocksDB state store, as ``build_session`` does, to keep them off the heap). Each
micro-batch unnests good pages into Bronze rows and sets bad pages aside. Both
outputs are written per batch to a folder named by the batch id with
overwrite, so a batch replayed after a failure rewrites the same files:
the sink is idempotent and the result exactly-once. Rows carry the batch id
as ``_load_id`` and the batch time as ``_loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.sources import pages
from fieldlake.sources.raw import API_PAGES, read_stream

BATCH_COLUMN = "batch"


def _writer(bronze_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        records = pages.unnest_records(batch, pages.CHECKLIST_FEED, pages.CHECKLIST_RECORD_FIELDS,
                                       keep=["region_code", "_batch_time"])
        stamped = pages.stamp_load(records, batch_id, F.col("_batch_time")).drop("_batch_time")
        stamped.write.mode("overwrite").parquet(f"{bronze_path}/{BATCH_COLUMN}={batch_id}")
        bad = pages.quarantine(batch.drop("_batch_time").where(F.col("feed") == pages.CHECKLIST_FEED))
        bad.withColumn("_load_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{quarantine_path}/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()
    return write


def run_page_ingest(spark: SparkSession, pages_path: str, bronze_path: str, quarantine_path: str,
                    checkpoint: str) -> None:
    """Load the pages fetched since the last run, then stop."""
    stream = (read_stream(spark, pages_path, API_PAGES)
              .where(F.col("feed") == pages.CHECKLIST_FEED)
              .dropDuplicates(["page_id"])
              .withColumn("_batch_time", F.current_timestamp()))
    query = (stream.writeStream.foreachBatch(_writer(bronze_path, quarantine_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_landed(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The Bronze rows landed so far, without the batch folder column."""
    return spark.read.parquet(bronze_path).drop(BATCH_COLUMN)
