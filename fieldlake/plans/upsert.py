"""Keep Silver checklists current by merging Bronze loads by checklist key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.plans.silver import SILVER_CHECKLISTS, checklist_copies
from fieldlake.sources.tables import read_or_empty, write_table

SILVER_COLUMNS = [f.name for f in SILVER_CHECKLISTS.fields]


class MonthlyChecklists:
    """Silver checklists stored by the year and month of their event date, with a log of every load.

    ``merge`` takes the Bronze loads that are not merged yet. The table and the
    log end up as if each load had been merged by itself, in increasing
    ``_load_id``: a key's copy in the load replaces the stored row if it is
    valid and removes it otherwise. The loads' effects are worked out together
    from each key's history, so hundreds of pending loads cost one pass.

    Each merge writes the months it touches to a folder of its own and leaves
    all other files as they are. The log, written last, tells which folder holds
    each month: readers see a merge wholly or not at all, and a merge that was
    cut off is done again. Replaced months stay on disk for readers that still
    use them.
    """

    LOG = ("version long, load_id long, year int, month int, rows_before long, added long, replaced long, "
           "removed long, rows_after long")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/log", self.LOG)

    def changes(self) -> DataFrame:
        """One row per merged load and month that it touched, with the month's row counts."""
        return self._log().where("year is not null").drop("version")

    def _months(self) -> DataFrame:
        """Each month's newest version and number of rows."""
        return self._log().where("year is not null").groupBy("year", "month").agg(
            F.max("version").alias("version"), F.max_by("rows_after", "load_id").alias("rows"))

    def table(self) -> DataFrame:
        """The current Silver checklists."""
        folders = [f"{self.root}/months/version={m.version}/year={m.year}/month={m.month}"
                   for m in self._months().where("rows > 0").collect()]
        if not folders:
            return self.spark.createDataFrame([], SILVER_CHECKLISTS)
        return (self.spark.read.schema(SILVER_CHECKLISTS).option("basePath", f"{self.root}/months")
                .parquet(*folders).select(*SILVER_COLUMNS))

    def _pending(self, bronze: DataFrame) -> tuple[list[int], DataFrame]:
        """Ids and rows of the loads not merged yet; all of them must be newer than the merged ones."""
        log = self._log()
        merged = {r[0] for r in log.select("load_id").distinct().collect()}
        pending = sorted({r[0] for r in bronze.select("_load_id").distinct().collect()} - merged)
        if not merged or not pending:
            return pending, bronze
        last = max(merged)
        if pending[0] < last:
            raise ValueError(f"load {pending[0]} is older than load {last}, which is merged: rebuild the table")
        return pending, bronze.where(F.col("_load_id") > last)

    def merge(self, bronze: DataFrame) -> list[int]:
        """Merge all pending loads of ``bronze``, whose rows all have a ``_load_id``; returns their ids."""
        pending, rows = self._pending(bronze)
        if not pending:
            return []
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        month_of = lambda date: F.trunc(date, "month")
        stored = self.table()
        history = Window.partitionBy("checklist_id").orderBy("_load_id")
        earlier = F.when(F.lag("_load_id").over(history).isNull(), F.col("_stored")).otherwise(F.lag("_at").over(history))
        events = (checklist_copies(rows).withColumn("_at", F.when(F.col("_valid"), month_of("event_date")))
                  .join(stored.select("checklist_id", month_of("event_date").alias("_stored")), "checklist_id", "left")
                  .withColumns({"_before": earlier, "_last": F.lead("_load_id").over(history).isNull()}).persist())
        changes = self._changes(events, pending).persist()
        touched = [r[0] for r in changes.select("start").where("start is not null").distinct().collect()]

        kept = stored.where(F.make_date("year", "month", F.lit(1)).isin(touched)).join(events, "checklist_id", "left_anti")
        new = events.where("_last and _valid")
        write_table(kept.unionByName(new.select(*SILVER_COLUMNS)), f"{self.root}/months/version={version}", ("year", "month"))
        (changes.select(F.lit(version).cast("long").alias("version"), "load_id", F.year("start").alias("year"),
                        F.month("start").alias("month"), "rows_before", "added", "replaced", "removed",
                        (F.col("rows_before") + F.col("added") - F.col("removed")).alias("rows_after"))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/log"))
        changes.unpersist()
        events.unpersist()
        return pending

    def _changes(self, events: DataFrame, pending: list[int]) -> DataFrame:
        """Per load and touched month: rows before, added, replaced and removed; a load that touches none has one null month."""
        none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
        stays = F.col("_at").eqNullSafe(F.col("_before"))
        moves = events.select(F.col("_load_id").alias("load_id"), F.inline(F.array(
            F.struct(F.col("_at").alias("start"), F.when(stays, none).otherwise(one).alias("added"),
                     F.when(stays, one).otherwise(none).alias("replaced"), none.alias("removed")),
            F.struct(F.when(~stays, F.col("_before")).alias("start"), none.alias("added"), none.alias("replaced"),
                     one.alias("removed"))))).where("start is not null")
        totals = moves.groupBy("load_id", "start").agg(*[F.sum(c).alias(c) for c in ("added", "replaced", "removed")])
        rows = self._months().select(F.make_date("year", "month", F.lit(1)).alias("start"), "rows")
        before = Window.partitionBy("start").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
        grown = F.coalesce(F.sum(F.col("added") - F.col("removed")).over(before), none)
        counted = (totals.join(rows, "start", "left")
                   .withColumn("rows_before", F.coalesce("rows", none) + grown).drop("rows"))
        return self.spark.createDataFrame([(i,) for i in pending], "load_id long").join(counted, "load_id", "left")
