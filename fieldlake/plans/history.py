"""The history of each sighting's versions over all Bronze loads.

Loads overlap: most copies of a sighting repeat the one before. The history
keeps one row for each run of equal copies, with all their Bronze columns, so
Silver can be rebuilt as it stood after any load without the loads themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.plans import silver
from fieldlake.plans.staging import EBIRD, GBIF
from fieldlake.sources.raw import CHECKLIST_BRONZE, OCCURRENCE_BRONZE
from fieldlake.sources.versioned import ChangeLog, VersionedTable

#: What tells loads apart, not versions.
LOAD_COLUMNS = ("_load_id", "_loaded_at")
#: A key with more copies than this has them combined before they are shuffled by key.
MANY_COPIES = 10_000
VERSION_FIELDS = "_version int, _copies long, _last_load long, _changed string"
#: Feed -> its Bronze columns, key, Silver builder, and name in results.
FEEDS = {
    "occurrences": (OCCURRENCE_BRONZE, "gbif_id", silver.silver_occurrences, GBIF),
    "checklists": (CHECKLIST_BRONZE, "sub_id", silver.silver_checklists, EBIRD),
}


class VersionHistory:
    """Stored versions of one feed's sightings.

    ``add`` writes only what a load changes: a new version, or an old one with
    its copies counted on. A key's copies are compared in the order of their
    loads, so loads must come in that order; one that was added before is left
    out. A step that was cut off can be repeated, because each version knows
    the last load that it counts.
    """

    def __init__(self, spark: SparkSession, root: str, feed: str):
        self.bronze, self.key, self._silver, self.source = FEEDS[feed]
        self.schema = StructType(self.bronze.fields + StructType.fromDDL(VERSION_FIELDS).fields)
        self._rows = ChangeLog(spark, f"{root.rstrip('/')}/{feed}", self.schema, self._newest)
        self._loads = VersionedTable(spark, f"{root.rstrip('/')}/{feed}/loads", self.schema)

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Each version as its last change left it.

        All versions of a key come to one task, so that what compares them later
        needs no second shuffle; columns that a reader leaves out aren't shuffled.
        """
        last_first = Window.partitionBy(self.key, "_version").orderBy(F.col("_last_load").desc())
        return (changes.repartition(self.key).withColumn("_row", F.row_number().over(last_first)).where("_row = 1")
                .select(*self.schema.names))

    def versions(self) -> DataFrame:
        """All versions: the Bronze columns of their first copy, and the columns of ``VERSION_FIELDS``."""
        return self._rows.read()

    def add(self, bronze: DataFrame) -> list[int]:
        """Add the loads of ``bronze`` that aren't in the history yet; returns their ids."""
        done = self._loads.tags()
        pending = sorted({r[0] for r in bronze.select("_load_id").distinct().collect()} - done)
        if not pending:
            return []
        if done and pending[0] < max(done):
            raise ValueError(f"load {pending[0]} is older than load {max(done)}, which is in the history: rebuild it")
        new = self._copies(bronze.where(F.col("_load_id") > max(done)) if done else bronze)
        self._rows.append(self._changes(new, pending[-1]), pending[-1])
        self._loads.commit(pending[-1], pending)
        return pending

    def _copies(self, bronze: DataFrame) -> DataFrame:
        """One copy per key and load, each a version by itself so far. Of differing ones, the greatest counts.

        All copies of a key come to one task, which can compare its versions without another shuffle. Only those
        of keys with very many copies are combined before, so that no task gets them all.
        """
        others = [c for c in self.bronze.names if c not in (self.key, "_load_id")]

        def greatest(rows: DataFrame) -> DataFrame:
            copies = rows.groupBy(self.key, "_load_id").agg(F.max(F.struct(*others)).alias("_copy"))
            return copies.select(self.key, "_load_id", "_copy.*")

        frequent = bronze.agg(F.expr(f"approx_top_k({self.key}, 100)")).first()[0]
        many = reduce(or_, [F.col(self.key).eqNullSafe(F.lit(r["item"])) for r in frequent if r["count"] > MANY_COPIES], F.lit(False))
        one = greatest(bronze.where(~many).unionByName(greatest(bronze.where(many))).repartition(self.key))
        return one.withColumns({"_version": F.lit(None).cast("int"), "_copies": F.lit(1).cast("long"),
                                "_last_load": F.col("_load_id"), "_changed": F.lit(None).cast("string")}).select(*self.schema.names)

    def _changes(self, new: DataFrame, version: int) -> DataFrame:
        """New versions, and the last stored ones of the same keys with their copies counted on.

        A key has at most one copy per load here, so the windows stay small.
        """
        last = self._rows.read(before=version).join(new.select(self.key).distinct(), self.key, "left_semi")
        newest = Window.partitionBy(self.key)
        last = last.withColumn("_top", F.max("_version").over(newest)).where("_version = _top").select(*self.schema.names)
        order = newest.orderBy("_load_id")
        compared = sorted(c for c in self.bronze.names if c not in (self.key, *LOAD_COLUMNS))
        before = F.lag(F.struct(*compared)).over(order)
        names = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]
        rows = (last.unionByName(new)
                # Copies that a step counted before it was cut off are in the stored version already.
                .withColumn("_counted", F.max(F.when(F.col("_version").isNotNull(), F.col("_last_load"))).over(newest))
                .where("_version is not null or _counted is null or _load_id > _counted")
                .withColumn("_before", before)
                .withColumn("_names", F.when(F.col("_before").isNull(), "").otherwise(F.concat_ws(",", *names)))
                .withColumn("_starts", F.col("_before").isNull() | (F.col("_names") != ""))
                .withColumn("_run", F.sum(F.col("_starts").cast("int")).over(order))
                .withColumn("_first", F.coalesce(F.max("_version").over(newest), F.lit(1))))
        stored = [c for c in self.bronze.names if c != self.key]
        return (rows.groupBy(self.key, (F.col("_first") + F.col("_run") - 1).cast("int").alias("_version"))
                .agg(F.min_by(F.struct(*stored, F.coalesce("_changed", "_names").alias("_changed")), "_load_id").alias("_row"),
                     F.sum("_copies").alias("_copies"), F.max("_last_load").alias("_last_load"))
                .select(self.key, "_version", "_copies", "_last_load", "_row.*").select(*self.schema.names))

    def as_of(self, load: int | None = None) -> DataFrame:
        """The Silver table as it stood after ``load``, by default after the last one."""
        rows = self.versions()
        return self._silver((rows if load is None else rows.where(F.col("_load_id") <= load)).select(*self.bronze.names))

    def report(self) -> DataFrame:
        """Each version's number, the loads from and to which it was valid, its copies and the columns that it changed."""
        after = F.lead("_load_id").over(Window.partitionBy(self.key).orderBy("_version"))
        return self.versions().select(
            F.lit(self.source).alias("data_source"), F.col(self.key).alias("source_key"), F.col("_version").alias("version"),
            F.col("_load_id").alias("valid_from"), after.alias("valid_to"), F.col("_copies").alias("copies"),
            F.col("_changed").alias("changed_columns"))


def version_history(spark: SparkSession, root: str, bronze: dict[str, DataFrame]) -> DataFrame:
    """Add the new loads of both feeds to the history in ``root`` and report all versions."""
    histories = [VersionHistory(spark, root, feed) for feed in FEEDS]
    for feed, history in zip(FEEDS, histories):
        history.add(bronze[feed])
    return reduce(DataFrame.unionByName, [h.report() for h in histories])
