"""Tables stored as versioned Parquet folders plus a commit log: whole snapshots, or changes.

Writers put version ``n`` into its own folder (overwriting a partial
attempt) and only then append to the log, so readers always see a complete
version and a retried step rewrites the same folder. This gives exactly-once
results from at-least-once steps such as replayed streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.sources.tables import read_or_empty

LOG_SCHEMA = "version long, tag long"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, LOG_SCHEMA)

    def latest(self, before: int | None = None) -> int | None:
        log = self.log()
        if before is not None:
            log = log.where(F.col("version") < before)
        return log.agg(F.max("version")).first()[0]

    def tags(self) -> set[int]:
        return {r.tag for r in self.log().where(F.col("tag").isNotNull()).select("tag").distinct().collect()}

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema).limit(0)  # known to be empty, so joins with it are left out
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self.version_path(version))
        return self.read(version)

    def commit(self, version: int, tags: Sequence[int] = ()) -> None:
        entries = [(version, int(t)) for t in tags] or [(version, None)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).write.mode("append").parquet(self.log_path)


class ChangeLog:
    """A table stored as what each version changed, with a full copy now and then.

    ``merge`` turns the changes of several versions, or a copy and later
    changes, into the table. An append writes only its own rows; every
    ``copy_every`` versions the table is written in full, so that a read takes
    one copy and the few changes after it. Copies are entered in their own log
    once complete: until then, reads go on with the changes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame],
                 copy_every: int = 20):
        self._changes = VersionedTable(spark, f"{root.rstrip('/')}/changes", schema)
        self._copies = VersionedTable(spark, f"{root.rstrip('/')}/copies", schema)
        self._merge = merge
        self._copy_every = copy_every

    def _since_copy(self, before: int | None) -> tuple[int | None, list[int]]:
        """The newest copy, and the versions after it, all below ``before``."""
        copy = self._copies.latest(before)
        log = self._changes.log()
        if before is not None:
            log = log.where(F.col("version") < before)
        if copy is not None:
            log = log.where(F.col("version") > copy)
        return copy, [r[0] for r in log.select("version").distinct().orderBy("version").collect()]

    def read(self, before: int | None = None) -> DataFrame:
        """The table as all versions below ``before`` (default: all) left it."""
        copy, versions = self._since_copy(before)
        parts = [self._copies.read(copy)] if copy is not None or not versions else []
        return self._merge(reduce(DataFrame.unionByName, parts + [self._changes.read(v) for v in versions]))

    def append(self, df: DataFrame, version: int) -> None:
        """Add the changes of ``version``; one that is there already stays as it is, so a replayed step adds nothing."""
        if (self._changes.latest() or 0) < version:
            self._changes.write(df, version)
            self._changes.commit(version)
        if len(self._since_copy(None)[1]) >= self._copy_every:
            self._copies.write(self.read(), version)
            self._copies.commit(version)
