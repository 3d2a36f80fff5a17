"""Bronze tables whose columns follow the records, without a declared schema.

Every field that a record of a good API page holds gets a typed column once it
has a value. What kinds of values a field had is kept as a few bits for each
fetch run, so types of any number of runs combine without reading their records
again. A type only ever widens: from bigint to double, or from any type to
string.

A load writes its records to a folder of its own with the types known by then
and enters the fields in the log last: readers see a load wholly or not at
all, and a load that was cut off is done again. ``table`` reads earlier folders
with the types they were written in and casts them to the present ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.functions.text import snake_case
from fieldlake.sources import pages
from fieldlake.sources.tables import read_or_empty

#: Bits of the kinds of values that a field had; together they give its type.
BOOLEAN, INTEGER, NUMBER, OTHER = 1, 2, 4, 8


def column_type(kinds: Column) -> Column:
    """The type of a field whose values had these kinds; null without any value."""
    return (F.when(kinds.isNull(), F.lit(None).cast("string")).when(kinds == BOOLEAN, "boolean").when(kinds == INTEGER, "bigint")
            .when(kinds.isin(NUMBER, INTEGER | NUMBER), "double").otherwise("string"))


def _kind(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind == "BOOLEAN", BOOLEAN).when(kind == "BIGINT", INTEGER)
            .when((kind == "DOUBLE") | kind.startswith("DECIMAL"), NUMBER).otherwise(OTHER))


def _entries(record: Column) -> Column:
    return F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))


def _flattened(entries: Column, depth: int) -> Column:
    """Replace each object by its own fields, named ``object.field``, down to ``depth`` levels."""
    for _ in range(depth):
        entries = F.flatten(F.transform(entries, lambda e: F.coalesce(
            F.transform(_entries(e["value"]), lambda own: F.struct(F.concat_ws(".", e["key"], own["key"]).alias("key"), own["value"].alias("value"))),
            F.array(e))))
    return entries


def records(api_pages: DataFrame, feed: str, depth: int = 0) -> DataFrame:
    """``run_id``, ``region_code`` and ``fields`` (array of ``key`` and ``value``, nulls left out) of every record of good pages."""
    good = pages.good_records(api_pages, feed, ["run_id", "region_code"])
    return good.select("run_id", "region_code", F.filter(
        _flattened(_entries(F.col("record")), depth), lambda e: ~F.is_variant_null(e["value"])).alias("fields"))


class InferredBronze:
    """The Bronze table of one feed under ``root``, loaded run by run.

    ``depth`` is how many levels of nested objects become columns of their own;
    deeper ones and lists are kept as JSON text. Keep it the same for all loads.
    """

    LOG = "version long, run_id long, field string, kinds int, non_null long"

    def __init__(self, spark: SparkSession, root: str, feed: str, depth: int = 0):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/{feed}"
        self.feed = feed
        self.depth = depth

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/log", self.LOG)

    def changes(self) -> DataFrame:
        """One row per run and field whose type the run set or changed."""
        runs = Window.partitionBy("field").orderBy("run_id")
        so_far, before = (F.bit_or("kinds").over(runs.rowsBetween(Window.unboundedPreceding, end)) for end in (0, -1))
        return (self._log().where("field is not null")
                .select(F.lit(self.feed).alias("feed"), "run_id", "field", column_type(before).alias("type_before"),
                        column_type(so_far).alias("type_after"), "non_null")
                .where(~F.col("type_before").eqNullSafe(F.col("type_after"))))

    def _columns(self, log: DataFrame) -> list[tuple[str, str, str]]:
        """Field, column name and type of everything in ``log``, by field."""
        rows = (log.where("field is not null").groupBy("field").agg(column_type(F.bit_or("kinds")).alias("type"))
                .select("field", snake_case(F.replace("field", F.lit("."), F.lit("_"))).alias("name"), "type").orderBy("field").collect())
        taken: dict[str, str] = {name: "the load" for name in ("_load_id", "_region_code")}
        for field, name, _ in rows:
            if name in taken:
                raise ValueError(f"{field} and {taken[name]} would share the column {name}")
            taken[name] = field
        return [tuple(r) for r in rows]

    def load(self, api_pages: DataFrame) -> list[int]:
        """Load the fetch runs of ``api_pages`` that aren't loaded yet, all newer than those that are; returns their ids.

        Fields whose column names would collide are refused before anything is
        written.
        """
        own = api_pages.where(F.col("feed") == self.feed)
        log = self._log()
        last = log.agg(F.max("run_id")).first()[0]
        done = log.select("run_id").distinct()
        pending = own.select("run_id").distinct().join(done, "run_id", "left_anti")
        runs = sorted(r[0] for r in pending.collect())
        if not runs:
            return []
        if last is not None and runs[0] < last:
            raise ValueError(f"run {runs[0]} is older than run {last}, which is loaded: load them into a new table")
        found = records(own if last is None else own.where(F.col("run_id") > last), self.feed, self.depth)
        version = (log.agg(F.max("version")).first()[0] or 0) + 1
        kinds = (found.select("run_id", F.explode("fields").alias("e")).select("run_id", F.col("e.key").alias("field"), _kind(F.col("e.value")).alias("kind"))
                 .groupBy("run_id", "field").agg(F.bit_or("kind").alias("kinds"), F.count("*").alias("non_null")))
        entries = (pending.join(kinds, "run_id", "left")
                   .select(F.lit(version).cast("long").alias("version"), "run_id", "field", "kinds", "non_null").persist())
        columns = self._columns(log.unionByName(entries))
        value = lambda field: F.get(F.filter("fields", lambda e: e["key"] == field), 0)["value"]
        (found.select(*(F.try_variant_get(value(field), "$", kind).alias(name) for field, name, kind in columns),
                      F.col("run_id").alias("_load_id"), F.col("region_code").alias("_region_code"))
         .write.mode("overwrite").parquet(f"{self.root}/records/version={version}"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        entries.unpersist()
        return runs

    def table(self) -> DataFrame:
        """All loaded records with the present columns and types, the run as ``_load_id`` and the page's region."""
        log = self._log()
        columns = self._columns(log)
        typed = lambda part: part.select(*((F.col(name) if name in part.columns else F.lit(None)).cast(kind).alias(name)
                                           for _, name, kind in columns), "_load_id", "_region_code")
        parts = [typed(self.spark.read.parquet(f"{self.root}/records/version={r[0]}"))
                 for r in log.select("version").distinct().orderBy("version").collect()]
        if not parts:
            return self.spark.createDataFrame([], "_load_id long, _region_code string")
        return reduce(DataFrame.unionByName, parts)
