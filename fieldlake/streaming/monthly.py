"""Keep the checklist rows of the monthly trends current as loads arrive.

Three tables are kept as changes of each micro-batch, with a full copy now and
then: the newest copy of every checklist, the sums of every month and state,
and the published monthly rows. A newer copy takes the older one's figures back
from its month and adds its own, so a batch writes only the checklists and
months that it changes, and only those months are worked out again.

All three are written from what earlier batches left, under the batch's
version. A batch replayed after a failure, at whatever point, adds nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from fieldlake.functions.numeric import mean_half_away
from fieldlake.operators.clean import latest_per_key
from fieldlake.plans import gold
from fieldlake.plans.silver import checklist_latest_typed
from fieldlake.plans.staging import EBIRD
from fieldlake.sources.raw import CHECKLIST_BRONZE, read_stream
from fieldlake.sources.versioned import ChangeLog

_TYPES = {"checklist_id": StringType(), "state": StringType(), "valid": BooleanType(), "year": IntegerType(), "month": IntegerType()}


def _schema(names: str) -> StructType:
    return StructType([StructField(name, _TYPES.get(name, LongType())) for name in names.split()])


#: The newest copy of a checklist, as far as the monthly rows need it.
CHECKLISTS = _schema("checklist_id load_id valid year month state count")
#: What the checklists of a month and state add up to; changes may be negative.
SUMS = _schema("year month state checklists individuals counted")
#: Published rows, each with the version that wrote it; a month without checklists has none.
ROWS = _schema("year month version checklists individuals counted states")


def _names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def _summed(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("year", "month", "state")
            .agg(*(F.sum(c).alias(c) for c in ("checklists", "individuals", "counted"))).select(*_names(SUMS)))


def _effects(copies: DataFrame, sign: int) -> DataFrame:
    """What valid checklists add to their months, or take back with a negative ``sign``."""
    return copies.where("valid").select(
        "year", "month", "state", F.lit(sign).cast("long").alias("checklists"),
        (F.coalesce("count", F.lit(0)) * sign).alias("individuals"), (F.col("count").isNotNull().cast("long") * sign).alias("counted"))


class MonthlyRows:
    """The monthly rows and the state behind them, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, copy_every: int = 20):
        table = lambda name, schema, merge: ChangeLog(spark, f"{root.rstrip('/')}/{name}", schema, merge, copy_every)
        latest = lambda keys, order, schema: lambda changes: latest_per_key(
            changes, keys, order, [c for c in _names(schema) if c not in (keys, order)]).select(*_names(schema))
        self.checklists = table("checklists", CHECKLISTS, latest("checklist_id", "load_id", CHECKLISTS))
        self.sums = table("sums", SUMS, _summed)
        self.rows = table("rows", ROWS, lambda changes: changes.groupBy("year", "month").agg(
            F.max(F.struct(*_names(ROWS)[2:])).alias("row")).select("year", "month", "row.*"))

    def merge(self, batch: DataFrame, version: int) -> None:
        """Take in Bronze rows as ``version``, one above the last."""
        copies = checklist_latest_typed(batch).select(
            "checklist_id", F.col("_load_id").alias("load_id"), F.col("_valid").alias("valid"), "year", "month", "state",
            F.col("count").cast("long").alias("count"))
        old = self.checklists.read(before=version)
        pairs = (copies.select("checklist_id", F.struct(*_names(CHECKLISTS)).alias("new"))
                 .join(old.select("checklist_id", F.struct(*_names(CHECKLISTS)).alias("old")), "checklist_id", "left")
                 .where("old is null or new.load_id > old.load_id").persist())
        new = pairs.select("new.*")
        changes = _summed(_effects(new, 1).union(_effects(pairs.where("old is not null").select("old.*"), -1)))
        self.sums.append(changes.where("checklists != 0 or individuals != 0 or counted != 0"), version)
        months = self.sums.read(before=version + 1).join(F.broadcast(changes.select("year", "month").distinct()), ["year", "month"])
        self.rows.append(months.groupBy("year", "month").agg(
            F.lit(version).cast("long").alias("version"), *(F.sum(c).alias(c) for c in ("checklists", "individuals", "counted")),
            F.count_distinct(F.when(F.col("checklists") > 0, F.col("state"))).alias("states")), version)
        self.checklists.append(new, version)
        pairs.unpersist()

    def read(self) -> DataFrame:
        """The present rows, with the columns of the monthly trends."""
        rows = self.rows.read().where("checklists > 0").select(
            "year", "month", F.lit(EBIRD).alias("data_source"), F.col("checklists").alias("unique_sightings"),
            F.col("checklists").alias("total_records"), F.when(F.col("counted") > 0, F.col("individuals")).alias("total_individuals"),
            mean_half_away("individuals", "counted", 2).alias("avg_flock_size"), F.col("states").alias("states_covered"))
        return gold.with_month_columns(rows).select(*gold.MONTHLY_COLUMNS)


def run_monthly_stream(spark: SparkSession, bronze_path: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Merge the Bronze files new since the last run and refresh the monthly rows."""
    table = MonthlyRows(spark, root)
    stream = read_stream(spark, bronze_path, CHECKLIST_BRONZE, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id + 1))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The monthly rows as the last completed batch left them."""
    return MonthlyRows(spark, root).read()
