"""The lake: raw inputs in, Silver, staging and gold tables out.

``Lake`` binds a raw-input folder to an output folder and a run time, and
exposes each table both lazily (a DataFrame plan) and as a job that writes
it. Lazy plans compose: a mart built from a lazy fact table is one plan that
Catalyst optimises end to end. Jobs write, then read back, so what they
return is exactly what was stored.

Every refresh writes its tables to a folder of its own. A log, written last,
tells which refresh holds each table: later reads see all tables of a refresh
or none, and one that is cut off leaves the lake as it was.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldlake.plans import gold, silver, staging
from fieldlake.session import new_run_folder
from fieldlake.sources.raw import read_raw
from fieldlake.sources.tables import publish_view, read_if_written, read_or_empty, read_table, register_external, write_table

log = logging.getLogger(__name__)

# Silver table -> (raw input, lazy builder, key builder for audits, partitions).
SILVER_JOBS = {
    "silver_occurrences": ("occurrence_bronze", silver.silver_occurrences, silver.occurrence_keys,
                           ("year", "month")),
    "silver_checklists": ("checklist_bronze", silver.silver_checklists, silver.checklist_keys,
                          ("year", "month")),
    "silver_water_tube": ("water_tube_csv", silver.silver_water_tube, silver.water_tube_keys, ()),
    "silver_color_test": ("color_test_csv", silver.silver_color_test, silver.color_test_keys, ()),
    "silver_interaction": ("interaction_csv", silver.silver_interaction, silver.interaction_keys, ()),
}

# Staging view -> (Silver table, staging builder).
STAGING = {
    "stg_occurrences": ("silver_occurrences", staging.stage_occurrences),
    "stg_checklists": ("silver_checklists", staging.stage_checklists),
    "stg_water_tube": ("silver_water_tube", staging.stage_water_tube),
    "stg_color_test": ("silver_color_test", staging.stage_color_test),
    "stg_interaction": ("silver_interaction", staging.stage_interaction),
}


class Lake:
    """Raw inputs under ``raw_root``; written tables under ``out_root``."""

    def __init__(self, spark: SparkSession, raw_root: str, out_root: str | None = None,
                 run_ts: dt.datetime | None = None, loaded_before: dt.datetime | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self._out_root = out_root or new_run_folder(spark, "lake")
        self._lasting = out_root is not None
        self.run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
        self.loaded_before = loaded_before
        self._silver: dict[str, DataFrame] = {}
        self._stored: dict[str, int] | None = None if self._lasting else {}
        self._refresh: dict[str, int] | None = None
        self._version = 0
        self.audits: dict[str, dict] = {}

    @property
    def out_root(self) -> str:
        return self._out_root

    LOG = "version long, table string"

    def path(self, layer: str, name: str) -> str:
        """Where a table is stored; of Silver and gold tables, the one of their last finished refresh."""
        if self._stored is None:
            log = read_or_empty(self.spark, f"{self.out_root}/refreshes", self.LOG).groupBy("table").agg(F.max("version"))
            self._stored = dict(tuple(r) for r in log.collect())
        version = self._stored.get(f"{layer}/{name}")
        return f"{self.out_root}/{layer}/{name}" if version is None else f"{self.out_root}/refresh={version}/{layer}/{name}"

    @contextmanager
    def refreshing(self) -> Iterator[None]:
        """Replace all tables that are written inside together, once the block has ended without an error."""
        if self._refresh is not None:
            yield
            return
        self.path("silver", "")
        before, self._refresh = dict(self._silver), {}
        self._version = max(self._stored.values(), default=0) + 1
        try:
            yield
            written = [(version, table) for table, version in self._refresh.items()]
            if self._lasting and written:
                self.spark.createDataFrame(written, self.LOG).coalesce(1).write.mode("append").parquet(f"{self.out_root}/refreshes")
            self._stored |= self._refresh
        except BaseException:
            self._silver = before
            raise
        finally:
            self._refresh = None
        for _, table in written:
            layer, name = table.split("/")
            if layer == "gold":
                register_external(self.spark, name, self.path(layer, name), self.stored_gold(name).schema)

    def _new_path(self, layer: str, name: str) -> str:
        """Where the present refresh writes a table."""
        self._refresh[f"{layer}/{name}"] = self._version
        return f"{self.out_root}/refresh={self._version}/{layer}/{name}"

    # Raw inputs and lazy plans.

    def raw(self, name: str) -> DataFrame:
        """A raw input; of the sighting feeds, only the loads before ``loaded_before`` if that is set."""
        rows = read_raw(self.spark, self.raw_root, name)
        if self.loaded_before and "_loaded_at" in rows.columns:
            return rows.where(F.col("_loaded_at") < F.lit(self.loaded_before))
        return rows

    def silver(self, name: str) -> DataFrame:
        """Silver table: the one stored in the output folder, else the lazy plan.

        A stored table is read with its partition folders, so filters on year
        and month skip the others.
        """
        if name not in self._silver and self._lasting:
            schema = silver.SILVER_SCHEMAS[name]
            stored = read_if_written(self.spark, self.path("silver", name), schema)
            if stored is not None:
                self._silver[name] = stored.select(*[f.name for f in schema.fields])
        if name in self._silver:
            return self._silver[name]
        raw_name, build, _, _ = SILVER_JOBS[name]
        return build(self.raw(raw_name))

    def silver_keys(self, name: str) -> DataFrame:
        raw_name, _, keys, _ = SILVER_JOBS[name]
        return keys(self.raw(raw_name))

    def staged(self, name: str) -> DataFrame:
        silver_name, build = STAGING[name]
        return build(self.silver(silver_name), self.run_ts)

    def fact(self) -> DataFrame:
        return gold.fact_observations(self.staged("stg_occurrences"), self.staged("stg_checklists"))

    def trials(self) -> DataFrame:
        return gold.trials_by_type(self.silver("silver_water_tube"), self.silver("silver_color_test"))

    def learning_curves(self) -> DataFrame:
        return gold.learning_curves(self.trials())

    def spatial_preference(self) -> DataFrame:
        return gold.spatial_preference(self.silver("silver_interaction"))

    # Jobs that write.

    def write_silver(self, name: str) -> DataFrame:
        """Replace one Silver folder and switch later reads to the stored table.

        The row-loss counts (rows read, duplicates, invalid, kept) are
        observed while the table is written, in the same pass, and kept in
        ``self.audits``.
        """
        raw_name, _, keys, partitions = SILVER_JOBS[name]
        if name == "silver_color_test":
            check_color_headers(self.raw(raw_name))
        observation = Observation(f"audit_{name}")
        observed = keys(self.raw(raw_name)).observe(observation, *silver.audit_metrics())
        with self.refreshing():
            path = self._new_path("silver", name)
            write_table(silver.valid_rows(observed, silver.SILVER_SCHEMAS[name]), path, partitions)
            stored = self._silver[name] = read_table(self.spark, path, silver.SILVER_SCHEMAS[name])
        counts = observation.get
        self.audits[name] = {
            "rows_read": counts.get("rows_read") or 0,
            "duplicates_removed": (counts.get("rows_read") or 0) - counts.get("keys", 0),
            "invalid_removed": counts.get("keys", 0) - counts.get("rows_kept", 0),
            "rows_kept": counts.get("rows_kept", 0)}
        log.info("%s: %s", name, self.audits[name])
        return stored

    def publish_stage(self, name: str) -> DataFrame:
        """Publish one staging view over stored Silver, which is written first if it isn't there yet."""
        silver_name = STAGING[name][0]
        self.silver(silver_name)
        if silver_name not in self._silver:
            self.write_silver(silver_name)
        return publish_view(self.staged(name), name)

    def publish_staging(self) -> dict[str, DataFrame]:
        """Publish the five staging views over Silver."""
        return {name: publish_view(self.staged(name), name) for name in STAGING}

    def stored_gold(self, name: str) -> DataFrame:
        """A gold table as the last refresh of this lake left it."""
        return self.spark.read.parquet(self.path("gold", name))

    def write_gold(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a gold catalog table and return the stored rows."""
        with self.refreshing():
            path = self._new_path("gold", name)
            write_table(df, path)
        return self.spark.read.parquet(path).select(*df.columns)


def check_color_headers(lines: DataFrame) -> None:
    """Refuse colour-trial files whose header names collide after normalising."""
    from fieldlake.sources.csvlines import file_headers, header_collisions
    bad = header_collisions(file_headers(lines)).select("file_name").limit(5).collect()
    if bad:
        raise ValueError(f"colliding header names in {[r.file_name for r in bad]}")
