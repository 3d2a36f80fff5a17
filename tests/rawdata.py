"""Write small hand-made raw tables to a folder, in the raw-input layout."""

from __future__ import annotations

import datetime as dt
import tempfile

from fieldlake.sources.raw import RAW_SCHEMAS

UTC = dt.timezone.utc


def write_raw(spark, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    """Write each table's rows with its declared schema; absent tables are empty."""
    root = root or tempfile.mkdtemp(prefix="fieldlake-raw-")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return root


def occurrence(gbif_id, lat, state, event_date, year, month, count, load_id=1, lon=-97.7):
    """One occurrence Bronze row; unlisted fields hold one valid constant."""
    return (gbif_id, f"occ-{gbif_id}", "Merulopsis magnicauda", "Merulopsis magnicauda", 1, "LC",
            lat, lon, None, "US", state, None, None, event_date, year, month, None, count,
            "PRESENT", "HUMAN_OBSERVATION", None, "Checklist Archive", "obsr1", "CC0_1_0", None,
            load_id, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(days=load_id))


def checklist(sub_id, lng, obs_dt, how_many, region, load_id=1, lat=30.0, loaded_at=None):
    """One checklist Bronze row."""
    loaded_at = loaded_at or dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(days=load_id)
    return ("lotmer", "Long-tailed Merulopsis", "Merulopsis magnicauda", "L1", "Pond", obs_dt,
            how_many, lat, lng, True, False, True, sub_id, region, load_id, loaded_at)


def lines(file_name, texts):
    """CSV text lines of one file, numbered from 1."""
    return [(file_name, i + 1, t) for i, t in enumerate(texts)]
