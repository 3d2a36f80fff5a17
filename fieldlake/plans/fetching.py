"""Take what the sighting APIs answered into Bronze, one fetch at a time.

A fetch asks for one species and year, in pages, or for one region. Its answers
are rows of one table, whether they were recorded or have just been received,
so the same steps judge, report and append them. A fetch is loaded whole or
not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.sources import pages, rest
from fieldlake.sources.tables import append_bronze

PAGE_SIZE, MAX_OFFSET = 300, 99_700
FETCH = ["fetch_id", "feed", "endpoint"]


def judge_answers(answers: DataFrame) -> DataFrame:
    """Every answer without its payload: ``reason`` if it can't be used, ``total`` and ``records`` of it.

    The first page of a species and year must tell the total number of records;
    without that nobody knows which pages are due.
    """
    judged = pages.classify_pages(answers)
    total = F.try_variant_get("_v", "$.count", "bigint")
    first = (F.col("feed") == pages.OCCURRENCE_FEED) & (F.col("request_offset") == 0)
    reason = F.coalesce("reason", F.when(first & total.isNull(), F.lit("no_total")))
    return judged.select(*FETCH, "request_offset", "attempt", reason.alias("reason"),
                         F.when(first, total).alias("total"), pages.record_count().alias("records"))


def fetch_report(judged: DataFrame, page_size: int = PAGE_SIZE, max_offset: int = MAX_OFFSET) -> DataFrame:
    """One row per fetch: ``status``, ``pages``, ``records``, ``truncated``, why it failed, and its answers ``taken``.

    For each page due, the first usable answer counts. A page that never gets one fails its fetch.
    """
    good = F.col("reason").isNull()
    asked = judged.groupBy(*FETCH, "request_offset").agg(
        F.min_by(F.struct("attempt", "records", "total"), F.when(good, F.col("attempt"))).alias("answer"),
        F.max_by("reason", "attempt").alias("reason"))
    fetches = asked.groupBy(*FETCH).agg(
        F.max("answer.total").alias("total"),
        F.collect_list(F.struct("request_offset", "answer", "reason")).alias("asked"))
    # A fetch has at most one page for each offset up to the cap, so its list stays short.
    last = F.when(F.col("feed") == pages.OCCURRENCE_FEED, F.least(F.greatest(F.col("total"), F.lit(1)) - 1, F.lit(max_offset))
                  ).otherwise(F.lit(0))
    due = F.transform(F.sequence(F.lit(0), F.floor(F.coalesce(last, F.lit(0)) / page_size)), lambda i: i * page_size)
    wanted = F.filter("asked", lambda a: F.array_contains("due", a["request_offset"]))
    usable = F.filter("wanted", lambda a: a["answer"].isNotNull())
    failed = F.array_sort(F.filter("wanted", lambda a: a["answer"].isNull()))
    loaded = F.size("usable") == F.size("due")
    n_records = F.aggregate("usable", F.lit(0).cast("long"), lambda n, a: n + a["answer"]["records"])
    return (fetches.withColumn("due", due).withColumn("wanted", wanted).withColumn("usable", usable).select(
        *FETCH, F.when(loaded, F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.when(loaded, F.size("usable")).otherwise(F.lit(0)).cast("long").alias("pages"),
        F.when(loaded, n_records).otherwise(F.lit(0)).cast("long").alias("records"),
        F.coalesce(loaded & (F.col("total") > max_offset + page_size - max_offset % page_size), F.lit(False)).alias("truncated"),
        F.when(~loaded, F.coalesce(F.get(failed, F.lit(0))["reason"], F.lit("no_answer"))).alias("reason"),
        F.when(loaded, F.transform("usable", lambda a: F.struct(a["request_offset"], a["answer"]["attempt"].alias("attempt")))
               ).alias("taken")))


def load_answers(answers: DataFrame, out: str, load_id, loaded_at) -> DataFrame:
    """Append the records of every complete fetch to Bronze under ``out`` and return the stored report.

    The report also keeps the failed fetches and why they failed. Loading the
    same answers again appends their records again.
    """
    spark = answers.sparkSession
    report_path = f"{out}/fetches"
    report = pages.stamp_load(fetch_report(judge_answers(answers)), load_id, loaded_at)
    append_bronze(report, report_path)
    stored = spark.read.schema(report.schema).parquet(report_path).where(F.col("_load_id") == load_id)
    taken = stored.select("fetch_id", F.inline("taken")).distinct()
    received = (answers.join(taken, ["fetch_id", "request_offset", "attempt"], "left_semi")
                .withColumns({"page_id": F.struct("fetch_id", "request_offset"),
                              "region_code": F.regexp_extract("endpoint", "data/obs/([^/]+)", 1)}))
    for records, name in ((pages.occurrence_records, "occurrence_bronze"), (pages.checklist_records, "checklist_bronze")):
        append_bronze(pages.stamp_load(records(received), load_id, loaded_at), f"{out}/bronze/{name}")
    return stored.drop("taken", "_load_id", "_loaded_at")


def live_answers(spark: SparkSession, occurrence_url: str, species: str, years: Sequence[int], checklist_url: str,
                 species_code: str, regions: Sequence[str], back: int = 30, **options) -> DataFrame:
    """Ask both APIs for what is due now: one species in some years, and the last days of each region.

    ``options`` go to the requests, for example ``transport`` or ``api_key_env``.
    The answers are fixed by a checkpoint, so that no request is sent twice.
    """
    parts = []
    for number, year in enumerate(years):
        params = {"scientificName": species, "year": year}
        fetched = rest.read_pages(spark, f"{occurrence_url}/occurrence/search", params, PAGE_SIZE, MAX_OFFSET,
                                  answer_failures="true", **options)
        parts.append(rest.as_answers(fetched, pages.OCCURRENCE_FEED, F.lit(number), F.lit("occurrence/search")))
    if regions:
        fetched = rest.read_fanout(spark, f"{checklist_url}/data/obs/{{key}}/recent/{species_code}", list(regions),
                                   {"back": back}, **options)
        number = F.array_position(F.array(*map(F.lit, regions)), F.col("request_key")) + len(years) - 1
        endpoint = F.concat(F.lit("data/obs/"), "request_key", F.lit(f"/recent/{species_code}"))
        parts.append(rest.as_answers(fetched, pages.CHECKLIST_FEED, number, endpoint))
    answers = parts[0]
    for part in parts[1:]:
        answers = answers.unionByName(part)
    return answers.checkpoint()
