"""Trial CSV files read directly from storage.

The same records as the line tables, for data kept as plain CSV files:
headerless files get their field names by position, headed files are read by
their own header and the names normalised (lower-case, spaces to '_', '?'
removed, outer white space stripped). Fields are read as text, so the typing
rules of the Silver jobs apply unchanged; ``infer_types`` types them by what
all their values can be read as.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldlake.functions.text import csv_fields, normalize_header_name

#: Types that text may be read as, and the form it must have; the first that fits all values counts.
INFERRED_TYPES = {
    "boolean": r"(?i)\s*(true|false)\s*",
    "bigint": r"\s*[+-]?\d+\s*",
    "double": r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*",
    "date": r"\d{4}-\d{2}-\d{2}",
    "timestamp": r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}.*",
}


def _read(spark: SparkSession, paths: str | list[str], names: list[str], header: bool) -> DataFrame:
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return (spark.read.schema(schema).option("header", header).option("quote", '"')
            .option("escape", '"').option("mode", "PERMISSIVE").csv(paths))


def read_csv_positional(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless CSV with names assigned by position; short lines pad with NULL."""
    return _read(spark, path, names, header=False)


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``header`` and the ``files`` (percent-encoded) that have it as their first line.

    Lines are numbered in reading order, so the first line of a file is the one
    with the smallest number in the part that starts the file.
    """
    lines = spark.read.text(path).select("value", F.monotonically_increasing_id().alias("place"),
                                         "_metadata.file_path", "_metadata.file_block_start")
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    return first.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line each, read as text with normalised names.

    Every file is read by its own header, so columns may come in any order or be
    missing from some files, where they are NULL. Names that collide in one file
    after normalising are refused. An empty header field gives no column.
    """
    parts = []
    headers = file_headers(spark, path).withColumn("names", csv_fields(F.regexp_replace("header", "^\\uFEFF", "")))
    for row in headers.orderBy("header").collect():
        names = [normalize_header_name(name or "") for name in row["names"]]
        known = [name for name in names if name]
        if len(set(known)) < len(known):
            raise ValueError(f"header names collide after normalising: {known} in {row['files'][0]}")
        unnamed = [name or f"_unnamed_{i}" for i, name in enumerate(names)]
        parts.append(_read(spark, [unquote(file) for file in row["files"]], unnamed, header=True).select(*(F.col(f"`{name}`") for name in known)))
    if not parts:
        return spark.createDataFrame([], StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def infer_types(rows: DataFrame) -> DataFrame:
    """Cast each text column to the first of ``INFERRED_TYPES`` that all its values can be read as.

    All values count, in one aggregation; a column without values stays text.
    """
    columns = {name: F.col(f"`{name}`") for name in rows.columns}
    read = lambda column, kind: F.when(column.rlike(f"^(?:{INFERRED_TYPES[kind]})$"), column.try_cast(kind))
    fits = [F.array(*(F.count(read(column, kind)) == F.count(column) for kind in INFERRED_TYPES), F.lit(True))
            for column in columns.values()]
    found = rows.agg(F.array(*fits), F.array(*(F.count(column) for column in columns.values()))).first() if fits else ([], [])
    kinds = [[*INFERRED_TYPES, "string"][fit.index(True)] if n else "string" for fit, n in zip(*found)]
    return rows.select(*(column.cast(kind).alias(name) for (name, column), kind in zip(columns.items(), kinds)))
