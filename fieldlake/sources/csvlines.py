"""CSV files stored one text line per row (file_name, line_no, line).

Lines are split into fields with a JVM-side regular expression, so parsing
stays inside Spark's generated code and scales with the number of lines.
Files with a header are matched to their own header line by a join on
file_name: the header side holds one row per file and is broadcast after
its row count is checked, so a file holding most lines is never shuffled
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.text import csv_field_count, csv_fields, normalized_header
from fieldlake.operators.combine import join_small


def headerless_records(lines: DataFrame, names: list[str], keep_position: bool = False) -> DataFrame:
    """One row per line, fields assigned to ``names`` by position.

    Missing trailing fields are NULL and extra fields are ignored.
    """
    fields = csv_fields("line")
    parsed = lines.select("file_name", "line_no", fields.alias("_f"))
    cols = [F.get("_f", i).alias(name) for i, name in enumerate(names)]
    if keep_position:
        cols = [F.col("file_name"), F.col("line_no")] + cols
    return parsed.select(*cols)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, raw fields and normalised names."""
    head = lines.where(F.col("line_no") == 1)
    return head.select(
        "file_name",
        F.col("line").alias("header"),
        csv_fields("line").alias("header_fields"),
        csv_field_count("line").alias("header_field_count"),
    ).withColumn("header_names", F.transform("header_fields", normalized_header))


def header_collisions(headers: DataFrame) -> DataFrame:
    """Files whose header names collide after normalising."""
    return headers.where(F.size(F.array_distinct("header_names")) < F.size("header_names"))


def headed_records(lines: DataFrame, wanted: list[str], keep_position: bool = False) -> DataFrame:
    """Record lines (line_no > 1) matched to their file's header by position.

    ``wanted`` lists normalised header names; each becomes a column holding
    the field at that name's position in the file's own header (NULL when the
    file lacks the name or the line is short).
    """
    headers = file_headers(lines).select("file_name", "header_names")
    records = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", csv_fields("line").alias("_f"))
    joined = join_small(records, headers, "file_name", "left")
    cols = [F.get(F.col("_f"), F.array_position("header_names", F.lit(name)).cast("int") - 1).alias(name)
            for name in wanted]
    if keep_position:
        cols = [F.col("file_name"), F.col("line_no")] + cols
    return joined.select(*cols)


def header_report(lines: DataFrame, table_name: str, expected: str) -> DataFrame:
    """One row per file: its header line, field count, whether it is the
    documented header, and whether names collide after normalising.

    A single aggregation per file (no join): the header is the file's line 1.
    """
    per_file = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"))
    names = F.transform(csv_fields("header"), normalized_header)
    return per_file.select(
        F.lit(table_name).alias("table_name"), "file_name", "header",
        csv_field_count("header").cast("int").alias("field_count"),
        F.coalesce(F.col("header") == F.lit(expected), F.lit(False)).alias("matches_expected"),
        F.coalesce(F.size(F.array_distinct(names)) < F.size(names), F.lit(False)).alias("has_collision"))


def malformed_lines(lines: DataFrame, table_name: str, expected_count: int | None = None) -> DataFrame:
    """Record lines whose field count differs from what their file requires:
    ``expected_count`` for headerless files, else the file's header count."""
    if expected_count is not None:
        rec = lines.select("file_name", "line_no", csv_field_count("line").alias("field_count"),
                           F.lit(expected_count).alias("expected_count"))
    else:
        headers = file_headers(lines).select("file_name", F.col("header_field_count").alias("expected_count"))
        rec = (lines.where(F.col("line_no") > 1)
               .select("file_name", "line_no", csv_field_count("line").alias("field_count")))
        rec = join_small(rec, headers, "file_name", "left")
    return rec.where(F.col("field_count") != F.col("expected_count")).select(
        F.lit(table_name).alias("table_name"), "file_name", "line_no",
        F.col("field_count").cast("int"), F.col("expected_count").cast("int"))
