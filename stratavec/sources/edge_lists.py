"""Read and parse text edge lists: one edge per line as two whitespace-separated ids, with # for comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, when

# Only these characters are field delimiters, and ids may contain only ASCII digits.
_WHITESPACE_PATTERN = r"[ \t\r\n]"
_SKIPPED_LINE_PATTERN = rf"\A{_WHITESPACE_PATTERN}*+(?:#|\z)"
_EDGE_LINE_PATTERN = rf"\A{_WHITESPACE_PATTERN}*+([0-9]++){_WHITESPACE_PATTERN}++([0-9]++)(?:{_WHITESPACE_PATTERN}|\z)"


def read_edge_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the text files in a directory as (file_name, line). Line feed is the only line separator."""
    return spark.read.text(input_dir, lineSep="\n").selectExpr(
        "_metadata.file_name AS file_name", "value AS line"
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add `src`, `dst` and a `verdict` of 'accepted', 'skipped' or 'rejected' to each (file_name, line).

    Null, blank and comment lines are skipped. A line is accepted if its first two fields contain only digits and
    fit in a bigint; additional fields are ignored.
    """
    src, dst = (
        regexp_extract("line", _EDGE_LINE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    parse_status = (
        when(col("src").isNotNull() & col("dst").isNotNull(), "accepted")
        .when(
            col("line").isNull() | col("line").rlike(_SKIPPED_LINE_PATTERN), "skipped"
        )
        .otherwise("rejected")
    )
    return lines.withColumns({"src": src, "dst": dst}).withColumn(
        "verdict", parse_status
    )


def accepted_edges(parsed_lines: DataFrame) -> DataFrame:
    """Return (src, dst, line_count, file_count) for each distinct edge in the accepted lines."""
    counts_per_file = (
        parsed_lines.filter("verdict = 'accepted'")
        .groupBy("src", "dst", "file_name")
        .count()
    )
    return counts_per_file.groupBy("src", "dst").agg(
        expr("sum(count) AS line_count"), expr("count(*) AS file_count")
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their original columns."""
    return parsed_lines.filter("verdict = 'rejected'").drop("src", "dst", "verdict")
