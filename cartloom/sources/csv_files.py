"""Strict reader and lossless writer for CSV with a header and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.sources.schemas import Table

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
STRICT_READ_OPTIONS = {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": "false"}


def read_csv(
    spark: SparkSession, path: str, table: Table, allow_multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or directory with the declared types, failing on malformed values.

    Columns are matched by header name, and undeclared columns are read as strings. Empty fields
    are null. With ``allow_multi_line``, strings may contain line breaks, so each file is read by
    a single task. The line tables, by far the largest, are all-numeric and always splittable.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    schema = ", ".join(
        f"`{name}` {table.columns.get(name, 'string')}" for name in header
    )
    multi_line = allow_multi_line and "string" in table.columns.values()
    return (
        spark.read.options(**STRICT_READ_OPTIONS, multiLine=multi_line)
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new CSV directory, with nulls as empty fields."""
    df.write.options(**CSV_OPTIONS).csv(path)
