"""Strict CSV parsing of incoming order files, and upserts of the valid records.

Spark's CSV parser repairs stray quotes and accepts signs and spaces in numbers. Lenient parsing is
unsafe for corrections that overwrite orders, so lines are validated against the exact grammar.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import broadcast_if_small
from cartloom.operators.ranking import get_first_per_group
from cartloom.sources.schemas import ORDERS

STATUS_ACCEPTED = "ok"
HEADER_LINE = 1
LINEAGE_COLUMNS = ("source_file", "source_line")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ORDERS.columns) - 1}}}\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_order_lines(file_lines: DataFrame) -> DataFrame:
    """Parse CSV lines into a ``status`` and typed order columns, skipping headers and empty lines.

    The status is the first match among 'malformed', 'bad_value', 'missing_id' and 'ok'. The
    typed columns are null unless the status is 'ok'.
    """
    line = F.col("line")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    tokenized = file_lines.filter(
        (F.col("line_no") != HEADER_LINE) & (line != "")
    ).withColumn("fields", F.when(line.rlike(_LINE_PATTERN), fields))
    text_cols = {
        f"{name}_text": _unquote_field(F.get("fields", i))
        for i, name in enumerate(ORDERS.columns)
    }
    typed_cols = {
        name: _parse_field(F.col(f"{name}_text"), dtype)
        for name, dtype in ORDERS.columns.items()
    }
    parse_failures = (
        F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
        for name in ORDERS.columns
    )
    status = (
        F.when(F.col("fields").isNull(), "malformed")
        .when(reduce(or_, parse_failures), "bad_value")
        .when(F.col("order_id").isNull() | F.col("user_id").isNull(), "missing_id")
        .otherwise(STATUS_ACCEPTED)
    )
    output_cols = (
        F.when(F.col("status") == STATUS_ACCEPTED, F.col(name)).alias(name)
        for name in ORDERS.columns
    )
    parsed = (
        tokenized.withColumns(text_cols)
        .withColumns(typed_cols)
        .withColumn("status", status)
    )
    return parsed.select("file_name", "line_no", "line", "status", *output_cols)


def with_empty_lineage(orders: DataFrame) -> DataFrame:
    """Add null lineage columns, which track the file and line that last updated each order."""
    return orders.withColumns(
        {
            "source_file": F.lit(None).cast("string"),
            "source_line": F.lit(None).cast("bigint"),
        }
    )


def get_latest_orders(parsed: DataFrame) -> DataFrame:
    """Return the latest accepted record for each order, with its lineage columns."""
    accepted = parsed.filter(F.col("status") == STATUS_ACCEPTED).withColumnsRenamed(
        {"file_name": "source_file", "line_no": "source_line"}
    )
    latest = get_first_per_group(
        accepted, ORDERS.key, [F.desc(name) for name in LINEAGE_COLUMNS]
    )
    return latest.select(*ORDERS.columns, *LINEAGE_COLUMNS)


def filter_new_or_updated_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming orders that are new or have later lineage than the existing record.

    ``incoming`` must be checkpointed. Comparing lineage ignores replayed and stale records. The
    existing table is not shuffled, as long as the incoming ids are few enough to broadcast.
    """
    incoming_ids = broadcast_if_small(incoming.select("order_id"), incoming.count())
    matched = existing.filter(F.isnotnull("source_file")).join(
        incoming_ids, "order_id", "left_semi"
    )
    existing_lineage = matched.select(
        "order_id", F.struct(*LINEAGE_COLUMNS).alias("held")
    )
    is_newer = F.isnull("held") | (F.struct(*LINEAGE_COLUMNS) > F.col("held"))
    return (
        incoming.join(existing_lineage, "order_id", "left")
        .filter(is_newer)
        .select(existing.columns)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def _parse_field(text: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``, returning null if it is empty, malformed or overflows."""
    if dtype == "string":
        return text
    value = text.try_cast(dtype)
    if dtype == "float":
        return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)
    return F.when(text.rlike(_INTEGER_PATTERN), value)
