"""Shared test helpers for building source directories, running DuckDB SQL and comparing rows."""

from __future__ import annotations

import importlib
import math
import os
import tomllib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from cartloom.cli import get_named_queries
from cartloom.sources import schemas

QUERIES = get_named_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
SHAPES = tomllib.loads(Path(__file__).with_name("result_shapes.toml").read_text())
TABLES = [table for table in vars(schemas).values() if isinstance(table, schemas.Table)]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def get_data_folder(scale: str) -> str:
    """Return the directory of generated test data for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table: schemas.Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the table's declared schema."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def write_source(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write a source directory from rows keyed by table name. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def make_linked_source(folder: Path, base_dir: str, exclude: Sequence[str] = ()) -> str:
    """Create a source directory that symlinks every table in `base_dir` not in `exclude`."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        if table.name not in exclude:
            (folder / f"{table.name}.parquet").symlink_to(
                f"{base_dir}/{table.name}.parquet"
            )
    return str(folder)


def make_derived_source(folder: Path, base_dir: str, **sql_by_table: str) -> str:
    """Create a source directory from `base_dir`, replacing some tables with DuckDB query results."""
    make_linked_source(folder, base_dir, list(sql_by_table))
    for name, sql in sql_by_table.items():
        run_sql(base_dir, f"COPY ({sql}) TO '{folder}/{name}.parquet'")
    return str(folder)


def stop(*_arguments, **_options):
    """Raise InterruptedError. Used to stub a step that must not run or to interrupt a job."""
    raise InterruptedError


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL against a source directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame's columns and rows match the result of a DuckDB query."""
    columns, rows = run_sql(folder, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def rows_in_shape(spark: SparkSession, name: str, folder: str) -> list[Row]:
    """Run a named query, check its declared schema and key uniqueness, and return its rows."""
    result_df = QUERIES[name](spark, folder)
    spec = SHAPES[name]
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(spec["columns"]).simpleString()
    )
    rows = result_df.collect()
    if spec["key"]:
        assert len(
            {repr([row[column] for column in spec["key"]]) for row in rows}
        ) == len(rows)
    return rows


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    inexact = [
        (value is None, value or 0.0)
        for value in row
        if isinstance(value, float | None)
    ]
    return [value is None for value in row], exact, inexact
