"""Tests for reading CSV and Parquet sources and writing output tables."""

from pathlib import Path

import pytest

from cartloom.errors import MissingColumnsError, MissingDataError
from cartloom.jobs import datasets, explore
from cartloom.sources import schemas
from cartloom.sources.csv_files import write_csv
from cartloom.sources.store import KeyedTable, StoredTable
from cartloom.sources.tables import SourceTables
from tests import odd_shop
from tests.support import assert_rows, make_linked_source, collect_sorted_rows


@pytest.fixture
def csv_source(spark, tmp_path) -> SourceTables:
    return SourceTables(spark, str(tmp_path), "csv")


def test_csv_round_trip_preserves_data_except_empty_strings(odd, csv_source):
    for table in schemas.DELIVERED_TABLES:
        write_csv(odd.read(table), csv_source.path(table))
        loaded = csv_source.read(table)
        assert loaded.dtypes == list(table.columns.items())
        rows = odd_shop.TABLES[table.name]
        assert_rows(
            loaded, [[None if value == "" else value for value in row] for row in rows]
        )

    report = explore.build_load_report(csv_source).filter("table_name = 'aisles'")
    assert_rows(
        report,
        [("aisles", "aisle_id", 4, 0, 4, None), ("aisles", "aisle", 4, 1, 2, 16)],
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, csv_source):
    invisible_cases = [
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        " ",
        "\t",
        "a\u2028b",
        "\ufeffmark",
        "a\0",
    ]
    cases = [
        *invisible_cases,
        '"',
        '""',
        '" "',
        "' '",
        "\\",
        '\\"',
        ",",
        "#",
        "null",
        "x" * 100_000,
    ]
    rows = list(enumerate(cases))
    aisles = spark.createDataFrame(rows, schemas.AISLES.schema).coalesce(2)
    write_csv(aisles, csv_source.path(schemas.AISLES))
    assert_rows(csv_source.aisles, rows)


def test_csv_matches_columns_by_header_and_supports_custom_file_names(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "\ufeffaisle,note,aisle_id\r\nbread,x,7\r\n", "utf-8"
    )
    source = SourceTables(spark, str(tmp_path), "csv", {"aisles": "rows.csv"})
    assert collect_sorted_rows(source.aisles) == [(7, "bread")]


def test_non_multiline_csv_is_read_into_multiple_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    rows = [(aisle_id, f"aisle, no. {aisle_id}") for aisle_id in range(50)]
    text = "".join(f'{aisle_id},"{name}"\n' for aisle_id, name in rows)
    (tmp_path / "aisles.csv").write_text(f"aisle_id,aisle\n{text}")
    aisles = SourceTables(
        spark, str(tmp_path), "csv", without_line_breaks=["aisles"]
    ).aisles
    assert aisles.rdd.getNumPartitions() > 1
    assert_rows(aisles, rows)


@pytest.mark.parametrize("line", ["1,2,x,0", "1,2,3.5,0", "1,2,2147483648,0", "1,2,3"])
def test_malformed_csv_record_fails_the_load(csv_source, line):
    header = ",".join(schemas.PRIOR_LINES.columns)
    Path(csv_source.path(schemas.PRIOR_LINES)).write_text(f"{header}\n{line}\n")
    with pytest.raises(Exception, match="order_products_prior.csv"):
        csv_source.prior_lines.collect()


def test_missing_source_error_includes_file_name(csv_source):
    with pytest.raises(MissingDataError, match="basket_orders.csv"):
        explore.build_load_report(csv_source)


def test_missing_columns_error_lists_missing_and_available_columns(csv_source):
    Path(csv_source.path(schemas.AISLES)).write_text("aisle_id,name\n1,x\n")
    with pytest.raises(
        MissingColumnsError, match=r"\['aisle'\]; available: \['aisle_id', 'name'\]"
    ):
        csv_source.read(schemas.AISLES)


def test_split_selects_the_order_lines_table(spark, odd_dir, tmp_path):
    source = SourceTables(
        spark, make_linked_source(tmp_path, odd_dir, ["order_products_train"])
    )
    assert len(datasets.master(source, "prior").columns) == 15
    with pytest.raises(MissingDataError, match="order_products_train"):
        datasets.master(source, "train")
    with pytest.raises(ValueError, match="has no lines"):
        datasets.master(source, "test")


def test_stored_table_overwrite_is_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space" / "table"))
    with pytest.raises(MissingDataError, match="Nothing is stored"):
        table.read()

    table.write(spark.range(3))
    table.write(spark.range(5, 7))
    with pytest.raises(InterruptedError), table.new_version() as version_dir:
        spark.range(100).write.parquet(version_dir)
        raise InterruptedError
    assert not Path(version_dir).exists()
    # Simulate an uncommitted version left by a killed job.
    spark.range(100).write.parquet(version_dir)
    assert collect_sorted_rows(table.read()) == [(5,), (6,)]

    table.write(spark.range(0))
    assert table.read().columns == ["id"] and table.read().isEmpty()


def test_stored_table_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        StoredTable(spark, str(tmp_path / "copy [1]"))


def test_resolves_latest_version_when_pointer_is_corrupt(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for version in (3, 8):
        table.write(spark.range(1), version)
    # Simulate an empty pointer file left by a killed writer.
    (tmp_path / "latest").write_text("")
    assert table.latest() == 8


def test_patches_upsert_and_delete_keys_and_are_compacted_at_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartloom.sources.store.MAX_PATCHES", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"])

    def make_df(*rows):
        return spark.createDataFrame(list(rows), "value string, id bigint").coalesce(1)

    table.write(make_df(("a", 0), ("b", 1), ("c", 1), ("d", 2)))
    table.replace(spark.range(1, 4), make_df(("e", 1), ("f", 3)))
    table.replace(spark.range(2, 4), make_df(("g", 2)))
    assert (
        collect_sorted_rows(table.read()) == [("a", 0), ("e", 1), ("g", 2)]
        and table.latest() == 1
    )
    table.replace(spark.range(1), make_df())
    assert collect_sorted_rows(table.read()) == [("e", 1), ("g", 2)]
    assert table.latest() == 2 and not table.attachment("patches").exists()
