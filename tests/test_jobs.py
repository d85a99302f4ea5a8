"""Tests for batch job outputs, reruns and restarts, and for the CLI."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartloom import cli
from cartloom.config import (
    Config,
    FactorSettings,
    OutputPaths,
    RuleSettings,
    SourceSettings,
    load_config,
)
from cartloom.errors import (
    NoFrequentItemsError,
)
from cartloom.jobs import datasets, explore, ingest, train, update
from cartloom.plans import assortment_sql, preparation_sql
from cartloom.sources import schemas
from cartloom.sources.csv_files import write_csv
from tests.support import (
    assert_matches_sql,
    make_linked_source,
    collect_sorted_rows,
    stop,
)


def make_fast_config(source_dir, output_root) -> Config:
    return Config(
        SourceSettings(source_dir),
        OutputPaths.under(str(output_root)),
        als=FactorSettings(4, 2),
    )


def make_source_without_column(folder, base_dir, table, column) -> str:
    make_linked_source(folder, base_dir, [table])
    pruned_table = pq.read_table(f"{base_dir}/{table}.parquet").drop_columns(column)
    pq.write_table(pruned_table, folder / f"{table}.parquet")
    return str(folder)


def test_failed_training_preserves_existing_rules(odd, workspace):
    baskets = datasets.load_history_baskets(odd)
    saved_rules = collect_sorted_rows(train.train_rules(baskets, workspace))
    with pytest.raises(NoFrequentItemsError):
        train.train_rules(baskets, workspace, RuleSettings(min_support=0.9))
    assert collect_sorted_rows(train.load_rules(workspace)) == saved_rules
    assert (
        0
        < train.train_rules(baskets, workspace, RuleSettings(max_length=2)).count()
        < len(saved_rules)
    )


def test_rejected_lines_are_quarantined_with_raw_text(odd, workspace):
    ingest.ingest_lines(odd.read(schemas.ORDER_FILE_LINES), workspace)
    quarantined = collect_sorted_rows(workspace.quarantine.read())
    assert ("b.csv", 18, "52,,test,1,1,1,1", "missing_id") in quarantined
    assert {row[3] for row in quarantined} == {"malformed", "bad_value", "missing_id"}
    assert workspace.accepted_orders.read().dtypes[3:] == list(
        schemas.ORDERS.columns.items()
    )


def test_incremental_merge_is_order_independent_and_idempotent(odd, odd_dir, workspace):
    lines = odd.read(schemas.ORDER_FILE_LINES)
    for name in ("é.csv", "b.csv", "a.csv", "b.csv"):
        merged_df = ingest.merge_lines(
            lines.filter(lines.file_name == name), odd.orders, workspace
        )
    assert_matches_sql(
        merged_df.drop("source_line"), odd_dir, preparation_sql.MERGE_ORDER_FILES
    )


def test_merge_writes_only_changed_rows_and_rerun_is_noop(spark, odd, workspace):
    line = spark.sql(
        "SELECT 'a.csv' AS file_name, 2L AS line_no, '77,1,test,1,1,1,' AS line"
    )
    for _ in range(2):
        assert (
            ingest.merge_lines(line, odd.orders, workspace).count()
            == odd.orders.count() + 1
        )
    [patch_dir] = workspace.orders.attachment("patches").versions().values()
    assert (
        len(pq.read_table(f"{patch_dir}/rows")) == len(workspace.orders.versions()) == 1
    )


def test_exploration_writes_chart_data(odd, odd_dir, workspace):
    explore.explore(odd, workspace)
    assert len(list(Path(workspace.folders.reports, "exploration").iterdir())) == 16
    best_sellers = workspace.report("exploration/best_sellers").read()
    assert_matches_sql(best_sellers, odd_dir, assortment_sql.BEST_SELLING_PRODUCTS)


def test_example_config_matches_defaults():
    config = load_config(str(Path(__file__).parents[1] / "config.example.toml"))
    assert config == Config(config.source, config.folders)


@pytest.mark.parametrize("typo", ["[rule]\nmin_lift = 2", "[rules]\nlift = 2"])
def test_unknown_config_section_or_key_raises(tmp_path, typo):
    (tmp_path / "config.toml").write_text(typo)
    with pytest.raises(ValueError, match="'rule'|'lift'"):
        load_config(str(tmp_path / "config.toml"))


def test_cli_end_to_end_from_csv_to_recommendation(
    spark, odd, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for table in schemas.DELIVERED_TABLES:
        write_csv(odd.read(table), f"{tmp_path}/raw/{table.name}.csv")
    folders_toml = "\n".join(
        f'{key} = "{path}"'
        for key, path in vars(OutputPaths.under(str(tmp_path))).items()
    )
    config_path = tmp_path / "config.toml"
    config_path.write_text(
        f'[source]\nfolder = "{tmp_path}/raw"\nformat = "csv"\n[folders]\n{folders_toml}'
    )

    def run(*args):
        return cli.main([*args, "--config", str(config_path)])

    assert run("train-rules") == 1
    assert "Nothing is stored" in capsys.readouterr().err
    assert [
        run("prepare"),
        run("train-rules"),
        run("recommend", "--product", "102"),
    ] == [0, 0, 0]
    assert 'Oats, "rolled"' in capsys.readouterr().out


def test_every_named_query_has_description(capsys):
    assert cli.main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.get_named_queries()) and all(
        line.endswith(".") for line in lines
    )
