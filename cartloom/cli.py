"""Command-line interface with one subcommand per job and one for running named queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cartloom import plans
from cartloom.config import Config, load_config
from cartloom.execution import materialize
from cartloom.jobs import (
    backtest,
    evaluate,
    explore,
    ingest,
    monitor,
    prepare,
    product_pages,
    publish,
    refresh,
    train,
    update,
)
from cartloom.operators import factors, recommend, rules
from cartloom.operators.catalog import with_product_name
from cartloom.operators.order_files import get_latest_orders
from cartloom.session import build_session
from cartloom.sources import schemas
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace
from cartloom.streaming import jobs as streams

STREAMS = {
    "lines": streams.EnrichedLines,
    "counts": streams.UserProductCounts,
    "carts": streams.CartSuggestions,
    "quality": streams.DailyQuality,
    "drift": streams.DailyDrift,
}


@dataclass(frozen=True)
class Commands:
    """Jobs bound to a configuration. Each method is a subcommand; its docstring is the help text."""

    config: Config
    source: SourceTables
    workspace: Workspace
    options: argparse.Namespace

    def refresh(self) -> DataFrame:
        """Prepare data, train both models, evaluate and monitor; resumes an interrupted run."""
        return refresh.refresh(self.source.spark, self.config, self.options.again)

    def load(self) -> DataFrame:
        """Read the six source tables in full and profile each column."""
        return explore.build_load_report(self.source)

    def explore(self) -> DataFrame:
        """Write the data profiles and chart data for exploratory analysis."""
        return explore.explore(self.source, self.workspace)

    def prepare(self) -> DataFrame:
        """Write the denormalized, cleaned, sampled and purchase frequency tables."""
        prepare.prepare_tables(self.source, self.workspace, self.config.cleaning)
        return prepare.audit_prepared(self.workspace)

    def train_rules(self) -> DataFrame:
        """Mine association rules from the prepared tables and save them."""
        table = (
            self.workspace.mining_sample
            if self.options.sample
            else self.workspace.clean_lines
        )
        saved_rules = train.train_rules(
            train.build_prepared_baskets(table), self.workspace, self.config.rules
        )
        return rules.summarize_rules(saved_rules, self.source.products)

    def train_als(self) -> DataFrame:
        """Train the ALS model on the prepared tables and save it."""
        lines = self.workspace.clean_lines.read()
        return train.train_factors(lines, self.workspace, self.config.als).shape()

    def evaluate(self) -> DataFrame:
        """Evaluate the saved models on the held-out orders."""
        return evaluate.evaluate_stored_models(
            self.source, self.workspace, self.config.evaluation
        )

    def backtest(self) -> DataFrame:
        """Split the orders as configured, then train, save and evaluate both models."""
        return backtest.backtest(self.source.spark, self.config)

    def evaluate_pages(self) -> DataFrame:
        """Evaluate product page recommendations on the held-out carts."""
        baskets = train.build_prepared_baskets(self.workspace.clean_lines)
        settings = self.config.evaluation
        return product_pages.evaluate_product_pages(
            self.source, self.workspace, baskets, settings
        )

    def refresh_users(self) -> DataFrame:
        """Refresh the saved ALS user factors for users in the production feed."""
        return (
            train.refresh_user_factors(self.source.live_lines, self.workspace)
            .groupBy("is_new")
            .count()
        )

    def publish(self) -> DataFrame:
        """Publish recommendations for every product page and home page."""
        recommendations = publish.publish_recommendations(
            self.source, self.workspace, self.config.evaluation.list_length
        )
        return recommendations.groupBy("surface", "source").count()

    def monitor(self) -> DataFrame:
        """Check data quality, saved models, drift and metrics, and write the report."""
        return monitor.monitor_workspace(
            self.source,
            self.workspace,
            self.config.monitor,
            self.config.cleaning.min_products,
        )

    def ingest_orders(self) -> DataFrame:
        """Parse incoming order files, quarantine invalid lines and upsert the rest."""
        lines = self.source.read(schemas.ORDER_FILE_LINES)
        line_statuses = ingest.ingest_lines(lines, self.workspace)
        incoming_orders = materialize(get_latest_orders(line_statuses))
        ingest.merge_orders(incoming_orders, self.source.orders, self.workspace)
        return line_statuses.groupBy("status").count()

    def update_tables(self) -> DataFrame:
        """Apply incoming order files to the cleaned history and purchase counts."""
        lines = self.source.read(schemas.ORDER_FILE_LINES)
        settings = self.config.cleaning
        update.apply_order_updates(lines, self.source, self.workspace, settings)
        return (
            update.get_order_changes(self.source, self.workspace, settings)
            .groupBy("change")
            .count()
        )

    def recommend(self) -> DataFrame:
        """Show recommendations for one user or product from the saved models."""
        options = self.options
        k = self.options.top or self.config.evaluation.list_length
        if options.user is not None:
            model = train.load_factors(self.workspace)
            join_key = "product_id"
            recommendations = factors.factors_for_users(model, k, options.user)
        elif options.similar_to is not None:
            model = train.load_factors(self.workspace)
            join_key = "similar_id"
            recommendations = factors.similar_products(model, k, options.similar_to)
        else:
            saved_rules = train.load_rules(self.workspace)
            join_key = "recommended_id"
            recommendations = recommend.rules_for_products(
                saved_rules, k, options.product
            )
        return with_product_name(
            recommendations.drop("strength"), self.source.products, join_key
        ).orderBy("pos")

    def stream(self) -> DataFrame:
        """Run a streaming job over the production feed."""
        settings = self.config.streams
        if self.options.every:
            settings = replace(settings, interval=self.options.every)
        return STREAMS[self.options.job](
            self.source, self.workspace, settings
        ).catch_up()


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`cartloom.plans`, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "cartloom", description="Basket analytics on Apache Spark"
    )
    parser.add_argument("--rows", type=int, default=30, help="result rows to print")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    job_parsers = {}
    for name, method in vars(Commands).items():
        if inspect.isfunction(method) and not name.startswith("_"):
            job_parsers[name] = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            job_parsers[name].add_argument(
                "--config", required=True, help="the TOML configuration"
            )
            job_parsers[name].set_defaults(run=method)
    job_parsers["refresh"].add_argument(
        "--again", action="store_true", help="redo finished stages too"
    )
    job_parsers["train_rules"].add_argument(
        "--sample", action="store_true", help="mine only the sample"
    )
    target_group = job_parsers["recommend"].add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--product", type=int, help="what the rules offer with this product"
    )
    target_group.add_argument(
        "--similar-to", type=int, help="the products most like this one"
    )
    target_group.add_argument("--user", type=int, help="new products for this user")
    job_parsers["recommend"].add_argument(
        "--top", type=int, help="default: the configured list length"
    )
    job_parsers["stream"].add_argument("job", choices=STREAMS)
    job_parsers["stream"].add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    subparsers.add_parser("queries", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of source tables."
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("source", help="the folder of source tables")
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Print an error and return exit code 1 if an input is missing or invalid."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartloom").setLevel(logging.INFO)
    if options.command == "queries":
        for name, function in sorted(get_named_queries().items()):
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    try:
        _run_command(options).show(options.rows, truncate=100)
    except (FileNotFoundError, ValueError) as error:
        print(f"cartloom: {error}", file=sys.stderr)
        return 1
    return 0


def _run_command(options: argparse.Namespace) -> DataFrame:
    if options.command == "query":
        spark = build_session()
        result = get_named_queries()[options.name](spark, options.source)
        if options.output:
            result.write.parquet(options.output)
            return spark.read.parquet(options.output)
        return result
    config = load_config(options.config)
    spark = build_session()
    source = SourceTables.of(spark, config.source)
    workspace = Workspace(spark, config.folders)
    return options.run(Commands(config, source, workspace, options))
