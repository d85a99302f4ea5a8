"""Train, save and load the association rule and ALS factor models."""

from __future__ import annotations

import json
from dataclasses import asdict
from operator import add, mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.config import FactorSettings, RuleSettings
from cartloom.execution import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_and_release_shuffles,
    run_concurrently,
)
from cartloom.functions.ratios import sum_or_zero
from cartloom.operators.baskets import (
    explode_baskets,
    build_baskets,
    count_purchases_by_user,
    count_live_purchases,
)
from cartloom.operators.factors import FactorModel, fit_factors
from cartloom.operators.fold_in import FACTOR_ROW_WEIGHT, fold_in
from cartloom.operators.matrices import build_user_product_matrix
from cartloom.operators.reshape import union_with_labels
from cartloom.operators.rules import mine_rules
from cartloom.sources import filesystem
from cartloom.sources.store import StoredTable
from cartloom.sources.workspace import Workspace

REFRESHED_USERS = "refreshed"


def train_rules(
    baskets: DataFrame,
    workspace: Workspace,
    settings: RuleSettings = RuleSettings(),
    require_itemsets: bool = True,
) -> DataFrame:
    """Mine association rules from baskets, overwrite the saved rules, and return them reloaded.

    If ``require_itemsets`` is true and no itemset meets the minimum support, this raises and
    leaves the existing rules in place.
    """
    workspace.rules.write(mine_rules(baskets, settings, require_itemsets))
    return load_rules(workspace)


def load_rules(workspace: Workspace) -> DataFrame:
    """Load the saved association rules, raising if none have been saved."""
    return workspace.rules.read()


def train_factors(
    clean_lines: DataFrame,
    workspace: Workspace,
    settings: FactorSettings = FactorSettings(),
) -> FactorModel:
    """Aggregate cleaned order lines into purchase counts and train the factor model.

    ``clean_lines`` is scanned three times, so it should already be materialized.
    """
    counts = count_purchases_by_user(clean_lines, clean_lines.count(), clean_lines)
    return train_on_counts(counts, workspace, settings)


def train_on_counts(
    counts: DataFrame, workspace: Workspace, settings: FactorSettings = FactorSettings()
) -> FactorModel:
    """Fit the factor model, save it as the current version, and return it reloaded.

    The settings and purchase counts are saved with the model. The counts let serving exclude
    products a user has already bought without reading the order history.
    """
    with workspace.factors.new_version() as version_dir:
        counts.write.parquet(f"{version_dir}/purchases")
        purchases = workspace.spark.read.parquet(f"{version_dir}/purchases")
        model = fit_factors(build_user_product_matrix(purchases), settings)
        model.users.write.parquet(f"{version_dir}/users")
        model.products.write.parquet(f"{version_dir}/products")
        filesystem.write_text_file(
            workspace.spark, f"{version_dir}/settings", json.dumps(asdict(settings))
        )
    return load_factors(workspace)


def load_factors(workspace: Workspace, as_trained: bool = False) -> FactorModel:
    """Load the saved factor model, raising if none exists.

    Refreshed user factors are included unless ``as_trained`` is true.
    """

    def read_tables(version_dir: str, *names: str) -> list[DataFrame]:
        return [workspace.spark.read.parquet(f"{version_dir}/{name}") for name in names]

    model = FactorModel(
        *read_tables(workspace.factors.current(), "users", "products", "purchases")
    )
    refreshed = workspace.factors.attachment(REFRESHED_USERS)
    if as_trained or not refreshed.exists():
        return model
    return model.with_users(*read_tables(refreshed.current(), "users", "purchases"))


def refresh_user_factors(live_lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Fold in users from the live feed using the saved product factors, without retraining.

    The user factors are saved alongside the model with those users' historical and live purchases.
    Each refresh starts from the originally trained model, so rerunning a feed is idempotent.
    Returns ``user_id, is_new, n_pairs, n_new_pairs, factors, own_score``, where ``own_score`` is
    the mean predicted score of the products the user has bought.
    """
    spark = workspace.spark
    model = load_factors(workspace, as_trained=True)
    settings_json = filesystem.read_text_file(
        spark, f"{workspace.factors.current()}/settings"
    )
    settings = FactorSettings(**json.loads(settings_json))
    products = model.products.select(
        F.col("id").alias("product_id"), F.col("factors").alias("own")
    )
    products = broadcast_if_small(products, FACTOR_ROW_WEIGHT * products.count())

    live_counts = materialize(
        count_live_purchases(live_lines).join(products, "product_id", "left_semi")
    )
    live_users = materialize_lookup(live_counts.select("user_id").distinct())
    counts_by_origin = {
        "history": model.purchases.join(live_users, "user_id", "left_semi"),
        "live": live_counts,
    }
    interactions = materialize(
        union_with_labels("origin", counts_by_origin)
        .groupBy("user_id", "product_id")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.every(F.col("origin") == "live").alias("new"),
        )
    )
    with workspace.factors.attachment(REFRESHED_USERS).new_version() as version_dir:
        fold_in_input = interactions.toDF("id", "other_id", "frequency", "new")
        fold_in(fold_in_input, model.products, settings).write.parquet(
            f"{version_dir}/users"
        )
        interactions.drop("new").write.parquet(f"{version_dir}/purchases")

    users = spark.read.parquet(f"{version_dir}/users").withColumnRenamed(
        "id", "user_id"
    )
    score = F.aggregate(F.zip_with("factors", "own", mul), F.lit(0.0), add)
    user_stats = (
        interactions.join(users, "user_id")
        .join(products, "product_id")
        .groupBy("user_id")
        .agg(
            F.every("new").alias("is_new"),
            F.count_if("new").alias("n_new_pairs"),
            F.avg(score).alias("own_score"),
        )
    )
    return users.join(user_stats, "user_id").select(
        "user_id", "is_new", "n_pairs", "n_new_pairs", "factors", "own_score"
    )


def train_models(
    baskets: DataFrame,
    workspace: Workspace,
    rule_settings: RuleSettings = RuleSettings(),
    factor_settings: FactorSettings = FactorSettings(),
) -> None:
    """Train and save both models concurrently."""
    n_lines = baskets.agg(sum_or_zero(F.size("items"))).first()[0]
    counts = count_purchases_by_user(explode_baskets(baskets), n_lines, baskets)
    training_jobs = (
        lambda: train_on_counts(counts, workspace, factor_settings),
        lambda: train_rules(baskets, workspace, rule_settings, require_itemsets=False),
    )
    run_concurrently(workspace.spark, training_jobs)


def build_prepared_baskets(prepared_lines: StoredTable) -> DataFrame:
    """Build baskets from prepared order lines, which are already filtered by basket size."""
    return materialize_and_release_shuffles(
        build_baskets(prepared_lines.read(), min_products=1)
    )
