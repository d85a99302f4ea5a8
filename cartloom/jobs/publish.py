"""Publish recommendations for each product page and each user's home page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.config import DEFAULT_TOP_K
from cartloom.execution import materialize_and_release_shuffles
from cartloom.jobs import datasets
from cartloom.jobs.train import load_factors, load_rules
from cartloom.operators.factors import factors_for_users, similar_products
from cartloom.operators.ranking import get_top_k_per_group
from cartloom.operators.recommend import (
    first_available,
    popular_products,
    rules_for_products,
)
from cartloom.operators.reshape import union_with_labels
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace


def publish_recommendations(
    source: SourceTables, workspace: Workspace, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write recommendations for every page using the saved models and return the written table.

    Association rules have high precision but low coverage, so product pages fall back to similar
    products. Cold-start pages show the most popular products. A product is never recommended on
    its own page.
    """
    rules = load_rules(workspace)
    factors = load_factors(workspace)
    popular = popular_products(factors.purchases, k)

    def standardize_and_checkpoint(
        recommendations: DataFrame, subject_col: str, product_col: str
    ) -> DataFrame:
        return materialize_and_release_shuffles(
            recommendations.select(subject_col, "pos", product_col).toDF(
                "subject_id", "pos", "product_id"
            )
        )

    product_pages = first_available(
        source.products.select("product_id").toDF("subject_id"),
        {
            "rules": standardize_and_checkpoint(
                rules_for_products(rules, k), "product_id", "recommended_id"
            ),
            "als": standardize_and_checkpoint(
                similar_products(factors, k), "product_id", "similar_id"
            ),
        },
        popular,
    ).filter(F.col("product_id") != F.col("subject_id"))
    home_pages = first_available(
        datasets.load_all_users(source).toDF("subject_id"),
        {
            "als": standardize_and_checkpoint(
                factors_for_users(factors, k), "user_id", "product_id"
            )
        },
        popular,
    )
    ranked_product_pages = get_top_k_per_group(
        product_pages, ["subject_id"], ["pos"], k
    )
    return workspace.published_lists.write(
        union_with_labels(
            "surface", {"product_page": ranked_product_pages, "home_page": home_pages}
        )
    )
