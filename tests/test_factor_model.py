"""Tests for the ALS factor model and the outputs served from the saved rule and factor models."""

import csv
import shutil
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from cartloom.errors import MissingDataError
from cartloom.jobs import datasets, train
from cartloom.operators.matrices import build_user_product_matrix
from cartloom.plans import evaluation as evaluation_plans
from cartloom.plans import evaluation_sql
from cartloom.plans.shared_sql import CLEAN_LINES
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace
from tests.support import assert_rows, collect_sorted_rows, run_sql, stop


class TrainedModels:
    """Rule and factor models saved for the small dataset, with the factors as NumPy arrays."""

    def __init__(self, spark, folder, output_root):
        self.source = SourceTables(spark, folder)
        self.workspace = Workspace.under(spark, output_root)
        self.root = output_root
        train.train_models(datasets.load_history_baskets(self.source), self.workspace)
        self.model = train.load_factors(self.workspace)
        users = collect_sorted_rows(self.model.users)
        products = collect_sorted_rows(self.model.products)
        self.user_ids, self.product_ids = (
            [row[0] for row in rows] for rows in (users, products)
        )
        self.users, self.products = (
            np.array([row[2] for row in rows]) for rows in (users, products)
        )
        self.bought = self.matrix(run_sql(folder, f"WITH {CLEAN_LINES} FROM pairs")[1])

    def matrix(self, pairs):
        interactions = np.zeros((len(self.user_ids), len(self.product_ids)), bool)
        user_index, product_index = (
            {v: i for i, v in enumerate(ids)}
            for ids in (self.user_ids, self.product_ids)
        )
        for user, product, *_ in pairs:
            if user in user_index and product in product_index:
                interactions[user_index[user], product_index[product]] = True
        return interactions


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory) -> TrainedModels:
    return TrainedModels(spark, small_dir, str(tmp_path_factory.mktemp("trained")))


def solve_optimal_factors(fixed_factors, frequencies):
    """Solve directly for the factor vector that minimizes the implicit ALS objective."""
    weights = np.sqrt(1 + 40 * frequencies)
    purchased = frequencies > 0
    penalty = np.sqrt(0.01 * purchased.sum()) * np.eye(fixed_factors.shape[1])
    targets = np.r_[weights * purchased, np.zeros(fixed_factors.shape[1])]
    return np.linalg.lstsq(np.r_[weights[:, None] * fixed_factors, penalty], targets)[0]


def group_recommendations(rows):
    recs = defaultdict(list)
    for query_id, pos, *entry in sorted(rows):
        assert pos == len(recs[query_id]) + 1
        recs[query_id].append(tuple(entry))
    return recs


def assert_top_ten(recs, query_ids, item_ids, scores):
    item_index = {item: i for i, item in enumerate(item_ids)}
    assert sorted(recs) == query_ids
    for query_id, row in zip(query_ids, scores):
        items, rec_scores = zip(*recs[query_id])
        assert len(set(items)) == 10
        np.testing.assert_allclose(rec_scores, np.sort(row)[::-1][:10], atol=1e-9)
        np.testing.assert_allclose(
            rec_scores, row[[item_index[item] for item in items]], atol=1e-9
        )
        assert recs[query_id] == sorted(
            recs[query_id], key=lambda entry: (-entry[1], entry[0])
        )


def test_model_scores_purchased_products_above_unpurchased(trained):
    assert_rows(
        trained.model.shape(), zip(("user", "product"), trained.bought.shape, (50, 50))
    )
    for axis, factors in enumerate([trained.model.products, trained.model.users]):
        assert [row[1] for row in collect_sorted_rows(factors)] == trained.bought.sum(
            axis
        ).tolist()
    scores = trained.users @ trained.products.T
    assert scores[trained.bought].mean() > 0.8 and scores[~trained.bought].mean() < 0.3


def test_product_pages_are_evaluated_on_all_carts(spark, trained, small_dir):
    scores = evaluation_plans.evaluate_product_pages(spark, small_dir, trained.root)
    _, expected = run_sql(small_dir, evaluation_sql.COUNTED_PRODUCT_PAGE_SCORES)
    assert_rows(scores.filter("model <> 'als'"), expected)
    assert scores.filter("model = 'als' AND k = 10").first().hit_rate_at_k > 0.05


def test_als_recovers_held_out_pairs(spark, small_dir):
    at_5, at_10 = (
        evaluation_plans.als_random_split_metrics(spark, small_dir)
        .orderBy("k")
        .collect()
    )
    assert 0.1 < at_5.hit_rate_at_k <= at_10.hit_rate_at_k < 1


@pytest.mark.parametrize("load", [train.load_rules, train.load_factors])
def test_loading_missing_model_raises(workspace, load):
    with pytest.raises(MissingDataError, match="Nothing is stored at .*models"):
        load(workspace)
