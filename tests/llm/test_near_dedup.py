"""Tests for near deduplication, compared with all-pairs Jaccard similarity of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cartloom import execution
from cartloom.llm import components, joins, near_dedup, sketches
from cartloom.llm.pruning import filter_linkable_members
from cartloom.llm.sketches import SimilaritySettings
from cartloom.llm.verification import verified_links
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_text_block, make_random_text
from tests.support import assert_rows


def extract_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, links):
    labels = {node: node for node in nodes}
    for left, right in links:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def compute_expected_groups(texts, shingle_size):
    shingle_sets = [extract_shingles(text, shingle_size) for text in texts]
    links = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    )
    labels = find_connected_components(range(len(shingle_sets)), links)
    return [
        (i, len(shingles), labels[i], labels[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate a large near-threshold cluster, an edit chain, duplicates and unrelated texts."""
    rng = random.Random(1)
    base = make_random_text(rng, 90)
    chain = [make_random_text(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    cluster = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)]
    texts = (
        cluster
        + chain
        + [cluster[0]] * 60
        + [make_random_text(rng, 50) for _ in range(30)]
        + EDGE_CASE_TEXTS * 2
    )
    texts += ["One two", "one\tTWO ", "two one", "É", "é"]
    rng.shuffle(texts)
    return texts


def test_groups_match_all_pairs_reference(spark):
    texts = make_near_duplicate_texts()
    groups = near_dedup.find_near_duplicate_groups(corpus(spark, enumerate(texts)))
    assert_rows(groups, compute_expected_groups(texts, 5))


def test_groups_match_reference_with_split_buckets_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL_WEIGHT", 12 * near_dedup.MIN_WEIGHT)
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 5)
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    texts = make_near_duplicate_texts()
    groups = near_dedup.find_near_duplicate_groups(
        corpus(spark, enumerate(texts)), SimilaritySettings(4)
    )
    assert_rows(groups, compute_expected_groups(texts, 4))


def test_verification_cost_is_linear_for_templates_and_star_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "CELL_WEIGHT", 8 * near_dedup.MIN_WEIGHT)
    rng, candidate_counts = random.Random(2), []
    template = make_random_text(rng, 100)
    original = make_random_text(rng, 100)
    pages = [f"{template} {make_random_text(rng, 20)}" for _ in range(150)]
    # Each variant is a near duplicate of the original, but not of any other variant.
    variants = [f"{original} {make_random_text(rng, 18)}" for _ in range(150)]
    texts = [*pages, *(f"{page} more" for page in pages[:40]), *variants, original]

    def verified_links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verified_links(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "verified_links", verified_links_spy)
    groups = near_dedup.find_near_duplicate_groups(corpus(spark, enumerate(texts)))
    assert_rows(groups, compute_expected_groups(texts, 5))
    assert candidate_counts[-1] < 10 * len(texts)


def test_pruning_keeps_endpoints_of_all_cross_component_links(spark):
    rng, shingle_sets = random.Random(3), []
    for node in range(600):
        shared = [f"{node // 6}-{i}" for i in range(rng.randint(12, 20))]
        shingle_sets.append(
            {*shared, *(f"own{node}-{i}" for i in range(rng.randint(0, 5)))}
        )
    members = spark.range(len(shingle_sets)).selectExpr(
        "id div 6 bucket", "id node", "id div 2 component"
    )
    docs = corpus(spark, enumerate(map(" ".join, shingle_sets)))
    shingles = sketches.profile(docs["text"], SimilaritySettings(1))["shingles"]
    profiles = docs.select(docs["doc_id"].alias("node"), shingles.alias("shingles"))
    margins = {
        (i, j): 100 * len(a & b) - 80 * len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if i // 2 != j // 2
    }
    endpoints = {
        node for pair, margin in margins.items() if margin >= 0 for node in pair
    }
    retained_nodes = {
        row.node for row in filter_linkable_members(members, profiles, 80).collect()
    }
    assert (
        0 in margins.values()
        and endpoints <= retained_nodes
        and len(retained_nodes) < len(shingle_sets) / 2
    )


def test_drop_near_duplicates_uses_inclusive_threshold_and_keeps_one_row(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    expected = [
        (1, make_text("a", 1000)),
        (3, make_text("b", 1000)),
        (4, make_text("b", 799)),
    ]
    expected += [
        (1, "other text under one id"),
        (None, "anonymous"),
        (6, None),
        (7, None),
    ]
    duplicates = [(2, make_text("a", 800)), expected[0], (None, make_text("b", 1001))]
    docs = corpus(spark, expected + duplicates)
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_corpus_returns_no_groups(spark):
    assert near_dedup.find_near_duplicate_groups(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("n_shared, error", [(80, 0.025), (95, 0.012), (100, 1e-9)])
def test_odd_sketches_estimate_high_similarities_precisely(n_shared, error):
    similarity = SimilaritySettings()
    sizes = [100, n_shared] * 300
    texts = [
        " ".join(f"{i // 2}-{j}" for j in range(size)) for i, size in enumerate(sizes)
    ]
    minhashes = sketches.compute_minhashes(
        *sketches.compute_shingle_sets(make_text_block(texts), 1), 512
    )
    bitmaps = sketches.compute_odd_sketches(minhashes, similarity.sketch_bits)
    estimates = similarity.estimate(
        np.diag(sketches.pairwise_hamming_distances(bitmaps[::2], bitmaps[1::2]))
    )
    assert np.sqrt(np.mean((estimates - n_shared / 100) ** 2)) < error
    assert (
        estimates.min() > similarity.min_estimate > 0.65
        and similarity.band_miss_chance < 1e-6
    )


@pytest.mark.parametrize("max_task_links", [25, 10_000])
def test_connected_components_on_path_star_and_pair_graphs(
    spark, monkeypatch, max_task_links
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", max_task_links)
    links = [(i, i + 1) for i in range(150)] + [(i, -1) for i in range(200, 300)]
    links += [(i, i + 1) for i in range(400, 440, 2)] * 2 + [(500, 500)]
    links_df = spark.createDataFrame(links, "left long, right long")
    actual = dict(components.connected_components(links_df).collect())
    expected = find_connected_components(
        {node for link in links for node in link}, links
    )
    assert actual.keys() == expected.keys()
    label_pairs = {(actual[node], expected[node]) for node in actual}
    assert len(label_pairs) == len(set(actual.values())) == len(set(expected.values()))
