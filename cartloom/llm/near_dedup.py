"""Near-duplicate detection with MinHash LSH, verified by odd sketches and then full shingle sets.

Documents with identical shingle sets collapse into one node, and nodes that match on a band share
a bucket. Each bucket member is first compared only with the bucket's pivot (its most central
member), which connects a group of duplicates in linear time. If a bucket still spans multiple
connected components, members outside the largest are compared with all members. A candidate pair is
skipped only if it is already connected or provably below the similarity threshold. Large buckets
are hash-partitioned into cells, so a task holds at most one tile (a pair of cells) at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.llm.components import connected_components
from cartloom.llm.corpus import apply_dedup_decisions, row_key
from cartloom.llm.joins import count_and_broadcast_if_small, lookup_rows, join_groups
from cartloom.llm.pruning import filter_linkable_members
from cartloom.llm.sketches import SimilaritySettings, profile, signature
from cartloom.llm.verification import verified_links

# Target number of shingles per cell; each member counts as at least MIN_WEIGHT.
CELL_WEIGHT = 1 << 20
MIN_WEIGHT = 1 << 12
LOWEST_SIDE, HIGHEST_SIDE = -(2**63), 2**63 - 1


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if their word shingle sets meet the Jaccard similarity threshold. Each
    connected component is identified by its smallest id, and that document is kept. Null, empty
    and blank texts have no shingles and are never linked; long texts are not truncated. Null ids
    sort last, repeated rows get the same decision, and different texts with the same id are
    separate documents. Other columns are ignored, and empty input returns no rows.
    """
    return _verdicts(docs, similarity).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns."""
    return apply_dedup_decisions(docs, _verdicts(docs, similarity))


def _verdicts(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    signatures = texts.select(
        "row_key", signature(F.col("text"), similarity).alias("signature")
    )
    signatures = materialize(signatures.select("row_key", "signature.*"))
    nodes = materialize(_build_shingle_set_nodes(signatures))
    members = materialize(_get_bucket_members(nodes))

    candidate_keys = members.select("node", "row_key").distinct()
    # Deduplicate on the join key so each candidate's text is shuffled only once.
    candidates = lookup_rows(texts, candidate_keys, "row_key").dropDuplicates(
        ["row_key"]
    )
    profiles = candidates.select(
        "node", profile(F.col("text"), similarity).alias("profile")
    )
    profiles = materialize(profiles.select("node", "profile.*"))

    pivot_components = connected_components(
        verified_links(_assign_pivot_tiles(members), profiles, similarity)
    )
    assignments = _assign_unresolved_tiles(
        *_find_unresolved_buckets(members, pivot_components, profiles, similarity)
    )
    components = connected_components(
        verified_links(assignments, profiles, similarity).union(pivot_components)
    )

    representatives = materialize(_select_representatives(nodes, components))
    representative = F.coalesce("keeper", "row_key")
    return join_groups(
        signatures.drop("buckets"), representatives, "set_digest", "left"
    ).select(
        "row_key",
        "row_key.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == F.col("row_key")).alias("kept"),
    )


def _build_shingle_set_nodes(signatures: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with its minimum row key.

    Node ids are nondeterministic, so checkpoint the result to keep them stable.
    """
    shingle_sets = (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("group_size"),
            F.greatest(F.max("n_shingles"), F.lit(MIN_WEIGHT)).alias("weight"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    return shingle_sets.withColumn("node", F.monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical members."""
    memberships = nodes.select(
        "node", "row_key", "weight", F.explode("buckets").alias("bucket")
    )
    buckets = memberships.groupBy("bucket").agg(
        F.count("*").alias("group_size"),
        F.min("node").alias("first_node"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    distinct_buckets = (
        buckets.filter(F.col("group_size") > 1)
        .groupBy("group_size", "first_node", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = join_groups(
        memberships,
        materialize(distinct_buckets.select("bucket", "group_size")),
        "bucket",
    )
    return members.withColumnRenamed("group_size", "bucket_size")


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign nodes to tiles that each compare a pivot with one cell of its buckets' members.

    A bucket's pivot is the member with the largest total bucket size across all bands. Among edited
    copies this is the original, which they match even when too dissimilar to match each other.
    """
    centrality = F.sum("bucket_size").over(Window.partitionBy("node"))
    pivots = (
        members.select("bucket", "node", "weight", centrality.alias("company"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("company", "node"))["node"].alias("pivot"),
            F.sum("weight").alias("bucket_weight"),
            F.count("*").alias("group_size"),
        )
    )
    # Round up to a power of two so similarly sized buckets assign a pair to the same tile.
    n_cells = F.pow(2, F.ceil(F.log2(_n_cells(F.col("bucket_weight"))))).cast("long")
    tile = F.xxhash64("pivot", _cell(n_cells))
    pivot, node = F.col("pivot"), F.col("node")
    pair = F.array(
        _make_tile_assignment(tile, pivot, F.lit(LOWEST_SIDE), True),
        _make_tile_assignment(tile, node, node, False),
    )
    members_with_pivot = join_groups(members, materialize(pivots), "bucket")
    return members_with_pivot.filter(node != pivot).select(F.inline(pair)).distinct()


def _find_unresolved_buckets(
    members: DataFrame,
    components: DataFrame,
    profiles: DataFrame,
    similarity: SimilaritySettings,
) -> tuple[DataFrame, DataFrame]:
    """Return members labelled by component, and the buckets whose components may still merge.

    A bucket with a single probe cell takes linear time. Buckets with more are pruned first.
    """
    labelled = members.join(
        count_and_broadcast_if_small(components), "node", "left"
    ).select(
        "bucket", "node", "weight", F.coalesce("component", "node").alias("component")
    )
    buckets = _find_multi_component_buckets(labelled)
    needs_pruning = F.col("probe_cells") > 1
    if buckets.filter(needs_pruning).isEmpty():
        return labelled, buckets
    unresolved = join_groups(labelled, buckets, "bucket")
    to_prune, others = (
        unresolved.filter(c).select(labelled.columns)
        for c in (needs_pruning, ~needs_pruning)
    )
    remaining = materialize(
        others.union(
            filter_linkable_members(to_prune, profiles, similarity.min_percent)
        )
    )
    return remaining, _find_multi_component_buckets(remaining)


def _find_multi_component_buckets(labelled: DataFrame) -> DataFrame:
    """Return multi-component buckets with their heaviest component and cell counts."""
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_nodes")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("n_nodes").alias("group_size"),
        F.max(F.struct("weight", "component"))["component"].alias("heaviest"),
        _n_cells(F.sum("weight") - F.max("weight")).alias("probe_cells"),
        _n_cells(F.sum("weight")).alias("member_cells"),
    )
    return materialize(buckets.filter(F.col("probe_cells") > 0))


def _assign_unresolved_tiles(labelled: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign tiles comparing members outside a bucket's heaviest component with all its members."""
    node = F.col("node")
    n_probe_cells = F.col("probe_cells")
    n_member_cells = F.col("member_cells")
    side = F.when(_is_outside_heaviest_component(), F.col("component")).otherwise(
        HIGHEST_SIDE
    )
    member_assignments = F.transform(
        F.sequence(F.lit(0), n_probe_cells - 1),
        lambda cell: _make_tile_assignment(
            F.xxhash64("bucket", cell, _cell(n_member_cells)), node, side, False
        ),
    )
    probe_assignments = F.transform(
        F.sequence(F.lit(0), n_member_cells - 1),
        lambda cell: _make_tile_assignment(
            F.xxhash64("bucket", _cell(n_probe_cells), cell), node, side, True
        ),
    )
    assignments = F.when(
        _is_outside_heaviest_component(),
        F.concat(member_assignments, probe_assignments),
    ).otherwise(member_assignments)
    return _pool_bucket_members(labelled, buckets).select(F.inline(assignments))


def _pool_bucket_members(labelled: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return bucket members, pooling buckets with the same heaviest component when worthwhile.

    A cluster of near-duplicates shares a bucket in most bands and would be compared again in each;
    pooling compares it once. However, the many small buckets along a chain of similar texts barely
    overlap, so buckets are pooled only if that does not increase the number of tile assignments.
    """
    n_probe_cells = F.col("probe_cells")
    n_member_cells = F.col("member_cells")
    distinct_members = materialize(
        join_groups(labelled, buckets, "bucket")
        .groupBy("heaviest", "node", "weight", "component")
        .agg(
            F.sum(
                n_probe_cells
                + F.when(_is_outside_heaviest_component(), n_member_cells).otherwise(0)
            ).alias("n_seats")
        )
    )
    pools = distinct_members.groupBy("heaviest").agg(
        F.count("*").alias("group_size"),
        F.count_if(_is_outside_heaviest_component()).alias("n_outside"),
        F.sum("n_seats").alias("unpooled_seats"),
        _n_cells(
            F.sum(F.when(_is_outside_heaviest_component(), F.col("weight")))
        ).alias("probe_cells"),
        _n_cells(F.sum("weight")).alias("member_cells"),
    )
    n_pooled_assignments = (
        F.col("group_size") * n_probe_cells + F.col("n_outside") * n_member_cells
    )
    pools = materialize(pools.filter(n_pooled_assignments <= F.col("unpooled_seats")))

    pool_flags = pools.select("heaviest", "group_size", F.lit(True).alias("is_pooled"))
    flagged_buckets = join_groups(
        buckets.withColumnRenamed("group_size", "size"), pool_flags, "heaviest", "left"
    )
    unpooled_buckets = flagged_buckets.filter(F.isnull("is_pooled")).withColumn(
        "group_size", F.col("size")
    )
    columns = [*labelled.columns, "heaviest", "probe_cells", "member_cells"]
    pooled_members = join_groups(distinct_members, pools, "heaviest").withColumn(
        "bucket", F.col("heaviest")
    )
    unpooled_members = join_groups(labelled, materialize(unpooled_buckets), "bucket")
    return pooled_members.select(columns).union(unpooled_members.select(columns))


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Select the row to keep for each shingle set that is linked or occurs more than once."""
    linked = nodes.select("node", "row_key").join(
        count_and_broadcast_if_small(components), "node"
    )
    representatives = linked.groupBy("component").agg(
        F.min("row_key").alias("keeper"), F.count("*").alias("group_size")
    )
    node_representatives = join_groups(
        linked, materialize(representatives), "component"
    ).select("node", "keeper")
    return (
        nodes.join(node_representatives, "node", "left")
        .filter(F.isnotnull("keeper") | (F.col("group_size") > 1))
        .select(
            "set_digest", "group_size", F.coalesce("keeper", "row_key").alias("keeper")
        )
    )


def _is_outside_heaviest_component() -> Column:
    return F.col("component") != F.col("heaviest")


def _n_cells(weight: Column) -> Column:
    return F.ceil(weight / CELL_WEIGHT)


def _cell(n_cells: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_cells)


def _make_tile_assignment(
    tile: Column, node: Column, side: Column, is_probe: bool
) -> Column:
    return F.struct(
        tile.alias("tile"),
        node.alias("node"),
        side.alias("side"),
        F.lit(is_probe).alias("probe"),
    )
