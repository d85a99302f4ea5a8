"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.llm.arrays import find_roots
from cartloom.llm.joins import join_groups

MAX_TASK_LINKS = 500_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in an edge list (``left``, ``right``).

    Each round merges every node into whichever of itself and its neighbours has the smallest hash.
    This contracts the graph by a constant factor on average, regardless of topology. Once at most
    ``MAX_TASK_LINKS`` edges remain, a single task resolves them. The result is materialized.
    """
    edges = materialize(edges.select("left", "right"))
    if edges.count() <= MAX_TASK_LINKS:
        return materialize(
            edges.coalesce(1).mapInArrow(_resolve_roots, "node long, component long")
        )

    adjacency = edges.union(edges.select("right", "left")).toDF("node", "neighbour")
    priorities = [
        F.struct(F.xxhash64(c, F.lit(depth)), F.col(c).alias("id"))
        for c in adjacency.columns
    ]
    merge_mapping = materialize(
        adjacency.groupBy("node").agg(
            F.min(F.least(*priorities))["id"].alias("target"),
            F.count("*").alias("group_size"),
        )
    )
    for endpoint in ("left", "right"):
        joined = join_groups(
            edges, merge_mapping.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.withColumn(endpoint, F.col("target")).select("left", "right")
    contracted = edges.filter(F.col("left") != F.col("right")).select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )

    target_components = connected_components(contracted.distinct(), depth + 1).toDF(
        "target", "component"
    )
    targets = (
        merge_mapping.groupBy("target")
        .agg(F.count("*").alias("group_size"))
        .join(target_components, "target")
    )
    labelled = join_groups(
        merge_mapping.drop("group_size"), materialize(targets), "target", "left"
    )
    component = F.coalesce("component", "target").alias("component")
    return materialize(labelled.select("node", component))


def _resolve_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        roots = find_roots(roots)
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
