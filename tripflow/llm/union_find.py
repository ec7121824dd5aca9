"""Union-find over edges between bigint nodes, within a task and across tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from tripflow.llm.ragged import mix64
from tripflow.llm.workspace import Workspace
from tripflow.operators.joins import join_lookup
from tripflow.storage.shipping import ship_library

EDGES_PER_TASK = 500_000


def find_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the root of each node's component.

    The root is the node with the smallest hash, which avoids worst-case behaviour on a chain of
    ascending ids.
    """
    endpoints = np.concatenate([left, right])
    _, first_indices, inverse = np.unique(
        mix64(endpoints.view(np.uint64)), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    edges = inverse.reshape(2, len(left))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parents]


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, roots = find_roots(edges["left"].to_numpy(), edges["right"].to_numpy())
        root_hashes = (mix64(roots.view(np.uint64)) >> 1).view(np.int64)
        yield pa.record_batch({"node": nodes, "root": roots, "seniority": root_hashes})


def find_connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` of the edges (`left`, `right`) with the `root` of its component.

    Each task runs union-find on a bounded partition of the edges. A node assigned different roots
    in different tasks adds edges between those roots, and that smaller graph is solved recursively.
    Edges are partitioned by both endpoints, so a high-degree node is spread over all tasks.
    """
    ship_library(edges.sparkSession)
    edges, edge_count = workspace.store_and_count(edges)
    num_tasks = math.ceil(edge_count / edges_per_task)
    partitioned = (
        edges.repartition(num_tasks, "left", "right")
        if num_tasks > 1
        else edges.coalesce(1)
    )
    schema = "node bigint, root bigint, seniority bigint"
    forest = workspace.store(partitioned.mapInArrow(_merge_partition, schema))
    if num_tasks <= 1:
        return forest.drop("seniority")

    parents = workspace.store(
        forest.groupBy("node").agg(min_by("root", "seniority").alias("parent"))
    )
    root_edges = (
        join_lookup(forest, parents, ["node"])
        .where(col("root") != col("parent"))
        .select(col("root").alias("left"), col("parent").alias("right"))
        .distinct()
    )
    root_components = find_connected_components(root_edges, workspace, edges_per_task)
    resolved = join_lookup(
        parents, root_components.withColumnRenamed("node", "parent"), ["parent"], "left"
    )
    return workspace.store(
        resolved.select("node", coalesce("root", "parent").alias("root"))
    )
