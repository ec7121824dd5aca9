"""Parallel multi-start community search for graphs of bounded size.

Greedy moves get stuck in local optima where a community must be split or several boundaries must
shift together. Each trial therefore runs an iterated local search: it repeatedly perturbs a few
neighbouring communities, re-optimises, and accepts the result unless modularity decreases.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, max_by

from tripflow.graph.property_graph import ENDPOINT_COLUMNS
from tripflow.storage.shipping import ship_library

# Each task holds a few square matrices of up to this many rows in memory.
MOST_VERTICES = 512
STARTS = 8
# Stop a trial after this many consecutive attempts without improvement.
PATIENCE = 100

_ROUNDING = 1e-12


def _optimise_modularity(
    modularity_matrix: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move single vertices, then whole communities, until neither improves modularity.

    `modularity_matrix[a, b]` is the modularity gain when a and b share a community.
    """
    vertices = np.arange(len(labels))
    labels = labels.copy()
    modularity_matrix = modularity_matrix - np.diag(modularity_matrix.diagonal())
    scores = np.zeros_like(modularity_matrix)
    for vertex in vertices:
        scores[labels[vertex]] += modularity_matrix[vertex]
    while len(
        candidates := np.flatnonzero(
            scores.max(axis=0) > scores[labels, vertices] + _ROUNDING
        )
    ):
        for vertex in rng.permutation(candidates):
            current = labels[vertex]
            target = scores[:, vertex].argmax()
            if scores[target, vertex] > scores[current, vertex] + _ROUNDING:
                scores[current] -= modularity_matrix[vertex]
                scores[target] += modularity_matrix[vertex]
                labels[vertex] = target

    unique_labels, labels = np.unique(labels, return_inverse=True)
    if len(unique_labels) == len(labels):
        return labels
    community_matrix = scores[unique_labels] @ np.eye(len(unique_labels))[labels]
    merged = _optimise_modularity(
        community_matrix, rng.permutation(len(unique_labels)), rng
    )
    return (
        labels
        if merged.max() + 1 == len(unique_labels)
        else _optimise_modularity(modularity_matrix, merged[labels], rng)
    )


def _search_best_partition(
    weights: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    degrees = weights.sum(axis=0)
    num_vertices = len(weights)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()
    best_labels = np.arange(num_vertices)
    best_score = -np.inf
    failed_attempts = 0
    while failed_attempts < PATIENCE:
        perturb_mask = best_labels == best_labels[rng.integers(num_vertices)]
        for _ in range(rng.integers(3)):
            if len(
                neighbours := np.flatnonzero(
                    weights[perturb_mask].any(axis=0) & ~perturb_mask
                )
            ):
                perturb_mask |= best_labels == best_labels[rng.choice(neighbours)]
        unused_labels = rng.permutation(
            np.setdiff1d(np.arange(num_vertices), best_labels[~perturb_mask])
        )
        labels = best_labels.copy()
        labels[perturb_mask] = rng.choice(
            unused_labels[: rng.choice([2, 3, 4, num_vertices])], perturb_mask.sum()
        )
        labels = _optimise_modularity(modularity_matrix, labels, rng)
        score = modularity_matrix[labels[:, None] == labels].sum()
        failed_attempts = 0 if score > best_score + _ROUNDING else failed_attempts + 1
        if score >= best_score - _ROUNDING:
            best_labels = labels
            best_score = max(score, best_score)
    return best_labels, best_score


def _run_search_trial(ties: pa.Table) -> pa.Table:
    ids = ties["src"].unique().sort()
    src, dst = (
        np.searchsorted(ids.to_numpy(False), ties[endpoint].to_numpy())
        for endpoint in ENDPOINT_COLUMNS
    )
    weights = np.zeros((len(ids), len(ids)))
    np.add.at(weights, (src, dst), ties["weight"].to_numpy())
    seed = ties["start"][0].as_py()
    labels, score = _search_best_partition(weights, np.random.default_rng(seed))
    _, first_indices, labels = np.unique(labels, return_index=True, return_inverse=True)
    ranking_key = pa.repeat(
        pa.scalar({"score": round(score, 12), "start": seed}), len(ids)
    )
    return pa.table(
        {"id": ids, "community": ids.take(first_indices[labels]), "merit": ranking_key}
    )


def search_communities(ties: DataFrame) -> DataFrame:
    """Return each `id` with its `community` from the trial with the highest modularity.

    `ties` must contain symmetrised, weighted edges between at most `MOST_VERTICES` vertices.
    """
    ship_library(ties.sparkSession)
    id_type = ties.schema["src"].dataType.simpleString()
    output_schema = (
        f"id {id_type}, community {id_type}, merit struct<score: double, start: bigint>"
    )
    return (
        ties.withColumn("start", explode(lit(list(range(STARTS)))))
        .repartitionById(STARTS, "start")
        .groupBy("start")
        .applyInArrow(_run_search_trial, output_schema)
        .groupBy("id")
        .agg(max_by("community", "merit").alias("community"))
    )
