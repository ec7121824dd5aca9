"""Test the Voronoi join against a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents
from tests.support import collect_sorted_rows, table
from tripflow.llm import voronoi
from tripflow.llm.vector_search import SearchLimits, quantise, top_inner_products

SMALL_LIMITS = SearchLimits(
    sample_rows=200, pivots=12, queries_per_group=7, components_per_slice=400
)


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-min(sum(a * b for a, b in zip(query, vector)), 9 * 10**18), vector_id)
            for vector_id, vector in candidates
            if vector_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vector_id, -neg_score)
            for rank, (neg_score, vector_id) in top_k
        ]
    return sorted(results)


def search(spark, queries, candidates, k):
    def make_vector_df(rows):
        return documents(spark, rows, "id bigint, vector array<long>").withColumn(
            "cell", lit(0)
        )

    return collect_sorted_rows(
        top_inner_products(
            make_vector_df(queries), make_vector_df(candidates), k, SMALL_LIMITS
        )
    )


def clusters(count):
    rng = np.random.default_rng(1)
    return 100 * np.eye(8, dtype=int)[rng.integers(0, 8, count)] + rng.integers(
        -3, 4, (count, 8)
    )


def generate_varied_norm_clusters(count):
    """Generate clustered vectors whose norms vary 4x, with an extreme outlier as the last one."""
    vectors = clusters(count) * np.random.default_rng(3).integers(1, 5, (count, 1))
    vectors[-1] *= 1_000
    return vectors


def build_routing(queries, candidates, pivots, k):
    """Return a routing plan with one group per query, and each query's Voronoi cell."""

    def assign_cells(vectors):
        return pa.Table.from_struct_array(voronoi.find_nearest_pivots(vectors, pivots))

    cell_stats = (
        assign_cells(queries)
        .group_by("cell")
        .aggregate([("cell", "count"), ("distance", "max")])
    )
    cell_stats = cell_stats.rename_columns(
        {"cell_count": "queries", "distance_max": "radius"}
    )
    candidate_cells = assign_cells(candidates).append_column(
        "id", pa.array(range(len(candidates)))
    )
    return (
        voronoi.plan_routing(pivots, cell_stats, candidate_cells, k, 1),
        assign_cells(queries)["cell"].to_pylist(),
    )


@pytest.mark.parametrize(
    "vectors",
    [
        clusters(600).tolist(),
        [[0] * 8, *generate_varied_norm_clusters(600).tolist()],
        np.random.default_rng(2).integers(-2, 3, (400, 5)).tolist()
        + [[2, 2, 0, 0, 1]] * 200,
    ],
    ids=["clusters", "uneven lengths", "ties and a hot vector"],
)
def test_results_match_brute_force(spark, vectors):
    rows = list(enumerate(vectors))
    assert search(spark, rows[::10], rows, 5) == brute_force_top_k(rows[::10], rows, 5)


def test_search_handles_edge_case_vectors(spark):
    large_rows = [(6, [2**31, 1]), (7, [2**31, 2]), (8, [2**31, 3]), (9, [2**40])]
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (3, [5]),
        (4, [-1, 2, 7]),
        (4, [9, 9]),
        *large_rows,
    ]
    rows = [*valid_rows, (None, [1, 1]), (10, None), (11, [1, None])]
    assert search(spark, rows, rows, 20) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_row = [(1, [1, 2])]
    for queries, candidates in (
        ([], single_row),
        (single_row, []),
        (single_row, single_row),
    ):
        assert search(spark, queries, candidates, 3) == []


def test_clustered_candidates_are_routed_only_to_nearby_groups():
    points, pivots = clusters(2_000), np.eye(8)
    assignments = pa.Table.from_struct_array(
        voronoi.find_nearest_pivots(points, pivots)
    )
    query_cells = pa.table({"cell": range(8), "queries": [10] * 8, "radius": [0.1] * 8})
    candidate_cells = assignments.append_column("id", pa.array(range(2_000)))
    routing = voronoi.plan_routing(
        pivots, query_cells, candidate_cells, k=5, group_size=10
    )
    assert max(routing.groups_needing(points).value_lengths().to_pylist()) == 1


def test_pruning_stays_effective_with_varied_norms():
    vectors = generate_varied_norm_clusters(2_000)
    routing, cells = build_routing(vectors[::20], vectors, np.eye(8), k=5)
    assert len(routing.groups_needing(vectors).values) < len(cells) * len(vectors) / 20


def test_bounds_never_prune_top_k_neighbours_or_ties():
    rng = np.random.default_rng(4)
    for _ in range(200):
        queries, candidates = rng.integers(-4, 5, (2, 30, rng.integers(1, 4)))
        pivots = voronoi.fit_pivots(candidates, rng.integers(1, 12))
        routing, cells = build_routing(queries, candidates, pivots, k=2)
        target_groups = routing.groups_needing(candidates).to_pylist()
        for scores, cell in zip(queries @ candidates.T, cells):
            group = routing.starts[list(routing.cells).index(cell)]
            assert all(
                group in target_groups[n]
                for n in np.flatnonzero(scores >= np.sort(scores)[-3])
            )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.99, -0.01, 0.0], [math.nan], [-math.inf, 1.0], [None], None]
    df = table(spark, "id bigint, vector array<float>", list(enumerate(vectors)))
    actual = [
        vector for _, vector in collect_sorted_rows(df, "id", quantise("vector", 64))
    ]
    assert actual == [[63, -1, 0], None, None, None, None]
