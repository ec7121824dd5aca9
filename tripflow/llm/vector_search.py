"""Exact top-k search by inner product, as a Voronoi join (Lu, Shen, Chen and Ooi, 2012).

Queries and candidates are assigned to their nearest pivots. Per-cell summary statistics bound the
search range of each query group, and a candidate is routed only to the groups that may need it.
Each task multiplies one query group with one bounded slice of its candidates. Pruning works well
on clustered vectors. On uniformly distributed ones, this degrades to a blocked brute-force search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tripflow.llm import voronoi
from tripflow.llm.tasks import map_column_slices
from tripflow.llm.workspace import Workspace, keep
from tripflow.operators.joins import join_lookup
from tripflow.operators.ranking import top_k_per_group

_RESULT_SCHEMA = "query_id bigint, rank int, id bigint, score bigint"
_MAX_SCORE = 9 * 10**18
_SCORES_PER_PRODUCT = 1 << 21


@dataclass(frozen=True)
class SearchLimits:
    """Memory limits that do not affect results. Pivots are fitted on up to `sample_rows` rows."""

    sample_rows: int = 8_192
    pivots: int = 512
    queries_per_group: int = 16_384
    components_per_slice: int = 1 << 22


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or return null if any is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.dropna().where(forall("vector", lambda x: x.isNotNull()))


def _sample_vectors(
    candidates: DataFrame, row_count: int, max_rows: int
) -> pa.ListArray:
    """Sample up to `max_rows` vectors in hash order, prefiltering to avoid a full sort."""
    bucket = pmod(xxhash64("id"), lit(row_count))
    sample = (
        candidates.where(bucket < 2 * max_rows)
        .orderBy(xxhash64("id"))
        .limit(max_rows)
        .toArrow()
    )
    return (sample if len(sample) else candidates.limit(1).toArrow())[
        "vector"
    ].combine_chunks()


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    nearest_pivot = map_column_slices(
        lambda batch: voronoi.find_nearest_pivots(
            voronoi.as_matrix(batch, pivots.shape[1]), pivots
        ),
        "vector",
        "cell bigint, distance double, length double",
    )
    return vectors.withColumn("home", nearest_pivot).select(*vectors.columns, "home.*")


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top `k` scores. Earlier columns win ties."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining))
    )


def _compute_scores(
    left: np.ndarray, right: np.ndarray, right_as_doubles: np.ndarray
) -> np.ndarray:
    """Compute pairwise inner products, using doubles when they are exact.

    Doubles multiply much faster than integers, and are exact while all sums stay below 2 ** 53.
    """
    left_as_doubles = left.astype(np.float64)
    estimates = left_as_doubles @ right_as_doubles.T
    max_magnitude = max(right_as_doubles.max(), -right_as_doubles.min())
    if abs(left_as_doubles).sum(axis=1).max() * max_magnitude < 2**53:
        return estimates.astype(np.int64)
    limits = np.where(estimates > 0, _MAX_SCORE, -_MAX_SCORE)
    return np.where(abs(estimates) < _MAX_SCORE, left @ right.T, limits)


def _search_slice(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> pa.Table:
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    left, right = (
        voronoi.as_matrix(table["vector"].combine_chunks(), dimensions)
        for table in (queries, candidates)
    )
    right_as_doubles = right.astype(np.float64)

    results = [np.zeros((3, 0), np.int64)]
    batch_size = _SCORES_PER_PRODUCT // max(len(candidate_ids), 1) + 1
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, batch_size):
        scores = _compute_scores(
            left[start : start + batch_size], right, right_as_doubles
        )
        is_self_match = query_ids[start : start + batch_size, None] == candidate_ids
        scores[is_self_match] = np.iinfo(np.int64).min
        rows, columns = _top_k_indices(scores, min(k, len(candidate_ids)))
        top_matches = np.stack(
            [start + rows, candidate_ids[columns], scores[rows, columns]]
        )
        results.append(top_matches[:, ~is_self_match[rows, columns]])
    rows, top_ids, top_scores = np.concatenate(results, axis=1)
    query_keys = queries["query"].take(rows)
    return pa.table(
        {
            "query": query_keys,
            "query_id": query_ids[rows],
            "id": top_ids,
            "score": top_scores,
        }
    )


def _assign_query_groups(queries: DataFrame, routing: voronoi.RoutingPlan) -> DataFrame:
    offsets = routing.starts
    cell_ranges = pa.table(
        {"cell": routing.cells, "first": offsets[:-1], "size": np.diff(offsets)}
    )
    position = col("first") + pmod(xxhash64("query"), "size")
    return join_lookup(
        queries, queries.sparkSession.createDataFrame(cell_ranges), ["cell"]
    ).select(
        "query", "id", "vector", floor(position / routing.group_size).alias("group")
    )


def _search_groups(
    queries: DataFrame, routed: DataFrame, k: int, dimensions: int, slice_size: int
) -> DataFrame:
    """Search each group's candidates in slices, then merge the per-slice top-k results."""
    exploded = routed.select("id", "vector", "row", explode("groups").alias("group"))
    slice_counts = exploded.groupBy("group").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    candidates = join_lookup(exploded, slice_counts, ["group"]).select(
        "group", pmod(xxhash64("row"), "slices").alias("slice"), "id", "vector"
    )
    slice_id = explode(sequence(lit(0), col("slices") - 1))
    replicated_queries = join_lookup(queries, slice_counts, ["group"]).withColumn(
        "slice", slice_id
    )
    partial_results = (
        replicated_queries.groupBy("group", "slice")
        .cogroup(candidates.groupBy("group", "slice"))
        .applyInArrow(
            lambda left, right: _search_slice(left, right, k, dimensions),
            "query bigint, query_id bigint, id bigint, score bigint",
        )
    )
    top_matches = top_k_per_group(
        partial_results, ["query"], [desc("score"), col("id")], k
    )
    return top_matches.select("query_id", col("top_rank").alias("rank"), "id", "score")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `id` and `score`.

    Both inputs have `id` and `vector`, an integer array. Ties go to the smaller id, and candidates
    with the query's own id are excluded. Duplicate queries each get results, and duplicate
    candidates each get a rank. Shorter vectors are zero-padded. Rows with a null id, vector or
    component are dropped. Scores are clamped to [-9e18, 9e18].
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    metrics = dict(size=count("*"), dimensions=F.max(size("vector")))
    with Workspace(spark, "search") as workspace:
        keyed_queries = _filter_valid_vectors(queries).withColumn(
            "query", monotonically_increasing_id()
        )
        queries, query_stats = workspace.measure(keyed_queries, **metrics)
        candidates, candidate_stats = workspace.measure(
            _filter_valid_vectors(candidates), **metrics
        )
        if not query_stats["size"] or not candidate_stats["size"]:
            return spark.createDataFrame([], _RESULT_SCHEMA)

        dimensions = max(query_stats["dimensions"], candidate_stats["dimensions"], 1)
        sample = _sample_vectors(
            candidates, candidate_stats["size"], limits.sample_rows
        )
        max_pivots = min(limits.pivots, math.isqrt(candidate_stats["size"]))
        pivots = voronoi.fit_pivots(voronoi.as_matrix(sample, dimensions), max_pivots)

        queries = workspace.store(_assign_cells(queries, pivots))
        query_cells = queries.groupBy("cell").agg(
            count("*").alias("queries"), F.max("distance").alias("radius")
        )
        candidate_cells = _assign_cells(candidates, pivots).drop("vector")
        pivot_projection = col("length") * cos("distance")
        top_candidates = top_k_per_group(
            candidate_cells, ["cell"], [pivot_projection.desc(), col("id")], k + 1
        )

        # Split each side at least this many ways so that every core gets a task.
        min_splits = math.ceil(math.sqrt(spark.sparkContext.defaultParallelism))
        group_size = min(
            limits.queries_per_group, math.ceil(query_stats["size"] / min_splits)
        )
        slice_size = math.ceil(
            min(
                limits.components_per_slice / dimensions,
                candidate_stats["size"] / min_splits,
            )
        )
        routing = voronoi.plan_routing(
            pivots, query_cells.toArrow(), top_candidates.toArrow(), k, group_size
        )
        groups = map_column_slices(
            lambda batch: routing.groups_needing(voronoi.as_matrix(batch, dimensions)),
            "vector",
            "array<bigint>",
        )
        routed = candidates.withColumns(
            {"groups": groups, "row": monotonically_increasing_id()}
        )
        routed = workspace.store(routed.where(size("groups") > 0))
        grouped_queries = _assign_query_groups(queries, routing)
        return keep(
            _search_groups(grouped_queries, routed, k, dimensions, slice_size),
            "neighbours",
        )
