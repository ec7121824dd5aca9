"""Directed shortest paths of any length, computed by searching backwards from the targets.

`targets` holds vertex ids in `id`. Its other columns identify independent searches, which all run
in the same queries. Each search finds the path from every vertex to its nearest target. Vertices
that cannot reach a target are omitted from the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from tripflow.graph.messages import Network
from tripflow.graph.property_graph import (
    ENDPOINT_COLUMNS,
    reverse_edges,
    drop_self_loops,
)
from tripflow.operators.joins import join_lookup

# If a search has not converged after this many steps, shorten all chains 2**4-fold and resume.
# Six such rewrites cover chains of 16 million edges, and the last search runs to convergence.
_STEPS_PER_SEARCH = (21, 21, 21, 21, 21, 21, math.inf)
_POINTER_JUMPING_ROUNDS = 4

# A shortcut edge represents a walk. These columns hold its second and second-to-last vertices.
_INNER_ENDPOINT_COLUMNS = ("after_src", "before_dst")


def _shortcut_chains(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Extend each edge that ends at a chain vertex along the next edge, summing their costs.

    A chain vertex is a non-target vertex with one outgoing edge, apart from an optional back edge.
    A shortest path never backtracks, so it must follow that edge. Distances are preserved, and
    each chain, one-way or two-way, takes half as many steps to traverse.
    """
    cost_fields = [
        field
        for field in edges.schema
        if field.name not in (*ENDPOINT_COLUMNS, *_INNER_ENDPOINT_COLUMNS)
    ]
    edge = struct(*edges.columns)
    chain_vertices = (
        edges.groupBy(col("src").alias("id"))
        .agg(
            count("*").alias("ways"),
            F.min(edge).alias("one"),
            F.max(edge).alias("other"),
        )
        .where(col("ways") <= 2)
        .join(targets.select("id"), "id", "left_anti")
    )
    first_edge = col("one")
    second_edge = col("other")
    predecessor = col("before_dst")
    next_edge = when(
        (col("ways") == 1) | (second_edge["after_src"] == predecessor), first_edge
    )
    next_edge = next_edge.when(first_edge["after_src"] == predecessor, second_edge)
    dst_columns = (
        coalesce(next_edge[name], name).alias(name) for name in ("dst", "before_dst")
    )
    total_costs = (
        coalesce(col(c.name) + next_edge[c.name], c.name).cast(c.dataType).alias(c.name)
        for c in cost_fields
    )
    joined = join_lookup(
        edges, chain_vertices.withColumnRenamed("id", "dst"), ["dst"], "left"
    )
    return drop_self_loops(
        joined.select("src", "after_src", *dst_columns, *total_costs)
    )


def _search_shortest_paths(
    vertices: DataFrame,
    edges: DataFrame,
    targets: DataFrame,
    initial_cost: Column,
    next_cost: Column,
) -> DataFrame:
    """Return each vertex's minimum `value` per search. `next_cost` may use edge costs and `hops`."""
    distances = targets.withColumn("value", initial_cost)
    edges = drop_self_loops(edges).withColumns(
        {"hops": lit(1), "after_src": col("dst"), "before_dst": col("src")}
    )
    for max_steps in _STEPS_PER_SEARCH:
        with Network(
            vertices, reverse_edges(edges.drop(*_INNER_ENDPOINT_COLUMNS))
        ) as network:
            distances, converged = network.spread_minimum(
                distances, next_cost, max_steps
            )
        if converged:
            break
        for _ in range(_POINTER_JUMPING_ROUNDS):
            edges, _ = network.loop.save("links", _shortcut_chains(edges, targets))
    return distances.select(*targets.columns, "value")


def compute_hop_distances(
    vertices: DataFrame, edges: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each `id` with the hop `distance` to its nearest target."""
    next_cost = col("value") + col("hops")
    distances = _search_shortest_paths(
        vertices, edges.select(*ENDPOINT_COLUMNS), targets, lit(0), next_cost
    )
    return distances.withColumnRenamed("value", "distance")


def compute_shortest_path_lengths(
    vertices: DataFrame, edges: DataFrame, targets: DataFrame
) -> DataFrame:
    """Like `compute_hop_distances`, but weighted by a non-negative decimal edge `length`.

    Returns the exact minimum total `length`, and the fewest `hops` among paths of that length.
    """
    length_type = f"decimal(30,{edges.schema['length'].dataType.scale})"

    def build_cost(length: Column, hops: Column) -> Column:
        return struct(length.cast(length_type).alias("length"), hops.alias("hops"))

    next_cost = build_cost(
        col("value.length") + col("length"), col("value.hops") + col("hops")
    )
    edges = edges.select(*ENDPOINT_COLUMNS, col("length").cast(length_type))
    distances = _search_shortest_paths(
        vertices, edges, targets, build_cost(lit(0), lit(0)), next_cost
    )
    return distances.select(*targets.columns, "value.*")


def compute_landmark_distances(
    vertices: DataFrame, edges: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Return `id`, `landmark` and hop `distance` for each vertex and landmark it can reach."""
    return compute_hop_distances(
        vertices, edges, landmarks.select("id", col("id").alias("landmark"))
    )


def with_distance_map(
    vertices: DataFrame, edges: DataFrame, landmarks: Sequence[int]
) -> DataFrame:
    """Add `distances` to every vertex: a map from each reachable landmark to its hop count."""
    distances = compute_landmark_distances(
        vertices, edges, vertices.where(col("id").isin(*landmarks))
    )
    entries = sort_array(collect_list(struct("landmark", "distance")))
    distance_maps = distances.groupBy("id").agg(
        map_from_entries(entries).alias("distances")
    )
    with_maps = vertices.join(distance_maps, "id", "left")
    return with_maps.withColumn("distances", coalesce("distances", create_map()))
