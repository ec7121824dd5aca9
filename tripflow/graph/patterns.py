"""Motif finding for two-hop paths and directed triangles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    least,
    min_by,
    struct,
)

from tripflow.graph.property_graph import (
    ENDPOINT_COLUMNS,
    with_endpoint_values,
    drop_self_loops,
)
from tripflow.operators.joins import join_lookup
from tripflow.storage.scratch import materialize


def count_three_cycles(edges: DataFrame) -> DataFrame:
    """Return `id` and `cycle_count` for each vertex on a directed cycle of three distinct vertices.

    Vertices are ranked by degree, and adjacency lists hold only higher-ranked neighbours. With m
    edges, no list is longer than sqrt(2m), and hubs have the shortest. Each cycle is found once,
    at the edge opposite its highest-ranked vertex, by intersecting the lists of that edge's
    endpoints. This avoids enumerating neighbour pairs without having to exclude hubs.
    """
    edges = drop_self_loops(edges).select(*ENDPOINT_COLUMNS)
    degrees = (
        edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id"))
        .groupBy("id")
        .agg(count("*").alias("degree"))
    )
    with_degrees = with_endpoint_values(edges, degrees, "degree")
    src_rank, dst_rank = (
        struct(col(f"{endpoint}_degree").alias("degree"), col(endpoint).alias("id"))
        for endpoint in ENDPOINT_COLUMNS
    )
    edges = materialize(
        with_degrees.select(*ENDPOINT_COLUMNS, (src_rank < dst_rank).alias("rises")),
        "ranked-links",
    )

    dst_ranks_higher = col("rises")
    successors = (
        edges.where(dst_ranks_higher)
        .groupBy(col("src").alias("id"))
        .agg(collect_list("dst"))
    )
    predecessors = (
        edges.where(~dst_ranks_higher)
        .groupBy(col("dst").alias("id"))
        .agg(collect_list("src"))
    )
    with_predecessors = join_lookup(edges, predecessors.toDF("src", "before"), ["src"])
    with_neighbours = join_lookup(
        with_predecessors, successors.toDF("dst", "after"), ["dst"]
    )
    cycles = with_neighbours.select(
        *ENDPOINT_COLUMNS, explode(array_intersect("before", "after")).alias("top")
    )
    return (
        cycles.select(explode(array(*ENDPOINT_COLUMNS, "top")).alias("id"))
        .groupBy("id")
        .agg(count("*").alias("cycle_count"))
    )


def find_two_hop_pairs(edges: DataFrame) -> DataFrame:
    """Return vertex pairs (`a_id`, `c_id`) connected by a two-hop path but no direct edge.

    `best_via` is the intermediate vertex with the highest bottleneck weight (the smaller of its
    two edge weights), with ties broken by smallest id. The output can contain every vertex pair,
    so this suits graphs with a fixed vertex set, such as zones, where the cost is bounded
    regardless of the number of raw edges.
    """
    edges = drop_self_loops(edges).select(*ENDPOINT_COLUMNS, "weight")
    bottleneck_weight = least("first_weight", "second_weight")
    return (
        edges.toDF("a_id", "via", "first_weight")
        .join(edges.toDF("via", "c_id", "second_weight"), "via")
        .where(col("a_id") != col("c_id"))
        .join(
            edges.select(*ENDPOINT_COLUMNS).toDF("a_id", "c_id"),
            ["a_id", "c_id"],
            "left_anti",
        )
        .groupBy("a_id", "c_id")
        .agg(
            count("*").alias("via_count"),
            min_by("via", struct(-bottleneck_weight, "via")).alias("best_via"),
            F.max(bottleneck_weight).alias("best_strength"),
        )
    )
