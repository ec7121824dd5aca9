"""Connected and strongly connected components.

Both use minimum label propagation, where a label is the 64-bit hash of a bigint id. The hash is
one-to-one on bigints, so labels never collide, and their pseudorandom order avoids worst-case
behaviour on chains of ascending ids.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from tripflow.graph.messages import STEPS_PER_SAVE, Network
from tripflow.graph.property_graph import (
    ENDPOINT_COLUMNS,
    symmetrise_edges,
    get_endpoint_ids,
    relabel_endpoints,
    reverse_edges,
    with_endpoint_values,
    drop_self_loops,
)
from tripflow.operators.joins import join_lookup
from tripflow.storage.scratch import materialize, materialize_with_metrics


def _get_non_loop_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    id_fields = vertices.schema["id"], edges.schema["src"], edges.schema["dst"]
    if any(field.dataType != LongType() for field in id_fields):
        raise TypeError(
            "Components need bigint vertex ids; number_vertices provides them"
        )
    return drop_self_loops(edges).select(*ENDPOINT_COLUMNS)


def assign_group_ids(labels: DataFrame, output_col: str) -> DataFrame:
    """Replace `label` with `output_col` (the group's minimum `id`) and `<output_col>_size`.

    `labels` is read twice, so it should be materialized.
    """
    groups = labels.groupBy("label").agg(
        F.min("id").alias(output_col), count("*").alias(f"{output_col}_size")
    )
    return join_lookup(labels, groups, ["label"]).drop("label")


def _remap_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each `label` with that id's `value` in `mapping`, or its own hash if unmatched."""
    joined = join_lookup(
        labels, mapping.withColumnRenamed("id", "label"), ["label"], "left"
    )
    return joined.select("id", coalesce("value", xxhash64("label")).alias("label"))


def label_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `id` with the `label` of its connected component, ignoring edge direction.

    Labels propagate for a few steps, then vertices with the same label are contracted into one
    and the process repeats on the smaller graph. Each level shortens every path severalfold, so
    the number of steps is logarithmic in the length of the longest chain.
    """
    remaining_edges = _get_non_loop_edges(vertices, edges)
    labels = vertices.select("id", col("id").alias("label"))
    while True:
        seeds = vertices.select("id", xxhash64("id").alias("value"))
        with Network(vertices, symmetrise_edges(remaining_edges)) as network:
            min_labels, converged = network.spread_minimum(
                seeds, most_steps=STEPS_PER_SAVE
            )
        labels = _remap_labels(labels, min_labels)
        if converged:
            break
        contracted_edges = drop_self_loops(
            relabel_endpoints(remaining_edges, min_labels, "value")
        ).distinct()
        remaining_edges, metrics = materialize_with_metrics(
            contracted_edges, "links", links=count("*")
        )
        if not metrics["links"]:
            break
        vertices = get_endpoint_ids(remaining_edges)
    return labels


def _split_off_components(edges: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Run one pass; return resolved components (`id`, `value`), remaining edges and their count.

    A vertex whose minimum upstream and downstream labels match belongs to that label's strongly
    connected component. All members of a component share both labels, so an edge whose endpoints
    differ in either label cannot be inside a component and is dropped.
    """
    directed_edges = edges.withColumn("forward", lit(True)).unionByName(
        reverse_edges(edges).withColumn("forward", lit(False))
    )
    seeds = get_endpoint_ids(edges).select(
        "id",
        explode(lit([True, False])).alias("forward"),
        xxhash64("id").alias("value"),
    )
    with Network(seeds, directed_edges, by=["forward"]) as network:
        min_labels, _ = network.spread_minimum(seeds)

    is_forward = col("forward")
    value = col("value")
    label_pair = struct(
        F.min(when(is_forward, value)).alias("upstream"),
        F.min(when(~is_forward, value)).alias("downstream"),
    )
    labels = min_labels.groupBy("id").agg(label_pair.alias("reach"))
    is_resolved = col("reach.upstream") == col("reach.downstream")
    unresolved_edges = with_endpoint_values(edges, labels.where(~is_resolved), "reach")
    same_label_edges = unresolved_edges.where(
        col("src_reach") == col("dst_reach")
    ).select(*ENDPOINT_COLUMNS)
    remaining_edges, metrics = materialize_with_metrics(
        same_label_edges, "links", links=count("*")
    )
    components = labels.where(is_resolved).select(
        "id", col("reach.upstream").alias("value")
    )
    return components, remaining_edges, metrics["links"]


def find_strongly_connected_components(
    vertices: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return `id`, strongly connected `component` (minimum member id) and `component_size`.

    Each pass resolves some components and splits the rest of the graph into subgraphs, which the
    next pass searches in parallel.
    """
    remaining_edges = _get_non_loop_edges(vertices, edges)
    component_dfs = []
    while True:
        components, remaining_edges, remaining_count = _split_off_components(
            remaining_edges
        )
        component_dfs.append(components)
        if not remaining_count:
            break
    initial_labels = vertices.select("id", col("id").alias("label"))
    labels = _remap_labels(initial_labels, reduce(DataFrame.unionByName, component_dfs))
    return assign_group_ids(materialize(labels, "labels"), "component")
