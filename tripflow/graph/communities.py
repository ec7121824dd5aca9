"""Community detection using the Louvain method (Blondel et al., 2008).

Vertices move to the neighbouring community with the largest modularity gain. When no move improves
modularity, each community is contracted into one vertex and the process repeats. Once the graph is
small enough, a more thorough multi-start search takes over. A final pass refines the assignments of
the original vertices. Edges are symmetrised, so a self-loop adds two to its vertex's degree.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripflow.graph import community_search
from tripflow.graph.components import assign_group_ids
from tripflow.graph.loops import IterationContext
from tripflow.graph.property_graph import (
    ENDPOINT_COLUMNS,
    symmetrise_edges,
    relabel_endpoints,
    with_endpoint_values,
)
from tripflow.operators.joins import join_lookup

# Modularity changes below this threshold may be floating-point error.
_EPSILON = 1e-12


def modularity(assignments: DataFrame, edges: DataFrame, column: str) -> float:
    """Compute the modularity of grouping vertices by `column`, treating nulls as one group."""
    labelled_edges = with_endpoint_values(symmetrise_edges(edges), assignments, column)
    internal_weight = when(
        col(f"src_{column}").eqNullSafe(col(f"dst_{column}")), col("weight")
    )
    group_stats = labelled_edges.groupBy(f"src_{column}").agg(
        F.sum(internal_weight.otherwise(0)).alias("inside"),
        F.sum("weight").alias("degree"),
    )
    total_degree = F.sum("degree")
    score = F.sum("inside") / total_degree - F.sum(F.pow("degree", 2)) / F.pow(
        total_degree, 2
    )
    return group_stats.agg(score).first()[0] or 0.0


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("src").alias("id")).agg(F.sum("weight").alias("degree"))


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, total_degree: int
) -> DataFrame:
    """Add each vertex's modularity `share`, best community (`move_to`) and `gain` from moving."""
    dst_communities = assignments.select(
        col("id").alias("dst"), col("community").alias("target")
    )
    self_loops = assignments.select(
        col("id").alias("src"), col("id").alias("dst"), lit(0)
    )
    weight = col("weight")
    community_weights = (
        join_lookup(
            edges.select("src", "dst", "weight").union(self_loops),
            dst_communities,
            ["dst"],
        )
        .groupBy(col("src").alias("id"), "target")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(when(col("src") != col("dst"), weight).otherwise(0)).alias("pull"),
        )
    )
    community_degrees = assignments.groupBy(col("community").alias("target")).agg(
        F.sum("degree").alias("size")
    )
    candidates = join_lookup(
        join_lookup(community_weights, community_degrees, ["target"]),
        assignments,
        ["id"],
    )

    is_current = col("target") == col("community")
    degree_share = col("degree") / total_degree
    other_members_degree = col("size") - when(is_current, col("degree")).otherwise(0)
    score = (col("pull") - degree_share * other_members_degree) / total_degree
    return candidates.groupBy(*assignments.columns).agg(
        F.sum(
            when(is_current, (weight - degree_share * col("size")) / total_degree)
        ).alias("share"),
        max_by("target", struct(score, is_current, "target")).alias("move_to"),
        (F.max(score) - F.max(when(is_current, score))).alias("gain"),
    )


def _move_vertices(
    loop: IterationContext, edges: DataFrame, assignments: DataFrame, total_degree: int
) -> DataFrame:
    """Update `assignments` (`id`, `degree`, `community`) until no single move improves modularity.

    Vertices move simultaneously, so two could swap communities indefinitely. To prevent this, each
    step ranks the communities randomly and only allows moves to a lower-ranked one. A step with no
    gain is rolled back and retried with half as many moving vertices. Moving a single vertex always
    improves modularity, which guarantees termination.
    """
    current = col("community")
    target = col("move_to")
    previous = col("kept")
    has_gain = col("gain") > _EPSILON
    metric_exprs = {"modularity": F.sum("share"), "willing": count_if(has_gain)}
    assignments = assignments.withColumn("kept", current)
    best_score = -1.0
    num_buckets = 1
    has_moved = False
    for step in count():
        proposals, metrics = loop.save(
            "moves", _propose_moves(edges, assignments, total_degree), **metric_exprs
        )
        if has_moved and metrics["modularity"] <= best_score + _EPSILON:
            assignments = proposals.select(
                "id", "degree", previous.alias("community"), previous
            )
            num_buckets, has_moved = 2 * num_buckets, False
            continue
        if not metrics["willing"]:
            return proposals.select("id", "degree", "community")
        num_buckets = max(
            1,
            min(
                num_buckets // 2 if has_moved else num_buckets, metrics["willing"] // 2
            ),
        )
        target_ranks_lower = xxhash64(lit(step), target) < xxhash64(lit(step), current)
        is_sampled = pmod(xxhash64("id", lit(step)), num_buckets) == 0
        new_community = when(
            has_gain & target_ranks_lower & is_sampled, target
        ).otherwise(current)
        assignments = proposals.select(
            "id", "degree", new_community.alias("community"), current.alias("kept")
        )
        best_score = metrics["modularity"]
        has_moved = True


def find_communities(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `id`, `community` (minimum member id) and `degree`; isolated vertices are singletons."""
    loop = IterationContext(symmetrise_edges(edges))
    level_edges = loop.table
    initial_labels = _compute_weighted_degrees(level_edges).withColumn(
        "label", col("id")
    )
    labels, metrics = loop.save(
        "labels", initial_labels, total=F.sum("degree"), size=F.count("*")
    )
    total_degree = metrics["total"]
    num_vertices = metrics["size"]

    def update_labels(assignments: DataFrame) -> DataFrame:
        label_mapping = assignments.select(col("id").alias("label"), "community")
        joined = join_lookup(labels, label_mapping, ["label"])
        return loop.save(
            "labels", joined.drop("label").withColumnRenamed("community", "label")
        )[0]

    while num_vertices > community_search.MOST_VERTICES:
        singletons = _compute_weighted_degrees(level_edges).withColumn(
            "community", col("id")
        )
        assignments = _move_vertices(loop, level_edges, singletons, total_degree)
        num_vertices, prev_num_vertices = (
            assignments.select("community").distinct().count(),
            num_vertices,
        )
        if num_vertices == prev_num_vertices:
            break
        labels = update_labels(assignments)
        grouped_edges = relabel_endpoints(
            level_edges, assignments, "community"
        ).groupBy(*ENDPOINT_COLUMNS)
        level_edges, _ = loop.save(
            "ties", grouped_edges.agg(F.sum("weight").alias("weight"))
        )
    if 0 < num_vertices <= community_search.MOST_VERTICES:
        labels = update_labels(community_search.search_communities(level_edges))
    if level_edges is not loop.table:
        assignments = labels.withColumnRenamed("label", "community")
        refined = _move_vertices(loop, loop.table, assignments, total_degree)
        loop.save("labels", refined.withColumnRenamed("community", "label"))

    communities = assign_group_ids(loop.result("labels"), "community")
    return vertices.join(communities, "id", "left").select(
        "id",
        coalesce("community", "id").alias("community"),
        coalesce("degree", lit(0)).alias("degree"),
    )
