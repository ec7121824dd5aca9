"""Graph analytics with zones as vertices and trips as edges from pickup to drop-off.

Trips are aggregated in a single pass into at most one link (weighted edge) per zone pair.
Iterative algorithms then run on the links only, regardless of trip volume.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    desc_nulls_last,
    explode,
    format_string,
    lit,
    month,
)

from tripflow.graph.communities import find_communities, modularity
from tripflow.graph.pagerank import pagerank
from tripflow.graph.paths import (
    compute_hop_distances,
    compute_landmark_distances,
    compute_shortest_path_lengths,
)
from tripflow.graph.property_graph import ENDPOINT_COLUMNS, Graph, merge_parallel_edges
from tripflow.operators.quantiles import exact_quantiles
from tripflow.operators.ranking import mark_top_k, top_k_per_group
from tripflow.storage.scratch import materialize, materialize_with_metrics

# Defaults for the shortest-path target zone and the number of top-ranked zones.
AIRPORT_ZONE_ID = 1
TOP_ZONES = 5


@dataclass(frozen=True)
class ZoneCommunities:
    """Zone community assignments, with modularity scores for the communities and the boroughs."""

    zones: DataFrame
    modularity: float
    borough_modularity: float


def build_graph(trips: DataFrame, zones: DataFrame, *edge_columns: str) -> Graph:
    """Build the zone graph, with each trip's `row_id` and `edge_columns` as edge attributes."""
    endpoints = col("pulocationid").alias("src"), col("dolocationid").alias("dst")
    edges = trips.select("row_id", *endpoints, *edge_columns)
    return Graph(zones.withColumnRenamed("locationid", "id"), edges)


def flatten_triplets(graph: Graph) -> DataFrame:
    """Return each edge's `row_id` and both zones' IDs and attributes as top-level columns."""
    aliases = {
        "id": "id",
        "borough": "borough",
        "zone_name": "zone",
        "service_zone": "service_zone",
    }
    columns = (
        col(f"{endpoint}.{field}").alias(f"{endpoint}_{alias}")
        for endpoint in ENDPOINT_COLUMNS
        for field, alias in aliases.items()
    )
    return graph.triplets().select("edge.row_id", *columns)


def same_area_edges(graph: Graph) -> DataFrame:
    """Return edges whose endpoints have the same borough and service zone. Nulls never match."""
    same_borough = col("a.borough") == col("b.borough")
    same_service_zone = col("a.service_zone") == col("b.service_zone")
    return graph.pairs_where(same_borough & same_service_zone).select(
        "edge.row_id",
        col("a.id").alias("a_id"),
        col("b.id").alias("b_id"),
        "a.borough",
        "a.service_zone",
    )


def _zone(graph: Graph, zone_id: int) -> DataFrame:
    return graph.vertices.select("id").where(col("id") == zone_id)


def hop_distances_to_zone(graph: Graph, target: int = AIRPORT_ZONE_ID) -> DataFrame:
    """Return each zone's hop distance to `target` (null if unreachable) and a label like '7->1'."""
    distances = compute_hop_distances(graph.vertices, graph.links, _zone(graph, target))
    return graph.vertices.join(distances, "id", "left").select(
        "id",
        format_string(f"%d->{target}", "id").alias(f"id_to_{target}"),
        col("distance").alias("shortest_distance"),
    )


def hop_distances_to_landmarks(graph: Graph) -> DataFrame:
    """Compute hop distances to each borough's landmark, its zone with the most drop-offs."""
    arrivals = graph.links.groupBy(col("dst").alias("id")).agg(
        F.sum("weight").alias("arrivals")
    )
    candidates = graph.vertices.where(col("borough").isNotNull()).join(
        arrivals, "id", "left"
    )
    order_by = [desc_nulls_last("arrivals"), asc("id")]
    landmarks = top_k_per_group(candidates, ["borough"], order_by, 1)
    return compute_landmark_distances(graph.vertices, graph.links, landmarks)


def shortest_miles_to_zone(
    trips: DataFrame, zones: DataFrame, target: int = AIRPORT_ZONE_ID
) -> DataFrame:
    """Compute shortest distances to `target`, weighting links by median positive trip distance."""
    graph = build_graph(trips, zones, "trip_distance")
    counts = materialize(
        graph.edges.groupBy(*ENDPOINT_COLUMNS, "trip_distance").count(),
        "distance-counts",
    )
    medians = exact_quantiles(
        counts.where(col("trip_distance") > 0),
        ENDPOINT_COLUMNS,
        "trip_distance",
        {"length": Fraction(1, 2)},
    )
    distances = compute_shortest_path_lengths(
        graph.vertices, medians, _zone(graph, target)
    )
    miles = col("length").cast("decimal(22,2)").alias("miles")
    return graph.vertices.join(distances, "id", "left").select("id", miles, "hops")


def compute_zone_pagerank(graph: Graph, k: int = TOP_ZONES) -> DataFrame:
    """Compute zone PageRank and set `top_rank` on the top `k`, comparing scores to six decimals."""
    order_by = [F.round("pagerank", 6).desc(), asc("id")]
    return mark_top_k(pagerank(graph.vertices, graph.links), ["id"], order_by, k)


def compute_monthly_zone_pagerank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute PageRank per pickup month with edges, iterating all months in the same queries."""
    graph = build_graph(trips.withColumn("month", month("pickup_at")), zones, "month")
    links, metrics = materialize_with_metrics(
        merge_parallel_edges(graph.edges, "month"),
        "monthly-links",
        months=collect_set("month"),
    )
    months = explode(lit(sorted(metrics["months"])).cast("array<int>"))
    return pagerank(graph.vertices.withColumn("month", months), links, by=["month"])


def detect_communities(graph: Graph) -> ZoneCommunities:
    """Detect communities of zones connected by many trips, using only the edges."""
    communities = find_communities(graph.vertices, graph.links)
    return ZoneCommunities(
        communities,
        modularity(communities, graph.links, "community"),
        modularity(graph.vertices, graph.links, "borough"),
    )
