"""Queries on the green taxi zone graph and on the ledger's payment graph and blockchain."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripflow.functions.times import Period
from tripflow.graph.components import find_strongly_connected_components
from tripflow.graph.patterns import find_two_hop_pairs
from tripflow.graph.property_graph import Graph
from tripflow.ledger.blocks import find_most_active_miner
from tripflow.ledger.chains import find_chain_segments
from tripflow.ledger.payment_graph import PaymentGraph
from tripflow.sources.schemas import FLEETS, TRIP_YEAR
from tripflow.sources.tables import TableReader
from tripflow.storage.scratch import materialize_with_metrics, new_scratch_path
from tripflow.trips import zone_graph

logger = logging.getLogger(__name__)


def _load_zone_graph(spark: SparkSession, data_dir: str) -> Graph:
    reader = TableReader(spark, data_dir)
    return zone_graph.build_graph(reader.raw_trips("green"), reader.zones())


def _load_payment_graph(
    spark: SparkSession, data_dir: str, weighted: bool = False
) -> PaymentGraph:
    reader = TableReader(spark, data_dir)
    return PaymentGraph.of(reader.transactions(), reader.blocks(), weighted)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone with its attributes, degrees and neighbour counts."""
    return _load_zone_graph(spark, data_dir).with_degrees()


def graph_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the zone graph's edge table, and log how many trips were rejected and why."""
    edges_df, audit = _load_zone_graph(spark, data_dir).write_edges(
        output or new_scratch_path(spark, "edges")
    )
    logger.info("Zone graph edges: %s", audit)
    return edges_df


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone graph edge with its source and destination zone attributes."""
    return zone_graph.flatten_triplets(_load_zone_graph(spark, data_dir))


def same_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges whose endpoints share a borough and service zone, and log the count."""
    edges_df = zone_graph.same_area_edges(_load_zone_graph(spark, data_dir))
    materialized_df, metrics = materialize_with_metrics(
        edges_df, "same-area", edges=count("*")
    )
    logger.info("Edges within one borough and service zone: %d", metrics["edges"])
    return materialized_df


def same_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges that stay within each borough and service zone."""
    edges_df = zone_graph.same_area_edges(_load_zone_graph(spark, data_dir))
    return edges_df.groupBy("borough", "service_zone").agg(
        count("*").alias("edge_count")
    )


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path hop count from each zone to zone 1."""
    return zone_graph.hop_distances_to_zone(_load_zone_graph(spark, data_dir))


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path hop count from each zone to each borough's busiest destination."""
    return zone_graph.hop_distances_to_landmarks(_load_zone_graph(spark, data_dir))


def zone_shortest_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's shortest distance to zone 1, weighting edges by median trip miles."""
    reader = TableReader(spark, data_dir)
    return zone_graph.shortest_miles_to_zone(reader.trips("green"), reader.zones())


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank and mark the top five."""
    return zone_graph.compute_zone_pagerank(_load_zone_graph(spark, data_dir))


def zone_monthly_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone PageRank for each month of the year, using trips from both fleets."""
    reader = TableReader(spark, data_dir)
    trips_df = reader.trips(*FLEETS, picked_up=Period.year(TRIP_YEAR))
    return zone_graph.compute_monthly_zone_pagerank(trips_df, reader.zones())


def zone_two_leg_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone pairs with a two-hop path but no direct edge, and their best intermediate zone."""
    return find_two_hop_pairs(_load_zone_graph(spark, data_dir).links)


def zone_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone graph's strongly connected components, exposing sinks and isolated zones."""
    graph = _load_zone_graph(spark, data_dir)
    return find_strongly_connected_components(graph.vertices, graph.links)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones densely connected by trips, and log the modularity."""
    communities = zone_graph.detect_communities(_load_zone_graph(spark, data_dir))
    logger.info(
        "Modularity %.4f; of the boroughs %.4f",
        communities.modularity,
        communities.borough_modularity,
    )
    return communities.zones


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank over confirmed payments."""
    return _load_payment_graph(spark, data_dir, weighted=True).ranks()


def address_hops_to_top_miner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path hop count from each address to the miner with the most blocks."""
    return _load_payment_graph(spark, data_dir).hops_to(
        find_most_active_miner(TableReader(spark, data_dir).blocks())
    )


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment graph's weakly connected components."""
    return _load_payment_graph(spark, data_dir).networks()


def address_three_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses in payment cycles of length three (a -> b -> c -> a)."""
    return _load_payment_graph(spark, data_dir).three_cycles()


def block_chain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous blockchain segments and the missing parent block of each."""
    return find_chain_segments(TableReader(spark, data_dir).blocks())
