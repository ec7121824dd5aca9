"""Zone graph report: compute shortest paths and PageRank from trip files and the zone lookup."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tripflow.jobs.runs import ReportRun
from tripflow.session import run_concurrently
from tripflow.sources.csv_files import MALFORMED, read_trip_files, read_zone_files
from tripflow.storage.scratch import materialize_with_metrics
from tripflow.trips import zone_graph


def run_zone_report(
    spark: SparkSession,
    trip_files: str,
    zone_file: str,
    output: str,
    fleet: str = "green",
    target_zone: int = zone_graph.AIRPORT_ZONE_ID,
    multi_line: bool = False,
) -> ReportRun:
    """Write `triplets`, `same_area_edges`, `distances`, `ranks`, `top_zones` and `zone_summary`.

    The trip files are parsed once; only each trip's id and two zone ids are kept.
    """
    run = ReportRun(spark, output)
    trips = read_trip_files(spark, trip_files, fleet, multi_line)
    trips, metrics = materialize_with_metrics(
        trips.select("row_id", "pulocationid", "dolocationid", MALFORMED),
        "trip-ends",
        rows=count("*"),
        misshapen=count_if(MALFORMED),
    )
    run.record("trip_rows_read", metrics["rows"])
    run.record("misshapen_lines", metrics["misshapen"])

    graph = zone_graph.build_graph(trips, read_zone_files(spark, zone_file))
    run.preview("vertices", graph.vertices)
    run.preview("edges", graph.edges)
    run.record("linked_zone_pairs", graph.links.count())
    _, same_area_edges, distances, ranks = run_concurrently(
        spark,
        lambda: run.write("triplets", zone_graph.flatten_triplets(graph)),
        lambda: run.write("same_area_edges", zone_graph.same_area_edges(graph)),
        lambda: run.write(
            "distances", zone_graph.hop_distances_to_zone(graph, target_zone)
        ),
        lambda: run.write("ranks", zone_graph.compute_zone_pagerank(graph)),
    )
    run.write("top_zones", ranks.dropna(subset="top_rank"))

    same_area_counts = same_area_edges.groupBy(col("a_id").alias("id")).count()
    same_area_trips = coalesce("count", lit(0)).alias("same_area_trips")
    summary = (
        distances.join(ranks, "id")
        .join(same_area_counts, "id", "left")
        .select("id", same_area_trips, "shortest_distance", "pagerank")
    )
    run.write("zone_summary", summary)
    return run.finish()
