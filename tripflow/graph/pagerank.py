"""PageRank, run until no vertex changes by more than a tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tripflow.graph.messages import Network, is_own_row
from tripflow.graph.property_graph import ENDPOINT_COLUMNS
from tripflow.operators.joins import join_lookup

# Probability of jumping to a random vertex, and the threshold a delta must exceed to propagate.
RESET_PROBABILITY = 0.17
TOLERANCE = 0.01


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    by: Sequence[str] = (),
    reset_probability: float = RESET_PROBABILITY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each vertex's `id` and `pagerank`, treating each `by` group as a separate graph.

    Each vertex's rank and delta are initialised to the reset probability. In each step, deltas
    above the tolerance are damped and distributed over outgoing edges. The sum a vertex receives
    becomes its next delta and is added to its rank. After convergence, the ranks are normalised
    to a mean of 1.
    """
    if not 0 < reset_probability <= 1 or tolerance <= 0:
        raise ValueError(
            "PageRank needs a reset probability in (0, 1] and a positive tolerance"
        )

    out_degrees = edges.groupBy(*by, "src").agg(F.sum("weight").alias("degree"))
    damped_weight = (1 - reset_probability) * col("weight") / col("degree")
    transitions = join_lookup(edges, out_degrees, [*by, "src"]).select(
        *by, *ENDPOINT_COLUMNS, damped_weight.alias("share")
    )

    initial_rank = lit(float(reset_probability))
    initial_state = vertices.select(
        *by, "id", initial_rank.alias("value"), initial_rank.alias("change")
    )
    contribution = col("change") * col("share")
    state_aggs = [
        F.sum(when(is_own_row(), col("value")).otherwise(contribution)).alias("value"),
        F.sum(contribution).alias("change"),
    ]
    with Network(vertices, transitions, by) as network:
        ranks, _ = network.run(initial_state, by, col("change") > tolerance, state_aggs)

    mean_ranks = ranks.groupBy(*by).agg(avg("value").alias("mean"))
    ranks_with_mean = (
        join_lookup(ranks, mean_ranks, by)
        if by
        else ranks.withColumn("mean", mean_ranks.scalar())
    )
    return ranks_with_mean.select(
        *by, "id", (col("value") / col("mean")).alias("pagerank")
    )
