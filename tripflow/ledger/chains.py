"""Find connected segments of the blockchain from each block's parent hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tripflow.graph.components import label_connected_components
from tripflow.graph.property_graph import number_vertices
from tripflow.ledger.matching import deduplicate_blocks
from tripflow.storage.scratch import materialize


def find_chain_segments(blocks: DataFrame) -> DataFrame:
    """Return one row per connected component of blocks. A complete export has a single component.

    `missing_parent` is the parent hash that a segment references but the export lacks, i.e. the
    next block to backfill. It is null if the segment starts at a block without a parent. A
    `block_count` larger than the segment's block number range indicates a fork.
    """
    child = col("block_hash")
    parent = coalesce("parent_hash", "block_hash")
    parent_edges = deduplicate_blocks(blocks, "parent_hash", "block_number").select(
        child.alias("src"), parent.alias("dst"), "block_number"
    )
    vertices, edges = number_vertices(materialize(parent_edges, "parent-links"))
    exported = edges.select(
        col("src").alias("id"), "block_number", lit(True).alias("exported")
    )
    return (
        vertices.join(label_connected_components(vertices, edges), "id")
        .join(exported, "id", "left")
        .groupBy("label")
        .agg(
            F.min("block_number").alias("first_number"),
            F.max("block_number").alias("last_number"),
            count("exported").alias("block_count"),
            F.min(when(col("exported").isNull(), col("name"))).alias("missing_parent"),
        )
        .drop("label")
    )
