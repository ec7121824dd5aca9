"""Payment graph with addresses as vertices and confirmed payments as edges.

The graph grows with the ledger and has high-degree vertices, so the vertex set is never assumed
to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripflow.graph.components import label_connected_components, assign_group_ids
from tripflow.graph.pagerank import pagerank
from tripflow.graph.paths import compute_hop_distances
from tripflow.graph.patterns import count_three_cycles
from tripflow.graph.property_graph import (
    ENDPOINT_COLUMNS,
    get_endpoint_ids,
    merge_parallel_edges,
    number_vertices,
)
from tripflow.ledger.matching import deduplicate_blocks, deduplicate_transactions
from tripflow.operators.joins import join_lookup
from tripflow.storage.scratch import materialize


@dataclass(frozen=True)
class PaymentGraph:
    """Materialized `vertices` and `links` with bigint ids; `names` maps each id to its address."""

    vertices: DataFrame
    links: DataFrame
    names: DataFrame

    @classmethod
    def of(
        cls, transactions: DataFrame, blocks: DataFrame, weighted: bool
    ) -> "PaymentGraph":
        """Build the graph from transactions that have both addresses and a matching block.

        Addresses are mapped to ids before payments are shuffled. If `weighted`, edge weights are
        distinct transaction counts. Only `ranks` needs weights, and they cost an extra shuffle.
        """
        endpoints = col("from_address").alias("src"), col("to_address").alias("dst")
        payments = transactions.select("block_hash", "tx_hash", *endpoints).dropna(
            subset=ENDPOINT_COLUMNS
        )
        names, payments = number_vertices(payments)
        if weighted:
            payments = deduplicate_transactions(payments, *ENDPOINT_COLUMNS)
        links = merge_parallel_edges(
            join_lookup(payments, deduplicate_blocks(blocks), ["block_hash"])
        )
        links = materialize(links if weighted else links.drop("weight"), "payments")
        return cls(materialize(get_endpoint_ids(links), "payers"), links, names)

    def _by_address(self, df: DataFrame, column: str) -> DataFrame:
        return self.names.join(df, "id").select(col("name").alias("address"), column)

    def ranks(self) -> DataFrame:
        """Return the PageRank of each address."""
        return self._by_address(pagerank(self.vertices, self.links), "pagerank")

    def hops_to(self, target: str | None) -> DataFrame:
        """Return the shortest hop distance from each address to `target`, or null if unreachable."""
        target_id = self.names.where(col("name") == target).select("id")
        distances = compute_hop_distances(self.vertices, self.links, target_id)
        return self._by_address(self.vertices.join(distances, "id", "left"), "distance")

    def networks(self) -> DataFrame:
        """Return each address with the size and smallest address of its connected component."""
        labels = self._by_address(
            label_connected_components(self.vertices, self.links), "label"
        )
        materialized_labels = materialize(
            labels.withColumnRenamed("address", "id"), "labels"
        )
        return assign_group_ids(materialized_labels, "component").withColumnRenamed(
            "id", "address"
        )

    def three_cycles(self) -> DataFrame:
        """Return the addresses that belong to a directed 3-cycle, with their cycle counts."""
        return self._by_address(count_three_cycles(self.links), "cycle_count")
