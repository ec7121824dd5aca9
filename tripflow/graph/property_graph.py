"""A directed multigraph made of a vertex table and an edge table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tripflow.operators.joins import join_lookup
from tripflow.storage.scratch import materialize, write_table

ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class EdgeAudit:
    """Edge validation counts. A null endpoint takes precedence over an unknown one."""

    accepted: int
    null_end: int
    unknown_end: int


@dataclass(frozen=True)
class Graph:
    """A graph of `vertices` with a unique `id` and edge `candidates` from `src` to `dst`.

    Candidates with a null or unknown endpoint are excluded. Self-loops and parallel edges are kept.
    """

    vertices: DataFrame
    candidates: DataFrame

    def _between_vertices(self, df: DataFrame) -> DataFrame:
        valid_edges = df
        for endpoint in ENDPOINT_COLUMNS:
            valid_edges = valid_edges.join(
                self.vertices.select(col("id").alias(endpoint)), endpoint, "left_semi"
            )
        return valid_edges.select(*df.columns)

    @cached_property
    def edges(self) -> DataFrame:
        return self._between_vertices(self.candidates)

    @cached_property
    def links(self) -> DataFrame:
        """Weighted edges with parallel edges merged, materialized for reuse across algorithms."""
        return materialize(merge_parallel_edges(self.edges), "links")

    def write_edges(self, path: str) -> tuple[DataFrame, EdgeAudit]:
        """Write the valid edges to a new directory and return them with validation counts."""
        df, observation = self.candidates, Observation()
        for endpoint in ENDPOINT_COLUMNS:
            vertex_ids = self.vertices.select(col("id").alias(f"known_{endpoint}"))
            df = df.join(vertex_ids, col(endpoint) == col(f"known_{endpoint}"), "left")
        is_valid = col("known_src").isNotNull() & col("known_dst").isNotNull()
        has_null = col("src").isNull() | col("dst").isNull()
        observed_df = df.observe(
            observation,
            count_if(is_valid).alias("accepted"),
            count_if(has_null).alias("null_end"),
            count_if(~is_valid & ~has_null).alias("unknown_end"),
        )
        stored_edges = write_table(
            observed_df.where(is_valid).select(*self.candidates.columns), path
        )
        return stored_edges, EdgeAudit(**observation.get)

    def triplets(self) -> DataFrame:
        """Return one row per edge with three structs: vertex `src`, `edge` and vertex `dst`."""
        df = self.candidates.select(struct("*").alias("edge"))
        for endpoint in ENDPOINT_COLUMNS:
            vertex_df = self.vertices.select(struct("*").alias(endpoint))
            df = df.join(vertex_df, col(f"edge.{endpoint}") == col(f"{endpoint}.id"))
        return df.select("src", "edge", "dst")

    def pairs_where(self, condition: Column | str) -> DataFrame:
        """Return the (`a`, `edge`, `b`) triplets matching `condition`, e.g. `a.kind = b.kind`."""
        return (
            self.triplets()
            .withColumnsRenamed({"src": "a", "dst": "b"})
            .where(condition)
        )

    def with_degrees(self) -> DataFrame:
        """Return all vertices with their in/out degrees and distinct in/out neighbour counts."""
        endpoints = merge_parallel_edges(self.edges).select(
            posexplode(array(*ENDPOINT_COLUMNS)).alias("end", "id"), "weight"
        )
        is_outgoing = col("end") == 0
        degrees = endpoints.groupBy("id").agg(
            F.sum(when(is_outgoing, col("weight"))).alias("out_degree"),
            F.sum(when(~is_outgoing, col("weight"))).alias("in_degree"),
            count_if(is_outgoing).alias("out_neighbours"),
            count_if(~is_outgoing).alias("in_neighbours"),
        )
        return self.vertices.join(degrees, "id", "left").fillna(0, degrees.columns[1:])


def merge_parallel_edges(edges: DataFrame, *group_columns: str) -> DataFrame:
    """Merge parallel edges into one edge weighted by their count, per `group_columns` group."""
    return edges.groupBy(*group_columns, *ENDPOINT_COLUMNS).agg(
        count("*").alias("weight")
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return the union of the edges and their reverses."""
    return edges.unionByName(reverse_edges(edges))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only the edges between two different vertices."""
    return edges.where(col("src") != col("dst"))


def get_endpoint_ids(edges: DataFrame) -> DataFrame:
    """Return each distinct vertex `id` that appears as an edge endpoint."""
    return edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id")).distinct()


def with_endpoint_values(
    edges: DataFrame, vertices: DataFrame, column: str
) -> DataFrame:
    """Join a vertex column onto both edge endpoints, as `src_<column>` and `dst_<column>`."""
    for endpoint in ENDPOINT_COLUMNS:
        lookup_df = vertices.select(
            col("id").alias(endpoint), col(column).alias(f"{endpoint}_{column}")
        )
        edges = join_lookup(edges, lookup_df, [endpoint])
    return edges


def relabel_endpoints(edges: DataFrame, vertices: DataFrame, column: str) -> DataFrame:
    """Replace each edge endpoint with that vertex's value in `column`."""
    rename_map = {f"{endpoint}_{column}": endpoint for endpoint in ENDPOINT_COLUMNS}
    return (
        with_endpoint_values(edges, vertices, column)
        .drop(*ENDPOINT_COLUMNS)
        .withColumnsRenamed(rename_map)
    )


def number_vertices(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map vertex names to ids; return a materialized (`id`, `name`) table and relabelled edges.

    Downstream steps then shuffle and compare eight bytes per vertex, regardless of name length.
    Each id is the hash of the name, which avoids a join. On a hash collision, all vertices get
    monotonically increasing ids instead.
    """
    hashed_vertices = get_endpoint_ids(edges).select(
        xxhash64("id").alias("id"), col("id").alias("name")
    )
    vertices = materialize(hashed_vertices, "names")
    if vertices.groupBy("id").count().where(col("count") > 1).isEmpty():
        return vertices, edges.withColumns(
            {endpoint: xxhash64(endpoint) for endpoint in ENDPOINT_COLUMNS}
        )
    vertices = materialize(
        vertices.withColumn("id", monotonically_increasing_id()), "names"
    )
    return vertices, relabel_endpoints(edges, vertices.toDF("number", "id"), "number")
