"""Pregel-style iterative message passing, the basis of most graph algorithms."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    when,
)

from tripflow.graph.loops import IterationContext

# Steps chained into one Spark query before the state is checkpointed and tested for convergence.
# Large state is checkpointed sooner, since inactive rows can only be offloaded at a checkpoint.
STEPS_PER_SAVE = 7
STEPS_PER_LARGE_SAVE = 2
LARGE_STATE_ROWS = 100_000

# Below this threshold, reprocessing inactive rows is cheaper than offloading them.
FEWEST_ROWS_SET_ASIDE = 10_000

# Salt buckets per task. A hub is a vertex whose edges exceed one bucket, so there are at most
# four hubs per task.
LANES_PER_TASK = 4

Aggregate = Callable[[str], Column]


def is_own_row() -> Column:
    """Return the flag that distinguishes a vertex's own state from its incoming messages."""
    return col("is_own_row")


class Network:
    """A graph partitioned and cached for iterative message passing. Use as a context manager.

    Every vertex gets a self-loop that carries its state forward, so each step reads the state
    only once and several steps can be chained into one query.

    Edges are partitioned, sorted and cached once, so each step shuffles only the state.
    Inactive rows are periodically offloaded from the state, and a task with no state rows skips
    its edges. The cost of a step therefore scales with the number of active vertices.
    The cache is backed by a materialized table, so partitions on a lost executor are just re-read.
    To handle skew, a hub's edges are salted and its state is replicated to every salt bucket.
    The `by` columns identify independent graphs.
    """

    def __init__(self, vertices: DataFrame, links: DataFrame, by: Sequence[str] = ()):
        self_loops = vertices.select(
            *by, col("id").alias("src"), col("id").alias("dst")
        )
        all_edges = self_loops.withColumn("is_own_row", lit(True)).unionByName(
            links.withColumn("is_own_row", lit(False)), allowMissingColumns=True
        )
        self.loop = IterationContext(all_edges.withColumnRenamed("src", "id"))
        self._links = self.loop.table
        self._keys = [*by, "id"]
        self._every_lane: Column | None = None
        self._resting: DataFrame | None = None

    def __enter__(self) -> "Network":
        if self.loop.tasks > 1:
            self._spread_hubs()
        self._links = self._laid_out(self._links, self._keys)
        return self

    def __exit__(self, *exc_info) -> None:
        self._links.unpersist()
        self._forget_resting()

    def _forget_resting(self) -> None:
        if self._resting is not None:
            self._resting.unpersist()
        self._resting = None

    def _laid_out(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        cached = (
            rows.repartition(self.loop.tasks, *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        if self.loop.tasks > 1:
            # Adaptive execution uses a cache's partitioning and ordering only once it is populated.
            cached.count()
        return cached

    def _spread_hubs(self) -> None:
        required_buckets = count("*") * (
            LANES_PER_TASK * self.loop.tasks / self.loop.size
        )
        # Round up to a power of two to limit the number of distinct bucket counts.
        rounded_buckets = (
            F.pow(2, ceil(log2(required_buckets))).cast("int").alias("lanes")
        )
        hubs = self._links.groupBy("id").agg(rounded_buckets).where(col("lanes") > 1)
        if hub_groups := hubs.groupBy("lanes").agg(collect_list("id")).collect():
            num_buckets = coalesce(
                *(when(col("id").isin(ids), n) for n, ids in hub_groups), lit(1)
            )
            self._links = self._links.withColumn(
                "lane", pmod(F.hash("dst"), num_buckets)
            )
            self._every_lane = explode(sequence(lit(0), num_buckets - 1)).alias("lane")
            self._keys.append("lane")

    def deliver(self, state: DataFrame, sends: Column) -> DataFrame:
        """Join each state row to its self-loop and, if `sends` is true, to its outgoing edges.

        The result includes the edge columns, where `dst` is the receiving vertex.
        """
        if state.sparkSession is not self._links.sparkSession:
            state = self.loop.adopt(state)
        if self._every_lane is not None:
            state = state.select("*", self._every_lane)
        return state.join(self._links, self._keys).where(is_own_row() | sends)

    def _with_resting(
        self, rows: DataFrame, keys: Sequence[str], total: Aggregate
    ) -> DataFrame:
        values = rows.select(*keys, "id", "value")
        if self._resting is None:
            return values
        combined = values.unionByName(self._resting)
        return combined.groupBy(*keys, "id").agg(total("value").alias("value"))

    def _improvements(self, state: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop rows that do not lower the offloaded value, using a co-partitioned anti join."""
        inactive = self._resting.toDF(
            *(f"resting_{name}" for name in self._resting.columns)
        )
        join_conditions = [
            col(name) == col(f"resting_{name}") for name in [*keys, "id"]
        ]
        return state.join(
            inactive,
            [*join_conditions, col("resting_value") <= col("value")],
            "left_anti",
        )

    def run(
        self,
        state: DataFrame,
        keys: Sequence[str],
        sends: Column,
        state_aggs: Sequence[Column],
        keep_min: bool = False,
        most_steps: float = math.inf,
    ) -> tuple[DataFrame, bool]:
        """Iterate until no row `sends`; return each vertex's `value` and whether the run converged.

        The state has one row per `keys` and `id`. Each step delivers messages and aggregates them
        per vertex with `state_aggs`. Inactive rows are offloaded once the cost of reprocessing them
        reaches the cost of offloading. A vertex that later receives a message gets a new row, and
        its result is the sum of its rows' values, or their minimum if `keep_min` is set.
        """
        self._forget_resting()
        sends = sends.eqNullSafe(True)
        receiver = col("dst").alias("id")
        agg_func = F.min if keep_min else F.sum
        metric_exprs = {"rows": count("*"), "senders": count_if(sends)}
        steps_taken = 0
        inactive_cost = 0
        offloaded_count = 0
        state_count = self.loop.size
        while True:
            steps = (
                STEPS_PER_SAVE
                if state_count < LARGE_STATE_ROWS
                else STEPS_PER_LARGE_SAVE
            )
            for _ in range(steps):
                state = (
                    self.deliver(state, sends).groupBy(*keys, receiver).agg(*state_aggs)
                )
                if keep_min and offloaded_count:
                    state = self._improvements(state, keys)
            state, metrics = self.loop.save("state", state, **metric_exprs)
            steps_taken = steps_taken + steps
            state_count = metrics["rows"]
            if not metrics["senders"] or steps_taken >= most_steps:
                break
            inactive_cost += steps * (state_count - metrics["senders"])
            if inactive_cost >= max(offloaded_count, FEWEST_ROWS_SET_ASIDE):
                inactive = self._with_resting(state.where(~sends), keys, agg_func)
                inactive, inactive_metrics = self.loop.save(
                    "resting", inactive, rows=count("*")
                )
                self._forget_resting()
                self._resting = (
                    self._laid_out(inactive, [*keys, "id"]) if keep_min else inactive
                )
                state = state.where(sends)
                state_count = metrics["senders"]
                inactive_cost = 0
                offloaded_count = inactive_metrics["rows"]
        if offloaded_count:
            self.loop.save("state", self._with_resting(state, keys, agg_func))
        return (
            self.loop.result("state").select(*keys, "id", "value"),
            not metrics["senders"],
        )

    def spread_minimum(
        self,
        seeds: DataFrame,
        message_expr: Column | None = None,
        most_steps: float = math.inf,
    ) -> tuple[DataFrame, bool]:
        """Propagate the minimum `value` from `seeds` to each reachable vertex, using `run`.

        `message_expr` computes the value after traversing an edge and must not decrease it. Seed
        columns other than `id` and `value` identify independent searches. A vertex sends its value
        only when it has just decreased.
        """
        keys = [name for name in seeds.columns if name not in ("id", "value")]
        value = col("value")
        own_value = when(is_own_row(), col("value"))
        incoming_value = (
            value if message_expr is None else own_value.otherwise(message_expr)
        )
        initial_state = seeds.withColumn(
            "before", lit(None).cast(seeds.schema["value"].dataType)
        )
        state_aggs = [
            F.min(incoming_value).alias("value"),
            F.min(own_value).alias("before"),
        ]
        has_decreased = ~value.eqNullSafe(col("before"))
        return self.run(
            initial_state, keys, has_decreased, state_aggs, True, most_steps
        )
