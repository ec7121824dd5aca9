"""Find the remaining similarity edges among candidates without materialising all pairs.

A *neighbourhood* contains the candidate shingle sets of a `host` component. It is split into
*groups* (the `party` column) whose members need no comparison with each other: either they are
already in the same component, or exact bounds prove that no two of them can match. Sets are hash
partitioned into blocks of bounded size. Each task compares a pair of blocks, a *tile*, by matrix
multiplication and emits only a spanning forest of the edges it finds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tripflow.llm.ragged import RaggedArray
from tripflow.llm.union_find import find_roots
from tripflow.llm.workspace import Workspace
from tripflow.operators.joins import join_lookup

SHINGLES_PER_BLOCK = 1 << 19
# Minimum weight of a set, in shingles. This also bounds the number of sets per block.
_MIN_WEIGHT = 512
_COLUMNS_PER_PRODUCT = 2_048
# A group that fills more than this fraction of a block gets dedicated blocks.
_LARGE_GROUP_THRESHOLD = 0.5
# Sentinel ids for groups formed by similarity bounds. Other groups use a non-negative root id.
_DISTANT, _DISTANT_AMONG_LARGE = -1, -2
_MEMBER_COLUMNS = ["host", "node", "root", "n_shingles", "party"]


def compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in `left` and `right`."""
    shared_elements = (
        np.intersect1d(left.values, right.values)
        if left is not right
        else _find_shared_elements(left)
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    incidences = [_build_incidence(sets, shared_elements) for sets in (left, right)]
    for start in range(0, len(shared_elements), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, len(shared_elements) - start)
        matrices = [np.zeros((size, width), np.float32) for size in counts.shape]
        for matrix, (rows, columns) in zip(matrices, incidences):
            chunk = slice(*np.searchsorted(columns, [start, start + width]))
            matrix[rows[chunk], columns[chunk] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    if left is right:
        np.fill_diagonal(counts, left.lengths)
    return counts


def _find_shared_elements(sets: RaggedArray) -> np.ndarray:
    elements, counts = np.unique(sets.values, return_counts=True)
    return elements[counts > 1]


def _build_incidence(
    sets: RaggedArray, shared_elements: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (set, element) incidence indices for sorted `shared_elements`, ordered by element."""
    filtered_sets = sets.where(np.isin(sets.values, shared_elements))
    order = np.argsort(filtered_sets.values)
    return filtered_sets.owners()[order], np.searchsorted(
        shared_elements, filtered_sets.values[order]
    )


def _find_tile_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    sets = RaggedArray.from_arrow(tile["shingles"].combine_chunks())
    roots = tile["root"].to_numpy()
    blocks = tile["block"].to_numpy()
    first_block, second_block = (
        tile[name][0].as_py() for name in ("first_block", "second_block")
    )
    left_rows = np.flatnonzero(blocks == first_block)
    right_rows = np.flatnonzero(blocks == second_block)
    left = sets.take(left_rows)
    right = left if first_block == second_block else sets.take(right_rows)
    intersection_sizes = compute_intersection_sizes(left, right)
    union_sizes = left.lengths[:, None] + right.lengths - intersection_sizes
    left_matches, right_matches = np.nonzero(
        100 * intersection_sizes >= threshold_pct * union_sizes
    )
    nodes, new_roots = find_roots(
        roots[left_rows[left_matches]], roots[right_rows[right_matches]]
    )
    return pa.table(
        {"left": nodes[nodes != new_roots], "right": new_roots[nodes != new_roots]}
    )


def _compute_group_sizes(members: DataFrame, block_size: int) -> DataFrame:
    """Compute each group's size in blocks (`fills`), and set `owner` to its id if it is large."""
    weight = least(greatest("n_shingles", lit(_MIN_WEIGHT)), lit(block_size))
    group_sizes = members.groupBy("host", "party").agg(
        (F.sum(weight) / block_size).alias("fills")
    )
    return group_sizes.withColumn(
        "owner", when(col("fills") > _LARGE_GROUP_THRESHOLD, col("party"))
    )


def _allocate_block_ranges(group_sizes: DataFrame) -> DataFrame:
    """Allocate one block range (`first`, `size`) per large group and one shared by small groups.

    Neighbourhoods with a single group are dropped. A neighbourhood is `crowded` if more than one
    block lies outside its largest group, since only then can tiles outnumber blocks.
    """
    host_window = Window.partitionBy("host")
    size = col("size")
    skipped_blocks = when(col("owner").isNull(), 0).otherwise(size)
    return (
        group_sizes.groupBy("host", "owner")
        .agg(ceil(F.sum("fills")).alias("size"), count("*").alias("parties"))
        .select(
            "host",
            struct("owner").alias("run"),
            "size",
            skipped_blocks.alias("skipped"),
            (F.sum(size).over(host_window.orderBy("owner")) - size).alias("first"),
            (F.sum(size).over(host_window) - skipped_blocks).alias("meets"),
            (
                F.sum(size).over(host_window) - F.max(skipped_blocks).over(host_window)
                > 1
            ).alias("crowded"),
            F.sum("parties").over(host_window).alias("parties"),
        )
        .where(col("parties") > 1)
    )


def _assign_blocks(
    members: DataFrame, block_size: int, workspace: Workspace
) -> tuple[DataFrame, bool]:
    """Assign each member a `block` and the number of blocks to compare it with (`meets`).

    Return the assignments and whether any neighbourhood is `crowded`.
    """
    group_sizes = _compute_group_sizes(members, block_size)
    range_keys = group_sizes.select("host", "party", struct("owner").alias("run"))
    keyed_members = join_lookup(members, range_keys, ["host", "party"])
    block = (col("first") + pmod(xxhash64("node"), "size")).alias("block")
    assignments = join_lookup(
        keyed_members, _allocate_block_ranges(group_sizes), ["host", "run"]
    ).select(*_MEMBER_COLUMNS, "first", "skipped", "meets", "crowded", block)
    assignments, metrics = workspace.measure(assignments, crowded=count_if("crowded"))
    return assignments, metrics["crowded"] > 0


def _with_shared_counts(
    members: DataFrame, shingle_sets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count each member's shingles that occur in another group (`shared`) and the rest (`own`).

    For sets in different groups, the intersection size is at most `shared`, and the union size is
    at least the size of one set plus the other's `own`.
    """
    shingles = join_lookup(members, shingle_sets, ["node"]).select(
        "host", "party", "node", explode("shingles").alias("shingle")
    )
    is_shared = (F.min("party") != F.max("party")).alias("in_several")
    shared_shingles = workspace.store(
        shingles.groupBy("host", "shingle").agg(is_shared).where("in_several")
    )
    counts = (
        join_lookup(shingles, shared_shingles, ["host", "shingle"])
        .groupBy("host", "node")
        .count()
    )
    shared_count = coalesce("count", lit(0))
    return workspace.store(
        members.join(counts, ["host", "node"], "left").select(
            *_MEMBER_COLUMNS,
            shared_count.alias("shared"),
            (col("n_shingles") - shared_count).alias("own"),
        )
    )


def _prune_unmatchable_members(
    member_counts: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop members that cannot reach the threshold even with the neighbourhood's minimum `own`."""
    min_own_counts = member_counts.groupBy("host").agg(F.min("own").alias("least_own"))
    min_union_size = col("n_shingles") + col("least_own")
    return join_lookup(member_counts, min_own_counts, ["host"]).where(
        100 * col("shared") >= threshold_pct * min_union_size
    )


def _group_dissimilar_members(
    member_counts: DataFrame, threshold_pct: int, group_id: int
) -> DataFrame:
    """Assign `group_id` to members that cannot match any member with an equal or higher `own`.

    In any pair of such members, one has an `own` count no higher than the other's, so the pair
    cannot form a new edge.
    """
    is_dissimilar = 100 * col("shared") < threshold_pct * (
        col("n_shingles") + col("own")
    )
    regrouped = member_counts.withColumn(
        "party", when(is_dissimilar, group_id).otherwise(col("party"))
    )
    return regrouped.select(*_MEMBER_COLUMNS)


def plan_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per member and tile (`host`, `first_block`, `second_block`) that needs it.

    Neighbourhoods flagged as `crowded` first go through two exact, linear-time pruning passes. The
    first prunes texts that share only a template. The second avoids comparing dissimilar large
    components, such as two revisions of a text, by recomputing their bounds without the small
    groups that overlap with each.
    """
    is_crowded = col("crowded")

    def reassign_blocks(
        unchanged: DataFrame, regrouped: DataFrame
    ) -> tuple[DataFrame, bool]:
        all_members = workspace.store(
            unchanged.select(*_MEMBER_COLUMNS).unionByName(regrouped)
        )
        return _assign_blocks(all_members, block_size, workspace)

    members = members.withColumn("party", col("root"))
    assignments, any_crowded = _assign_blocks(members, block_size, workspace)
    if any_crowded:
        candidates = _prune_unmatchable_members(
            _with_shared_counts(assignments.where(is_crowded), shingle_sets, workspace),
            threshold_pct,
        )
        regrouped = _group_dissimilar_members(candidates, threshold_pct, _DISTANT)
        assignments, any_crowded = reassign_blocks(
            assignments.where(~is_crowded), regrouped
        )
    if any_crowded:
        in_large_group = is_crowded & (col("skipped") > 0)
        member_counts = _with_shared_counts(
            assignments.where(in_large_group), shingle_sets, workspace
        )
        regrouped = _group_dissimilar_members(
            member_counts, threshold_pct, _DISTANT_AMONG_LARGE
        )
        assignments, _ = reassign_blocks(assignments.where(~in_large_group), regrouped)

    tile_index = col("nth")
    other_block = when(tile_index < col("first"), tile_index).otherwise(
        tile_index + col("skipped")
    )
    return (
        join_lookup(assignments, shingle_sets, ["node"])
        .withColumn("nth", explode(sequence(lit(0), col("meets") - 1)))
        .select(
            "host",
            "root",
            "block",
            "shingles",
            least("block", other_block).alias("first_block"),
            greatest("block", other_block).alias("second_block"),
        )
    )


def find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return edges (`left`, `right`) between roots that connect all pairs meeting `threshold_pct`.

    `members` has `host`, `node`, `root` and `n_shingles`; `shingle_sets` has `node` and `shingles`.
    Both are read several times, so they should be materialised.
    """
    tiles = plan_tiles(members, shingle_sets, threshold_pct, block_size, workspace)
    return tiles.groupBy("host", "first_block", "second_block").applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold_pct), "left bigint, right bigint"
    )
