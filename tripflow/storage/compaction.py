"""Compaction of the small files left by frequent appends. Row data is unchanged."""

import math
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    element_at,
    lit,
    pmod,
    xxhash64,
)

from tripflow.storage.snapshots import SnapshotTable, next_part_name

TARGET_BYTES = 128 * 1024**2


class GroupFileStats(NamedTuple):
    """Data file statistics for one group of parts, before and after compaction."""

    files_before: int
    files_after: int
    bytes_before: int


class _CompactionPlan(NamedTuple):
    parts: list[str]
    files: int


def _get_file_sizes(table: SnapshotTable) -> dict[str, dict[str, list[int]]]:
    groups = table.groups().items()
    return {
        group: {name: table.file_sizes(name) for name in parts}
        for group, parts in groups
    }


def _plan_compaction(
    sizes: dict[str, list[int]], target_bytes: int
) -> _CompactionPlan | None:
    """Plan the compaction of one group, or return None if it would not reduce the file count.

    Parts whose files average at least half the target size are skipped, unless the whole group
    fits in one file.
    """
    if sum(chain(*sizes.values())) > target_bytes:
        sizes = {
            name: s for name, s in sizes.items() if 2 * sum(s) < target_bytes * len(s)
        }
    input_sizes = list(chain(*sizes.values()))
    num_files = math.ceil(sum(input_sizes) / target_bytes)
    return (
        _CompactionPlan(list(sizes), num_files)
        if num_files < len(input_sizes)
        else None
    )


def _rewrite_groups(
    table: SnapshotTable, plans: dict[str, _CompactionPlan], group: Column
) -> None:
    """Rewrite the planned parts, hash-partitioning each group into one task per output file."""
    file_counts = [plan.files for plan in plans.values()]
    group_index = array_position(
        lit(list(plans)), coalesce(group.cast("string"), lit(""))
    )
    num_files = element_at(lit(file_counts), group_index.cast("int"))
    end_offset = element_at(lit(list(accumulate(file_counts))), group_index.cast("int"))
    partition_id = (
        end_offset - num_files + pmod(xxhash64(*table.schema.names), num_files)
    )
    old_parts = [name for plan in plans.values() for name in plan.parts]
    repartitioned_df = table.read(old_parts).repartitionById(
        sum(file_counts), partition_id.cast("int")
    )
    table.commit(
        table.stage(repartitioned_df, next_part_name(group, table)), emptied=old_parts
    )


def compact(
    table: SnapshotTable, group: Column, target_bytes: int = TARGET_BYTES
) -> dict[str, GroupFileStats]:
    """Compact each group's small files to about `target_bytes`. `group` computes a row's group.

    Files are replaced in one atomic commit, so an interruption cannot lose or duplicate rows.
    Merged files compress better and may still be small, so compaction repeats until no work
    remains, making a second run a no-op.
    """
    before = after = _get_file_sizes(table)
    while plans := {
        g: plan
        for g, sizes in after.items()
        if (plan := _plan_compaction(sizes, target_bytes))
    }:
        _rewrite_groups(table, plans, group)
        after = _get_file_sizes(table)

    def get_group_stats(name: str) -> GroupFileStats:
        old_sizes, new_sizes = (
            list(chain(*sizes[name].values())) for sizes in (before, after)
        )
        return GroupFileStats(len(old_sizes), len(new_sizes), sum(old_sizes))

    return {name: get_group_stats(name) for name in before}
