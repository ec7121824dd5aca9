"""A merge-on-read table with one current row per key, updated by appending changes.

Keys are partitioned into *groups*, such as days. The oldest part of a group is its base, and each
later part is a delta with the rows changed by one batch. Write cost therefore depends only on the
batch size. Reads shuffle only the deltas, and groups compacted into one part are scanned directly.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from tripflow.operators.joins import join_null_safe
from tripflow.storage.snapshots import SnapshotTable, group_of, next_part_name

MOST_PARTS_PER_GROUP = 8
KEYS_NOTE = "newest_by"

_BOOKKEEPING = "change_group", "batch_id"

# Maps each group to a selection of its part names, oldest first.
PartsByGroup = Mapping[str, Sequence[str]]


class ChangeLog:
    """A change log table at `path`. `schema` and `keys` are optional if it already exists."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
    ):
        if schema is not None:
            schema = (
                StructType([*schema])
                .add("change_group", "string")
                .add("batch_id", "long")
            )
        self.table = SnapshotTable(spark, path, schema)
        self._keys = list(keys or self.table.notes[KEYS_NOTE])

    def _grouped(self, groups: Collection[str] | None) -> PartsByGroup:
        existing = self.table.groups()
        return (
            existing
            if groups is None
            else {name: existing[name] for name in existing.keys() & groups}
        )

    def history(self, groups: Collection[str] | None = None) -> DataFrame:
        """Return all stored row versions, with their `change_group` and `batch_id`."""
        return self.table.read(chain(*self._grouped(groups).values()))

    def read(self, groups: Collection[str] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to `groups`."""
        return self._newest(self._grouped(groups)).drop(*_BOOKKEEPING)

    def _newest(self, parts_by_group: PartsByGroup) -> DataFrame:
        compacted_df = self.table.read(
            base for base, *deltas in parts_by_group.values() if not deltas
        )
        groups_with_deltas = [
            parts for parts in parts_by_group.values() if len(parts) > 1
        ]
        if not groups_with_deltas:
            return compacted_df
        base_df = self.table.read(parts[0] for parts in groups_with_deltas)
        delta_df = self.table.read(chain(*(parts[1:] for parts in groups_with_deltas)))
        value_cols = [name for name in delta_df.columns if name not in self._keys]
        latest_df = delta_df.groupBy(*self._keys).agg(
            *(max_by(name, "batch_id").alias(name) for name in value_cols)
        )
        unchanged_df = join_null_safe(
            base_df, delta_df.select(*self._keys), self._keys, "left_anti"
        )
        return compacted_df.unionByName(unchanged_df).unionByName(latest_df)

    def append(self, changes_df: DataFrame, group: Column, batch_id: int) -> set[str]:
        """Append a batch of changes and return the names of the affected groups.

        A batch must have at most one row per key, and a key must always map to the same `group`.
        `batch_id` must increase between calls, but retrying the last call is idempotent.
        Groups with too many parts have their deltas compacted. Only `settle` rewrites a base.
        """
        tagged_df = changes_df.withColumns(
            {
                "change_group": group.cast("string"),
                "batch_id": lit(batch_id).cast("bigint"),
            }
        )
        staged = self.table.stage(
            tagged_df, next_part_name(col("change_group"), self.table)
        )
        if staged:
            self.table.commit(staged, **{KEYS_NOTE: self._keys})
        groups = self.table.groups()
        groups_to_compact = (
            name for name in groups if len(groups[name]) > MOST_PARTS_PER_GROUP
        )
        self._merge({name: groups[name][1:] for name in groups_to_compact})
        return set(map(group_of, staged))

    def settle(self, but: Collection[str] = ()) -> None:
        """Compact each group into a single part, skipping the groups in `but`."""
        candidates = self._grouped(self.table.groups().keys() - set(but))
        self._merge(
            {name: parts for name, parts in candidates.items() if len(parts) > 1}
        )

    def _merge(self, parts_by_group: PartsByGroup) -> None:
        if parts_by_group:
            merged_df = self._newest(parts_by_group).hint("rebalance", "change_group")
            staged = self.table.stage(
                merged_df, next_part_name(col("change_group"), self.table)
            )
            self.table.commit(staged, emptied=chain(*parts_by_group.values()))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the change log or snapshot table at `path`."""
    table = SnapshotTable(spark, path)
    return ChangeLog(spark, path).read() if KEYS_NOTE in table.notes else table.read()
