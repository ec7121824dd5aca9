"""A Parquet table whose partitions (*parts*) can be replaced atomically.

Spark's partition overwrite deletes old files before the new ones are in place, so a failure in
between loses data. Here each change is written to a new directory, and a small commit file then
maps every part to its directory:

    commits/0000000007.json    {"parts": {"2023-01": "data/5f/table_part=2023-01"}, "notes": {}}
    data/5f/table_part=2023-01/*.parquet

Readers use the latest commit and never see a partial write. `notes` holds commit metadata, so a
job can record its load progress atomically with the data. Concurrent writers are not supported.
"""

import json
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Sequence
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from tripflow.operators.joins import join_null_safe
from tripflow.storage.files import Folder

KEPT_COMMITS = 10

_PART = "table_part"
_UNNAMED_PART = "__HIVE_DEFAULT_PARTITION__"

# Maps each part name to its directory.
Parts = dict[str, str]


def _parse_part_name(dir_name: str) -> str:
    name = unquote(dir_name.removeprefix(f"{_PART}="))
    return "" if name == _UNNAMED_PART else name


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).where(lit(False))


class SnapshotTable:
    """The latest snapshot of the table at `path`. A new table starts empty with `schema`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark, self._path = spark, path
        self._root = Folder(spark, path)
        self._commits = Folder(spark, f"{path}/commits")
        self._own_commits: deque[tuple[str, set[str]]] = deque()
        self._own_folders: dict[str, set[str]] = {}

        if commits := self._commits.names():
            snapshot = json.loads(self._commits.read_text(commits[-1]))
        elif schema is not None:
            snapshot = {
                "version": 0,
                "schema": schema.jsonValue(),
                "parts": {},
                "notes": {},
            }
        else:
            raise FileNotFoundError(f"No table has been committed at {path}")
        self.version: int = snapshot["version"]
        self.schema = StructType.fromJson(snapshot["schema"])
        self.parts: Parts = snapshot["parts"]
        self.notes: dict[str, Any] = snapshot["notes"]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only `parts` without listing the files of other parts."""
        names = self.parts.keys() if parts is None else self.parts.keys() & set(parts)
        return self.read_staged({name: self.parts[name] for name in names})

    def groups(self) -> dict[str, list[str]]:
        """Return each group's part names, oldest first. Names must come from `next_part_name`."""
        parts_by_group = defaultdict(list)
        for name in sorted(self.parts):
            parts_by_group[group_of(name)].append(name)
        return dict(parts_by_group)

    def file_sizes(self, part: str) -> list[int]:
        return self._root.file_sizes(self.parts[part])

    def stage(self, rows: DataFrame, part: Column) -> Parts:
        """Write `rows` partitioned by `part`. They are not visible to readers until `commit`."""
        data_dir = self._root.claim(f"data/{uuid4().hex}")
        output_df = rows.select(*self.schema.names, part.cast("string").alias(_PART))
        writer = output_df.write.option("maxRecordsPerFile", 0).partitionBy(_PART)
        writer.parquet(f"{self._path}/{data_dir}")
        staged = {
            _parse_part_name(entry): f"{data_dir}/{entry}"
            for entry in self._root.names(data_dir)
        }
        self._own_folders[data_dir] = set(staged.values())
        return staged

    def read_staged(self, staged: Parts) -> DataFrame:
        """Read the given parts, whether or not they have been committed."""
        if not staged:
            return create_empty_df(self._spark, self.schema)
        paths = sorted(f"{self._path}/{part_dir}" for part_dir in staged.values())
        return self._spark.read.schema(self.schema).parquet(*paths)

    def commit(self, staged: Parts, emptied: Iterable[str] = (), **notes: Any) -> None:
        """Atomically drop the `emptied` parts, publish the `staged` parts and update `notes`.

        Raises `FileExistsError` if another writer has committed since this table was opened.
        """
        version = self.version + 1
        notes = self.notes | notes
        parts = {
            name: self.parts[name] for name in self.parts.keys() - set(emptied)
        } | staged
        name = f"{version:010d}.json"
        commit = dict(
            version=version, schema=self.schema.jsonValue(), parts=parts, notes=notes
        )
        self._commits.publish_text(name, json.dumps(commit, sort_keys=True))
        self.version, self.parts, self.notes = version, parts, notes
        self._own_commits.append((name, set(parts.values())))
        if len(self._own_commits) > KEPT_COMMITS:
            self.remove_own_unused(KEPT_COMMITS)

    def replace_all(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with `rows`."""
        self.commit(self.stage(rows, lit("all")), emptied=self.parts, **notes)

    def merge(
        self,
        rows: DataFrame,
        part: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> list[str]:
        """Rewrite the affected parts as `merge_fn(existing_df, rows)` and return their names.

        `part` should have low cardinality, such as days or hash buckets, since each value becomes
        a directory. The number of tasks writing each part scales with its size.
        """

        def rewrite_parts(names: list[str]) -> None:
            merged_df = merge_fn(self.read(names), rows).withColumn(_PART, part)
            self.commit(
                self.stage(merged_df.hint("rebalance", _PART), col(_PART)),
                names,
                **notes,
            )

        if not self.parts:
            rewrite_parts([])
            return list(self.parts)
        rows.persist()
        try:
            parts = rows.select(coalesce(part.cast("string"), lit(""))).distinct()
            if affected_parts := [name for (name,) in parts.collect()]:
                rewrite_parts(affected_parts)
            return affected_parts
        finally:
            rows.unpersist()

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], part: Column, **notes: Any
    ) -> list[str]:
        """Upsert `rows` by `keys` and return the affected parts. `keys` must determine `part`."""

        def apply_upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return join_null_safe(
                target_df, source_df.select(*keys), keys, "left_anti"
            ).unionByName(source_df)

        return self.merge(rows, part, apply_upsert, **notes)

    def unused_folders(self) -> list[str]:
        """List replaced parts and uncommitted writes, safe to delete once no job uses the table."""
        in_use, unused = set(self.parts.values()), []
        for data_dir in (f"data/{name}" for name in self._root.names("data")):
            parts = {f"{data_dir}/{name}" for name in self._root.names(data_dir)}
            unused += parts - in_use if parts & in_use else [data_dir]
        return sorted(f"{self._path}/{data_dir}" for data_dir in unused)

    def remove_own_unused(self, commits_to_retain: int = 1) -> None:
        """Delete old commits and unreferenced data, limited to files written by this instance."""
        while len(self._own_commits) > max(commits_to_retain, 1):
            self._commits.remove(self._own_commits.popleft()[0])
        in_use = set().union(*(parts for _, parts in self._own_commits))
        for data_dir, parts in list(self._own_folders.items()):
            for name in parts - in_use if parts & in_use else [data_dir]:
                self._root.remove(name)
            parts &= in_use
            if not parts:
                del self._own_folders[data_dir]


def next_part_name(group: Column, table: SnapshotTable) -> Column:
    """Build the `<group>@<version>` name for a part added in the table's next commit."""
    return concat_ws("", group.cast("string"), lit(f"@{table.version + 1:010d}"))


def group_of(part: str) -> str:
    return part.rpartition("@")[0]
