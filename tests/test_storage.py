"""Tests for scratch tables, atomically committed tables and CSV exports."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.odd_tables import ZONES
from tests.support import collect_sorted_rows, table
from tripflow.graph.loops import IterationContext
from tripflow.session import clone_session
from tripflow.storage import change_log, scratch, snapshots
from tripflow.storage.change_log import ChangeLog, read_current
from tripflow.storage.compaction import compact
from tripflow.storage.exports import export_csv, read_export, format_run_timestamp
from tripflow.storage.files import Folder
from tripflow.storage.snapshots import SnapshotTable, next_part_name


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, "part string, key int, value string", values)


@pytest.fixture
def reopen(spark, rows, tmp_path):
    return lambda: SnapshotTable(spark, str(tmp_path), rows().schema)


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
        "spark.checkpoint.dir": str(tmp_path),
    }
    materialized_df = scratch.materialize(
        clone_session(spark, conf).range(3), "numbers"
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
        "spark.checkpoint.dir": "",
    }
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(clone_session(spark, conf), "anything")


def test_iteration_context_retains_only_latest_version(spark):
    context = IterationContext(spark.range(3))
    state = context.table
    for _ in range(3):
        state, metrics = context.save(
            "state", state.selectExpr("2 * id AS id"), most=F.max("id")
        )

    assert metrics == {"most": 16}
    assert collect_sorted_rows(context.result("state")) == [(0,), (8,), (16,)]
    folder = Path(state.inputFiles()[0].removeprefix("file://")).parents[1]
    assert sorted(entry.name for entry in folder.iterdir()) == ["state-3", "table-1"]


def test_folder_removes_only_entries_it_created(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("ours", "text")
    folder.remove("ours")

    with pytest.raises(FileExistsError):
        folder.claim("theirs")
    with pytest.raises(PermissionError):
        folder.remove("theirs")
    assert folder.names() == ["theirs"]


def test_upsert_rewrites_only_affected_partitions(rows, reopen):
    special_name = "a/b=c %20*"
    initial_df = rows(
        ("x", 1, "old"),
        (special_name, 2, "old"),
        (special_name, 3, "old"),
        (None, None, "old"),
    )
    reopen().upsert(initial_df, ["key"], col("part"))
    partitions_before = reopen().parts
    updates_df = rows((special_name, 2, "new"), (None, None, "new"))
    affected_partitions = reopen().upsert(updates_df, ["key"], col("part"))

    assert sorted(affected_partitions) == ["", special_name]
    assert reopen().parts["x"] == partitions_before["x"]
    expected = [(1, "old"), (2, "new"), (3, "old"), (None, "new")]
    assert collect_sorted_rows(reopen().read(), "key", "value") == expected


def test_staged_rows_are_invisible_until_committed(rows, reopen):
    reopen().replace_all(rows(("x", 1, "old")), load=1)
    writer = reopen()
    staged = writer.stage(rows(("x", 1, "new")), col("part"))
    assert (collect_sorted_rows(reopen().read(), "value"), reopen().notes) == (
        [("old",)],
        {"load": 1},
    )

    writer.commit(staged, emptied=writer.parts, load=2)
    assert (collect_sorted_rows(reopen().read(), "value"), reopen().notes) == (
        [("new",)],
        {"load": 2},
    )


def test_stale_writer_fails_on_commit_conflict(rows, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace_all(rows(("x", 1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.replace_all(rows(("x", 1, "second")))
    assert collect_sorted_rows(reopen().read(), "value") == [("first",)]


def test_writer_expires_only_its_own_snapshots(rows, reopen, monkeypatch):
    monkeypatch.setattr(snapshots, "KEPT_COMMITS", 1)
    reopen().replace_all(rows(("x", 0, "earlier run")))
    writer = reopen()
    previous_partition = writer.parts["all"]
    for key in (1, 2, 3):
        writer.replace_all(rows(("x", key, "this run")))

    [unused_folder] = writer.unused_folders()
    assert Path(unused_folder).name in previous_partition
    assert collect_sorted_rows(reopen().read(), "key") == [(3,)]


def test_replaced_partition_is_unused_even_with_active_sibling(rows, reopen):
    writer = reopen()
    writer.upsert(rows(("x", 1, "old"), ("y", 2, "old")), ["key"], col("part"))
    writer.upsert(rows(("x", 1, "new")), ["key"], col("part"))
    assert [Path(folder).name for folder in writer.unused_folders()] == ["table_part=x"]

    writer.remove_own_unused()
    assert writer.unused_folders() == []
    assert collect_sorted_rows(reopen().read(), "key", "value") == [
        (1, "new"),
        (2, "old"),
    ]


def test_change_log_compacts_small_deltas_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "MOST_PARTS_PER_GROUP", 2)
    numbers = spark.range(0, 5_000, 1, 1)
    base_df = numbers.selectExpr("nullif(id, 0) AS key", "md5(string(id)) AS value")
    log = ChangeLog(spark, str(tmp_path), base_df.schema, ["key"])
    log.append(base_df, lit("all"), 0)
    [base_partition] = log.table.parts
    for batch_id, key in ((1, None), (2, 1), (2, 1), (3, None)):
        log.append(
            table(spark, base_df.schema, [(key, f"batch {batch_id}")]),
            lit("all"),
            batch_id,
        )

    current = dict(collect_sorted_rows(read_current(spark, str(tmp_path))))
    assert (log.read().count(), current[None], current[1]) == (
        5_000,
        "batch 3",
        "batch 2",
    )
    assert base_partition in log.table.parts and len(log.table.parts) == 2


def test_small_base_is_rewritten_only_by_full_compaction(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "MOST_PARTS_PER_GROUP", 2)
    log = ChangeLog(spark, str(tmp_path), rows().schema, ["key"])
    log.append(rows(("a", 0, "base"), ("a", 1, "base")), col("part"), 0)
    [base_partition] = log.table.parts
    log.append(rows(("a", 1, "first"), ("a", 2, "first")), col("part"), 1)
    log.append(rows(("a", 2, None), ("a", 3, "second")), col("part"), 2)
    assert base_partition in log.table.parts and len(log.table.parts) == 2

    log.settle()
    assert base_partition not in log.table.parts and len(log.table.parts) == 1
    expected = [(0, "base"), (1, "first"), (2, None), (3, "second")]
    assert collect_sorted_rows(log.read(), "key", "value") == expected


def test_large_group_is_compacted_to_target_file_size(spark, tmp_path):
    source_df = spark.range(0, 12_000, 1, 24).selectExpr("md5(string(id)) AS value")
    snapshot_table = SnapshotTable(spark, str(tmp_path), source_df.schema)
    snapshot_table.commit(
        snapshot_table.stage(source_df, next_part_name(lit(None), snapshot_table))
    )

    stats = compact(snapshot_table, lit(None), target_bytes=100_000)[""]
    [partition] = snapshot_table.parts
    assert (stats.files_before, stats.files_after) == (
        24,
        -(-stats.bytes_before // 100_000),
    )
    assert all(50_000 < size < 110_000 for size in snapshot_table.file_sizes(partition))
    assert collect_sorted_rows(snapshot_table.read()) == collect_sorted_rows(source_df)


def test_interrupted_move_resumes_without_duplicating_files(spark, tmp_path):
    for name in ("from/a", "from/b", "to/a"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    Folder(spark, str(tmp_path)).move("from", "to")
    assert sorted(file.read_text() for file in (tmp_path / "to").iterdir()) == [
        "from/b",
        "to/a",
    ]


def test_opening_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path))


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_export_round_trips(spark, tmp_path, single_file):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    values = [
        (zone, name or None, Decimal("-0.10"), dst_gap_time)
        for zone, _, name, _ in ZONES
    ]
    values += [
        (None, None, None, None),
        (8, "id", Decimal("9999999999.99"), datetime(1, 1, 1)),
    ]
    source_df = table(
        spark, "id bigint, name string, tip decimal(12,2), at timestamp_ntz", values
    )

    path = export_csv(source_df.repartition(3), str(tmp_path), "trips", single_file)
    assert len(list(Path(path).glob("*.csv"))) == (1 if single_file else 3)
    assert collect_sorted_rows(
        read_export(spark, path, source_df.schema)
    ) == collect_sorted_rows(source_df)


def test_run_timestamp_is_sortable_and_filesystem_safe():
    assert (
        format_run_timestamp(datetime(2023, 2, 1, 9, 5, tzinfo=UTC))
        == "2023-02-01_09-05-00.000000"
    )
