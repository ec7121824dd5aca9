"""Command-line interface with one subcommand per job, plus `query` for named queries.

Arguments are derived from each job's signature: required parameters become positional arguments
and the rest become options. Paths may be local, on HDFS or in an object store.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.times import Period
from tripflow.jobs.daily_tips import follow_trip_files
from tripflow.jobs.ledger_report import run_ledger_report
from tripflow.jobs.log_capture import capture_log
from tripflow.jobs.log_monitor import run_log_monitor, watch_log
from tripflow.jobs.month_reload import load_delivery_files
from tripflow.jobs.tip_merge import merge_new_trip_files
from tripflow.jobs.transaction_upsert import upsert_transaction_files
from tripflow.jobs.trip_archive import append_trip_files, compact_trip_table
from tripflow.jobs.trip_cleaning import clean_trips
from tripflow.jobs.trip_export import export_trip_files
from tripflow.jobs.trip_ingest import ingest_trip_files
from tripflow.jobs.trip_report import run_trip_report
from tripflow.jobs.zone_report import run_zone_report
from tripflow.plans.catalog import get_named_queries
from tripflow.session import start_session
from tripflow.sources.schemas import FLEETS
from tripflow.storage.change_log import ChangeLog, read_current
from tripflow.storage.snapshots import SnapshotTable


def _save_or_show(df: DataFrame, save_to: str | None, shown_rows: int) -> None:
    if save_to:
        df.write.parquet(save_to)
    else:
        df.show(shown_rows, truncate=False)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    save_to: str | None = None,
    shown_rows: int = 20,
) -> None:
    """Run a named query on Parquet tables and show the first rows or save the full result.

    Intermediate tables and checkpoints are retained only if `output` is set.
    """
    query = get_named_queries()[name]
    options = {"output": output} if output else {}
    if output and "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{name} writes no tables of its own; --save-to keeps its result"
        )
    _save_or_show(query(spark, data_dir, **options), save_to, shown_rows)


def read_table(
    spark: SparkSession,
    table_path: str,
    save_to: str | None = None,
    shown_rows: int = 20,
) -> None:
    """Read a job's current table snapshot and show the first rows or save the full result."""
    _save_or_show(read_current(spark, table_path), save_to, shown_rows)


def settle_table(spark: SparkSession, table_path: str) -> None:
    """Compact a table's upsert deltas into its base so that reads need no join."""
    ChangeLog(spark, table_path).settle()


def list_unused_folders(spark: SparkSession, table_path: str) -> None:
    """Print the table directories that contain only superseded or uncommitted partitions.

    They can be deleted with the storage system's tools while no job reads or writes the table.
    """
    for folder in SnapshotTable(spark, table_path).unused_folders():
        print(folder)


COMMANDS: dict[str, Callable] = {
    "trip-report": run_trip_report,
    "ledger-report": run_ledger_report,
    "zone-report": run_zone_report,
    "log-monitor": run_log_monitor,
    "watch-log": watch_log,
    "capture-log": capture_log,
    "clean-trips": clean_trips,
    "append-trips": append_trip_files,
    "compact-trips": compact_trip_table,
    "ingest-trips": ingest_trip_files,
    "reload-month": load_delivery_files,
    "merge-tips": merge_new_trip_files,
    "follow-tips": follow_trip_files,
    "export-trips": export_trip_files,
    "upsert-transactions": upsert_transaction_files,
    "read-table": read_table,
    "settle-table": settle_table,
    "unused-folders": list_unused_folders,
    "query": run_query,
}

_PERIOD_OPTIONS = {"type": Period.parse, "metavar": "DAYS"}
_PERIOD_FORMATS = "2023, 2023-02 or 2023-02-01..2023-02-06"

_ARGUMENTS: dict[str, dict] = {
    "trip_files": {"help": "trip CSV files: a file, a folder or a quoted glob"},
    "zone_file": {"help": "the zone lookup as CSV"},
    "block_files": {"help": "block CSV files"},
    "transaction_files": {"help": "transaction CSV files"},
    "source": {"help": "a folder in which log files land, or socket://host:port"},
    "output": {"help": "the folder to write to"},
    "table_path": {"help": "the folder of the stored table"},
    "file_month": {"help": "the month that the files deliver, such as 2023-07"},
    "revision": {"type": int, "help": "a higher revision replaces the month"},
    "fleet": {"choices": FLEETS, "help": "whose trips the files hold"},
    "header": {"help": "the first line of the files"},
    "file_format": {
        "choices": ("parquet", "text"),
        "help": "the format of the log files",
    },
    "multi_line": {
        "action": "store_true",
        "help": "allow line breaks inside quoted fields",
    },
    "single_file": {"action": "store_true", "help": "write one merged file"},
    "live": {"action": "store_true", "help": "keep waiting for new files"},
    "seconds": {"type": float, "help": "stop cleanly after this long"},
    "trigger_seconds": {"type": float, "help": "how often to look for new files"},
    "target_bytes": {"type": int, "help": "the size that merged files should have"},
    "period": {
        **_PERIOD_OPTIONS,
        "help": f"days on which trips may start: {_PERIOD_FORMATS}",
    },
    "shown_rows": {"type": int, "help": "how many rows to print"},
    "target_zone": {"type": int, "help": "the zone to measure distances to"},
    "short_trip_period": {
        **_PERIOD_OPTIONS,
        "help": f"days to count short trips on: {_PERIOD_FORMATS}",
    },
    "activity_period": {
        **_PERIOD_OPTIONS,
        "help": f"days to report activity for: {_PERIOD_FORMATS}",
    },
    "fee_period": {
        **_PERIOD_OPTIONS,
        "help": f"days to report fees for: {_PERIOD_FORMATS}",
    },
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "see the command `list`",
    },
    "data_dir": {"help": "the folder of the raw Parquet tables"},
    "save_to": {"help": "a new folder for the whole result as Parquet"},
}


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=inspect.getdoc(job)
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            argument_spec = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **argument_spec)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option, default=parameter.default, **argument_spec
                )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28} {_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    COMMANDS[command](start_session(f"tripflow {command}"), **arguments)
