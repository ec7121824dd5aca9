"""CSV exports that are compatible with other tools and round-trip through Spark."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are doubled as in RFC 4180. Spark's defaults would trim text and rewrite line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def format_run_timestamp(now: datetime | None = None) -> str:
    """Format a UTC timestamp for directory names. It sorts chronologically and has no colons."""
    return (now or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%d_%H-%M-%S.%f")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header to a new directory, one file per task.

    Timestamps are written with second precision.
    """
    df.write.options(**_CSV_OPTIONS).csv(path)


def export_csv(df: DataFrame, root: str, name: str, single_file: bool = False) -> str:
    """Write CSV with a header to `root/<name>_<timestamp>` and return that path.

    `single_file` writes one file from a single task, so use it only for exports small enough to
    open manually. Upstream stages still run in parallel.
    """
    path = f"{root}/{name}_{format_run_timestamp()}"
    write_csv(df.repartition(1) if single_file else df, path)
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export, failing on a header mismatch or malformed row. Empty strings become null."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
