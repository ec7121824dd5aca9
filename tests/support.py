"""Shared test helpers for managing the Spark session, building tables and comparing rows."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.session import start_session

# Larger results are compared column-wise for exact equality, which is much faster.
MAX_COLLECTED_ROWS = 500_000


def get_shared_session():
    """Return a Spark session in a DST time zone. Results must not depend on the time zone."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": 8,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    spark = start_session("tripflow tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, values):
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured_work(spark):
    """Yield a dict that is populated on exit with metrics for the stages run in the block.

    `shuffled` and `wrote` are the total shuffle write and output row counts. `task_memory` is the
    peak execution memory of any task in bytes, and `task_rows` is the maximum number of shuffle
    rows read by any task.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = {}

    def get_next_stage_id():
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = filter(tracker.getStageInfo, range(first_stage_id, get_next_stage_id()))
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["wrote"] = sum(stage.outputRecords() for stage in stages)
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        context.statusStore().taskSummary(s.stageId(), s.attemptId(), quantiles)
        for s in stages
    )
    peaks = [summary.get() for summary in summaries if summary.isDefined()]
    metrics["task_memory"] = max(
        (peak.peakExecutionMemory().head() for peak in peaks), default=0
    )
    shuffle_read_counts = (
        peak.shuffleReadMetrics().readRecords().head() for peak in peaks
    )
    metrics["task_rows"] = max(shuffle_read_counts, default=0)


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def _sort_key(row):
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in rounded]


def _to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_rows(df):
    return _to_tuples(df.toArrow())


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(collect_rows(df.select(*columns) if columns else df), key=_sort_key)


def _connect(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sql(data_dir, statement):
    """Execute `statement` in DuckDB against the Parquet tables in `data_dir`."""
    return _connect(data_dir).execute(statement)


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected and type(found) is type(expected)


def assert_matches_sql(df, data_dir, statement):
    connection = _connect(data_dir)
    result = connection.sql(statement)
    expected_columns = list(result.columns)
    assert df.columns == expected_columns, f"{df.columns} != {expected_columns}"
    actual = df.toArrow()
    if len(actual) > MAX_COLLECTED_ROWS:
        sort_keys = [(name, "ascending") for name in expected_columns]
        assert (
            actual.sort_by(sort_keys).columns
            == result.to_arrow_table().sort_by(sort_keys).columns
        )
        return
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (_to_tuples(actual), result.fetchall())
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
