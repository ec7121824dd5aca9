"""Run numpy code in Spark tasks on Arrow batch slices of bounded byte size.

Vectorised code needs many times its input size in memory, so each Arrow batch is first split into
slices. A single row is never split.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.storage.shipping import ship_library

Columns = Mapping[str, Any]

SLICE_BYTES = 4 << 20
# Estimated per-row overhead, such as a signature, counted towards the slice size.
_BYTES_PER_ROW = 1_024
_MAX_PARTIAL_COUNTS = 500_000


def slices(values: pa.Array, most_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string, binary or list array into slices of at most `most_bytes` plus one row."""
    if pa.types.is_list(values.type):
        row_bytes = (
            values.value_lengths().fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        row_bytes = pc.binary_length(values).fill_null(0).to_numpy()
    cumulative_bytes = np.cumsum(row_bytes + _BYTES_PER_ROW, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // most_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def _cast_to_32bit_offsets(values: pa.Array) -> pa.Array:
    type_mapping = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}
    return values.cast(type_mapping.get(values.type, values.type))


def map_column_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    most_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `column` in an Arrow UDF. It must return one result per row."""
    ship_library(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        batch = _cast_to_32bit_offsets(batch)
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in slices(batch, most_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it at each use of its result.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[Columns]], Iterable[Columns]],
    schema: str,
    sized_by: str = "text",
    most_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Pass each partition to `func` as an iterator of slices, and return its output as a DataFrame.

    A slice maps column names to Arrow arrays. Output columns may also be numpy arrays or lists.
    """
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            {
                name: _cast_to_32bit_offsets(batch[name][row_slice])
                for name in batch.column_names
            }
            for batch in batches
            for row_slice in slices(batch[sized_by], most_bytes)
        )
        for result in func(batch_slices):
            yield from pa.table(
                {name: result[name] for name in arrow_schema.names}, arrow_schema
            ).to_batches()

    return rows.mapInArrow(apply, schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[Columns], Columns],
    schema: str,
    **slice_options: Any,
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to one slice at a time."""
    return map_partitions(
        rows, lambda batches: map(func, batches), schema, **slice_options
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(tables)
    keys = [name for name in table.column_names if name != "count"]
    totals = table.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return totals.rename_columns({"count_sum": "count"})


def aggregate_text_counts(
    rows: DataFrame, func: Callable[[Columns], Iterable[pa.Table]], key_schema: str
) -> DataFrame:
    """Sum `count` over the tables `func` yields per slice, grouped by the `key_schema` (DDL) columns.

    Each task pre-aggregates its counts in bounded memory before the shuffle.
    """

    def count_partition(batches: Iterator[Columns]) -> Iterator[pa.Table]:
        pending: list[pa.Table] = []
        for table in (table for batch in batches for table in func(batch)):
            pending.append(table)
            if sum(map(len, pending)) > 2 * _MAX_PARTIAL_COUNTS:
                pending = [_merge_counts(pending)]
                if len(pending[0]) > _MAX_PARTIAL_COUNTS:
                    yield pending.pop()
        if pending:
            yield _merge_counts(pending)

    partial_counts = map_partitions(
        rows, count_partition, f"{key_schema}, count bigint"
    )
    return partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )
