"""Streaming deduplication, regardless of how many duplicates arrive or how far apart."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, octet_length, sha2, unhex

_DIGEST_COLUMN = "row_digest"


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Emit `columns` once per key, on first arrival. `keys` must be non-null string columns.

    State never expires, so it stores a SHA-256 digest of each key instead of long strings.
    Streaming `dropDuplicates` shuffles every row, which would send all duplicates of a hot key to
    one task. To limit this skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {"key": batch[_DIGEST_COLUMN], "place": pa.arange(0, batch.num_rows)}
            )
            first_indices = indexed_keys.group_by("key", use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    length_prefixed_key = concat_ws(":", *map(octet_length, keys), *keys)
    hashed = df.select(
        *columns, unhex(sha2(length_prefixed_key, 256)).alias(_DIGEST_COLUMN)
    )
    return (
        hashed.mapInArrow(deduplicate_batches, hashed.schema)
        .dropDuplicates([_DIGEST_COLUMN])
        .drop(_DIGEST_COLUMN)
    )
