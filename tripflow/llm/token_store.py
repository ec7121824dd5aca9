"""Store a tokenised corpus as ORC files sorted by document id.

`tokens/` has one file, or *shard*, per `doc_id` range. Token ids are an integer array, which ORC
stores with run-length encoding. Each stripe has a row index and Bloom filters on `doc_id`, so tasks
read stripes in parallel and `doc_id` predicates skip files, stripes and row groups.
`shards/` records each shard's global token offset. It is written last and marks the store complete.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from tripflow.llm.corpus import doc_id, text_or_empty
from tripflow.llm.tasks import Columns, map_partitions
from tripflow.llm.tokenizer import Tokenizer
from tripflow.llm.workspace import WRITE_SETTINGS
from tripflow.session import default_settings

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1_000

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, documents bigint, shard_tokens bigint, shard_start bigint"


def _orc_options(stripe_bytes: int) -> dict[str, str | int | float]:
    return {
        "compression": "zstd",
        # Format 0.12 introduced RLE v2, the bit-packed run-length encoding.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }


def _tokenize_sorted_shards(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_shard(batches: Iterator[Columns]) -> Iterator[Columns]:
        token_offset = 0
        for batch in batches:
            ids = broadcast_tokenizer.value.encode(batch["text"], end_id)
            starts = token_offset + ids.offsets[:-1]
            yield {
                **batch,
                "start_in_shard": starts,
                "n_tokens": ids.lengths,
                "ids": ids.to_arrow(),
            }
            token_offset += len(ids.values)

    # Sort before encoding, as the range partitioner's sampling pass would encode the texts twice.
    # The source partition id breaks ties between duplicate rows, so a skewed key can be split.
    sort_keys = "doc_id", "text_hash", "read_by"
    sorted_docs = (
        docs.select(doc_id(), text_or_empty())
        .withColumns({"text_hash": xxhash64("text"), "read_by": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", spark_partition_id().alias("shard"), "text")
    )
    return map_partitions(sorted_docs, encode_shard, _TOKENS_SCHEMA)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each text in full, append `end_id`, and write the store to `path`, which must be new.

    A null or empty text encodes to just `end_id`. Duplicate rows are preserved. Null document ids
    sort first, and rows with the same id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    with default_settings(spark, WRITE_SETTINGS):
        tokens = _tokenize_sorted_shards(docs, tokenizer, end_id)
        tokens.write.options(**_orc_options(stripe_bytes)).orc(f"{path}/tokens")
    shard_tokens = col("shard_tokens")
    shards = (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("shard")
        .agg(count("*").alias("documents"), F.sum("n_tokens").alias("shard_tokens"))
        .withColumn(
            "shard_start",
            F.sum(shard_tokens).over(Window.orderBy("shard")) - shard_tokens,
        )
    )
    shards.write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the store as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes, and `ids` is pruned when unused.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    return tokens.join(shards, "shard").select("doc_id", start, "n_tokens", "ids")
