"""Read documents and build row keys that handle null or duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(text: Column | str = "text") -> Column:
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Return a deterministic, non-null key derived from the document's id and text."""
    # Cast to the stored type up front, since a cast inside a join would cost an extra shuffle.
    return (
        struct(doc_id(), xxhash64(text_or_empty())).cast(ROW_KEY_TYPE).alias("row_key")
    )


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds`, excluded from training.

    The split depends only on the id, so it is stable as the corpus grows. No null id is held out.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `row_key` in `keys`.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept,
    so reruns and task retries are deterministic. Duplicates are combined map-side and the join
    reuses the aggregation's partitioning, so each text is shuffled only once.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    unique_docs = (
        docs.select(row_key(), struct("*").alias("row"))
        .groupBy("row_key")
        .agg(min_by("row", tiebreaker).alias("row"))
    )
    return unique_docs.join(keys.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )
