"""Word tokenization and counts. Text is split on ASCII whitespace, with A-Z lower-cased."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, log2, octet_length

from tripflow.llm.corpus import text_or_empty
from tripflow.llm.ragged import RaggedArray
from tripflow.llm.tasks import Columns, aggregate_text_counts

MAX_WORD_BYTES = 64


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, RaggedArray]:
    """Return the vocabulary of `texts`, and each text as a list of indices into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_non_empty).dictionary_encode()
    offsets = (
        RaggedArray(is_non_empty, tokens.offsets.to_numpy()).where(is_non_empty).offsets
    )
    return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)


def count_words_in_batch(texts: pa.StringArray) -> pa.Table:
    """Return each `word` in `texts` with its `count`. The result may include the empty string."""
    counts = pc.ascii_split_whitespace(pc.ascii_lower(texts)).values.value_counts()
    return pa.table(counts.flatten(), ["word", "count"])


def count_words(docs: DataFrame) -> DataFrame:
    """Return each `word` with its `count` across all documents."""

    def count_batch(batch: Columns) -> Iterator[pa.Table]:
        yield count_words_in_batch(batch["text"])

    counts = aggregate_text_counts(
        docs.select(text_or_empty()), count_batch, "word string"
    )
    return counts.where(col("word") != "")


def get_top_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to `max_words` of the most frequent words of at most 64 bytes, by descending count.

    The frequency cutoff comes from a histogram of the counts, so nothing is sorted in Spark and at
    most `max_words` words are collected. `counts` is read twice, so it should be materialized.
    """
    short_words = counts.where(octet_length("word") <= MAX_WORD_BYTES)
    log_bin = floor(16 * log2("count")).alias("level")
    running_total, cutoff_bin = 0, -1
    for bin_id, bin_size in sorted(
        short_words.groupBy(log_bin).count().collect(), reverse=True
    ):
        running_total += bin_size
        if running_total > max_words:
            cutoff_bin = bin_id
            break
    top_words = (
        short_words.where(log_bin > cutoff_bin).select("word", "count").toArrow()
    )
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])
