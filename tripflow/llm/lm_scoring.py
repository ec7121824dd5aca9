"""Score documents with a log-bilinear model trained on the corpus and with a unigram baseline.

The neural model predicts *symbols*: an end-of-text marker, one symbol for each of the most frequent
words, and suffix classes for all other words. Within a class, a word's probability is proportional
to its count. This supports an open, fully counted vocabulary with a fixed-size model.

Frequent word counts are broadcast. The remaining counts grow with the corpus, so they stay in a
table and are joined. Training is data-parallel: each task trains a model replica on its partition,
and the replicas are averaged several times per pass over the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tripflow.llm.corpus import doc_id, text_or_empty
from tripflow.llm.log_bilinear import END, LogBilinear
from tripflow.llm.ragged import RaggedArray, mix64
from tripflow.llm.tasks import (
    Columns,
    aggregate_text_counts,
    map_partitions,
    map_slices,
)
from tripflow.llm.words import count_words, get_top_words, split_words
from tripflow.llm.workspace import Workspace, keep
from tripflow.operators.joins import join_lookup

# Pseudocount added to every word, and to one extra entry that represents all unseen words.
_SMOOTHING = 0.5
# Up to this many replicas, parallelism scales with the lower token target per replica.
# Beyond that, replicas are added only to keep each within the upper target.
_EARLY_REPLICAS = 32
_TOKENS_PER_REPLICA = 1_000_000, 64_000_000
_STATE_BLOCKS = 64
_SYMBOL_SLICE_OPTIONS = dict(sized_by="symbols", most_bytes=1 << 20)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters. `listed_words` caps the broadcast vocabulary, including `word_symbols`."""

    word_symbols: int = 1_535
    ending_symbols: int = 512
    dimensions: int = 16
    passes: int = 1
    averagings_per_pass: int = 4
    listed_words: int = 400_000

    @property
    def symbols(self) -> int:
        return 1 + self.word_symbols + self.ending_symbols


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent `words`, sorted by `counts` in descending order."""

    words: pa.StringArray
    counts: np.ndarray
    settings: ModelSettings

    def look_up(self, distinct_words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in `self.words`."""
        utf8 = RaggedArray.from_bytes(distinct_words)
        suffixes = np.zeros(len(distinct_words), np.uint64)
        for offset_from_end in (1, 2, 3):
            indices = np.maximum(utf8.offsets[1:] - offset_from_end, utf8.offsets[:-1])
            suffixes = suffixes << 8 | utf8.values[indices]
        symbols = (
            1
            + self.settings.word_symbols
            + mix64(suffixes) % self.settings.ending_symbols
        )

        indices = (
            pc.index_in(self.words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        ranks = np.flatnonzero(indices >= 0)
        counts = np.zeros(len(distinct_words), np.int64)
        counts[indices[ranks]] = self.counts[ranks]
        top_ranks = ranks[ranks < self.settings.word_symbols]
        symbols[indices[top_ranks]] = 1 + top_ranks
        return symbols.astype(np.uint16), counts


def _compute_smoothed_symbol_counts(
    counts_df: DataFrame, vocabulary: _Vocabulary, num_train_docs: int
) -> np.ndarray:
    """Sum the smoothed word counts by symbol."""
    broadcast_vocabulary = counts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def compute_doubled_counts(part: Columns) -> Iterator[pa.Table]:
        symbols, _ = broadcast_vocabulary.value.look_up(part["text"])
        yield pa.table({"symbol": symbols, "count": 2 * part["count"].to_numpy() + 1})

    words_df = counts_df.withColumnRenamed("word", "text")
    totals = aggregate_text_counts(
        words_df, compute_doubled_counts, "symbol int"
    ).toArrow()
    symbol_counts = np.zeros(vocabulary.settings.symbols)
    symbol_counts[totals["symbol"].to_numpy()] = totals["count"].to_numpy() * _SMOOTHING
    symbol_counts[END] = num_train_docs + _SMOOTHING
    symbol_counts[-vocabulary.settings.ending_symbols :] += _SMOOTHING
    return symbol_counts


def _encode(docs: DataFrame, vocabulary: _Vocabulary, num_train_docs: int) -> DataFrame:
    """Encode each text as `symbols`, with token statistics from the broadcast vocabulary.

    Words outside that vocabulary are returned in `unlisted` so their counts can be joined later.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_slice(part: Columns) -> Columns:
        distinct_words, word_ids = split_words(part["text"])
        symbols, counts = broadcast_vocabulary.value.look_up(distinct_words)
        rare_ids = word_ids.where(counts[word_ids.values] == 0)
        log_counts = RaggedArray(
            np.log10(counts + _SMOOTHING)[word_ids.values], word_ids.offsets
        )
        return {
            **part,
            "n_tokens": word_ids.lengths + 1,
            "n_known": word_ids.lengths - rare_ids.lengths + (num_train_docs > 0),
            "log_counts": log_counts.sums(np.float64)
            + np.log10(num_train_docs + _SMOOTHING),
            "symbols": RaggedArray(symbols[word_ids.values], word_ids.offsets)
            .ended_by(END)
            .to_bytes("<u2"),
            "unlisted": pa.ListArray.from_arrays(
                rare_ids.offsets, distinct_words.take(rare_ids.values)
            ),
        }

    schema = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        log_counts double, symbols binary, unlisted array<string>"""
    return map_slices(docs, encode_slice, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _average_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, num_tokens = 0.0, 0
    for batch in batches:
        weights = batch["tokens"].to_numpy()
        weighted_sum += weights @ RaggedArray.from_bytes(
            batch["state"], "<f4"
        ).values.reshape(len(batch), -1)
        num_tokens += weights.sum()
    mean = (weighted_sum / num_tokens).astype("<f4").tobytes()
    yield pa.record_batch({"block": batch["block"][:1], "state": [mean]})


def _train_and_average_replicas(
    model: LogBilinear, symbols_df: DataFrame, seed: int
) -> LogBilinear:
    """Train one model replica per partition and return their average, weighted by token count."""
    broadcast_model = symbols_df.sparkSession.sparkContext.broadcast(model)

    def train_replica(parts: Iterator[Columns]) -> Iterator[Columns]:
        replica = replace(
            broadcast_model.value, state=broadcast_model.value.state.copy()
        )
        num_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for part in parts:
            symbols = RaggedArray.from_bytes(part["symbols"], "<u2")
            replica.learn(symbols, rng)
            num_tokens += len(symbols.values)
        if num_tokens:
            blocks = [
                block.tobytes()
                for block in np.array_split(replica.state.ravel(), _STATE_BLOCKS)
            ]
            yield {
                "block": range(len(blocks)),
                "tokens": [num_tokens] * len(blocks),
                "state": blocks,
            }

    schema = "block int, tokens bigint, state binary"
    replicas_df = map_partitions(
        symbols_df, train_replica, schema, **_SYMBOL_SLICE_OPTIONS
    )
    averaged_df = replicas_df.groupBy("block").applyInArrow(
        _average_block, "block int, state binary"
    )
    state = b"".join(row.state for row in sorted(averaged_df.collect()))
    broadcast_model.destroy()
    return (
        replace(model, state=np.frombuffer(state, "<f4").reshape(2, -1))
        if state
        else model
    )


def _train(
    train_df: DataFrame,
    num_tokens: int,
    symbol_counts: np.ndarray,
    settings: ModelSettings,
) -> LogBilinear:
    """Train the model with periodic replica averaging.

    A hash of each document determines its step, replica and sort order, so training does not
    depend on the input's order or partitioning.
    """
    # A small vocabulary leaves some symbols unused. Give them a negligible non-zero frequency.
    frequencies = np.maximum(symbol_counts, 1e-9)
    model = LogBilinear.untrained(frequencies / frequencies.sum(), settings.dimensions)
    steps_per_pass = settings.averagings_per_pass
    max_replicas, min_replicas = (
        math.ceil(num_tokens / steps_per_pass / size) for size in _TOKENS_PER_REPLICA
    )
    num_replicas = max(1, min_replicas, min(max_replicas, _EARLY_REPLICAS))
    doc_hash = col("draw")
    for step in range(settings.passes * steps_per_pass):
        partitioned_df = (
            train_df.withColumn(
                "draw", xxhash64(lit(step // steps_per_pass), "doc_id", "symbols")
            )
            .where(pmod(doc_hash, lit(steps_per_pass)) == step % steps_per_pass)
            .repartitionById(num_replicas, pmod(F.hash(doc_hash), lit(num_replicas)))
            .sortWithinPartitions(doc_hash)
        )
        model = _train_and_average_replicas(
            model, partitioned_df.select("symbols"), step
        )
    return model


def _with_symbol_scores(
    encoded_df: DataFrame, model: LogBilinear, symbol_counts: np.ndarray
) -> DataFrame:
    """Add `symbol_score`, the model's score before the per-word log counts are added."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)
    log_symbol_counts = np.log10(np.maximum(symbol_counts, _SMOOTHING))

    def score_slice(part: Columns) -> Columns:
        symbols = RaggedArray.from_bytes(part["symbols"], "<u2")
        scores = (
            broadcast_model.value.log10_probabilities(symbols)
            - log_symbol_counts[symbols.values]
        )
        return {
            **part,
            "symbol_score": RaggedArray(scores, symbols.offsets).sums(np.float64),
        }

    schema = """row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        log_counts double, symbol_score double"""
    return map_slices(
        encoded_df.drop("unlisted"), score_slice, schema, **_SYMBOL_SLICE_OPTIONS
    )


def _compute_rare_word_corrections(
    encoded_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Compute corrections per `row` for rare training words that encoding treated as unseen."""
    rare_words_df = encoded_df.select("row", explode("unlisted").alias("word"))
    correction = log10((col("count") + _SMOOTHING) / _SMOOTHING)
    return (
        join_lookup(rare_words_df, counts_df, ["word"])
        .groupBy("row")
        .agg(count("*").alias("rare_known"), F.sum(correction).alias("rare_gain"))
    )


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on all documents that are not `held_out`, then score the full text of every row.

    Tokens are the words plus an end-of-text marker, so a null or empty text has one token. The
    result has `doc_id`, `held_out` (null is treated as false), `n_tokens`, `n_known` (tokens seen
    in training), `train_tokens`, and two log10 probabilities: `base_score` from a unigram baseline
    with add-0.5 smoothing, and `score` from the log-bilinear model.

    Duplicate rows are all counted and get the same scores. With no training documents, the baseline
    is 0. Up to rounding, results are independent of input order, partitioning and any other
    held-out text.
    """
    docs = docs.select(
        doc_id(), held_out.eqNullSafe(True).alias("held_out"), text_or_empty()
    )
    is_train = ~col("held_out")
    with Workspace(docs.sparkSession, "language-model") as workspace:
        num_train_docs = docs.where(is_train).count()
        counts_df, totals = workspace.measure(
            count_words(docs.where(is_train)), words=F.sum("count"), distinct=count("*")
        )
        num_tokens = (totals["words"] or 0) + num_train_docs
        vocab_size = totals["distinct"] + (num_train_docs > 0)
        top_words, top_counts = get_top_words(counts_df, settings.listed_words).columns
        vocabulary = _Vocabulary(
            top_words.combine_chunks(), top_counts.to_numpy(), settings
        )
        symbol_counts = _compute_smoothed_symbol_counts(
            counts_df, vocabulary, num_train_docs
        )
        encoded_df = workspace.store(_encode(docs, vocabulary, num_train_docs))
        model = _train(encoded_df.where(is_train), num_tokens, symbol_counts, settings)

        log_counts = col("log_counts") + coalesce("rare_gain", lit(0.0))
        log_total = float(np.log10(num_tokens + _SMOOTHING * (vocab_size + 1)))
        scored_df = _with_symbol_scores(encoded_df, model, symbol_counts)
        result_df = scored_df.join(
            _compute_rare_word_corrections(encoded_df, counts_df), "row", "left"
        ).select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(num_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("symbol_score")).alias("score"),
        )
        return keep(result_df, "scores")
