"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions
and are stored together, with one bit per language in each cell. The bitwise AND of an n-gram's
cells therefore gives the set of languages that contain it. A text is assigned the language with
the most hits, after correcting for each filter's false positive rate.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit, struct

from tripflow.llm.corpus import text_or_empty
from tripflow.llm.ragged import RaggedArray, mix64, lengths_to_offsets
from tripflow.llm.tasks import (
    SLICE_BYTES,
    Columns,
    aggregate_text_counts,
    map_column_slices,
)
from tripflow.llm.words import split_words
from tripflow.llm.workspace import Workspace
from tripflow.operators.joins import join_lookup

UNDETERMINED = "und"
MOST_LANGUAGES = 256
LONGEST_NGRAM = 4
LEAST_SCORE = 0.5

_PROBES = 3
# Lookups need several bytes per character per language, so use small windows to bound memory.
_WINDOW_CHARACTERS = 1 << 16
_BREAK, _MARK, _LETTER = 0, 1, 2
# Entry m unpacks the eight bits of m into eight bytes, so one addition counts eight languages.
_BITS_AS_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8), bitorder="little").view(
    np.uint64
)


@cache
def _build_character_classes() -> np.ndarray:
    classes = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (classes.get(category[0], _BREAK) for category in categories), np.uint8
    )


def _to_code_points(words: pa.StringArray) -> RaggedArray:
    """Convert each word to lowercase code points, prefixed with a 0 as the word boundary.

    Characters other than letters and marks also map to 0.
    """
    lowercased = pc.utf8_lower(words)
    joined = " ".join(["", *lowercased.to_numpy(False)])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    code_points = np.where(
        _build_character_classes()[code_points] == _BREAK, 0, code_points
    )
    return RaggedArray(
        code_points, lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    )


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashes at every position and a validity mask.

    A valid n-gram may start or end with a word boundary, but may not cross one.
    """
    padded = np.concatenate([code_points, np.zeros(LONGEST_NGRAM, code_points.dtype)])
    hashes = mix64(code_points.astype(np.uint64) + 1)
    yield hashes, code_points != 0
    within_word = np.ones(len(code_points), bool)
    for offset in range(1, LONGEST_NGRAM):
        last_chars = padded[offset : offset + len(code_points)]
        hashes = mix64(hashes + last_chars)
        yield hashes, (
            within_word if offset > 1 else (code_points != 0) | (last_chars != 0)
        )
        within_word = within_word & (last_chars != 0)


class _Window(NamedTuple):
    """A character window: the `words` it overlaps, their clipped `pieces`, and its `ngrams`."""

    words: slice
    pieces: RaggedArray
    ngrams: list[tuple[np.ndarray, np.ndarray]]


def _iter_windows(word_code_points: RaggedArray) -> Iterator[_Window]:
    """Split words of any length into bounded windows, assigning n-grams by start position."""
    code_points = word_code_points.values
    offsets = word_code_points.offsets
    for start in range(0, len(code_points), _WINDOW_CHARACTERS):
        end = min(start + _WINDOW_CHARACTERS, len(code_points))
        start_word = np.searchsorted(offsets, start, "right") - 1
        end_word = np.searchsorted(offsets, end)
        ngrams = _hash_ngrams(code_points[start : end + LONGEST_NGRAM - 1])
        yield _Window(
            slice(start_word, end_word),
            RaggedArray(
                code_points[start:end],
                offsets[start_word : end_word + 1].clip(start, end) - start,
            ),
            [(hashes[: end - start], valid[: end - start]) for hashes, valid in ngrams],
        )


def _iter_probe_indices(hashes: np.ndarray, num_cells: int) -> Iterator[np.ndarray]:
    """Yield each probe's cell indices using double hashing. `num_cells` must be a power of two."""
    start = hashes.view(np.int64)
    stride = (hashes >> 32).view(np.int64) | 1
    return ((start + probe * stride) & (num_cells - 1) for probe in range(_PROBES))


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    `cells` has one row of bytes per cell, in which bit i corresponds to `languages[i]`.
    `usual_shares` is the fraction of each language's training n-grams that its filter covers.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray
    usual_shares: np.ndarray

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of matching languages for each n-gram. False positives are possible."""
        probed_cells = (
            self.cells.take(indices, axis=0)
            for indices in _iter_probe_indices(hashes, len(self.cells))
        )
        return np.bitwise_and.reduce(list(probed_cells))

    def _tallies(self, word_code_points: RaggedArray) -> np.ndarray:
        """Return one row per word: letter count, n-gram count, then a hit count per language."""
        num_languages = len(self.languages)
        counts = np.zeros(
            (len(word_code_points), 2 + num_languages), np.int32, order="F"
        )
        for word_slice, pieces, ngrams in _iter_windows(word_code_points):
            hits = np.zeros((len(pieces.values), self.cells.shape[1]), np.uint64)
            ngram_counts = np.zeros(len(pieces.values), np.uint8)
            for hashes, valid in ngrams:
                hits += _BITS_AS_BYTES[self.masks(hashes) * valid[:, None]]
                ngram_counts += valid
            is_letter = _build_character_classes()[pieces.values] == _LETTER
            columns = np.column_stack(
                [is_letter, ngram_counts, hits.view(np.uint8)[:, :num_languages]]
            )
            counts[word_slice] += RaggedArray(columns, pieces.offsets).sums(np.int32)
        return counts

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        distinct_words, word_ids = split_words(texts)
        word_stats = self._tallies(_to_code_points(distinct_words))
        text_stats = np.column_stack(
            [
                RaggedArray(column[word_ids.values], word_ids.offsets).sums(np.int64)
                for column in word_stats.T
            ]
        )
        has_letter = text_stats[:, 0] > 0
        ngram_counts = text_stats[:, 1:2]
        hits = text_stats[:, 2:]
        fp_rates = self.false_positive_rates
        hit_rates = np.clip(
            (hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates), 0, 1
        )
        # Append a column for `UNDETERMINED`. argmax selects it only if there are no languages.
        hit_rates = np.column_stack([hit_rates, np.zeros(len(texts))])
        best = np.where(has_letter, hit_rates.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        scores = (
            hit_rates[np.arange(len(texts)), best]
            / np.append(self.usual_shares, 1)[best]
        )
        return pa.StructArray.from_arrays(
            [labels, np.minimum(scores, 1)], ["lang", "score"]
        )


def _count_ngrams(part: Columns) -> Iterator[pa.Table]:
    for language in part["language"].unique():
        distinct_words, word_ids = split_words(
            part["text"].filter(pc.equal(part["language"], language))
        )
        word_counts = np.bincount(word_ids.values, minlength=len(distinct_words))
        for window in _iter_windows(_to_code_points(distinct_words)):
            weights = np.repeat(word_counts[window.words], window.pieces.lengths)
            for hashes, valid in window.ngrams:
                encoded = pa.array(hashes[valid].view(np.int64)).dictionary_encode()
                counts = np.bincount(encoded.indices.to_numpy(), weights[valid]).astype(
                    np.int64
                )
                languages = pa.repeat(language, len(counts))
                yield pa.table(
                    {
                        "language": languages,
                        "ngram": encoded.dictionary,
                        "count": counts,
                    }
                )


def _get_languages_by_frequency(labelled_df: DataFrame) -> list[str]:
    """Return the distinct language labels in descending order of frequency."""
    ranked_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in ranked_df.limit(MOST_LANGUAGES + 1).collect()]
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MOST_LANGUAGES} different values."
        )
    return languages


def _build_filters(
    languages: list[str], ngrams: pa.Table, bits_per_ngram: int
) -> LanguageFilters:
    language_ids = ngrams["language"].to_numpy()
    hashes = ngrams["ngram"].to_numpy().view(np.uint64)
    max_ngrams = int(np.bincount(language_ids, minlength=1).max())
    bits = np.zeros(
        (1 << (max_ngrams * bits_per_ngram).bit_length(), len(languages)), bool
    )
    for indices in _iter_probe_indices(hashes, len(bits)):
        bits[indices, language_ids] = True
    cells = np.packbits(bits, axis=1, bitorder="little")
    coverage = np.bincount(language_ids, ngrams["rate"].to_numpy(), len(languages))
    fp_rates = bits.mean(axis=0) ** _PROBES
    return LanguageFilters(
        tuple(languages), cells, fp_rates, np.where(coverage > 0, coverage, 1)
    )


def train_language_filters(
    docs: DataFrame,
    min_rate: float = 1e-5,
    min_ratio: float = 0.25,
    bits_per_ngram: int = 8,
) -> LanguageFilters:
    """Train filters on the full text of all rows with a non-null `lang`, without deduplicating.

    An n-gram is typical of a language if its relative frequency there is at least `min_rate`, and
    at least `min_ratio` times that in any other language. `min_ratio` filters out quotations and
    mislabelled text. `min_rate` caps a filter at 1 / `min_rate` n-grams regardless of corpus size.
    """
    labelled_df = docs.select(col("lang").cast("string"), text_or_empty()).dropna(
        subset="lang"
    )
    languages = _get_languages_by_frequency(labelled_df)
    language_id = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    indexed_df = labelled_df.select(language_id.cast("int").alias("language"), "text")
    with Workspace(docs.sparkSession, "languages") as workspace:
        counts_df = workspace.store(
            aggregate_text_counts(
                indexed_df, _count_ngrams, "language int, ngram bigint"
            )
        )
        totals_df = counts_df.groupBy("language").agg(F.sum("count").alias("total"))
        typical_ngrams_df = (
            join_lookup(counts_df, totals_df, ["language"])
            .withColumn("rate", col("count") / col("total"))
            .where(col("rate") >= min_rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
            .where(col("rate") >= min_ratio * col("highest"))
            .select("language", "ngram", "rate")
        )
        return _build_filters(languages, typical_ngrams_df.toArrow(), bits_per_ngram)


def identify_language(filters: LanguageFilters, text: Column | str = "text") -> Column:
    """Return a struct column with the predicted `lang` and `score` for the full text.

    The score is the fraction of the text's n-grams that are typical of the language, divided by
    the same fraction in its training data and capped at 1. This makes scores comparable between
    scripts with small and large alphabets.

    The result is `und` with score 0 if the text is null or has no letters, or if the filters have
    no languages. Ties are broken by highest labelled document count, then by ascending name.
    """
    broadcast_filters = SparkSession.active().sparkContext.broadcast(filters)
    return map_column_slices(
        lambda texts: broadcast_filters.value.predict(texts),
        text_or_empty(text),
        "lang string, score double",
        # Each distinct word needs a counter per language, so more languages need smaller slices.
        most_bytes=SLICE_BYTES // (1 + len(filters.languages) // 32),
    )


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = LEAST_SCORE
) -> DataFrame:
    """Keep rows whose identified language scores at least `min_score`, preserving all columns.

    Filters with no languages cannot rule out a text, so any text with a letter is then kept.
    """
    if not filters.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    scored_df = docs.select(
        struct("*").alias("row"), identify_language(filters).alias("found")
    )
    is_identified = (col("found.lang") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return scored_df.where(is_identified).select("row.*")
