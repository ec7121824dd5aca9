"""Detect and mask credentials.

Three fixed patterns match long assigned values, access keys and hex strings. Passwords have no
fixed format, so every value in a credential context is scored by `guess_cost`. Hard-to-guess values
are treated as secrets, and easy ones as prose or placeholders such as `changeme`.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripflow.llm.corpus import text_or_empty
from tripflow.llm.guess_cost import GuessCostEstimator
from tripflow.llm.tasks import Columns, aggregate_text_counts, map_column_slices
from tripflow.llm.words import get_top_words, count_words_in_batch
from tripflow.llm.workspace import Workspace

PATTERN_KINDS = "assign", "access", "hex"
KINDS = (*PATTERN_KINDS, "password")
# About 250,000 guesses, more than any single dictionary word or keyboard walk requires.
MIN_ENTROPY_BITS = 18.0
DICTIONARY_WORDS = 20_000
MASK = "[SECRET]"

_MIN_ASSIGNED_LENGTH = 12
_ASSIGN = r"(?i:(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+))"
_ACCESS = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"

_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.)\]}]))"""
# Credential contexts: an assignment to a sensitive name, a command-line option, a sentence
# stating a password, URL userinfo, or an Authorization header.
_CONTEXT_PATTERNS = (
    rf"(?i:(?:pass(?:word|wd|phrase|code|wort)|_pass|pwd|secret|token|credential"
    rf"|(?:api|access|secret|private)[_-]?key)[\"']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE})",
    rf"(?i:--(?:password|passwd|token|secret) +{_VALUE})",
    r"(?i:pass(?:word|phrase|code) (?:is|was) [\"']?([a-z]*[0-9!@#$%^&*+_][^\s\"',;.]*))",
    r"://[^\s/:@]+:([^\s/@]+)@",
    r"(?i:authorization: *(?:bearer|basic) +([a-z0-9+/_.=~-]+))",
)
# Matches references rather than literal secrets: variables, templates, function calls and masks.
_REFERENCE = re.compile(r"\$[{(]|\$[A-Z_]+$|[<{\[=]|%[(s]|[\w.]+[(\[]$|[A-Za-z_.]+\(.*")

_ANY_SECRET = "|".join([_ASSIGN, _ACCESS, _HEX, *_CONTEXT_PATTERNS])
# Letters of any script, plus the combining marks that some scripts use for vowels.
_PLAIN_WORD = r"^[\p{L}\p{M}]+$"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)


class Span(NamedTuple):
    """A secret's location in code points, with `end` exclusive. A key name may precede the value."""

    kind: str
    start: int
    end: int
    value_start: int


def _find_matches(pattern: str, text: str) -> Iterator[re.Match]:
    return re.finditer(pattern, text, re.ASCII)


def _find_candidate_spans(text: str) -> set[Span]:
    """Return fixed-pattern matches and values in a credential context, regardless of entropy."""
    spans = {
        Span("assign", *match.span(), match.start(1))
        for match in _find_matches(_ASSIGN, text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    }
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        spans.update(
            Span(kind, *match.span(), match.start())
            for match in _find_matches(pattern, text)
        )
    for match in (
        match for context in _CONTEXT_PATTERNS for match in _find_matches(context, text)
    ):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if not _REFERENCE.match(value):
            spans.add(Span("password", start, end, start))
    return spans


def scan_text(
    text: str, model: GuessCostEstimator, min_bits: float = MIN_ENTROPY_BITS
) -> list[Span]:
    """Return all secret spans in the text, sorted by start offset and then in `KINDS` order."""
    spans = (
        span
        for span in _find_candidate_spans(text)
        if span.kind != "password"
        or model.takes_at_least(text[span.start : span.end], min_bits)
    )
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _scan_batch(
    texts: pa.StringArray, model: GuessCostEstimator, min_bits: float
) -> list[list[Span]]:
    """Scan a batch, using a single-pass regex prefilter so that few texts are scanned in Python."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, _ANY_SECRET)):
        spans_by_row[row] = scan_text(texts[row].as_py(), model, min_bits)
    return spans_by_row


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start >= cursor:
            parts += [text[cursor : span.value_start], MASK]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _count_prose_words(part: Columns) -> Iterator[pa.Table]:
    texts = part["text"]
    has_candidate = pc.match_substring_regex(texts, _ANY_SECRET)
    masked_texts = [
        _mask_spans(text, _find_candidate_spans(text))
        for text in texts.filter(has_candidate).to_pylist()
    ]
    counts = count_words_in_batch(
        pc.replace_with_mask(texts, has_candidate, pa.array(masked_texts, pa.string()))
    )
    yield counts.filter(pc.match_substring_regex(counts["word"], _PLAIN_WORD))


def train_guess_model(
    docs: DataFrame, dictionary_size: int = DICTIONARY_WORDS
) -> GuessCostEstimator:
    """Build an estimator whose dictionary includes the most frequent corpus words, in any language.

    Only alphabetic words outside credential values are counted. Otherwise a frequently copied
    password would enter the dictionary and be scored as easy to guess.
    """
    counts = aggregate_text_counts(
        docs.select(text_or_empty()), _count_prose_words, "word string"
    )
    with Workspace(docs.sparkSession, "dictionary") as workspace:
        return GuessCostEstimator(
            get_top_words(workspace.store(counts), dictionary_size)["word"].to_pylist()
        )


def find_secrets(
    model: GuessCostEstimator,
    text: Column | str = "text",
    min_bits: float = MIN_ENTROPY_BITS,
) -> Column:
    """Return an array column of the `Span`s in each text, empty for a null or empty text.

    Texts are scanned in full, regardless of length. Spans from one pattern never overlap, but
    spans of different kinds may. Rows are processed independently, so duplicate rows get
    identical results and no shuffle is needed.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))
    return map_column_slices(
        lambda texts: pa.array(
            _scan_batch(texts, broadcast_model.value, min_bits), arrow_type
        ),
        text_or_empty(text),
        _SPANS_SCHEMA,
    )


def mask_secrets(
    docs: DataFrame, model: GuessCostEstimator, min_bits: float = MIN_ENTROPY_BITS
) -> DataFrame:
    """Replace each secret value with `MASK`, preserving all rows and columns.

    Null texts and texts without secrets are unchanged. If an `n_chars` column exists, it is
    recomputed for masked texts.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def mask_batch(texts: pa.StringArray) -> pa.StringArray:
        texts_with_spans = zip(
            texts, _scan_batch(texts, broadcast_model.value, min_bits)
        )
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked_texts, pa.string())

    masked, row = col("masked"), col("row")
    updated_row = row.withField("text", masked)
    if "n_chars" in docs.columns:
        length = F.length(masked).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    mask_expr = map_column_slices(mask_batch, text_or_empty(), "string")
    return (
        docs.select(struct("*").alias("row"), mask_expr.alias("masked"))
        .select(when(masked.isNull(), row).otherwise(updated_row).alias("row"))
        .select("row.*")
    )
