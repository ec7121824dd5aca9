"""Tests for chunk-based exact deduplication, checked against grouping by full text."""

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, ascii_lower, generate_text
from tests.support import collect_sorted_rows
from tripflow.llm import chunk_dedup
from tripflow.llm.chunk_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tripflow.llm.ragged import RaggedArray

LONG_TEXT = generate_text(1, 40_000)


def get_last_text_chunks(*texts):
    chunks, offsets = split_into_chunks(RaggedArray.from_bytes(pa.array(texts)))
    return [chunk.tobytes() for chunk in chunks][offsets[-2] :]


def test_chunk_boundaries_are_content_defined():
    chunks = get_last_text_chunks(LONG_TEXT)
    assert b"".join(chunks) == LONG_TEXT.encode()
    assert get_last_text_chunks("another text in the batch", LONG_TEXT) == chunks
    assert (
        len(set(get_last_text_chunks("An insertion. " + LONG_TEXT)) - set(chunks))
        <= 2
        < len(chunks) / 20
    )
    assert min(map(len, chunks[:-1])) >= chunk_dedup.MIN_CHUNK_BYTES
    assert (
        max(map(len, get_last_text_chunks("x" * 100_000)))
        <= chunk_dedup.MAX_CHUNK_BYTES
    )


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    first, second, *rest = get_last_text_chunks(LONG_TEXT)
    reordered = b"".join([second, first, *rest]).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one ",
        "É",
        "é",
        LONG_TEXT,
        LONG_TEXT.upper(),
        LONG_TEXT[:-1] + "!",
        reordered,
    ]
    rows = [
        *enumerate(texts),
        *((100 + n, "a hot text") for n in range(20)),
        (3, "one"),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)

    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), fingerprint_bits)
    ) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (2, "c"),
        (3, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    actual = [
        (doc_id, ascii_lower(text), extra)
        for doc_id, text, extra in collect_sorted_rows(
            deduplicated_df, *docs.columns[:3]
        )
    ]
    assert actual == [
        (*row, "their row") for row in [(2, "a"), (2, "c"), (3, ""), (None, "b")]
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, []))) == []
