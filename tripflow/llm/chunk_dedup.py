"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on content, so identical texts and shared passages yield identical chunks.
Chunks are deduplicated byte for byte, which gives each distinct chunk a verified identifier: its
fingerprint, plus a variant number on a hash collision. A text's *recipe* is the ordered list of
those identifiers, and two texts are equal if and only if their recipes are equal.

Chunks are shuffled once, after map-side deduplication. Later stages shuffle only recipes, about
8 bytes per 2,500 bytes of text. Correctness does not depend on hashes being collision-free.
"""

from bisect import bisect_left
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    posexplode,
    size,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from tripflow.llm.corpus import ROW_KEY_TYPE, row_key, select_rows_by_key, text_or_empty
from tripflow.llm.ragged import RaggedArray, mix64
from tripflow.llm.tasks import Columns, map_slices
from tripflow.llm.workspace import Workspace, keep
from tripflow.operators.joins import join_lookup

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 16_384
# On average, one in 2 ** 11 byte positions is a candidate chunk boundary.
_BOUNDARY_BITS = 11
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def _find_candidate_boundaries(data: np.ndarray) -> list[int]:
    """Return the offsets where the gear hash of the previous 16 bytes is below the threshold.

    Each iteration doubles the rolling hash window.
    """
    rolling_hash = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        rolling_hash[width:] += rolling_hash[:-width] << (2 * width)
    return (np.flatnonzero(rolling_hash < 1 << (32 - _BOUNDARY_BITS)) + 1).tolist()


def split_into_chunks(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the chunks of all texts in order, and each text's offsets into the chunk array."""
    candidates = [
        *_find_candidate_boundaries(texts.values),
        len(texts.values) + MIN_CHUNK_BYTES,
    ]
    bounds = [0]
    for start, text_end in pairwise(texts.offsets.tolist()):
        while start < text_end:
            next_candidate = candidates[
                bisect_left(candidates, start + MIN_CHUNK_BYTES)
            ]
            start = min(next_candidate, start + MAX_CHUNK_BYTES, text_end)
            bounds.append(start)
    return RaggedArray(texts.values, np.array(bounds)), np.searchsorted(
        bounds, texts.offsets
    )


def _chunk_and_fingerprint(
    texts: pa.StringArray, fingerprint_bits: int
) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
    """Return the normalised bytes per text, the bytes per chunk, and the fingerprints per text."""
    normalised = RaggedArray.from_bytes(pc.ascii_lower(texts))
    chunks, offsets = split_into_chunks(normalised)
    hashes = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks))
    return (
        normalised,
        chunks,
        RaggedArray((hashes >> (64 - fingerprint_bits)).view(np.int64), offsets),
    )


def _build_chunk_rows(texts: DataFrame, fingerprint_bits: int) -> DataFrame:
    def chunk_batch(batch: Columns) -> Columns:
        _, chunks, fingerprints = _chunk_and_fingerprint(
            batch["text"], fingerprint_bits
        )
        return {
            "row_key": batch["row_key"].take(fingerprints.owners()),
            "position": fingerprints.positions(),
            "fingerprint": fingerprints.values,
            "chunk": chunks.to_bytes(),
        }

    schema = (
        f"row_key {ROW_KEY_TYPE}, position bigint, fingerprint bigint, chunk binary"
    )
    return map_slices(texts, chunk_batch, schema)


def _build_fingerprint_lists(texts: DataFrame, fingerprint_bits: int) -> DataFrame:
    def fingerprint_batch(batch: Columns) -> Columns:
        normalised, _, fingerprints = _chunk_and_fingerprint(
            batch["text"], fingerprint_bits
        )
        digests = [sha256(text).hexdigest() for text in normalised]
        return {
            **batch,
            "fingerprints": fingerprints.to_arrow(),
            "text_sha256": digests,
        }

    schema = f"row_key {ROW_KEY_TYPE}, fingerprints array<bigint>, text_sha256 string"
    return map_slices(texts, fingerprint_batch, schema)


def _build_chunk_recipes(
    texts: DataFrame, fingerprint_bits: int, workspace: Workspace
) -> DataFrame:
    """Build each row's `recipe` from its chunk fingerprints and any non-zero variant numbers."""
    chunks = _build_chunk_rows(texts, fingerprint_bits)
    distinct_chunks = chunks.groupBy("fingerprint").agg(
        collect_set("chunk").alias("contents")
    )
    variants, collision_count = workspace.store_and_count(
        distinct_chunks.where(size("contents") > 1)
        .select(
            "fingerprint", posexplode(sort_array("contents")).alias("variant", "chunk")
        )
        .where(col("variant") > 0)
    )
    recipes = _build_fingerprint_lists(texts, fingerprint_bits)
    recipe_cols = ["fingerprints"]
    if collision_count:
        variants_agg = sort_array(collect_set(struct("position", "variant"))).alias(
            "variants"
        )
        variants_by_row = join_lookup(
            chunks, variants, ["fingerprint", "chunk"]
        ).groupBy("row_key")
        recipes = join_lookup(
            recipes, variants_by_row.agg(variants_agg), ["row_key"], "left"
        )
        recipe_cols.append("variants")
    return workspace.store(
        recipes.select("row_key", "text_sha256", struct(*recipe_cols).alias("recipe"))
    )


def _mark_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    with Workspace(docs.sparkSession, "exact-dedup") as workspace:
        recipes = _build_chunk_recipes(
            docs.select(row_key(), text_or_empty()), fingerprint_bits, workspace
        )
        groups = recipes.groupBy("recipe").agg(
            F.max("row_key.doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        is_kept = col("row_key.doc_id").eqNullSafe(col("keep_id")).alias("kept")
        marked_docs = join_lookup(recipes, groups, ["recipe"]).select(
            "row_key.doc_id", "keep_id", "group_size", is_kept, "text_sha256", "row_key"
        )
        return keep(marked_docs, "exact-duplicates")


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts of any length are compared and hashed after ASCII lowercasing, with null treated as empty.
    Each duplicate group keeps its largest id; a null id is kept only if the group has no other.
    Duplicate rows each count towards `group_size` and get the same result. Lowering
    `fingerprint_bits` causes more hash collisions to resolve but never changes the result.
    """
    return _mark_exact_duplicates(docs, fingerprint_bits).drop("row_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row per duplicate group, even if several rows share the kept id."""
    kept_by_group = (
        _mark_exact_duplicates(docs).where("kept").groupBy("keep_id", "text_sha256")
    )
    return select_rows_by_key(
        docs, kept_by_group.agg(F.min("row_key").alias("row_key"))
    )
