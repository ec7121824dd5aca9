"""Pack documents into training sequences, placing similar documents next to each other.

Each document gets a Hilbert curve key computed from its hashed token counts. Documents are
concatenated in key order, and the token stream is split every `sequence_length` tokens, so every
sequence except the last is full. Only keys and lengths are sorted; token ids are shuffled once.
"""

import struct
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    spark_partition_id,
)

from tripflow.llm.corpus import doc_id, text_or_empty
from tripflow.llm.hilbert import compute_document_curve_keys
from tripflow.llm.ragged import RaggedArray, lengths_to_offsets
from tripflow.llm.tasks import Columns, map_slices
from tripflow.llm.tokenizer import Tokenizer
from tripflow.llm.workspace import keep

SEQUENCE_LENGTH = 2_048

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, curve_key bigint, ids binary"""


def _encode(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, id_dtype: str
) -> DataFrame:
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: Columns) -> Columns:
        ids = broadcast_tokenizer.value.encode(batch["text"], end_id)
        id_bytes = ids.to_bytes(id_dtype)
        return {
            **batch,
            "curve_key": compute_document_curve_keys(ids),
            "doc_tokens": ids.lengths,
            "ids": id_bytes,
        }

    schema = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    encoded_docs = map_slices(
        docs.select(doc_id(), text_or_empty()), encode_batch, schema
    )
    return encoded_docs.withColumn("row", monotonically_increasing_id())


def _compute_token_offsets(
    encoded_docs: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Return each `row` with its global token offset (`position`) when ordered by `sort_cols`.

    The offset is a running total within a range partition plus the totals of earlier partitions.
    """
    partitioned = encoded_docs.select(*sort_cols, "doc_tokens").repartitionByRange(
        *sort_cols
    )
    partitioned = keep(partitioned.withColumn("range", spark_partition_id()), "curve")
    partition_totals = partitioned.groupBy("range").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_offset = F.sum("tokens").over(Window.orderBy("range")) - col("tokens")
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_cols)
    )
    return partitioned.join(
        partition_totals.select("range", partition_offset.alias("before")), "range"
    ).select(
        "row", (col("before") + running_total - col("doc_tokens")).alias("position")
    )


def _split_at_sequence_boundaries(
    batch: Columns, sequence_length: int, id_dtype: str
) -> Columns:
    ids = RaggedArray.from_bytes(batch["ids"], id_dtype)
    doc_positions = batch["position"].to_numpy()
    first_sequence = doc_positions // sequence_length
    last_sequence = (doc_positions + ids.lengths - 1) // sequence_length
    piece_counts = last_sequence - first_sequence + 1
    doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
    sequence_ids = (
        first_sequence[doc_indices]
        + RaggedArray(doc_indices, lengths_to_offsets(piece_counts)).positions()
    )
    piece_positions = np.maximum(
        doc_positions[doc_indices], sequence_ids * sequence_length
    )
    offsets_in_doc = piece_positions - doc_positions[doc_indices]
    pieces = RaggedArray(
        ids.values,
        np.append(ids.offsets[doc_indices] + offsets_in_doc, len(ids.values)),
    )
    return {
        **{
            name: batch[name].take(doc_indices)
            for name in ("doc_id", "doc_tokens", "curve_key")
        },
        "start": offsets_in_doc,
        "length": pieces.lengths,
        "sequence_id": sequence_ids,
        "offset": piece_positions % sequence_length,
        "ids": pieces.to_bytes("<u4"),
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents and return one row per piece: the part of a document within one sequence.

    Each piece has a `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    its `sequence_id` and `offset` in that sequence, the document's `curve_key`, and its token `ids`
    as little-endian unsigned 32-bit integers. Every token belongs to exactly one piece.

    Each document ends with `end_id`, so a null or empty text yields only that token. Long documents
    span as many sequences as needed. Key ties are broken by `doc_id`, nulls first. Every row is
    packed, including duplicates, and rows that share a key are spread across tasks to avoid skew.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one id.")
    id_dtype = "<u2" if max(tokenizer.largest_id, end_id) < 1 << 16 else "<u4"
    encoded_docs = keep(_encode(docs, tokenizer, end_id, id_dtype), "tokens")
    docs_with_offsets = encoded_docs.join(
        _compute_token_offsets(encoded_docs, ["curve_key", "doc_id", "row"]), "row"
    )
    return map_slices(
        docs_with_offsets,
        lambda batch: _split_at_sequence_boundaries(batch, sequence_length, id_dtype),
        _PIECE_SCHEMA,
        sized_by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, padded `ids`, and the `doc_ids` and
    `offsets` of its pieces, which a trainer uses to build attention masks."""
    sorted_pieces = array_sort(collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(
                concatenated_ids, 4 * sequence_length, lit(struct.pack("<I", pad_id))
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
