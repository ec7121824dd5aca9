"""Test token encoding, storage and packing against reference tokenizers run on whole texts."""

import random
import zlib
from itertools import accumulate, groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    build_byte_encoding,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.support import get_query_plan, collect_sorted_rows, settings
from tripflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from tripflow.llm.hilbert import compute_document_curve_keys, compute_hilbert_keys
from tripflow.llm.packing import assemble_sequences, pack_documents
from tripflow.llm.queries import BYTE_RANKS, WORD_VOCABULARY
from tripflow.llm.ragged import RaggedArray
from tripflow.llm.segments import SegmentCache
from tripflow.llm.token_store import read_tokens, write_tokens
from tripflow.llm.tokenizer import Tokenizer, resolve_vocabulary_path


def generate_mixed_character_texts(count):
    """Generate synthetic texts that cover every adjacent pair of character classes."""
    rng = random.Random(5)
    fragments = [*"  \n\n\t\raZs.,;!'1é世  ́\x1c\x85\U0001f695", "'ll", "the", "▁"]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_segment_encoding_matches_whole_text_encoding(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_mixed_character_texts(
        5_000
    )
    actual = Tokenizer(resolve_vocabulary_path(name)).encode(pa.array(texts), 7)
    assert [ids.tolist() for ids in actual] == [
        [*ids, 7] for ids in encode_with_reference_tokenizer(texts, name)
    ]


def test_full_cache_evicts_rare_segments_and_encodes_correctly():
    cache_misses = []

    def encode_code_points(texts):
        cache_misses.extend(texts)
        return [list(map(ord, text)) for text in texts]

    cache = SegmentCache(encode_code_points, most_bytes=2_000)
    for seed in range(10):
        text = f"start often {generate_text(seed, 30)}"
        assert cache.encode(pa.array([text])).values.tolist() == list(map(ord, text))
    assert cache_misses.count(" often") == 1
    assert len(cache_misses) > len(set(cache_misses))


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|[^\p{N}]{1,9}"])
def test_byte_bpe_matches_tiktoken_and_round_trips(spark, pattern):
    path = resolve_vocabulary_path(BYTE_RANKS)
    reference_encoding = build_byte_encoding(pattern)
    vocabulary_text = "\n".join(
        token.decode(errors="ignore") for token in read_ranks(path)
    )
    texts = [*EDGE_CASE_TEXTS, *generate_mixed_character_texts(3_000), vocabulary_text]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]

    codec = ByteBpe(spark, path, pattern)
    encoded_df = documents(spark, rows).withColumn("ids", codec.encode("text"))
    actual = collect_sorted_rows(
        encoded_df, "doc_id", "text", "ids", codec.decode("ids")
    )
    assert len(actual) == len(rows)
    for _, text, ids, decoded in actual:
        assert (ids, decoded) == (
            reference_encoding.encode_ordinary(text or ""),
            (text or "").encode(),
        )


def test_byte_bpe_handles_empty_input_and_rejects_unknown_ids(spark):
    codec = ByteBpe(spark, resolve_vocabulary_path(BYTE_RANKS))
    assert collect_sorted_rows(documents(spark, []), codec.encode("text")) == []
    assert collect_sorted_rows(
        spark.sql("SELECT NULL::ARRAY<INT> AS ids"), codec.decode("ids")
    ) == [(b"",)]
    with pytest.raises(Exception, match="not in the vocabulary"):
        collect_sorted_rows(spark.sql("SELECT array(-1) AS ids"), codec.decode("ids"))


def test_read_ranks_rejects_non_contiguous_ranks(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        read_ranks(str(tmp_path / "ranks"))


def test_token_store_round_trips_with_contiguous_offsets(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, 20) for seed in range(60)),
    ]
    rows = [(None, "no id"), *((7 * n - 50, text) for n, text in enumerate(texts))]
    rows += [rows[-1]] * 40
    write_tokens(documents(spark, rows[::-1]), str(tmp_path), tokenizer, end_id=2)

    token_lists = [
        [*ids, 2] for ids in encode_with_reference_tokenizer(text for _, text in rows)
    ]
    offsets = accumulate(map(len, token_lists), initial=0)
    expected = [
        (offset, row[0], len(ids), ids)
        for offset, row, ids in zip(offsets, rows, token_lists)
    ]
    tokens_df = read_tokens(spark, str(tmp_path))
    assert (
        collect_sorted_rows(tokens_df, "start", "doc_id", "n_tokens", "ids") == expected
    )


def test_stripes_are_read_in_parallel_and_pruned_by_bloom_filters(
    spark, tokenizer, tmp_path
):
    docs_df = spark.range(0, 24_000, 2, 1).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        write_tokens(docs_df, str(tmp_path), tokenizer, end_id=2, stripe_bytes=20_000)
    [file] = (tmp_path / "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 4
    assert orc.read_table(file)["doc_id"].to_pylist() == list(range(0, 24_000, 2))

    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": file.stat().st_size // 4}
    ):
        partition_ids_df = (
            spark.read.orc(str(file)).selectExpr("spark_partition_id()").distinct()
        )
        assert partition_ids_df.count() >= 4

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(file)).where(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # ID 5001 is within a row group's min/max range, so only the Bloom filter can exclude it.
    assert (count_scanned_rows(5_000), count_scanned_rows(5_001)) == (1_000, 0)
    single_doc_df = read_tokens(spark, str(tmp_path)).where("doc_id = 5000")
    assert "EqualTo(doc_id,5000)" in get_query_plan(single_doc_df, "formatted")


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tokenizer, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer, end_id=2)
    assert collect_sorted_rows(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path), tokenizer, end_id=2)


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


def test_curve_keys_cluster_documents_by_topic():
    rng = np.random.default_rng(0)
    topics = np.arange(1_000) % 10
    token_lists = [rng.integers(40 * topic, 40 * topic + 40, 300) for topic in topics]
    ordered_topics = topics[
        compute_document_curve_keys(
            RaggedArray.from_lists(token_lists, np.int32)
        ).argsort()
    ]
    assert np.mean(ordered_topics[1:] == ordered_topics[:-1]) > 0.9


def test_packing_fills_sequences_with_every_token_exactly_once(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *["a tie"] * 30,
        *(generate_text(n, n) for n in range(50)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        packed_df = pack_documents(
            documents(spark, rows), tokenizer, end_id=1, sequence_length=64
        )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    position, rebuilt_docs = 0, []
    for chunk in chunks:
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert divmod(position, 64) == (chunk.sequence_id, chunk.offset)
        assert 0 < len(ids) == chunk.length <= 64 - chunk.offset
        if chunk.start == 0:
            rebuilt_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(ids)
        position += chunk.length
    token_lists = encode_with_reference_tokenizer(text for _, text in rows)
    expected = [
        (row[0], len(ids) + 1, [*ids, 1]) for row, ids in zip(rows, token_lists)
    ]
    assert sorted(rebuilt_docs, key=str) == sorted(expected, key=str)
    sort_keys = [(chunk.curve_key, chunk.doc_id or 0) for chunk in chunks]
    assert sort_keys == sorted(sort_keys)

    sequences = collect_sorted_rows(
        assemble_sequences(packed_df, pad_id=9, sequence_length=64)
    )
    padding = np.full(-position % 64, 9, "<u4").tobytes()
    stream = b"".join(chunk.ids for chunk in chunks) + padding
    assert zlib.crc32(b"".join(ids for _, _, ids, *_ in sequences)) == zlib.crc32(
        stream
    )
    by_sequence = groupby(chunks, lambda chunk: chunk.sequence_id)
    assert [row[-1] for row in sequences] == [
        [c.offset for c in group] for _, group in by_sequence
    ]


def test_packing_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        collect_sorted_rows(pack_documents(documents(spark, []), tokenizer, end_id=1))
        == []
    )
