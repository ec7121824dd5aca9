"""Tests for the built-in corpus queries and the pipeline, using sample and synthetic data."""

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    build_byte_encoding,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tripflow.llm import queries, queries_sql
from tripflow.llm.__main__ import main
from tripflow.llm.workspace import keep


@pytest.fixture(scope="module")
def sample(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )


@pytest.fixture(scope="module")
def sample_ids(sample):
    return dict(zip(sample["doc_id"], encode_with_reference_tokenizer(sample["text"])))


def digest(text):
    return sha256(text.encode()).hexdigest()


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    "name", ["near_duplicates", "nearest_vectors", "exact_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, getattr(queries_sql, name.upper()))


def test_stored_tokens_cli_writes_tokens_and_digests(
    spark, sample_dir, sample_ids, tmp_path
):
    main(
        [
            "stored_tokens",
            sample_dir,
            f"{tmp_path}/digests",
            "--output",
            f"{tmp_path}/store",
        ]
    )
    assert list(tmp_path.glob("store/tokens/*.orc"))
    offsets = accumulate(
        (len(token_ids) + 1 for token_ids in sample_ids.values()), initial=0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/digests")) == [
        (doc_id, offset, len(token_ids) + 1, checksum([*token_ids, 2]))
        for (doc_id, token_ids), offset in zip(sample_ids.items(), offsets)
    ]


def test_packed_pieces(spark, sample_dir, sample_ids):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    total_tokens = sum(len(token_ids) + 1 for token_ids in sample_ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        max(2_048 * piece.sequence_id + piece.offset + piece.length for piece in pieces)
        == total_tokens
    )
    for piece in pieces:
        token_ids = [*sample_ids[piece.doc_id], 1]
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )


def test_byte_bpe_round_trip(spark, sample_dir, sample):
    encoded_texts = map(build_byte_encoding().encode_ordinary, sample["text"])
    assert collect_sorted_rows(queries.byte_bpe_round_trip(spark, sample_dir)) == [
        (doc_id, len(token_ids), digest(",".join(map(str, token_ids))), digest(text))
        for doc_id, text, token_ids in zip(
            sample["doc_id"], sample["text"], encoded_texts
        )
    ]


def test_replaces_emails_and_cards_and_preserves_texts_without_pii(
    spark, sample_dir, sample
):
    actual = collect_sorted_rows(queries.pseudonymised_texts(spark, sample_dir))
    assert any(num_entities for _, _, num_entities, _ in actual)
    for original, (_, text, num_entities, _) in zip(
        sample["text"], actual, strict=True
    ):
        assert (text == original) == (num_entities == 0)
        assert not any(word in text for word in original.split() if "@mail" in word)
        assert not any(card in text for card in re.findall(r"\b\d{16}\b", original))


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, sample):
    predictions = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 3 == 1) for row in predictions
    )
    is_correct = [
        row[2] == lang
        for row, lang in zip(predictions, sample["lang"], strict=True)
        if row[1]
    ]
    assert np.mean(is_correct) > 0.97


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = (
        queries.language_model_scores(spark, sample_dir).where("held_out").collect()
    )
    assert np.mean([row.score > row.base_score for row in scores]) > 0.9


def test_each_stage_removes_only_expected_data(spark):
    texts = [generate_text(seed, 20_000 if seed == 9 else 200) for seed in range(10)]
    # Dummy password used only in this test.
    texts[3] += " password=kV7#pq2!x"
    injected_rows = [
        (20, None),
        (21, ""),
        (22, "12 34"),
        (23, "אבג דהו"),
        (24, texts[0].upper()),
    ]
    injected_rows += [
        (25, texts[1] + " kato"),
        (2, texts[2]),
        (None, generate_text(11, 50)),
    ]
    rows = [(*row, "xx") for row in enumerate(texts)] + [
        (*row, None) for row in injected_rows
    ]
    docs = input_df = documents(spark, rows, "doc_id bigint, text string, lang string")

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    ids = [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
    for (name, stage), removed_ids in zip(
        cleaning_stages, [[20, 21, 22, 23], [0, 2], [25], []], strict=True
    ):
        docs = keep(stage(spark, docs, "unused"), name)
        for doc_id in removed_ids:
            ids.remove(doc_id)
        assert (docs.dtypes, collect_sorted_rows(docs, "doc_id")) == (
            input_df.dtypes,
            list(zip(ids)),
        )

    cleaned_texts = dict(collect_sorted_rows(docs, "doc_id", "text"))
    assert (cleaned_texts[3], cleaned_texts[4]) == (
        texts[3].replace("kV7#pq2!x", "[SECRET]"),
        texts[4],
    )
    packed_lengths_df = pack(spark, docs, "unused").groupBy("doc_id").sum("length")
    expected_lengths = [
        len(ids) + 1 for ids in encode_with_reference_tokenizer(cleaned_texts.values())
    ]
    assert collect_sorted_rows(packed_lengths_df) == list(
        zip(cleaned_texts, expected_lengths)
    )


def test_pipeline_result_is_readable_after_intermediate_table_cleanup(spark, tmp_path):
    rows = [
        (1, generate_text(1, 200), "xx"),
        (2, generate_text(1, 200), "xx"),
        (3, generate_text(2, 200), "xx"),
    ]
    docs = documents(spark, rows, "doc_id bigint, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    ) == {(2,), (3,)}


def test_pipeline_handles_empty_input(spark, tmp_path):
    empty_df = documents(spark, [], "doc_id bigint, text string, lang string")
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
