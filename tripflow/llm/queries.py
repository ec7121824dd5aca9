"""Predefined queries that apply each operator to the full `documents` or `embeddings` table.

Each query takes `(spark, data_dir)`. For operators with large outputs, the query returns digests,
which are enough to audit a run or compare two runs.
"""

import logging
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tripflow.llm import language_id, secret_scan, token_store
from tripflow.llm.byte_bpe import ByteBpe
from tripflow.llm.chunk_dedup import find_exact_duplicates
from tripflow.llm.corpus import held_out, read_documents
from tripflow.llm.lm_scoring import score_documents
from tripflow.llm.near_dedup import SimilaritySettings, find_near_duplicates
from tripflow.llm.packing import pack_documents
from tripflow.llm.pii.pseudonyms import pseudonymise
from tripflow.llm.ragged import RaggedArray
from tripflow.llm.tasks import Columns, map_slices
from tripflow.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from tripflow.llm.vector_search import quantise, top_inner_products
from tripflow.storage.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
STORED_END_ID = 2
PACKED_END_ID = 1
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tripflow.pseudonyms.secret"

log = logging.getLogger(__name__)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilaritySettings(shingle_words=4)
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids to ORC, then read them back to report each document's offset and checksum."""
    path = output or new_scratch_path(spark, "token-store")
    tokenizer = Tokenizer(resolve_vocabulary_path(WORD_VOCABULARY))
    token_store.write_tokens(
        read_documents(spark, data_dir), path, tokenizer, STORED_END_ID
    )

    def add_checksums(batch: Columns) -> Columns:
        token_ids = RaggedArray.from_arrow(batch["ids"])
        return {
            **batch,
            "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in token_ids],
        }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_slices(
        token_store.read_tokens(spark, path), add_checksums, schema, sized_by="ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    filters = language_id.train_language_filters(docs.where(~held_out(3)))
    prediction = language_id.identify_language(filters).alias("found")
    return docs.select("doc_id", held_out(3).alias("held_out"), prediction).select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        col("vec_id").alias("id"), quantise("embedding", 64).alias("vector")
    )
    neighbours = top_inner_products(vectors.where(col("id") % 20 == 0), vectors, k=20)
    return neighbours.withColumnRenamed("id", "vec_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("found", lambda span: span.kind.isin(*kinds))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of fixed-pattern matches."""
    docs = read_documents(spark, data_dir)
    spans = secret_scan.find_secrets(secret_scan.train_guess_model(docs))
    kinds = secret_scan.PATTERN_KINDS
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with the original PII spans."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "Using a public key. Set %s before sharing results.", PSEUDONYM_KEY_SETTING
        )
    pseudonymised_docs = pseudonymise(
        read_documents(spark, data_dir), (key or "public").encode()
    )
    return pseudonymised_docs.select(
        "doc_id",
        "text",
        size("entities").cast("bigint").alias("n_entities"),
        _format_spans(col("entities")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on four fifths of the corpus."""
    return score_documents(read_documents(spark, data_dir), held_out(5))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    tokenizer = Tokenizer(resolve_vocabulary_path(WORD_VOCABULARY))
    return pack_documents(
        read_documents(spark, data_dir), tokenizer, PACKED_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each text's byte-level BPE token ids and of the decoded bytes."""
    codec = ByteBpe(spark, resolve_vocabulary_path(BYTE_RANKS))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
