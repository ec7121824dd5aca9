"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns, and every stage accepts an empty table.
Results are materialized as Parquet between stages, so an executor failure only requires
recomputing that executor's partitions of the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tripflow.llm.chunk_dedup import drop_exact_duplicates
from tripflow.llm.corpus import read_documents
from tripflow.llm.language_id import drop_unidentified, train_language_filters
from tripflow.llm.near_dedup import drop_near_duplicates
from tripflow.llm.packing import pack_documents
from tripflow.llm.queries import PACKED_END_ID, WORD_VOCABULARY
from tripflow.llm.secret_scan import train_guess_model, mask_secrets
from tripflow.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from tripflow.llm.workspace import Workspace, keep
from tripflow.session import start_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    Classification ignores the document's own label, so null labels are allowed.
    """
    return drop_unidentified(docs, train_language_filters(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping the largest ID. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest ID.

    Texts without words never match another text and are retained.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, preserving all rows. Null and credential-free texts are unchanged."""
    return mask_secrets(docs, train_guess_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into pieces of 2,048-token sequences. Null text yields only EOS."""
    pieces_df = pack_documents(
        docs, Tokenizer(resolve_vocabulary_path(WORD_VOCABULARY)), PACKED_END_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.supersede(stage(spark, docs, sf_dir))
        return keep(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
