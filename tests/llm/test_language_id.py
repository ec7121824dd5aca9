"""Tests for language identification, using synthetic languages and held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows
from tripflow.llm import language_id
from tripflow.llm.language_id import (
    drop_unidentified,
    identify_language,
    train_language_filters,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Use more than eight languages so that each filter cell's bitmask needs two bytes.
SYLLABLES = {
    **{
        f"l{index}": " ".join(
            consonant + vowel for consonant in consonants for vowel in "aeiou"
        )
        for index, consonants in enumerate("bc df gh jk lm np rs".split())
    },
    "ru": "ка то ми ра су не ло",
    "el": "κα το μι ρα συ νε λο",
    "zh": "世 界 语 言 文 字 学",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(12 if lang == "ru" else 10)
    ]
    mislabelled_row = (0, generate_text(0, 30, SYLLABLES["l0"]), "l1")
    edge_case_rows = [
        (None, None, "l0"),
        (1, "", "l1"),
        (2, generate_text(0, 500, "xy zw qx"), None),
    ]
    return documents(spark, [*rows, mislabelled_row, *edge_case_rows], DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def filters(labelled):
    return train_language_filters(labelled)


def predictions(spark, filters, texts):
    predictions_df = documents(spark, enumerate(texts)).withColumn(
        "found", identify_language(filters)
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "doc_id", "found.lang", "found.score"
        )
    ]


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    texts = [
        generate_text(99, 12, syllables).upper() for syllables in SYLLABLES.values()
    ]
    actual = predictions(spark, filters, texts)
    assert [lang for lang, _ in actual] == list(SYLLABLES)
    assert all(0.8 < score <= 1 for _, score in actual)


def test_prediction_uses_full_text_of_long_document(spark, filters):
    text = f"{generate_text(1, 30_000, SYLLABLES['l2'])} {generate_text(1, 50_000, SYLLABLES['el'])}"
    assert predictions(spark, filters, [text]) == [
        ("el", pytest.approx(5 / 8, abs=0.02))
    ]


@pytest.mark.parametrize("characters", [1, 7])
def test_counts_and_scores_are_independent_of_window_size(
    filters, monkeypatch, characters
):
    unspaced_text = generate_text(2, 200, SYLLABLES["zh"]).replace(" ", "")
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS[1:-1],
            generate_text(1, 200, SYLLABLES["ru"] + " zu"),
            unspaced_text,
        ]
    )

    def compute_counts_and_scores():
        counts = Counter()
        for batch in language_id._count_ngrams({"text": texts, "language": texts}):
            for row in batch.to_pylist():
                counts[row["language"], row["ngram"]] += row["count"]
        return counts, filters.predict(texts)

    single_window_result = compute_counts_and_scores()
    monkeypatch.setattr(language_id, "_WINDOW_CHARACTERS", characters)
    assert compute_counts_and_scores() == single_window_result


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, filters
):
    actual = predictions(spark, filters, [None, "", " 12 _ ½ ́ \U0001f695", "אבג"])
    assert actual == [("und", 0.0)] * 3 + [("l1", 0.0)]


def test_scores_are_corrected_for_filter_false_positives(labelled):
    undersized_filters = train_language_filters(labelled, bits_per_ngram=2)
    unseen_hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    hits = np.unpackbits(
        undersized_filters.masks(unseen_hashes), axis=1, bitorder="little"
    )
    assert undersized_filters.false_positive_rates.max() > 0.15
    assert hits.mean(axis=0)[:10] == pytest.approx(
        undersized_filters.false_positive_rates, abs=0.01
    )
    unknown_language_text = generate_text(
        0, 3_000, " ".join(map(chr, range(0xAC00, 0xAF00)))
    )
    assert (
        undersized_filters.predict(pa.array([unknown_language_text]))[0][
            "score"
        ].as_py()
        < 0.08
    )


def test_keeps_only_texts_in_known_languages(spark, filters):
    texts = [
        generate_text(5, 20, SYLLABLES["l3"]),
        None,
        "123",
        generate_text(0, 50, "xy zw qx"),
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    filtered_df = drop_unidentified(docs, filters)
    assert filtered_df.columns == docs.columns
    assert (
        collect_sorted_rows(filtered_df, "doc_id", "found") == [(0, "their found")] * 2
    )


def test_empty_filters_predict_undetermined_and_keep_texts_with_letters(spark):
    empty_filters = train_language_filters(documents(spark, [], DOCUMENT_SCHEMA))
    assert predictions(spark, empty_filters, ["words"]) == [("und", 0.0)]
    assert predictions(spark, empty_filters, []) == []
    docs = documents(spark, enumerate(["words", "1", None]))
    assert collect_sorted_rows(drop_unidentified(docs, empty_filters), "text") == [
        ("words",)
    ]
