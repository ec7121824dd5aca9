"""Tests for the log-bilinear model and for corpus scoring, checked against unigram counts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import collect_sorted_rows
from tripflow.llm.lm_scoring import ModelSettings, score_documents
from tripflow.llm.log_bilinear import LogBilinear
from tripflow.llm.ragged import RaggedArray

FREQUENCIES = np.array([0.1, 0.4, 0.2, 0.2, 0.1])


def every_fifth():
    return col("doc_id") % 5 == 0


@pytest.fixture
def model():
    shape = LogBilinear.untrained(FREQUENCIES, 3).state.shape
    return LogBilinear(FREQUENCIES, 3, np.random.default_rng(0).normal(0, 0.5, shape))


def compute_logits(model, first, second):
    weights = model.unpack(model.state[0])
    predicted_embedding = (
        np.concatenate(weights.context[[first, second]]) @ weights.mixing
    )
    return weights.target @ predicted_embedding + weights.bias + np.log(FREQUENCIES)


def test_probabilities_match_softmax_of_logits(model):
    trigrams = list(product(range(5), repeat=3))
    log_probabilities = model.log10_probabilities(
        RaggedArray.from_lists(trigrams, np.uint16)
    )[2::3]
    for (first, second, target), log_probability in zip(trigrams, log_probabilities):
        exp_logits = np.exp(compute_logits(model, first, second))
        assert 10**log_probability == pytest.approx(
            exp_logits[target] / exp_logits.sum(), rel=1e-5
        )


def test_gradient_matches_finite_differences_of_noise_contrastive_loss(model):
    rng = np.random.default_rng(1)
    examples = rng.integers(0, 5, (2, 4, 3))
    noise = rng.integers(0, 5, (2, 6))

    def compute_loss():
        total = 0.0
        for group, noise_samples in zip(examples, noise):
            for first, second, target in group:
                odds = np.exp(compute_logits(model, first, second)) / (
                    len(noise_samples) * FREQUENCIES
                )
                total += (
                    np.log1p(1 / odds[target]) + np.log1p(odds[noise_samples]).sum()
                )
        return total

    gradient = model.gradient(examples, noise)
    initial_loss = compute_loss()
    for index, derivative in enumerate(gradient):
        model.state[0, index] += 1e-6
        assert (compute_loss() - initial_loss) / 1e-6 == pytest.approx(
            derivative, abs=1e-4
        )
        model.state[0, index] -= 1e-6


def test_counts_and_baseline_match_reference_for_lookup_and_join_paths(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(seed, 40, "a b c d e f") for seed in range(40)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    is_held_out = {doc_id: doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows}
    tokens = {doc_id: [*words_of(text), None] for doc_id, text in rows}
    counts = Counter(
        token
        for doc_id, _ in rows
        if not is_held_out[doc_id]
        for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    model_settings = ModelSettings(word_symbols=20, ending_symbols=8, listed_words=100)
    scored_rows = score_documents(
        documents(spark, rows), every_fifth(), model_settings
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        base_score = pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        num_known = sum(count > 0 for count in token_counts)
        assert row[1:-1] == (
            is_held_out[row.doc_id],
            len(token_counts),
            num_known,
            counts.total(),
            base_score,
        )
        assert -math.inf < row.score < 0
    assert len({row.score for row in scored_rows if row.doc_id == 4}) == 1


def test_untrained_single_class_model_matches_baseline(spark):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    model_settings = ModelSettings(
        word_symbols=5, ending_symbols=1, passes=0, listed_words=30
    )
    for row in score_documents(
        documents(spark, rows), every_fifth(), model_settings
    ).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(0)
    phrases = [
        [f"p{phrase}w{position}" for position in range(5)] for phrase in range(10)
    ]
    texts = [sum(rng.choices(phrases, k=200), []) for _ in range(150)]
    shuffled = rng.sample(texts[0], len(texts[0]))
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in enumerate([*texts, shuffled])
    ]
    model_settings = ModelSettings(
        word_symbols=60, ending_symbols=4, passes=2, averagings_per_pass=2
    )
    scored_df = score_documents(
        documents(spark, rows), every_fifth(), model_settings
    ).where("held_out")

    *unshuffled_rows, (_, base_score, score) = collect_sorted_rows(
        scored_df, "doc_id", "base_score", "score"
    )
    assert all(score > 0.5 * base_score for _, base_score, score in unshuffled_rows)
    assert score < base_score == pytest.approx(unshuffled_rows[0][1])


def test_scores_are_independent_of_partitioning_and_other_held_out_texts(spark):
    def compute_scores(docs):
        model_settings = ModelSettings(
            word_symbols=30, ending_symbols=4, averagings_per_pass=2
        )
        return dict(
            collect_sorted_rows(
                score_documents(docs, every_fifth(), model_settings), "doc_id", "score"
            )
        )

    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(1, 40)]
    actual = compute_scores(
        documents(spark, [(0, generate_text(0, 900)), *reversed(rows)]).coalesce(1)
    )
    del actual[0]
    assert actual == pytest.approx(compute_scores(documents(spark, rows)), rel=1e-9)


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        documents(spark, [(5, "two words")]), every_fifth()
    ).collect()
    assert row[:-1] == (5, True, 3, 0, 0, pytest.approx(0))
    assert -math.inf < row.score < 0
    assert (
        collect_sorted_rows(score_documents(documents(spark, []), every_fifth())) == []
    )
