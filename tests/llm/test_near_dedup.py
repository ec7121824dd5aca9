"""Tests for near-duplicate detection, checked against brute-force pairwise Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import collect_sorted_rows, table
from tripflow.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tripflow.llm.neighbourhoods import (
    compute_intersection_sizes,
    plan_tiles,
    find_remaining_edges,
)
from tripflow.llm.ragged import RaggedArray
from tripflow.llm.superminhash import build_shingle_sets, compute_signatures
from tripflow.llm.union_find import find_connected_components
from tripflow.llm.workspace import Workspace


def get_shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_near_duplicates(rows, width):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    component_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id], shingles = root, shingle_sets[doc_id]
                stack += [
                    other_id
                    for other_id, other_shingles in shingle_sets.items()
                    if shingles
                    and 100 * len(shingles & other_shingles)
                    >= 80 * len(shingles | other_shingles)
                ]
    return sorted(
        (
            node,
            len(shingle_sets[node]),
            component_ids[node],
            node == component_ids[node],
        )
        for node, _ in rows
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def generate_random_sets(sizes):
    rng = np.random.default_rng(len(sizes))
    return [rng.integers(0, 2**64, size, np.uint64) for size in sizes]


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_intersection_sizes_match_reference(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "a b c",
        "A  b\nc",
        "a b c d",
        "b a c d",
        "a b c d e",
        "a " * 9,
        generate_text(1, 3_000),
    ] * 2
    shingle_sets = build_shingle_sets(pa.array(texts), width)
    expected_sets = [get_shingles(t, width) for t in texts]
    expected_sizes = [
        [len(left & right) for right in expected_sets] for left in expected_sets
    ]
    assert (
        compute_intersection_sizes(shingle_sets, shingle_sets).tolist()
        == expected_sizes
    )
    assert (
        compute_intersection_sizes(
            shingle_sets.take(np.arange(12)), shingle_sets
        ).tolist()
        == expected_sizes[:12]
    )


def test_early_termination_does_not_change_signatures():
    sets = generate_random_sets([1, 3, 40, 2_000])
    for elements, signature in zip(
        sets, compute_signatures(RaggedArray.from_lists(sets, np.uint64), 32)
    ):
        # A singleton set never terminates early and assigns a distinct rank to each slot.
        singleton_signatures = compute_signatures(
            RaggedArray(elements, np.arange(len(elements) + 1)), 32
        )
        assert (np.sort(singleton_signatures >> 40, axis=1) == np.arange(32)).all()
        assert (singleton_signatures.min(axis=0) == signature).all()


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    unions = generate_random_sets([50] * 2_000)
    left_signatures, right_signatures = (
        compute_signatures(
            RaggedArray.from_lists([union[subset] for union in unions], np.uint64), 128
        )
        for subset in (slice(45), slice(5, None))
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.6 * (0.8 * 0.2 / 128)


def test_union_find_merges_path_and_star_graphs_across_tasks(spark):
    edges = [(n, n + 1) for n in range(300) if n != 99] + [
        (-1, -n) for n in range(2, 150)
    ]
    with Workspace(spark, "example") as workspace:
        components_df = find_connected_components(
            table(spark, "left bigint, right bigint", edges), workspace, 100
        )
        nodes_by_root = {}
        for node, root in collect_sorted_rows(components_df):
            nodes_by_root.setdefault(root, []).append(node)
    assert list(nodes_by_root.values()) == [
        [*range(-149, 0)],
        [*range(100)],
        [*range(100, 301)],
    ]


def test_components_match_brute_force_on_edge_cases(spark):
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    long_text = generate_text(3, 30_000)
    numbered_words = [f"w{n}" for n in range(500)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 40,
        *(apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(80)),
        *(
            f"{boilerplate} {generate_text(seed, 5 + seed % 30)}"
            for seed in range(100, 160)
        ),
        # A transitive chain in which only adjacent texts meet the similarity threshold.
        *(" ".join(numbered_words[start : start + 100]) for start in range(0, 300, 10)),
        # With 80, 100 and 126 shingles, one pair is exactly at the threshold and one just below.
        *(" ".join(f"t{n}" for n in range(num_words)) for num_words in (83, 103, 129)),
        long_text,
        apply_random_edits(long_text, 0, 200),
        long_text[: len(long_text) // 2],
    ]
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    rows = [*zip(doc_ids, texts), (doc_ids[-1], texts[-1])]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(4), block_size=8_192
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(rows, 4)


def make_neighbourhood(spark, root_shingle_pairs):
    """Build one neighbourhood's member and shingle DataFrames from (root, shingles) pairs."""
    rows = [
        (0, node, root, len(shingles), list(shingles))
        for node, (root, shingles) in enumerate(root_shingle_pairs)
    ]
    schema = "host bigint, node bigint, root bigint, n_shingles bigint, shingles array<bigint>"
    df = table(spark, schema, rows)
    return df.drop("shingles"), df.select("node", "shingles")


def padded(shingles, doc_id):
    """Pad `shingles` to 100 elements with values unique to `doc_id`."""
    return [*shingles, *range(1_000 * doc_id, 1_000 * doc_id + 100 - len(shingles))]


def test_skips_pairwise_comparison_of_pages_sharing_a_template(spark):
    pages = [(n, padded(range(85), n)) for n in range(1, 400)]
    members_df, shingles_df = make_neighbourhood(spark, [*pages, (0, range(60))])
    with Workspace(spark, "example") as workspace:
        assert plan_tiles(
            members_df, shingles_df, 80, 8_192, workspace
        ).count() < 2 * len(pages)


def test_large_components_are_compared_only_with_singletons_without_missing_edges(
    spark,
):
    old_revision = [(1, padded(range(98), n)) for n in range(10, 210)]
    new_revision = [(2, padded(range(16, 114), n)) for n in range(210, 410)]
    members_df, shingles_df = make_neighbourhood(
        spark, [*old_revision, *new_revision, (3, range(98)), (4, range(16, 114))]
    )
    with Workspace(spark, "example") as workspace:
        assert plan_tiles(
            members_df, shingles_df, 80, 8_192, workspace
        ).count() < 2 * len(old_revision + new_revision)
        edges = collect_sorted_rows(
            find_remaining_edges(members_df, shingles_df, 80, 8_192, workspace)
        )
    assert {tuple(sorted(edge)) for edge in edges} == {(1, 3), (2, 4)}


def test_components_match_brute_force_on_revisions_near_threshold(spark):
    texts = []
    for seed, num_replaced in enumerate([14, 18, 22, 30]):
        original = generate_text(seed, 160)
        revised = " ".join(
            [*original.split()[num_replaced:], generate_text(50 + seed, num_replaced)]
        )
        texts += [
            apply_random_edits(text, n, 1 + n % 4)
            for text in (original, revised)
            for n in range(45)
        ]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(4), block_size=8_192
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(rows, 4)


def test_keeps_one_complete_row_per_component(spark):
    text, second_text, third_text = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (5, text),
        (5, text),
        (5, apply_random_edits(text, 1, 1)),
        (9, text),
        (None, text),
        (9, second_text),
    ]
    docs = documents(
        spark, [*rows, (None, third_text), (1, None), (2, None), (2, None)]
    )
    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "their kept") for doc_id in (1, 2, 5, 9, None)
    ]


def test_empty_input_returns_no_near_duplicates(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []
