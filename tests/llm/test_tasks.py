"""Tests for the helpers shared by all corpus operators."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import get_query_plan, collect_sorted_rows, settings, table
from tripflow.llm.corpus import row_key, select_rows_by_key
from tripflow.llm.ragged import RaggedArray
from tripflow.llm.tasks import slices
from tripflow.llm.words import count_words, get_top_words, split_words
from tripflow.llm.workspace import Workspace, keep


def as_lists(ragged):
    return [values.tolist() for values in ragged]


def test_ragged_array_preserves_empty_rows():
    ragged = RaggedArray.from_lists([[], [1, 2], [], [3], []], np.int32)
    assert as_lists(ragged.take(np.array([3, 0, 1, 1]))) == [[3], [], [1, 2], [1, 2]]
    assert as_lists(ragged.where(ragged.values != 2)) == [[], [1], [], [3], []]
    assert as_lists(ragged.ended_by(9)) == [[9], [1, 2, 9], [9], [3, 9], [9]]
    assert ragged.sums(np.int64).tolist() == [0, 3, 0, 3, 0]
    assert as_lists(RaggedArray.from_bytes(ragged.to_bytes("<u2")[2:], "<u2")) == [
        [],
        [3],
        [],
    ]


def test_slices_cover_all_rows_and_exceed_size_limit_by_at_most_one_row():
    texts = pa.array(
        ["x" * size for size in (3_000, 3_000, 90_000, 0, 3_000, 3_000, 3_000)]
    )
    batches = [texts[batch].to_pylist() for batch in slices(texts, 10_000)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(batch and len("".join(batch[1:])) <= 10_000 for batch in batches)


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    vocabulary, word_indices = split_words(pa.array(texts)[1:])
    assert [vocabulary.take(indices).to_pylist() for indices in word_indices] == list(
        map(words_of, texts[1:])
    )


def test_count_words_supports_large_arrow_types(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 500), generate_text(1, 500)]
    with settings(spark, {"spark.sql.execution.arrow.useLargeVarTypes": True}):
        counts = dict(
            collect_sorted_rows(count_words(documents(spark, enumerate(texts))))
        )
    assert counts == Counter(word for text in texts for word in words_of(text))


def test_top_words_do_not_exceed_limit_on_ties(spark):
    rows = [
        ("top", 9),
        ("next", 5),
        ("y" * 65, 99),
        *((f"tied{n}", 2) for n in range(5)),
    ]
    counts_df = table(spark, "word string, count bigint", rows)
    assert get_top_words(counts_df, 4)["word"].to_pylist() == ["top", "next"]


def test_select_rows_by_key_shuffles_each_side_once(spark):
    docs = keep(documents(spark, enumerate(EDGE_CASE_TEXTS)), "docs")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        selected_df = select_rows_by_key(docs, keep(docs.select(row_key()), "keys"))
        assert get_query_plan(selected_df).count("Exchange") == 2


def test_row_selected_among_duplicates_is_independent_of_input_order(spark):
    schema = "doc_id bigint, text string, source string, tags map<string, int>"
    rows = [
        (1, "same", "web", None),
        (1, "same", "books", [("a", 1)]),
        (1, "same", None, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = table(spark, schema, ordered_rows).coalesce(1)
        assert collect_sorted_rows(
            select_rows_by_key(docs, docs.select(row_key())), "source"
        ) == [("books",)]


def test_supersede_deletes_previous_tables(spark):
    with Workspace(spark, "example") as workspace:
        numbers_df = workspace.store(spark.range(3))
        files = [Path(file.removeprefix("file://")) for file in numbers_df.inputFiles()]
        positive_df = workspace.supersede(numbers_df.where("id > 0"))
        assert files and not any(file.exists() for file in files)
        assert collect_sorted_rows(positive_df) == [(1,), (2,)]


def test_workspace_deletes_intermediate_tables_but_preserves_result(spark):
    with Workspace(spark, "example") as workspace:
        numbers_df = workspace.store(spark.range(3))
        files = [Path(file.removeprefix("file://")) for file in numbers_df.inputFiles()]
        result_df = keep(numbers_df, "example")
    assert files and not any(file.exists() for file in files)
    assert collect_sorted_rows(result_df) == [(0,), (1,), (2,)]
