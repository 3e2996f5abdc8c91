"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from stakebook.llm import exact_dedup
from stakebook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import lowercase_ascii, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, plan_of, collect_rows


@pytest.fixture
def crowded(chance) -> list[tuple]:
    """Return skewed rows with small and large duplicate groups.

    Two of the large groups differ only in their last character.
    """
    hot_text = generate_text(chance, 40)
    texts = [
        chance.choice([hot_text, hot_text.upper()]) + chance.choice("xxy")
        for _ in range(1500)
    ]
    texts += [None, ""] * 400 + [generate_text(chance, 40) for _ in range(400)] * 2
    texts += [hot_text + "z", "É", "é", "İ", "i", "\u212a", "k", "a b", "a  b", "a b "]
    rows = [
        *zip(chance.sample(range(99_999), len(texts)), texts),
        *generate_edge_case_rows(chance),
    ]
    return rows + [
        (None, hot_text + "x"),
        *[(-9, hot_text + "x"), (10**6, hot_text + "x")] * 2,
    ]


def reference_dedup(rows: list[tuple], keep: str) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        non_null_ids = sorted(
            (doc_id for doc_id in ids if doc_id is not None), reverse=keep == "largest"
        )
        ids, digest = (
            non_null_ids + [None] * ids.count(None),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_spanning_range_partitions_match_reference(
    documents, crowded, many_partitions, keep
):
    assert_same_rows(
        find_exact_duplicates(documents(crowded), keep), reference_dedup(crowded, keep)
    )


def test_unskewed_input_uses_one_range_shuffle_and_no_udfs(documents, chance):
    rows = generate_edge_case_rows(chance)
    result_df = find_exact_duplicates(documents(rows))
    assert plan_of(result_df).count("Exchange rangepartitioning") == 1
    assert not [
        keyword
        for keyword in ("hashpartitioning", "Python", "Arrow")
        if keyword in plan_of(result_df)
    ]
    assert_same_rows(result_df, reference_dedup(rows, "smallest"))


def test_hot_keys_are_split_across_partitions(documents, crowded, many_partitions):
    partitioned_df, _ = exact_dedup._range_partition(documents(crowded))
    partition_sizes = [
        size
        for _, size in collect_rows(
            partitioned_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < len(crowded) / 4


def test_identical_rows_are_split_across_partitions_and_kept_once(
    documents, chance, many_partitions
):
    rows = [(7, "again")] * 3000 + [
        (doc_id, generate_text(chance, 3)) for doc_id in range(10, 310)
    ]
    docs_df = documents(rows)
    partitioned_df, _ = exact_dedup._range_partition(docs_df)
    partition_sizes = [
        size
        for _, size in collect_rows(
            partitioned_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < len(rows) / 2
    assert_same_rows(find_exact_duplicates(docs_df), reference_dedup(rows, "smallest"))
    assert drop_exact_duplicates(docs_df).filter("doc_id = 7").count() == 1


def test_keeps_one_unmodified_row_per_group(documents, crowded, many_partitions):
    docs_df = documents(crowded)
    deduped_df = drop_exact_duplicates(docs_df, "largest")
    assert deduped_df.columns == docs_df.columns
    deduped_rows = collect_rows(deduped_df)
    assert set(map(repr, deduped_rows)) <= set(map(repr, collect_rows(docs_df)))
    expected = [row[:1] for row in reference_dedup(crowded, "largest") if row[3]]
    assert_same_rows([row[:1] for row in deduped_rows], expected)


def test_empty_input_returns_no_duplicates(documents):
    assert find_exact_duplicates(documents([])).isEmpty()
