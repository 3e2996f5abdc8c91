"""Check source mixing against hand-computed targets, and that sampling meets those targets."""

import math
from collections import Counter
from functools import reduce

import pytest
import xxhash

from stakebook.llm.mixing import SourceMix, cyclic_weights, named_weights
from stakebook.llm.queries import source_mix
from tests.llm.corpus import (
    generate_edge_case_rows,
    generate_text,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, plan_of, collect_rows


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark, tmp_path):
    # In code point order the weights are B 1, a 2, b 3, é 1 and null 2, so one unit of weight gets 1000 / 9.
    # Capping b at 30 raises that to 970 / 6. This in turn caps a at 300, giving a final 670 / 4.
    sizes = {"B": 500, "a": 100, "b": 10, "é": 200, None: 190}
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    mixed = sorted(source_mix(spark, write_documents(tmp_path, rows)).collect())
    assert [row.source_size for row in mixed] == list(sizes.values())
    assert [row.target for row in mixed] == pytest.approx([167.5, 300, 30, 167.5, 335])
    assert [row.taken for row in mixed[1:3]] == [300, 30]


def reference_uniform_draw(doc_id: int, text: str, seed: int = 0) -> float:
    """Return a document's uniform draw. Like Spark, seed each value's hash with the previous hash."""

    def chain_hashes(*values: bytes) -> int:
        return reduce(lambda acc, value: xxhash.xxh64_intdigest(value, acc), values, 42)

    doc_hash = chain_hashes(doc_id.to_bytes(8, "little"), text.encode())
    return (
        chain_hashes(seed.to_bytes(8, "little"), doc_hash.to_bytes(8, "little")) >> 11
    ) / 2**53


def test_copies_match_reference_draw_and_sources_are_close_to_target(documents, chance):
    sources = ["hot"] * 1500 + ["mid"] * 500 + [None] * 400 + ["rare"] * 20
    rows = [
        (n, generate_text(chance, chance.randint(1, 60)), None, s)
        for n, s in enumerate(sources)
    ]
    mixed = SourceMix(cyclic_weights([1, 2, 3])).copies(documents(rows)).collect()
    sampled_size, variance = Counter(), Counter()
    for row in mixed:
        base_copies, fraction = divmod(row.rate, 1)
        assert (
            row.copies
            == base_copies + (reference_uniform_draw(*rows[row.doc_id][:2]) < fraction)
            <= 3
        )
        sampled_size[row.source] += row.size * row.copies
        variance[row.source] += row.size**2 * fraction * (1 - fraction)
    for source, target in {(row.source, row.target) for row in mixed}:
        assert abs(sampled_size[source] - target) <= 3 * math.sqrt(variance[source])


def test_single_document_sources_are_sampled_at_their_rate(documents):
    docs = documents((n, "fifty words " * 25, None, f"source {n}") for n in range(3000))
    mixed = SourceMix(cyclic_weights([1]), budget=0.4).copies(docs)
    assert mixed.filter("copies = 1").count() == pytest.approx(1200, abs=80)


def test_fractional_sampling_depends_on_seed_but_not_partitioning(documents):
    docs = documents((n, "same text", None, "only") for n in range(4000))

    def get_upsampled_ids(df, seed: int) -> set[int]:
        mix = SourceMix(named_weights({"only": 1}), budget=1.25, seed=seed)
        return {row.doc_id for row in mix.copies(df).filter("copies = 2").collect()}

    baseline_ids = get_upsampled_ids(docs, 0)
    assert len(baseline_ids) == pytest.approx(1000, abs=90)
    assert get_upsampled_ids(docs.repartition(5), 0) == baseline_ids
    assert len(get_upsampled_ids(docs, 1) & baseline_ids) == pytest.approx(250, abs=60)


def test_edge_case_rows_are_sized_and_replicated_with_all_columns(documents, chance):
    rows = [(*row, None, "odd") for row in generate_edge_case_rows(chance)]
    rows += [
        (1, "", None, "hollow"),
        (2, "not wanted", None, "other"),
        (3, "no source"),
    ]
    docs = documents(rows)
    mix = SourceMix(named_weights({"odd": 1, "hollow": 5}), budget=9)
    assert_same_rows(
        mix.copies(docs).select("doc_id", "size", "copies"),
        [(row[0], len(split_words(row[1])), 3 * (row[-1] == "odd")) for row in rows],
    )
    mixed = mix.apply(docs)
    assert "Python" not in plan_of(mixed) and "hashpartitioning" not in plan_of(mixed)
    assert_same_rows(mixed, collect_rows(docs.filter("source = 'odd'")) * 3)


def test_nan_and_negative_weights_get_no_budget(documents):
    weights = {"sound": 1, "undefined": math.nan, "negative": -1}
    docs = documents((n, "two words", None, source) for n, source in enumerate(weights))
    assert_same_rows(
        SourceMix(named_weights(weights))
        .copies(docs)
        .select("source", "target", "copies"),
        [("sound", 6.0, 3), ("undefined", 0.0, 0), ("negative", 0.0, 0)],
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert source_mix(spark, write_documents(tmp_path, [])).isEmpty()
