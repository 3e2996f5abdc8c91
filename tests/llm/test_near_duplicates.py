"""Check that bottom-k and MinHash find the same clusters as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakebook.llm import linking
from stakebook.llm.bottom_k import BottomK
from stakebook.llm.linking import drop_near_duplicates, cluster_near_duplicates
from stakebook.llm.minhash import MinHash, compute_fingerprints
from stakebook.llm.passages import build_passage_keys
from stakebook.llm.shingles import ShingleSimilarity
from stakebook.sources.scratch import stage_counted
from tests.llm.corpus import (
    brute_force_duplicate_classes,
    replace_random_words,
    generate_edge_case_rows,
    generate_text,
    shingle_set,
    words,
)
from tests.support import assert_same_rows, collect_rows


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Rows with dense clusters near the threshold, transitive chains and pairs exactly at the threshold."""
    rng = random.Random(3)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    chain_words = words(rng, 600)
    texts = [original.upper(), *[original] * 20]
    texts += [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(80)]
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in rng.sample(range(500), 90)
    ]
    texts += [replace_random_words(rng, text, 1) for text in rng.sample(texts, 60)]
    texts += [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(500, 604),
        make_numbered_words(500, 583),
    ]
    texts += [
        make_numbered_words(900, 909),
        make_numbered_words(900, 908),
        "a b",
        "A\tB",
        "a b c",
        "a " * 6,
        "a " * 9,
    ]
    # These two synthetic words were chosen to produce a hash collision.
    colliding_words = "bicdtuxvmmmmmmmm", "hpbmowbrsdedmxmm"
    texts += [*colliding_words, *(f"{word} and its tail" for word in colliding_words)]
    texts.append("x y z w {} x y z w {}".format(*colliding_words))
    ids = rng.sample(range(9999), len(texts))
    return [*zip(ids, texts), *generate_edge_case_rows(rng), (None, original)]


@pytest.mark.parametrize(
    "sketch",
    [BottomK(), BottomK(ShingleSimilarity(width=4)), MinHash()],
    ids=["bottom_k", "bottom_k_of_four_words", "minhash"],
)
def test_clusters_match_brute_force(documents, tangled, sketch):
    clusters = cluster_near_duplicates(documents(tangled), sketch, block_nodes=12)
    assert_same_rows(
        clusters, brute_force_duplicate_classes(tangled, sketch.resemblance.width)
    )


def test_dense_clusters_and_shared_passages_mostly_skip_tiling(
    documents, chance, monkeypatch
):
    original = generate_text(chance, 200)
    passage = generate_text(chance, 80)
    texts = [original]
    texts += [
        replace_random_words(chance, original, chance.choice([1, 2, 3, 12]))
        for _ in range(500)
    ]
    texts += [
        f"{passage} {make_numbered_words(n, n + chance.randint(12, 30))}"
        for n in range(0, 40_000, 100)
    ]
    rows = [*enumerate(texts), (0, original), (-1, None), (-2, "")]
    tiled_node_counts = [0]
    in_blocks = linking._in_blocks

    def spy_in_blocks(postings, block_nodes):
        tiled_node_counts.append(postings.select("node").distinct().count())
        return in_blocks(postings, block_nodes)

    monkeypatch.setattr(linking, "_in_blocks", spy_in_blocks)
    docs = documents(rows)
    kept_ids = {
        doc_id
        for doc_id, *_, is_kept in brute_force_duplicate_classes(rows, width=5)
        if is_kept
    }
    expected = {row[0]: row for row in collect_rows(docs) if row[0] in kept_ids}
    assert_same_rows(drop_near_duplicates(docs, BottomK()), expected.values())
    assert max(tiled_node_counts) < 50 and 500 < len(kept_ids) < 600


def test_boilerplate_pages_are_assigned_to_few_tiles(documents, chance, monkeypatch):
    boilerplate = [generate_text(chance, chance.randint(25, 50)) for _ in range(40)]
    pages = [chance.sample(boilerplate, 6) for _ in range(560)]
    pages += [chance.sample(page, chance.choice([5, 6])) for page in pages[:40]]
    texts = [" ".join(page) for page in pages]
    texts += [
        replace_random_words(chance, text, chance.randint(1, 7))
        for text in chance.sample(texts, 40)
    ]
    rows, tile_row_counts = list(enumerate(texts)), []
    tile_members = linking._tile_members

    def spy_tile_members(postings):
        members, count = stage_counted(tile_members(postings))
        tile_row_counts.append(count)
        return members

    monkeypatch.setattr(linking, "_tile_members", spy_tile_members)
    clusters = cluster_near_duplicates(
        documents(rows), BottomK(ShingleSimilarity(4)), block_nodes=16
    )
    expected = brute_force_duplicate_classes(rows, width=4)
    assert_same_rows(clusters, expected)
    assert sum(not is_kept for *_, is_kept in expected) > 40
    # A full cross join of the blocks would put each page in 40 tiles.
    assert sum(tile_row_counts) < 3 * len(rows)


@pytest.mark.parametrize("percent", [70, 80])
def test_similar_sets_share_a_passage_key(spark, chance, percent):
    passages = [range(1000 * n, 1000 * n + chance.randint(5, 60)) for n in range(12)]
    sets = []
    for _ in range(400):
        base_set = set().union(*chance.sample(passages, chance.randint(1, 11)))
        fragment = chance.choice(passages)[: chance.choice([0, 0, 0, 2, 15])]
        sets.append(
            base_set - set(chance.sample(sorted(base_set), chance.randint(0, 4)))
            | set(fragment)
        )
    nodes = spark.createDataFrame(
        [
            (node_id, node_id // 2, len(shingles), sorted(shingles))
            for node_id, shingles in enumerate(sets)
        ],
        "node long, label long, n_shingles long, shingles array<long>",
    )
    keys_by_node = {
        row.node: {choice.key: choice.common for choice in row.choices}
        for row in build_passage_keys(nodes, ShingleSimilarity(4, percent)).collect()
    }
    num_similar_pairs = 0
    for m, n in combinations(keys_by_node, 2):
        overlap = len(sets[m] & sets[n])
        if m // 2 != n // 2 and 100 * overlap >= percent * len(sets[m] | sets[n]):
            num_similar_pairs += 1
            shared_keys = keys_by_node[m].keys() & keys_by_node[n].keys()
            assert any(
                min(keys_by_node[m][key], keys_by_node[n][key]) >= overlap
                for key in shared_keys
            )
    assert num_similar_pairs > 300


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abAÄä \t\x0b\x1c\u00a0", max_size=30), st.integers(1, 5))
def test_shingle_count_matches_reference(text, width):
    assert len(ShingleSimilarity(width).shingles(text)) == len(shingle_set(text, width))


def test_words_differing_in_a_few_bytes_do_not_collide():
    letters = [chr(code) for code in (0, *range(33, 65), *range(91, 127))]
    similar_words = [
        f"aaaaaaa{a}aaa{b}aaa{c}" for a in letters for b in letters for c in letters
    ]
    similar_words += [
        "a" * length + suffix for length in range(40) for suffix in ("", "\0", "b")
    ][1:]
    assert len(ShingleSimilarity(width=1).shingles(" ".join(similar_words))) == len(
        set(similar_words)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(*[st.sets(st.integers(0, 30), min_size=1)] * 2)
def test_union_sketch_is_bottom_k_of_union(left, right):
    sketch = BottomK(k=8)
    left_keys, right_keys = (
        sketch.keys(np.array(sorted(values), np.uint64)) for values in (left, right)
    )
    bottom_k = set(sorted(left | right)[:8])
    assert sketch.union_sketches(left_keys, [right_keys]) == (
        [len(bottom_k)],
        [len(bottom_k & left & right)],
    )


def test_estimate_accepts_near_duplicates_and_rejects_dissimilar_texts():
    sketch = BottomK()
    starts = range(0, 300_000, 1000)

    def make_shingles(start: int) -> np.ndarray:
        return ShingleSimilarity().shingles(make_numbered_words(start, start + 454))

    def count_accepted(shift: int) -> int:
        return sum(
            sketch.plausible(make_shingles(n), [make_shingles(n + shift)])[0]
            for n in starts
        )

    assert (count_accepted(shift=50), count_accepted(shift=300)) == (len(starts), 0)


def test_minhash_estimates_jaccard_similarity(spark):
    minhash = MinHash()
    shifts = [0, 100, 400, 1000, 1600, 2000]
    pairs = spark.createDataFrame(
        [
            (make_numbered_words(0, 2004), make_numbered_words(shift, shift + 2004))
            for shift in shifts
        ],
        ["one", "other"],
    )
    fingerprints = pairs.select(
        *(minhash.fingerprint(name).alias(name) for name in pairs.columns)
    )
    similarities = [
        value
        for (value,) in collect_rows(
            fingerprints.select(minhash.likeness("one", "other"))
        )
    ]
    assert similarities == pytest.approx(
        [(2000 - s) / (2000 + s) for s in shifts], abs=0.12
    )
    assert (similarities[0], similarities[-1]) == (1, 0)
    comparisons = [
        result
        for (result,) in collect_rows(pairs.select(minhash.compare("one", "other")))
    ]
    assert comparisons == [
        [(a, 1), (b, value)]
        for (a, b), value in zip(collect_rows(fingerprints), similarities)
    ]


def test_fingerprints_are_equal_iff_shingle_sets_are_equal(documents, chance):
    rows = generate_edge_case_rows(chance) + [(1, "Same words"), (2, "same\nWORDS ")]
    fingerprints = collect_rows(compute_fingerprints(documents(rows)))
    assert_same_rows([row[:1] for row in fingerprints], [row[:1] for row in rows])
    assert {len(fingerprint) for _, fingerprint in fingerprints} == {500}
    sets = {frozenset(shingle_set(text, 5)) for _, text in rows}
    assert len({fingerprint for _, fingerprint in fingerprints}) == len(sets)
    assert dict(fingerprints)[1] == dict(fingerprints)[2]
    assert compute_fingerprints(documents([])).isEmpty()
