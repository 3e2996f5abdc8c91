"""Check the generic operators against brute force, with a hot key in at least a third of the rows."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from stakebook.operators import communities
from stakebook.operators.communities import detect_communities
from stakebook.operators.division import find_covering_pairs
from stakebook.operators.fixpoint import Links, fixpoint
from stakebook.operators.graphs import (
    connected_components,
    find_roots,
    strongly_connected_components,
)
from stakebook.operators.groups import (
    lookup_join,
    filter_not_in,
    top_with_ties,
    with_group_aggregates,
)
from stakebook.operators.ordered import Sliced, asof_join
from stakebook.operators.overlaps import SHORT_LIST_LENGTH, overlap_join, stage_lists
from stakebook.operators.pagerank import group_pagerank
from stakebook.operators.similarity import find_similar_sets
from stakebook.operators.tiles import tiled_join
from stakebook.sources import files
from stakebook.sources.scratch import release_staged, stage, stage_result
from tests.support import assert_same_rows, plan_of, collect_rows, traffic


@pytest.fixture
def frame(spark):
    return lambda rows, schema: stage(
        spark.createDataFrame(list(rows), schema).coalesce(2)
    )


@pytest.fixture
def chance():
    return random.Random(11)


def generate_skewed_keys(rng: random.Random, count: int) -> list[int]:
    return [0 if rng.random() < 0.5 else rng.randint(1, 20) for _ in range(count)]


def compute_reachable_distances(edges: list[tuple]) -> dict:
    """Return each node's shortest distance to every node reachable via one or more edges."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    distances = defaultdict(dict)
    for start in list(successors):
        frontier, depth = successors[start], 1
        while frontier:
            distances[start].update(dict.fromkeys(frontier, depth))
            frontier = {
                neighbor for node in frontier for neighbor in successors[node]
            } - set(distances[start])
            depth += 1
    return distances


def test_tiled_join_returns_all_matches_and_spreads_hot_key(frame, chance):
    left = list(enumerate([None, *generate_skewed_keys(chance, 300)]))
    right = list(enumerate([None, *generate_skewed_keys(chance, 200)]))
    joined_df = tiled_join(
        frame(left, "a int, k int"), frame(right, "b int, k int"), ["k"], 50
    )
    rows = collect_rows(joined_df.select("a", "b", spark_partition_id()))
    expected = [
        (a, b)
        for a, left_key in left
        for b, right_key in right
        if left_key is not None and left_key == right_key
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("long_lists", [0, 3])
def test_overlap_join_returns_each_pair_once(frame, chance, long_lists):
    lists = [
        list(set(generate_skewed_keys(chance, chance.randint(0, 5)))) for _ in range(60)
    ]
    lists += [
        chance.sample(range(100), SHORT_LIST_LENGTH + n) for n in range(1 + long_lists)
    ]
    chance.shuffle(lists)
    lists_df, max_length = stage_lists(
        frame(enumerate([*lists, None]), "id int, tags array<int>"), "tags"
    )
    pairs_df = overlap_join(
        lists_df.toDF("a", "tags"),
        lists_df.toDF("b", "tags"),
        "tags",
        max_length,
        "a < b",
    )
    overlap_counts = [
        (m, n, len({*a} & {*b})) for (m, a), (n, b) in combinations(enumerate(lists), 2)
    ]
    assert_same_rows(pairs_df, [row for row in overlap_counts if row[2]])
    assert ("Aggregate" in plan_of(pairs_df)) == bool(long_lists)


def test_lookup_join_allows_aqe_skew_handling(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS k"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("k").count(), "k")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "values, kept",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
    ids=["plain", "null", "none"],
)
def test_not_in_follows_three_valued_logic(frame, values, kept):
    result_df = filter_not_in(
        frame([(1,), (2,), (None,)], "k int"), frame([(v,) for v in values], "k int")
    )
    assert_same_rows(result_df, [(value,) for value in kept])


def test_group_aggregates_and_top_with_ties(frame, chance, many_partitions):
    rows = [(key, chance.randint(1, 30)) for key in generate_skewed_keys(chance, 300)]
    groups = {key: [v for k, v in rows if k == key] for key, _ in rows}
    df = frame(rows, "k int, v int")
    assert_same_rows(
        with_group_aggregates(df, ["k"], total=(F.sum, "v"), least=(F.min, "v")),
        [(k, v, sum(groups[k]), min(groups[k])) for k, v in rows],
    )
    ranked = [(k, v, 1 + sum(other > v for other in groups[k])) for k, v in rows]
    assert_same_rows(
        top_with_ties(df, ["k"], "v", 7), [row for row in ranked if row[2] <= 7]
    )


@pytest.mark.parametrize("keys", [["k"], []], ids=["by_key", "overall"])
def test_running_sums_carry_across_slices(frame, chance, many_partitions, keys):
    rows = [
        (key, position, chance.randint(-5, 9))
        for position, key in enumerate(generate_skewed_keys(chance, 400))
    ]
    sliced = Sliced.cut(frame(rows, "k int, at int, v int"), keys, ["at"])
    assert (
        max(size for _, size in collect_rows(sliced.rows.groupBy("_slice").count()))
        < 100
    )
    groups = (
        [[row for row in rows if row[0] == key] for key in range(21)]
        if keys
        else [rows]
    )
    assert_same_rows(
        sliced.running_sum(so_far=col("v")),
        [
            (*row, running_total)
            for group in groups
            for row, running_total in zip(group, accumulate(row[2] for row in group))
        ],
    )


def test_asof_join_looks_back_across_slices_without_history(
    frame, chance, many_partitions
):
    probes = [
        (n, key, chance.randint(0, 40))
        for n, key in enumerate(generate_skewed_keys(chance, 400))
    ]
    history = [(0, 3, 1), (0, 3, 2), (0, 35, 0)]
    history += [(chance.randint(1, 20), chance.randint(0, 40), n) for n in range(40)]
    matched_df = asof_join(
        frame(probes, "n int, k int, at int"),
        frame(history, "k int, since int, serial int"),
        ["k"],
        "at",
        ["since", "serial"],
    )

    def get_latest_entry(key: int, as_of: int) -> tuple:
        return max(
            (e[1:] for e in history if e[0] == key and e[1] <= as_of),
            default=(None, None),
        )

    assert_same_rows(
        matched_df,
        [(n, key, as_of, *get_latest_entry(key, as_of)) for n, key, as_of in probes],
    )


def test_covering_pairs_match_brute_force(frame, chance):
    def generate_amounts(max_items: int) -> dict:
        items = chance.sample("abcde", chance.randint(0, max_items))
        return {item: chance.randint(1, 4) for item in items}

    pools = {
        party: chance.sample(range(3), chance.randint(0, 2)) for party in range(40)
    }
    needs = {party: generate_amounts(3) for party in pools} | {
        0: {"nobody has this": 1}
    }
    offers = {party: generate_amounts(5) for party in pools}
    members = [(party, pool) for party in pools for pool in pools[party]]

    def flatten(amounts: dict) -> list[tuple]:
        return [
            (party, *entry) for party in amounts for entry in amounts[party].items()
        ]

    result_df = find_covering_pairs(
        frame(members, "seeker int, pool int"),
        frame(flatten(needs), "seeker int, item string, needed int"),
        frame(members, "provider int, pool int"),
        frame(flatten(offers), "provider int, item string, offered int"),
        eligible="provider != seeker",
    )
    expected = [
        (provider, seeker)
        for provider in pools
        for seeker in pools
        if provider != seeker
        and needs[seeker]
        and set(pools[provider]) & set(pools[seeker])
        and all(
            offers[provider].get(item, 0) >= needed
            for item, needed in needs[seeker].items()
        )
    ]
    assert_same_rows(result_df, expected)


def test_fixpoint_returns_each_row_at_minimum_depth(frame, chance):
    edges = [(chance.randrange(25), chance.randrange(25)) for _ in range(70)]
    links = Links.stage(frame(edges, "via_id int, next int"))
    closure_df = fixpoint(
        links.rows.toDF("start", "node"),
        lambda frontier_df, size: links.follow(frontier_df, "node", size).selectExpr(
            "start", "next AS node"
        ),
        origin="start",
    )
    distances = compute_reachable_distances(edges)
    assert_same_rows(
        closure_df, [(a, b, n - 1) for a in distances for b, n in distances[a].items()]
    )


def test_strongly_connected_components_with_long_and_chained_cycles(frame, chance):
    edges = [(node, (node + 1) % 200) for node in range(200)]
    edges += [
        (n + a, n + b) for n in range(200, 230, 2) for a, b in ((-1, 0), (0, 1), (1, 0))
    ]
    edges += [
        (chance.randrange(300, 360), chance.randrange(300, 360)) for _ in range(90)
    ]
    reachable = compute_reachable_distances(edges)
    components = {
        a: [b for b in list(reachable[a]) if a in reachable[b]] for a in list(reachable)
    }
    assert_same_rows(
        strongly_connected_components(frame(edges, "source int, target int")),
        [
            (node, min(component), len(component))
            for node, component in components.items()
            if len(component) > 1
        ],
    )


def test_connected_components_with_long_chain_and_star(frame, chance):
    edges = [chance.choice([(node, node + 1), (node + 1, node)]) for node in range(300)]
    edges += [(500, node) for node in range(400, 500)]
    edges += [
        (chance.randrange(600, 700), chance.randrange(600, 700)) for _ in range(50)
    ]
    reachable = compute_reachable_distances(edges + [edge[::-1] for edge in edges])
    assert_same_rows(
        connected_components(frame(edges, "source int, target int")),
        [
            (node, min(component), len(component))
            for node, component in reachable.items()
        ],
    )


def test_find_roots_excludes_paths_leading_into_a_cycle(frame):
    parents = [(node, node - 1) for node in range(1, 70)] + [
        (100, 101),
        (101, 100),
        (102, 101),
    ]
    result_df = find_roots(frame(parents, "node int, parent int"))
    assert_same_rows(result_df, [(node, 0, node) for node in range(1, 70)])


def test_pagerank_matches_exact_solution_within_tolerance(frame, chance):
    groups = [set(chance.sample(range(120), chance.randint(1, 4))) for _ in range(70)]
    groups += [set(range(40, 90)), set(range(70, 100)), {200, 201}, {200, 201}, {300}]
    groups += [{400, leaf} for leaf in range(401, 460)]
    members = sorted({member for group in groups if len(group) > 1 for member in group})
    adjacency = np.array(
        [
            [a != b and any({a, b} <= group for group in groups) for b in members]
            for a in members
        ]
    )
    degrees = adjacency.sum(axis=0)
    size = len(members)
    expected_scores = np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / degrees, np.full(size, 0.15)
    )

    memberships = [
        (str(n), len(group), str(member))
        for n, group in enumerate(groups)
        for member in group
    ]
    ranked_df = group_pagerank(
        frame(memberships, "group string, size int, member string")
    )
    rows = sorted(
        (int(member), degree, score)
        for member, degree, score in collect_rows(ranked_df)
    )
    assert [row[:2] for row in rows] == list(zip(members, degrees))
    assert [row[2] for row in rows] == pytest.approx(expected_scores, rel=1e-3)


@pytest.mark.parametrize(
    "threshold, copies",
    [(Fraction(4, 5), 0), (Fraction(1, 2), 0), (Fraction(4, 5), 70)],
    ids=str,
)
def test_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    frame, chance, threshold, copies
):
    sets = [{0, *chance.sample(range(14), chance.randint(1, 12))} for _ in range(120)]
    sets += [set(range(11)), set(range(12))] * copies
    sets_df = frame(
        [(n, list(items)) for n, items in enumerate(sets)], "id int, items array<int>"
    )
    expected = [
        (m, n, len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert len(expected) > 20
    assert_same_rows(find_similar_sets(sets_df, threshold), expected)


def test_label_propagation_converges(frame, chance):
    edges = {
        (m, 12 * (m % 3) + item)
        for m in range(90)
        for item in chance.sample(range(12), 7)
    }
    degrees = Counter(item for _, item in edges)
    rows = [(member, 7, item, degrees[item]) for member, item in edges]
    edges_df = frame(rows, "member int, member_degree int, item int, item_degree int")
    assignments = collect_rows(detect_communities(edges_df, len(edges), tolerance=1e-9))
    assert len({(member % 3, community) for member, _, community in assignments}) == 3


def test_stage_result_deletes_intermediate_tables_and_keeps_result(spark):
    paths = []

    def build_doubled_ids():
        intermediate_df = stage(spark.range(3, numPartitions=1))
        paths.extend(intermediate_df.inputFiles())
        return intermediate_df.selectExpr("2 * id AS id")

    result_df = stage_result(spark, build_doubled_ids)
    assert (
        paths
        and not files.exists(spark, paths[0])
        and collect_rows(result_df) == [(0,), (2,), (4,)]
    )
    release_staged(result_df)
    assert not files.exists(spark, result_df.inputFiles()[0])


def test_label_propagation_pass_shuffles_only_votes(
    spark, frame, chance, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = {
        (m, 50 * (m % 3) + item)
        for m in range(90)
        for item in chance.sample(range(50), 40)
    }
    degrees = Counter(item for _, item in edges)
    rows = [(member, 40, item, degrees[item]) for member, item in edges]
    edges_df = frame(rows, "member int, member_degree int, item int, item_degree int")
    shuffle_counts = []
    original_adopt = communities._adopt

    def spy_adopt(*args):
        with traffic(spark) as metrics:
            result = original_adopt(*args)
        shuffle_counts.append(metrics["shuffled"])
        return result

    monkeypatch.setattr(communities, "_adopt", spy_adopt)
    assignments = collect_rows(detect_communities(edges_df, len(edges)))
    assert 0 < max(shuffle_counts) < 1.5 * len(edges)

    monkeypatch.setattr(communities, "CHUNK_EDGES", 7)
    assert_same_rows(detect_communities(edges_df, len(edges)), assignments)
