"""Test reachability, range joins, posting lists and JSON flattening against brute-force results."""

import json
import random
from operator import le, lt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stakebook import Register
from stakebook.operators import fixpoint, postings, ranges
from stakebook.operators.postings import PostingLists
from stakebook.operators.ranges import range_join
from stakebook.operators.reachability import Condensation
from stakebook.plans.boards.seating import DirectorIndex, boards_seating_all
from stakebook.plans.holdings.formats import lot_attributes
from stakebook.plans.structure.links import corporate_reach, shortest_ownership_chains
from tests.support import (
    assert_same_rows,
    make_lot_json,
    plan_of,
    read_lot,
    make_request,
    collect_rows,
    write_register,
)


def test_reachability_handles_cycles_self_loops_and_chains(spark):
    rng = random.Random(6)
    edges = [(n, 4 * (n // 4) + (n + 1) % 4) for n in range(40)]
    edges += [(n, n + rng.randint(4, 30)) for n in rng.choices(range(60), k=45)]
    edges += [(50, 50), (99, 99), (1, 1), *edges[:5]]
    closure = set(edges)
    while (
        new_pairs := {(a, d) for a, b in closure for c, d in edges if b == c} - closure
    ):
        closure |= new_pairs
    condensation = Condensation.of(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_same_rows(condensation.reachable_pairs(), closure)
    non_self_pairs = [pair for pair in closure if pair[0] != pair[1]]
    nodes = {node for edge in edges for node in edge}
    counts = [
        (n, *(sum(pair[end] == n for pair in non_self_pairs) for end in (0, 1)))
        for n in nodes
    ]
    assert_same_rows(condensation.reach_counts(), counts)


@pytest.mark.parametrize(
    "query, results, most_stored",
    [(corporate_reach, 10_000, 0), (shortest_ownership_chains, 9_900, 3)],
)
def test_clique_checkpoint_size_is_bounded_by_result_size(
    spark, tmp_path, monkeypatch, query, results, most_stored
):
    ids = [f"c{i}" for i in range(100)]
    register_dir = write_register(
        tmp_path,
        plain_companies=[(id_, id_, 100) for id_ in ids],
        portfolios=[
            (id_, [make_lot_json(other, 1) for other in ids if other != id_])
            for id_ in ids
        ],
    )
    checkpoint_sizes = []
    original_checkpoint = fixpoint.checkpoint_counted

    def checkpoint_spy(df, **kwargs):
        checkpointed_df, count = original_checkpoint(df, **kwargs)
        checkpoint_sizes.append(checkpointed_df.count())
        return checkpointed_df, count

    monkeypatch.setattr(fixpoint, "checkpoint_counted", checkpoint_spy)
    assert query(spark, register_dir).count() == results
    assert sum(checkpoint_sizes) <= most_stored * results


@pytest.mark.parametrize(
    "kind, low, high, closed",
    [
        ("double", "low", "high", (True, True)),
        ("string", "low", "high", (False, False)),
        ("long", "low", None, (True, False)),
        ("long", None, "high", (False, True)),
    ],
)
def test_range_join_matches_filtered_cross_join(
    spark, many_partitions, monkeypatch, kind, low, high, closed
):
    monkeypatch.setattr(ranges, "_CELLS_PER_SPAN", 3)
    rng = random.Random(1)
    cast = {"double": float, "string": str, "long": int}[kind]

    def random_value():
        return rng.choices([None, cast(7), cast(rng.randint(-60, 60))], [1, 4, 8])[0]

    intervals = [(n % 90, random_value(), random_value()) for n in range(100)] + [
        (0, cast(7), cast(7))
    ] * 2
    points = [(n % 350, random_value()) for n in range(400)]

    def satisfies_bound(lower, upper, is_closed: bool) -> bool:
        return None not in (lower, upper) and (le if is_closed else lt)(lower, upper)

    joined_df = range_join(
        spark.createDataFrame(intervals, f"band int, low {kind}, high {kind}"),
        spark.createDataFrame(points, f"point int, value {kind}"),
        "value",
        low,
        high,
        closed,
    )
    expected = [
        (*interval, *point)
        for interval in intervals
        for point in points
        if not low or satisfies_bound(interval[1], point[1], closed[0])
        if not high or satisfies_bound(point[1], interval[2], closed[1])
    ]
    assert_same_rows(joined_df, expected)


def test_narrow_range_join_limits_candidates_and_avoids_nested_loop_join(
    spark, monkeypatch
):
    plans = []
    candidate_dfs = []
    original_parquet = DataFrameWriter.parquet
    original_join = ranges.tiled_join

    def parquet_spy(writer, path):
        plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    def join_spy(*args):
        candidate_dfs.append(original_join(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(ranges, "tiled_join", join_spy)
    # Skew the data: a third of the rows share one value just outside every interval.
    points_df = spark.range(60_000).selectExpr(
        "id AS point", "if(id < 40000, id, -2) AS value"
    )
    intervals_df = spark.range(40_000).selectExpr(
        "id AS band", "id - 1 AS low", "id + 1 AS high"
    )
    joined_df = range_join(intervals_df, points_df, "value", "low", "high")
    assert joined_df.count() == 3 * 40_000 - 2
    assert candidate_dfs[0].count() <= 2 * ranges.ROWS_PER_CELL * 40_000
    plans.append(plan_of(joined_df))
    assert not [plan for plan in plans if "NestedLoop" in plan or "Cartesian" in plan]


def test_chunked_posting_lists_find_items_matching_all_terms(spark, monkeypatch):
    monkeypatch.setattr(postings, "CHUNK_ITEMS", 16)
    rng = random.Random(8)
    terms = [f"t{i}" for i in range(60)]
    weights = [1 / (1 + i) for i in range(60)]
    terms_by_item = {
        f"i{n}": set(rng.choices(terms, weights, k=1 + n % 9)) for n in range(1500)
    }
    queries = [sorted(set(rng.choices(terms, weights, k=n % 5))) for n in range(200)]
    queries.append(["t0", "unknown"])
    pairs = [
        (term, item)
        for item, item_terms in terms_by_item.items()
        for term in item_terms
    ]
    index = PostingLists.of(spark.createDataFrame(pairs, "term string, item string"))
    queries_df = spark.createDataFrame(
        enumerate(queries), "query int, terms array<string>"
    )
    non_empty_queries = [(i, set(query)) for i, query in enumerate(queries) if query]
    expected = [
        (n, item)
        for n, required in non_empty_queries
        for item in terms_by_item
        if terms_by_item[item] >= required
    ]
    assert_same_rows(index.having_all(queries_df), expected)
    max_list_length = index.lengths.agg(F.max("length")).first()[0]
    assert (
        max_list_length > 900
        and index.chunks.agg(F.max(F.size("items"))).first()[0] <= 32
    )


def test_board_lookup_uses_persisted_index(spark, tmp_path):
    boards = {"A": ["p", "q"], "B": ["q", None, "p", "r", "p"], "C": ["q", "p"]}
    boards |= {"D": [], "E": [None]}
    requested_boards = {
        1: (None, ["r"]),
        2: ("B", ["r", "q"]),
        3: ("F", None),
        4: ("G", ["p", "nobody"]),
    }
    register_dir = write_register(
        tmp_path / "in",
        board_companies=[
            (company_id, company_id, 1, directors)
            for company_id, directors in boards.items()
        ],
        write_requests=[
            make_request(
                request_id, 1, "insert", "board_companies", row_id, person_ids=directors
            )
            for request_id, (row_id, directors) in [*requested_boards.items()] * 2
        ],
    )
    stored_matches = [("A", "B", 1), ("A", "C", 0), ("C", "A", 0), ("C", "B", 1)]
    assert_same_rows(
        boards_seating_all(spark, register_dir, tmp_path / "index"),
        [
            (1, None, "B", 1, 2),
            *(
                (None, board, match, 2, extra_seats)
                for board, match, extra_seats in stored_matches
            ),
        ],
    )
    matches_df = DirectorIndex.of(
        Register.read(spark, register_dir), tmp_path / "index"
    ).boards_seating("rpp")
    assert collect_rows(matches_df) == [("B",)]
    assert not [path for path in matches_df.inputFiles() if "board_companies" in path]
    assert len(list((tmp_path / "index").glob("version-*"))) == 1


def flatten_leaves_in_python(path: str, value: object) -> list[tuple]:
    if isinstance(value, dict | list):
        members = value.items() if isinstance(value, dict) else enumerate(value)
        children = [
            (str(key).replace("~", "~0").replace("/", "~1"), child)
            for key, child in members
        ]
        leaves = [
            leaf
            for segment, child in children
            for leaf in flatten_leaves_in_python(f"{path}/{segment}", child)
        ]
        return leaves or [
            (path, "object" if isinstance(value, dict) else "array", None, None)
        ]
    if isinstance(value, bool):
        return [(path, "boolean", json.dumps(value), None)]
    if isinstance(value, float):
        return [(path, "number", None, value)]
    return [(path, "null" if value is None else "string", value, None)]


def test_lot_attributes_match_python_json_parser(spark, tmp_path):
    rng = random.Random(7)
    scalars = [None, True, False, 0, -17, 0.1, 2.5e-300, 10**25 + 1]
    scalars += ["", " 12 ", "null", 'é"\n😀']
    keys = [
        "",
        "a",
        "A",
        "a/b",
        "~0",
        "0",
        "ключ",
        "CompanyId",
        "SharesOwned",
        "CompanyIds",
    ]

    def random_json_value(depth: int):
        size = rng.randint(0, 3)
        if depth and rng.random() < 0.35:
            return [random_json_value(depth - 1) for _ in range(size)]
        if depth and rng.random() < 0.6:
            return {key: random_json_value(depth - 1) for key in rng.sample(keys, size)}
        return rng.choice(scalars)

    raw_lots = [
        json.dumps(
            {
                rng.choice(keys): random_json_value(5),
                "CompanyId": "X",
                "SharesOwned": None,
            }
        )
        for _ in range(300)
    ]
    raw_lots += [
        make_lot_json("X", 1),
        None,
        '{"SharesOwned": 1, "Note": "no company"}',
        '{"CompanyId": "X", "Note": 1, "Note": {"a": [1], "\\u0061": 1E2}, "Far": 1e999}',
        '{"\\u0043ompanyId": "X", "Near": 9007199254740993, "Exact": 0.30000000000000004441}',
        '{"CompanyId": "X", "Deep": ' + "[" * 20 + "{}" + "]" * 20 + "}",
    ]
    expected = [
        ("p", position, *leaf)
        for position, raw_lot in enumerate(raw_lots, 1)
        if isinstance(read_lot(raw_lot), tuple)
        for leaf in flatten_leaves_in_python("", json.loads(raw_lot, parse_int=float))
        if leaf[0] not in ("/CompanyId", "/SharesOwned")
    ]
    attributes_df = lot_attributes(
        spark, write_register(tmp_path, portfolios=[("p", raw_lots)])
    )
    assert sorted(collect_rows(attributes_df)) == sorted(expected)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
