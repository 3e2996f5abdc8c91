"""Test queries against results computed by hand, independently of the code and reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from stakebook.catalog import QUERIES
from stakebook.plans.boards.network import director_network_rank
from tests.by_hand import analyses, thresholds, upkeep
from tests.support import assert_same_rows, collect_rows, run_selected, write_register

REGISTERS = {"analyses": analyses, "thresholds": thresholds, "upkeep": upkeep}
CASES = [
    (name, data) for data, register in REGISTERS.items() for name in register.RESULTS
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        data: write_register(tmp_path_factory.mktemp(data), **register.TABLES)
        for data, register in REGISTERS.items()
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple, Future]]:
    def run_query(name: str, data: str) -> list[tuple]:
        return collect_rows(QUERIES[name](spark, folders[data]))

    yield from run_selected(request, run_query)


@pytest.mark.parametrize("name, data", CASES)
def test_query_matches_hand_computed_rows(results, name, data):
    actual = results[name, data].result()
    expected = REGISTERS[data].RESULTS[name]
    assert_same_rows(actual, expected)
    assert name not in analyses.SORTED_RESULTS or actual == expected


def test_director_rank_ignores_null_and_duplicate_seats(spark, folders):
    # In the path graph p - q - u, each endpoint scores 0.15 + 0.85 * q / 2,
    # and q scores 0.15 + 0.85 * 2 * end_score.
    end_score, middle_score = (
        pytest.approx(score, rel=1e-3) for score in (57 / 74, 54 / 37)
    )
    actual = sorted(collect_rows(director_network_rank(spark, folders["analyses"])))
    assert actual == [("p", 1, end_score), ("q", 2, middle_score), ("u", 1, end_score)]
