"""Every query with a reference SQL statement must return exactly the same rows as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from stakebook.catalog import QUERIES
from stakebook.plain_sql import load_query_sql, list_sql_queries
from tests.support import assert_matches_sql, run_selected, write_register

# These queries trigger Spark jobs during planning, so empty input takes separate code paths.
EAGER_QUERIES = [
    "board_dominance",
    "control_percentage",
    "daily_closing_prices",
    "filing_values_as_of",
    "look_through_stakes",
    "register_load",
    "ultimate_parents",
    "wealth_ranking",
]
CASES = [(name, "dirty") for name in list_sql_queries()] + [
    (name, "empty") for name in EAGER_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(
    spark, dirty_register, tmp_path_factory, request
) -> Iterator[dict[tuple, Future]]:
    folders = {
        "dirty": dirty_register,
        "empty": write_register(tmp_path_factory.mktemp("empty")),
    }

    def compare(name: str, data: str) -> int:
        folder = folders[data]
        return assert_matches_sql(
            QUERIES[name](spark, folder), load_query_sql(name), folder
        )

    yield from run_selected(request, compare)


@pytest.mark.parametrize("name, data", CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    rows_compared = comparisons[name, data].result()
    assert rows_compared > 0 or data == "empty"
