"""Reference implementations of the queries in DuckDB SQL.

Each is stored next to its query in a ``.sql`` file of the same name. They favor clear correctness
over speed, and the tests compare the Spark queries against them. In a statement,
``in_later_state(view)`` expands to one of the shared views evaluated over the ``later_`` tables.
"""

import re
from functools import cache
from pathlib import Path

from stakebook.sources.schemas import STORED_TABLES

_VIEWS_FILE_STEM = "register_views"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    return sorted(set(_find_sql_files()) - {_VIEWS_FILE_STEM})


def _expand_later_state_call(call: re.Match) -> str:
    ctes = ", ".join(
        f"{table} AS (SELECT * FROM later_{table})" for table in STORED_TABLES
    )
    return f"(WITH {ctes} SELECT * FROM ({prepend_view_definitions(f'SELECT * FROM {call[1]}')}))"


def prepend_view_definitions(statement: str) -> str:
    """Expand ``in_later_state`` calls and prepend the shared view definitions.

    The resulting SQL expects each table to be registered as a view of the same name.
    """
    statement = re.sub(r"in_later_state\((\w+)\)", _expand_later_state_call, statement)
    return f"{_find_sql_files()[_VIEWS_FILE_STEM].read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def load_query_sql(query_name: str) -> str:
    """Load a query's reference SQL, with the shared view definitions prepended."""
    return prepend_view_definitions(
        _find_sql_files()[query_name].read_text(encoding="utf-8")
    )
