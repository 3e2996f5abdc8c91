"""Test helpers for writing small register datasets and comparing query results."""

import json
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stakebook.sources.schemas import COLUMNS, INCOMING_TABLES, STORED_TABLES
from stakebook.sources.versions import iter_versions

TABLES = (
    *STORED_TABLES,
    *INCOMING_TABLES,
    *(f"later_{table}" for table in STORED_TABLES),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "float": "FLOAT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def require_sample_data(scale: str) -> str:
    """The folder of generated tables at one scale; a test that needs it is skipped without."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_selected(
    request: pytest.FixtureRequest, job: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``job(name, data)`` for each selected test that uses the calling fixture.

    Jobs run concurrently because each one is too small to use all the cores.
    """
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def make_lot_json(company_id: str | None, shares: object) -> str:
    return json.dumps({"CompanyId": company_id, "SharesOwned": shares})


def make_timestamp(day: int, hour: int = 10, minute: int = 0) -> datetime:
    """Return a timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute)


def parse_strict_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def read_lot(text: str | None) -> tuple | str:
    """Parse a lot into ``(company_id, shares)``, or return an error code if it is malformed."""
    fields = parse_strict_json_object(text)
    if fields is None:
        return "not_object"
    company_id = fields.get("CompanyId")
    shares = fields.get("SharesOwned")
    if company_id is None:
        return "no_company"
    if shares is not None and not re.fullmatch(" *[+-]?[0-9]{1,18} *", str(shares)):
        return "bad_shares"
    return str(company_id), None if shares is None else int(shares)


def make_request(
    request_id: int,
    statement_id: int,
    op: str,
    table: str,
    row_id: str | None,
    **fields,
):
    """Build a ``write_requests`` row. Omitted fields default to null."""
    payload_columns = list(COLUMNS["write_requests"])[5:]
    assert set(fields) <= set(payload_columns)
    return (
        request_id,
        statement_id,
        op,
        table,
        row_id,
        *map(fields.get, payload_columns),
    )


def get_column_types(table: str) -> dict[str, str]:
    return COLUMNS[table.removeprefix("later_")]


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in get_column_types(table).items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_register(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    assert set(tables) <= set(TABLES)
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_table(folder: str, table: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{folder}/{table}.parquet", columns=list(get_column_types(table))
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def read_files_recursively(folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table)
    return connection


def read_latest_table(spark: SparkSession, folder: Path, table: str) -> DataFrame:
    """Read a table from the latest version published in ``folder``."""
    return spark.read.parquet(next(iter_versions(spark, str(folder))).locations[table])


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` by the Spark jobs run inside the block.

    The yielded counter is populated only after the block exits.
    """
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=attempt.inputRecords(), shuffled=attempt.shuffleWriteRecords()
            )


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def collect_rows(frame: DataFrame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-15) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because summation order can affect their values.
    """
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(frame: DataFrame, sql: str, folder: str) -> int:
    """Assert that the schema and rows match a DuckDB query's result, and return the row count."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        expected_schema = list(zip(result.columns, map(str, result.types)))
        expected_rows = result.fetchall()
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in frame.dtypes
    ]
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_same_rows(frame, expected_rows)
    return len(expected_rows)
