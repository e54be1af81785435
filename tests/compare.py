"""Compare a Spark result with its reference SQL on column names, types and rows, ignoring row order."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.samples import sort_rows, collect_sorted_rows

_DUCKDB_TYPES = {"int": "integer", "string": "varchar"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def run_sql(statement: str, data_dir: str | Path) -> list[tuple]:
    """Run a statement in DuckDB and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that ``result`` matches the SQL output. Doubles are compared with a tolerance, everything else exactly."""
    with connect(data_dir) as connection:
        relation = connection.sql(statement)
        expected_columns = [
            (name, str(dtype).lower())
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = sort_rows(relation.fetchall())
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in result.dtypes
    ] == expected_columns

    actual = collect_sorted_rows(result)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-11, nan_ok=True)
        if isinstance(value, float)
        else value
    )


@contextmanager
def side_by_side(
    checks: Mapping[Hashable, Callable[[], None]],
) -> Iterator[dict[Hashable, Future]]:
    """Run checks concurrently in a thread pool, since a single small query leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(check) for case, check in checks.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_cases(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the selected tests in the requesting module that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return [
        item.callspec.params
        for item in dependent_tests
        if item.module is request.module
    ]
