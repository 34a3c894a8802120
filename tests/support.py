"""Building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from airmerge.plans.statements import build_statement
from airmerge.sources.schemas import RAW_TABLES
from airmerge.sources.storage import Location

MIDNIGHT = datetime(2024, 3, 5, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Give the time so many seconds into the day on which the tests' flights take place."""
    return MIDNIGHT + timedelta(seconds=seconds)


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_rows(path: Path, rows: Iterable[Sequence], schema: str | StructType) -> None:
    """Write one Parquet file. Rows may leave out trailing nulls."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(fields.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(fields)), path)


@contextmanager
def stopping_at(output: str, after_finishing: bool = False) -> Iterator[None]:
    """Expect a job to die once an output's files are written, before or after they count."""
    write_marker = Location.write_json

    def write_or_die(marker: Location, content: dict) -> None:
        if after_finishing or output not in marker.path:
            write_marker(marker, content)
        if output in marker.path:
            raise OSError("simulated power cut")

    with patch.object(Location, "write_json", write_or_die):
        with pytest.raises(Exception, match="simulated power cut"):
            yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view of every raw table in a folder."""
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
    for name in RAW_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            database.read_parquet(str(files)).create_view(name)
    return database


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run a SQL statement over a folder of raw tables."""
    return connect_duckdb(data_dir).sql(build_statement(name)).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(v) for v in row if v is not None and not isinstance(v, float | list | dict)
    ]
    return exact, [value for value in row if isinstance(value, float)]


def _normalise_timezone(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Fetch rows as tuples, with times in UTC whatever the machine's zone."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                [*map(_normalise_timezone, column.to_pylist())]
                for column in arrow.columns
            )
        )
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(list(left.items()), list(right.items()), tolerance)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Compare rows in any order. Either side is a DataFrame, an Arrow table or a list of tuples."""
    found, wanted = (
        sorted(side if isinstance(side, list) else collect_rows(side), key=_sort_key)
        for side in (actual, expected)
    )
    wrong = [pair for pair in zip(found, wanted) if not _values_match(*pair, tolerance)]
    assert not wrong and len(found) == len(
        wanted
    ), f"{len(found)} rows found, {len(wanted)} wanted, {len(wrong)} differ: {wrong[:2]}"


def assert_matches_statement(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Compare a result's columns, types and rows with those of a SQL statement."""
    found = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_statement(name, data_dir)
    types = [
        from_arrow_schema(side.schema).simpleString() for side in (found, expected)
    ]
    assert types[0] == types[1]
    assert_rows(found, expected, tolerance=1e-8)
