"""Reading and validating the archive of raw Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import literal
from airmerge.session import run_concurrently
from airmerge.sources.file_tree import fingerprint
from airmerge.sources.schemas import (
    RAW_TABLES,
    lab_schema,
    lab_species,
    find_schema_problems,
)
from airmerge.sources.storage import Location

SMALL_TABLE_BYTES = 16 * 1024 * 1024

# Lookups derived from a table have a few IDs and timestamps per row, so this is 200 MB at most.
BROADCAST_TABLE_ROWS = 3_000_000


class InputError(ValueError):
    """Raised for unreadable or invalid raw tables. ``problems`` maps each table to its errors."""

    def __init__(self, problems: Mapping[str, Sequence[str]]):
        self.problems = dict(problems)
        super().__init__(
            "; ".join(
                f"{name}: {', '.join(errors)}" for name, errors in problems.items()
            )
        )


def _describe_read_error(error: Exception) -> list[str]:
    cause = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return [f"cannot be read ({str(cause).splitlines()[0]})"]


def table_fingerprint(place: Location, up_to: int | None = None) -> dict:
    """Fingerprint the files that Spark reads at a path, to detect additions, deletions and changes.

    For a directory, files modified after ``up_to`` (epoch milliseconds), if given, are excluded.
    """
    if status := place.file_status():
        return {"digest": f"{status[0]} bytes", "newest": status[1]}
    relative_path = f"substring_index(path, {literal('/' + place.path.rpartition('/')[2] + '/')}, -1)"
    files = place.spark.read.load(
        place.path, "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        f"{relative_path} AS path",
        "length",
        "unix_millis(modificationTime) AS modified",
    )
    return fingerprint(files if up_to is None else files.filter(f"modified <= {up_to}"))


class Archive:
    """A directory of raw tables, each a file or subdirectory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, name: str) -> Location:
        """Return a table's storage location."""
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Lab species columns are inferred from the files."""
        path = self.location(name).path
        schema = RAW_TABLES[name]
        if name == "lab_samples":
            schema = lab_schema(lab_species(self.spark.read.parquet(path).columns))
        return self.spark.read.schema(schema).parquet(path)

    def landed_after(self, name: str, timestamp_ms: int) -> DataFrame:
        """Read a table's files modified after ``timestamp_ms``, without opening the others."""
        is_newer = (
            f"_metadata.file_modification_time > timestamp_millis({timestamp_ms})"
        )
        return self.table(name).filter(is_newer)

    def is_small(self, name: str) -> bool:
        """Return whether a table is small enough to be read by one or two tasks."""
        return self.location(name).size_bytes() <= SMALL_TABLE_BYTES

    def fits_broadcast(self, name: str) -> bool:
        """Return whether a narrow lookup with at most this table's row count can be broadcast."""
        return self.is_small(name) or self.table(name).count() <= BROADCAST_TABLE_ROWS

    def check(self, names: Sequence[str]) -> None:
        """Validate the tables against their declared schemas, raising one error for all problems.

        Without this, a missing column would silently be read as null.
        """

        def validate_table(name: str) -> list[str]:
            try:
                actual_schema = self.spark.read.parquet(self.location(name).path).schema
            except (PySparkException, Py4JJavaError) as error:
                return _describe_read_error(error)
            return find_schema_problems(name, actual_schema)

        results = run_concurrently(
            self.spark, (partial(validate_table, name) for name in names)
        )
        if problems := {name: errors for name, errors in zip(names, results) if errors}:
            raise InputError(problems)

    @contextmanager
    def naming_failed_reads(self) -> Iterator[None]:
        """Re-raise a failure to read a raw file as an ``InputError`` that names the table."""
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            message = str(error)
            failed_tables = [
                name for name in RAW_TABLES if f"/{name}.parquet" in message
            ]
            if "FAILED_READ_FILE" not in message or not failed_tables:
                raise
            raise InputError(
                dict.fromkeys(failed_tables, _describe_read_error(error))
            ) from error
