"""Helpers for reading the corpus, keying documents and checkpointing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.sources.storage import Location

# Identifies and orders documents: by ID (nulls last), then by text hash. Rows with the same ID and
# text count as one document. Struct equality is null-safe for the fields.
DOCUMENT_KEY = (
    "named_struct('unnamed', doc_id IS NULL, 'id', doc_id, 'hash', xxhash64(text))"
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_HASH_RANGE = 1 << 52
_WORKING_FOLDERS: ContextVar[list[Location]] = ContextVar("working_folders")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet to the shared checkpoint folder and read it back.

    This truncates the lineage and survives executor loss. Upstream shuffle files are cleaned up
    immediately, so a long job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    folder = Location.scratch(spark)
    _WORKING_FOLDERS.get([]).append(folder)
    path = (folder / "rows").path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[list[Location]]:
    """Track checkpoints created in this context, and delete those still in the list on exit."""
    token = _WORKING_FOLDERS.set(folders := [])
    try:
        yield folders
    finally:
        _WORKING_FOLDERS.reset(token)
        for folder in folders:
            folder.release()


def staged_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to checkpoint its result and then delete its intermediate checkpoints."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_folders = _WORKING_FOLDERS.get([])
        with working_tables() as folders:
            result = checkpoint_to_parquet(step(*args, **kwargs))
            outer_folders.append(folders.pop())
        return result

    return wrapper


def apply_with_checkpoints(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps in order, checkpointing each result and then deleting the previous checkpoint."""
    if not steps:
        return df
    return staged_result(lambda: steps[-1](apply_with_checkpoints(df, steps[:-1])))()


def nest_columns(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name clashes with temporary columns."""
    return df.selectExpr("struct(*) AS row", *extra_exprs)


def unnest_columns(df: DataFrame, **result_exprs: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_exprs``, replacing columns of the same name."""
    row = F.col("row")
    for name, sql in result_exprs.items():
        row = row.withField(name, F.expr(sql))
    return df.select(row.alias("row")).select("row.*")


def join_documents(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Nest documents and hash join to ``results`` (one row per ``doc``) to avoid sorting text."""
    return nest_columns(docs, f"{DOCUMENT_KEY} AS doc").join(
        results.hint("shuffle_hash"), "doc", how
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by row hash. The result is independent of partitioning."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    # Pre-filter so the number of rows merged for the limit is independent of the task count.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(row_hash)
        .limit(limit)
    )
