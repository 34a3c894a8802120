"""Lag/lead, run IDs and row numbers for groups of any size.

A window over a whole flight would sort months of data in one task. These operators partition each
key into chunks and apply the window per chunk. A second window over the whole key processes only
each chunk's boundary rows or summary, propagating values and counts across chunks. The results
match those of a plain window. The numbering operators materialize their input, so pass only the
columns needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmerge.functions.clock import (
    BUCKET_SECONDS,
    HOUR,
    to_micros,
    seconds_between,
    overlapping_time_buckets,
)
from airmerge.functions.sql import aliased_columns, quoted
from airmerge.operators.execution import materialize
from airmerge.operators.joins import size_aware_lookup_join, with_group_aggregates

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_CHUNK_WINDOW = "PARTITION BY _key ORDER BY _chunk"


def _key_struct(keys: Sequence[str]) -> Column:
    return F.struct(*keys).alias("_key")


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    shifts: Mapping[str, tuple[str, int]],
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Add lag and lead columns within each key, regardless of the time between rows.

    ``shifts`` maps each new column to an expression and a row offset: -1 is the previous row and 1
    is the next. Timestamps must be unique within a key. All rows are shuffled once; only the few at
    chunk boundaries go through the second window over the whole key.
    """
    chunk_window = f"PARTITION BY {', '.join(keys)}, _chunk ORDER BY ts"
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY _chunk, ts"

    def build_shift_expr(name: str, window: str) -> str:
        value_expr, offset = shifts[name]
        return f"{'lag' if offset < 0 else 'lead'}({value_expr}, {abs(offset)}) OVER ({window})"

    max_offset = max(abs(offset) for _, offset in shifts.values())
    chunked = df.withColumn("_chunk", overlapping_time_buckets("ts", chunk_seconds))
    window_cols = aliased_columns(
        _head=f"lag(_chunk, {max_offset}) OVER ({chunk_window}) IS NULL",
        _tail=f"lead(_chunk, {max_offset}) OVER ({chunk_window}) IS NULL",
        **{name: build_shift_expr(name, chunk_window) for name in shifts},
    )
    windowed = chunked.select("*", *window_cols)
    cross_chunk_cols = {
        name: F.expr(
            f"IF({'_head' if offset < 0 else '_tail'}, {build_shift_expr(name, key_window)}, {name})"
        )
        for name, (_, offset) in shifts.items()
    }
    # Both branches need the same columns, so adaptive execution reuses one shuffle for them.
    boundary_rows = windowed.filter("_head OR _tail").withColumns(cross_chunk_cols)
    return (
        windowed.filter("NOT (_head OR _tail)")
        .union(boundary_rows)
        .drop("_chunk", "_head", "_tail")
    )


def _join_chunk_offsets(
    chunked: DataFrame, chunk_stats: DataFrame, offset_expr: str, spread_by: str
) -> DataFrame:
    """Join each chunk's ``_offset`` to its rows. The struct key makes the join null-safe."""
    offsets = chunk_stats.selectExpr("_key", "_chunk", f"{offset_expr} AS _offset")
    return size_aware_lookup_join(chunked, offsets, ["_key", "_chunk"], spread_by)


def _with_boundary_count(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    boundary_predicate: Callable[[str, str], str],
    output_col: str,
    chunk_seconds: float,
) -> DataFrame:
    """Add a running count of the rows that start a new run. A key's first row always counts.

    ``boundary_predicate`` builds the condition from the previous and current ``value_expr``.
    ``_local`` counts run starts after a chunk's first row, and the last row summarises the chunk.
    """
    chunk_window = "PARTITION BY _key, _chunk ORDER BY ts"
    row_starts_run = boundary_predicate(
        f"lag({value_expr}) OVER ({chunk_window})", value_expr
    )
    chunked = materialize(
        df.select(
            "*",
            _key_struct(keys),
            overlapping_time_buckets("ts", chunk_seconds).alias("_chunk"),
        )
        .selectExpr(
            "*",
            f"lag(_chunk) OVER ({chunk_window}) IS NOT NULL AND {row_starts_run} AS _starts",
        )
        .selectExpr(
            "*",
            f"count_if(_starts) OVER ({chunk_window} {_CUMULATIVE_FRAME}) AS _local",
            f"first({value_expr}) OVER ({chunk_window} {_CUMULATIVE_FRAME}) AS _first",
            f"lead(_chunk) OVER ({chunk_window}) IS NULL AS _tail",
        )
    )
    chunk_starts_run = boundary_predicate(
        f"lag({value_expr}) OVER ({_CHUNK_WINDOW})", "_first"
    )
    increment = (
        f"coalesce(lag(_local) OVER ({_CHUNK_WINDOW}) + int({chunk_starts_run}), 1)"
    )
    chunk_stats = chunked.filter("_tail").selectExpr(
        "_key", "_chunk", f"{increment} AS _step"
    )
    with_offsets = _join_chunk_offsets(
        chunked, chunk_stats, f"sum(_step) OVER ({_CHUNK_WINDOW})", "ts"
    )
    return with_offsets.selectExpr(
        *map(quoted, df.columns), f"_offset + _local AS {output_col}"
    )


def with_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    output_col: str = "run_id",
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Number runs of consecutive equal values from 1 in time order, using null-safe equality."""

    def value_changed(previous: str, current: str) -> str:
        return f"NOT ({current} <=> {previous})"

    return _with_boundary_count(
        df, keys, value_expr, value_changed, output_col, chunk_seconds
    )


def with_session_ids(
    df: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: float,
    output_col: str = "session_id",
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Number sessions from 1 in time order, splitting on gaps longer than ``max_gap_seconds``."""

    def exceeds_max_gap(previous: str, current: str) -> str:
        return f"unix_micros({current}) - unix_micros({previous}) > {to_micros(max_gap_seconds)}"

    return _with_boundary_count(
        df, keys, "ts", exceeds_max_gap, output_col, chunk_seconds
    )


def summarise_runs(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Compute the start time, end time, row count and ``aggregates`` of each run or session."""
    base_aggregates = {
        "start_ts": "min(ts)",
        "end_ts": "max(ts)",
        "n_buckets": "count(*)",
    }
    return df.groupBy(*keys).agg(*aliased_columns(**base_aggregates, **aggregates))


def aggregate_consecutive_buckets(
    buckets: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    min_buckets: int,
    output_col: str,
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Aggregate runs of at least ``min_buckets`` consecutive buckets, numbered from 1 per key.

    ``aggregates`` must be additive, such as sums and counts. Runs are pre-aggregated per chunk, and
    only partial runs that are long enough or touch a chunk boundary enter the cross-chunk merge.
    """
    bucket_micros = to_micros(BUCKET_SECONDS)
    chunk_micros = to_micros(chunk_seconds)
    chunk_window = f"PARTITION BY {', '.join(keys)}, _chunk ORDER BY ts"
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY _chunk, start_ts"
    at_boundary = (
        f"pmod(unix_micros(start_ts), {chunk_micros}L) < {bucket_micros}"
        f" OR pmod(unix_micros(end_ts), {chunk_micros}L) >= {chunk_micros - bucket_micros}"
    )
    # Gaps and islands: time and row number advance together, so their difference identifies a run.
    labelled = buckets.withColumn(
        "_chunk", overlapping_time_buckets("ts", chunk_seconds)
    ).selectExpr(
        "*",
        f"unix_micros(ts) - {bucket_micros}L * row_number() OVER ({chunk_window}) AS _piece",
    )
    totals = {column: f"sum({quoted(column)})" for column in ("n_buckets", *aggregates)}
    return (
        summarise_runs(labelled, [*keys, "_chunk", "_piece"], **aggregates)
        .filter(f"n_buckets >= {min_buckets} OR {at_boundary}")
        .selectExpr(
            "*",
            f"unix_micros(end_ts) - {bucket_micros} * sum(n_buckets) OVER ({key_window}) AS _chain",
        )
        .groupBy(*keys, "_chain")
        .agg(
            *aliased_columns(
                _chunk="min(_chunk)",
                start_ts="min(start_ts)",
                end_ts="max(end_ts)",
                **totals,
            )
        )
        .filter(f"n_buckets >= {min_buckets}")
        .selectExpr("*", f"bigint(row_number() OVER ({key_window})) AS {output_col}")
        .select(*keys, output_col, "start_ts", "end_ts", *totals)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's rows from 1 by a unique ``order_by``, ascending with nulls last.

    The chunks are the range partitions of a distributed sort, so they are balanced for any value
    distribution. Partition boundaries do not affect the row numbers.
    """
    position_cols = aliased_columns(
        _chunk="spark_partition_id()", _place="monotonically_increasing_id()"
    )
    sorted_df = df.orderBy(*keys, *map(F.asc_nulls_last, order_by))
    chunked = materialize(sorted_df.select("*", _key_struct(keys), *position_cols))
    chunk_stats = chunked.groupBy("_key", "_chunk").agg(
        *aliased_columns(_size="count(*)", _last="max(_place)")
    )
    with_offsets = _join_chunk_offsets(
        chunked, chunk_stats, f"sum(_size) OVER ({_CHUNK_WINDOW}) - _last", "_place"
    )
    return with_offsets.selectExpr(
        *map(quoted, df.columns), f"_offset + _place AS {output_col}"
    )


def with_elapsed_time(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``elapsed_s``, the whole seconds since the key's earliest row.

    Any additional per-key ``aggregates`` are added in the same pass.
    """
    with_start_time = with_group_aggregates(
        df, keys, {"_start": "min(ts)", **(aggregates or {})}
    )
    return with_start_time.withColumn(
        "elapsed_s", F.floor(seconds_between("_start", "ts"))
    ).drop("_start")
