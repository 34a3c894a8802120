"""Operators over a bounded time window around each row.

Each key is partitioned into time chunks, and rows near a boundary are replicated into the adjacent
chunk. A task thus has all the context it needs, but never more than one chunk plus its overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.clock import (
    HOUR,
    to_micros,
    overlapping_time_buckets,
    time_cells,
)
from airmerge.functions.sql import aliased_columns
from airmerge.operators.execution import apply_in_time_order

# Maximum number of values the moving median sorts at once, to bound task memory.
_SORT_BLOCK = 1 << 21


def _explode_to_overlapping_chunks(
    df: DataFrame, chunk_seconds: float, lookback: float, lookahead: float
) -> DataFrame:
    """Replicate each row into its own chunk and those whose lookback or lookahead includes it."""
    chunks = time_cells("ts", "ts", chunk_seconds, before=lookahead, after=lookback)
    return df.withColumn("_chunk", F.explode(chunks))


def asof_join(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    within_seconds: float,
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """As-of join in both directions.

    Adds two structs with the columns of ``reference_df``: ``earlier`` is the key's latest reference
    row at or before the input row, and ``later`` is the first one after it. Each is null if more
    than ``within_seconds`` away. Reference timestamps must be unique within a key.
    """
    reference_structs = reference_df.selectExpr(
        *keys, "ts", f"struct(* EXCEPT ({', '.join(keys)})) AS _mark"
    )
    timeline = df.withColumn(
        "_chunk", overlapping_time_buckets("ts", chunk_seconds)
    ).unionByName(
        _explode_to_overlapping_chunks(
            reference_structs, chunk_seconds, within_seconds, within_seconds
        ),
        allowMissingColumns=True,
    )
    window = f"PARTITION BY {', '.join(keys)}, _chunk ORDER BY ts, _mark IS NULL"
    matched = timeline.selectExpr(
        "*",
        f"lag(_mark) IGNORE NULLS OVER ({window}) AS earlier",
        f"lead(_mark) IGNORE NULLS OVER ({window}) AS later",
    )
    tolerance_micros = to_micros(within_seconds)
    matches_in_tolerance = {
        side: F.expr(
            f"IF(abs(unix_micros({side}.ts) - unix_micros(ts)) <= {tolerance_micros}, {side}, NULL)"
        )
        for side in ("earlier", "later")
    }
    return (
        matched.filter("_mark IS NULL")
        .withColumns(matches_in_tolerance)
        .drop("_mark", "_chunk")
    )


def interpolate_at(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_gap_seconds: float,
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Add ``columns`` from ``reference_df``, linearly interpolated to each row's timestamp.

    Exact timestamp matches are used unchanged and flagged with ``is_exact``. Values are never
    extrapolated, nor interpolated across gaps longer than ``max_gap_seconds``.
    """
    reference_df = reference_df.select(*keys, "ts", *columns)
    gap = "(unix_micros(later.ts) - unix_micros(earlier.ts))"
    weight = f"(unix_micros(ts) - unix_micros(earlier.ts)) / {gap}"
    interpolation_exprs = {
        name: f"IF(is_exact, earlier.{name},"
        f" earlier.{name} + (later.{name} - earlier.{name}) * _share)"
        for name in columns
    }
    return (
        asof_join(df, reference_df, keys, max_gap_seconds, chunk_seconds)
        .selectExpr(
            "*",
            "earlier.ts <=> ts AS is_exact",
            f"IF({gap} <= {to_micros(max_gap_seconds)}, {weight}, NULL) AS _share",
        )
        .select("*", *aliased_columns(**interpolation_exprs))
        .drop("earlier", "later", "_share")
    )


def _apply_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    lookback: float,
    lookahead: float,
    chunk_seconds: float,
) -> DataFrame:
    """Call ``func(table, times, in_chunk)`` on each chunk plus its overlap, sorted by time.

    ``times`` is in microseconds, and ``in_chunk`` is a boolean mask that excludes overlap rows.
    """
    chunk_micros = to_micros(chunk_seconds)

    def process_chunk(table):
        times = table["ts"].cast(pa.int64()).to_numpy()
        in_chunk = times // chunk_micros == table["_chunk"][0].as_py()
        return func(table.drop_columns("_chunk"), times, in_chunk)

    chunked = _explode_to_overlapping_chunks(df, chunk_seconds, lookback, lookahead)
    return apply_in_time_order(chunked, [*keys, "_chunk"], process_chunk, schema)


def _padded_medians(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each row's median, where row ``i`` has ``sizes[i]`` values padded with infinity."""
    windows.sort(axis=1)
    row_indices = np.arange(len(windows))
    return (
        windows[row_indices, (sizes - 1) // 2] + windows[row_indices, sizes // 2]
    ) / 2


def _window_medians(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the median and median absolute deviation of each slice of ``values``.

    Slices of similar size are padded to a power of two and sorted together as one matrix.
    """
    results = np.empty((2, len(starts)))
    widths = 1 << np.ceil(np.log2(sizes)).astype(int)
    for width in np.unique(widths):
        slice_indices = np.flatnonzero(widths == width)
        for block in np.array_split(
            slice_indices, 1 + len(slice_indices) * width // _SORT_BLOCK
        ):
            windows = values.take(starts[block, None] + np.arange(width), mode="clip")
            windows[np.arange(width) >= sizes[block, None]] = np.inf
            medians = _padded_medians(windows, sizes[block])
            deviations = _padded_medians(
                np.abs(windows - medians[:, None]), sizes[block]
            )
            results[:, block] = medians, deviations
    return results


def _window_slices(
    times: np.ndarray, in_chunk: np.ndarray, radius_micros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of the window of ``times`` centred on each in-chunk row."""
    starts = np.searchsorted(times, times[in_chunk] - radius_micros, side="left")
    return (
        starts,
        np.searchsorted(times, times[in_chunk] + radius_micros, side="right") - starts,
    )


def excess_over_median(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    within_seconds: float,
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Add ``<column>_excess``: each value minus its median over the rows within ``within_seconds``.

    Rows missing any of ``value_cols`` are dropped first. All columns share one shuffle.
    """
    radius_micros = to_micros(within_seconds)

    def subtract_medians(table, times, in_chunk):
        result = table.filter(in_chunk)
        slices = _window_slices(times, in_chunk, radius_micros)
        for name in value_cols:
            series = table[name].to_numpy()
            medians, _ = _window_medians(series, *slices)
            result = result.append_column(
                f"{name}_excess", pa.array(series[in_chunk] - medians)
            )
        return result

    schema = ", ".join(
        [df.schema.toDDL(), *(f"{name}_excess DOUBLE" for name in value_cols)]
    )
    non_null_df = df.dropna(subset=list(value_cols))
    return _apply_in_chunks(
        non_null_df,
        keys,
        subtract_medians,
        schema,
        within_seconds,
        within_seconds,
        chunk_seconds,
    )


def moving_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    within_seconds: float,
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Compute rolling statistics within ``within_seconds`` of each row, including the row itself.

    Adds the count ``n_near``, ``local_median`` and the median absolute deviation ``local_mad``.
    Rows with a null value are dropped. A SQL window cannot compute deviations from its own median,
    so this runs in NumPy.
    """
    radius_micros = to_micros(within_seconds)

    def add_rolling_stats(table, times, in_chunk):
        starts, sizes = _window_slices(times, in_chunk, radius_micros)
        medians, deviations = _window_medians(
            table[value_col].to_numpy(), starts, sizes
        )
        return (
            table.filter(in_chunk)
            .append_column("n_near", pa.array(sizes))
            .append_column("local_median", pa.array(medians))
            .append_column("local_mad", pa.array(deviations))
        )

    schema = (
        f"{df.schema.toDDL()}, n_near BIGINT, local_median DOUBLE, local_mad DOUBLE"
    )
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    return _apply_in_chunks(
        non_null_df,
        keys,
        add_rolling_stats,
        schema,
        within_seconds,
        within_seconds,
        chunk_seconds,
    )


def two_sample_deviation(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    periods_ms: Sequence[int],
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Compute each key's two-sample (Allan) deviation at several averaging periods.

    It is the square root of half the mean squared difference between adjacent period means. Pairs
    never span a gap. All periods share one shuffle, and each must divide ``chunk_seconds``.
    """
    if any(to_micros(chunk_seconds) % (period * 1000) for period in periods_ms):
        raise ValueError(f"every period must divide the chunk of {chunk_seconds} s")

    def sum_squared_diffs(table, times, in_chunk):
        values = table[value_col].to_numpy()
        pair_counts, sums_of_squares = [], []
        for period in periods_ms:
            buckets = times // (period * 1000)
            bucket_starts = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1))
            means = np.add.reduceat(values, bucket_starts) / np.diff(
                bucket_starts, append=len(values)
            )
            diffs = np.diff(means)[
                (np.diff(buckets[bucket_starts]) == 1) & in_chunk[bucket_starts[1:]]
            ]
            pair_counts.append(len(diffs))
            sums_of_squares.append(np.square(diffs).sum())
        return (
            table.select(list(keys))
            .take([0] * len(periods_ms))
            .append_column("period_ms", pa.array(periods_ms, pa.int32()))
            .append_column("n_pairs", pa.array(pair_counts, pa.int64()))
            .append_column("squares", pa.array(sums_of_squares, pa.float64()))
        )

    series = df.select(*keys, "ts", value_col).filter(f"{value_col} IS NOT NULL")
    schema = f"{df.select(*keys).schema.toDDL()}, period_ms INT, n_pairs BIGINT, squares DOUBLE"
    partial_sums = _apply_in_chunks(
        series,
        keys,
        sum_squared_diffs,
        schema,
        max(periods_ms) / 1000,
        0,
        chunk_seconds,
    )
    return (
        partial_sums.filter("n_pairs > 0")
        .groupBy(*keys, "period_ms")
        .agg(
            *aliased_columns(
                n_pairs="sum(n_pairs)",
                deviation="sqrt(sum(squares) / sum(n_pairs) / 2)",
            )
        )
    )


def lagged_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_lag_seconds: int
) -> DataFrame:
    """Join two series with whole-second timestamps at every lag within ``max_lag_seconds``.

    ``lag_s`` is the right row's time minus the left row's. Pairs are generated after the shuffle,
    so left rows are shuffled once and right rows in three copies.
    """
    chunk_seconds = max(max_lag_seconds, 1)
    replicated_right = _explode_to_overlapping_chunks(
        right, chunk_seconds, max_lag_seconds, max_lag_seconds
    )
    return (
        left.withColumn("_chunk", overlapping_time_buckets("ts", chunk_seconds))
        .join(
            replicated_right.withColumnRenamed("ts", "_other_ts").hint("merge"),
            [*keys, "_chunk"],
        )
        .selectExpr(
            "* EXCEPT (_chunk, _other_ts)",
            "int(unix_seconds(_other_ts) - unix_seconds(ts)) AS lag_s",
        )
        .filter(f"abs(lag_s) <= {max_lag_seconds}")
    )
