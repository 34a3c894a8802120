"""Range joins between timestamps and closed time intervals.

A range condition alone would be planned as a nested loop join. Here each interval is exploded into
the fixed-width time bins (cells) it overlaps, which allows an equi-join on the cell and distributes
a long interval across many tasks. No broadcast is forced: Spark broadcasts the intervals when they
are small and splits skewed partitions when they are not.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    overlapping_time_buckets,
    time_cells,
    to_day_seconds,
)
from airmerge.functions.sql import literal, literals, aliased_columns
from airmerge.operators.execution import materialize
from airmerge.operators.joins import MAX_LISTED_KEYS

IntervalBounds = tuple[str, str]

# Intervals spanning more cells than this are exploded only into cells that contain data.
LISTED_CELLS = 10_000

# Maximum number of time ranges in a pushdown predicate.
SCAN_RANGES = 16


def build_pushdown_predicate(
    intervals: DataFrame, key: str, max_listed: int = MAX_LISTED_KEYS
) -> str:
    """Build a predicate on ``key`` and ``ts`` that lets a Parquet scan skip irrelevant data.

    It matches every row inside an interval ``[start_ts, end_ts]`` of its key, and may match others.
    Keys that are close in time share a range, while a key's intervals in different weeks may use
    separate ranges. Above ``max_listed`` (key, week) pairs, the predicate filters on time only.
    """

    def build_range_predicate(start_micros: int, end_micros: int) -> str:
        return f"ts >= timestamp_micros({start_micros}L) AND ts <= timestamp_micros({end_micros}L)"

    spans = (
        intervals.filter(f"{key} IS NOT NULL AND start_ts <= end_ts")
        .groupBy(key, overlapping_time_buckets("start_ts", 7 * DAY))
        .agg(
            *aliased_columns(
                _first="unix_micros(min(start_ts))", _last="unix_micros(max(end_ts))"
            )
        )
    )
    span_rows = sorted(spans.select("_first", "_last", key).head(max_listed + 1))
    if len(span_rows) > max_listed:
        return build_range_predicate(
            *spans.selectExpr("min(_first)", "max(_last)").head()
        )
    predicates = []
    batch_size = max(math.ceil(len(span_rows) / SCAN_RANGES), 1)
    for offset in range(0, len(span_rows), batch_size):
        start_times, end_times, keys = zip(*span_rows[offset : offset + batch_size])
        key_literals = literals(dict.fromkeys(keys))
        # Each row is checked against every range, so put the far cheaper time comparison first.
        predicates.append(
            f"{build_range_predicate(min(start_times), max(end_times))} AND {key} IN ({key_literals})"
        )
    return " OR ".join(predicates) or "false"


def _explode_to_cells(
    intervals: DataFrame, ends: IntervalBounds, cell_seconds: float, name: str
) -> DataFrame:
    """Explode each interval into one row per cell, dropping reversed and open-ended intervals."""
    start, end = ends
    cells = F.explode(time_cells(start, end, cell_seconds))
    return intervals.filter(f"{start} <= {end}").withColumn(name, cells)


def _explode_to_occupied_cells(
    intervals: DataFrame,
    ends: IntervalBounds,
    cell_seconds: float,
    name: str,
    timestamps: DataFrame,
) -> DataFrame:
    """Explode each interval into at least those of its cells with a ``ts`` in ``timestamps``.

    An interval with a date mistyped by centuries spans billions of cells. Long intervals are
    therefore exploded by year and joined to that year's occupied cells. ``timestamps`` is read only
    if such an interval exists.
    """
    start, end = ends
    is_long = (
        f"unix_seconds({end}) - unix_seconds({start}) > {LISTED_CELLS * cell_seconds}"
    )
    if timestamps.isStreaming or intervals.filter(is_long).isEmpty():
        return _explode_to_cells(intervals, ends, cell_seconds, name)
    year_seconds = cell_seconds * math.ceil(365 * DAY / cell_seconds)
    occupied_cells = timestamps.select(
        overlapping_time_buckets("ts", cell_seconds),
        overlapping_time_buckets("ts", year_seconds),
    ).toDF(name, "_year")
    long_interval_cells = (
        _explode_to_cells(intervals.filter(is_long), ends, year_seconds, "_year")
        .join(occupied_cells.distinct(), "_year")
        .filter(
            F.col(name).between(
                overlapping_time_buckets(start, cell_seconds),
                overlapping_time_buckets(end, cell_seconds),
            )
        )
        .drop("_year")
    )
    return _explode_to_cells(
        intervals.filter(f"NOT ({is_long})"), ends, cell_seconds, name
    ).unionByName(long_interval_cells)


def assign_intervals(
    points: DataFrame,
    intervals: DataFrame,
    ends: IntervalBounds = ("start_ts", "end_ts"),
    keys: Sequence[str] = (),
    how: str = "inner",
    cell_seconds: float = HOUR,
) -> DataFrame:
    """Join each point to every interval that contains its timestamp and matches on ``keys``.

    ``how`` is ``inner`` or ``left``. Set ``cell_seconds`` close to the typical interval length.
    """
    key_aliases = {key: f"_interval_{key}" for key in keys}
    renamed = intervals.withColumnsRenamed(key_aliases)
    interval_cells = _explode_to_occupied_cells(
        renamed, ends, cell_seconds, "_covered", points
    )
    conditions = ["_cell = _covered", f"ts >= {ends[0]}", f"ts <= {ends[1]}"]
    conditions += [f"{key} = {alias}" for key, alias in key_aliases.items()]
    return (
        points.withColumn("_cell", overlapping_time_buckets("ts", cell_seconds))
        .join(interval_cells, F.expr(" AND ".join(conditions)), how)
        .drop("_cell", "_covered", *key_aliases.values())
    )


def overlapping_intervals(
    left: DataFrame,
    left_bounds: IntervalBounds,
    right: DataFrame,
    right_bounds: IntervalBounds,
    cell_seconds: float = HOUR,
) -> DataFrame:
    """Join closed intervals that overlap, adding ``overlap_start`` and ``overlap_end``."""
    start_times = (
        left.select(left_bounds[0]).union(right.select(right_bounds[0])).toDF("ts")
    )
    pairs = _explode_to_occupied_cells(
        left, left_bounds, cell_seconds, "_cell", start_times
    ).join(
        _explode_to_occupied_cells(
            right, right_bounds, cell_seconds, "_cell", start_times
        ),
        "_cell",
    )
    overlaps = pairs.selectExpr(
        "*",
        f"greatest({left_bounds[0]}, {right_bounds[0]}) AS overlap_start",
        f"least({left_bounds[1]}, {right_bounds[1]}) AS overlap_end",
    ).filter("overlap_start <= overlap_end")
    # Long intervals match in many cells; deduplicate by keeping the cell where the overlap starts.
    return overlaps.filter(
        overlapping_time_buckets("overlap_start", cell_seconds) == F.col("_cell")
    ).drop("_cell")


def aggregate_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    ends: IntervalBounds,
    cell_seconds: float,
    /,
    **aggregates: str,
) -> DataFrame:
    """Add aggregates of the points inside each interval, or nulls if it has no points.

    Duplicate intervals are aggregated once. Each distinct interval is joined to all of its points,
    which suits downsampled data; for raw readings see :func:`moments_over_intervals`.
    """
    distinct_intervals = intervals.select(*ends).distinct()
    pairs = assign_intervals(
        points, distinct_intervals, ends, cell_seconds=cell_seconds
    )
    return intervals.join(
        pairs.groupBy(*ends).agg(*aliased_columns(**aggregates)), list(ends), "left"
    )


def average_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    ends: IntervalBounds,
    cell_seconds: float,
    columns: Sequence[str],
) -> DataFrame:
    """Add the mean of each column over the points inside each interval."""
    means = {column: f"avg({column})" for column in columns}
    return aggregate_over_intervals(intervals, points, ends, cell_seconds, **means)


def _split_into_disjoint_intervals(
    intervals: DataFrame, ends: IntervalBounds, cell_seconds: float, points: DataFrame
) -> DataFrame:
    """Split the covered time at every interval endpoint and cell boundary.

    Each subinterval ``[_from, _to]`` lies fully inside or fully outside any input interval.
    """
    cell_micros = to_micros(cell_seconds)
    inclusive_start = f"greatest(unix_micros({ends[0]}), _cell * {cell_micros})"
    exclusive_end = f"least(unix_micros({ends[1]}) + 1, (_cell + 1) * {cell_micros})"
    next_boundary = "lead(_cut) OVER (PARTITION BY _cell ORDER BY _cut)"
    return (
        _explode_to_occupied_cells(intervals, ends, cell_seconds, "_cell", points)
        .selectExpr(
            "_cell", f"explode(array({inclusive_start}, {exclusive_end})) AS _cut"
        )
        .distinct()
        .selectExpr(
            "timestamp_micros(_cut) AS _from",
            f"timestamp_micros({next_boundary} - 1) AS _to",
        )
    )


def moments_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    ends: IntervalBounds,
    cell_seconds: float,
    group_keys: Sequence[str],
) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``sd`` of ``value`` per distinct interval and group.

    Intended for full-rate data. Points are pre-aggregated map-side into disjoint subintervals,
    which are then combined per interval, so overlapping intervals never duplicate points.
    """
    non_null_points = points.filter("value IS NOT NULL")
    subintervals = materialize(
        _split_into_disjoint_intervals(intervals, ends, cell_seconds, non_null_points)
    )
    partial_stats = materialize(
        assign_intervals(
            non_null_points, subintervals, ("_from", "_to"), cell_seconds=cell_seconds
        )
        .groupBy(*group_keys, *aliased_columns(ts="_from"))
        .agg(
            *aliased_columns(
                _n="count(*)", _mean="avg(value)", _variance="var_pop(value)"
            )
        )
    )
    means = materialize(
        assign_intervals(
            partial_stats,
            intervals.select(*ends).distinct(),
            ends,
            cell_seconds=cell_seconds,
        )
        .groupBy(*ends, *group_keys)
        .agg(*aliased_columns(mean="sum(_n * _mean) / sum(_n)"))
    )
    # Centre on the known mean, since raw sums of squares lose precision when the variance is small.
    sum_of_squares = "sum(_n * (_variance + (_mean - mean) * (_mean - mean)))"
    return (
        assign_intervals(
            partial_stats, means, ends, keys=group_keys, cell_seconds=cell_seconds
        )
        .groupBy(*ends, *group_keys, "mean")
        .agg(
            *aliased_columns(
                n="sum(_n)", sd=f"sqrt(try_divide({sum_of_squares}, sum(_n) - 1))"
            )
        )
    )


def _merge_adjacent_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_micros: int, count: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY start_ts, end_ts"
    prev_max_end = (
        f"max(end_ts) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        spans.selectExpr(
            "*",
            f"unix_micros(start_ts) - unix_micros({prev_max_end}) > {max_gap_micros} AS _apart",
        )
        .selectExpr("*", f"count_if(_apart) OVER ({window}) AS _chain")
        .groupBy(*keys, "_chain")
        .agg(
            *aliased_columns(
                start_ts="min(start_ts)",
                end_ts="max(end_ts)",
                **{count: f"sum({count})"},
            )
        )
        .drop("_chain")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: float,
    count: str,
    chunk_seconds: float = HOUR,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap_seconds`` apart.

    Spans are ``[start_ts, end_ts]``, and their ``count`` is summed. They are first merged within
    time chunks; only those near a chunk boundary are then merged across the whole key.
    """
    max_gap_micros = to_micros(max_gap_seconds)
    chunk_micros = to_micros(chunk_seconds)
    chunked = _explode_to_cells(
        spans, ("start_ts", "end_ts"), chunk_seconds, "_chunk"
    ).withColumn(
        count,
        F.expr(f"IF(unix_micros(start_ts) >= _chunk * {chunk_micros}, {count}, 0)"),
    )
    near_boundary = (
        f"unix_micros(start_ts) - {max_gap_micros} < _chunk * {chunk_micros}"
        f" OR unix_micros(end_ts) + {max_gap_micros} >= (_chunk + 1) * {chunk_micros}"
    )
    merged_per_chunk = _merge_adjacent_spans(
        chunked, [*keys, "_chunk"], max_gap_micros, count
    )
    with_merge_key = merged_per_chunk.selectExpr(
        "*", f"IF({near_boundary}, NULL, _chunk) AS _lane"
    )
    return _merge_adjacent_spans(
        with_merge_key, [*keys, "_lane"], max_gap_micros, count
    ).drop("_lane")


@dataclass(frozen=True)
class DaySegment:
    """A daily time range in seconds since midnight UTC. The start is always exclusive."""

    name: str
    start: float
    end: float
    include_end: bool = False


def extract_segments(df: DataFrame, segments: Sequence[DaySegment]) -> DataFrame:
    """Emit each row once per matching segment, adding the segment name and offset in seconds."""
    segment_exprs = (
        f"IF(_seconds > {literal(segment.start)}"
        f" AND _seconds {'<=' if segment.include_end else '<'} {literal(segment.end)},"
        f" named_struct('segment', {literal(segment.name)},"
        f" 'offset_s', _seconds - {literal(segment.start)}), NULL)"
        for segment in segments
    )
    return (
        df.withColumn("_seconds", to_day_seconds("ts"))
        .selectExpr("* EXCEPT (_seconds)", f"inline(array({', '.join(segment_exprs)}))")
        .filter("segment IS NOT NULL")
    )
