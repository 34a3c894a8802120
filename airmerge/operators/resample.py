"""Resampling to fixed intervals. Buckets are labelled by start time; empty buckets are omitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.clock import (
    BUCKET_SECONDS,
    time_bucket_id,
    to_micros,
    time_cells,
)
from airmerge.functions.sql import aliased_columns
from airmerge.operators.execution import repartition_across_cores

_STEPS_PER_CHUNK = 1000


def resample(
    df: DataFrame,
    keys: Sequence[str],
    seconds: float = BUCKET_SECONDS,
    /,
    **aggregates: str,
) -> DataFrame:
    """Aggregate by key and time bucket. Supports both batch and streaming DataFrames."""
    return df.groupBy(*keys, time_bucket_id("ts", seconds).alias("ts")).agg(
        *aliased_columns(**aggregates)
    )


def resample_mean(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    seconds: float = BUCKET_SECONDS,
) -> DataFrame:
    """Compute each column's mean per bucket, ignoring null and NaN."""
    means = {column: f"avg(nanvl(double({column}), NULL))" for column in columns}
    return resample(df, keys, seconds, **means)


def uncertainty_aggregates(where: str = "true") -> dict[str, str]:
    """Return the aggregate expressions that combine ``(mr, u, lod)`` measurements.

    The uncertainty is a root mean square, so averaging does not reduce it, and it is null if any
    input uncertainty is null. The mean limit of detection is divided by the square root of the row
    count, including rows without a value. Only rows matching ``where`` are aggregated.
    """
    agg_filter = f"FILTER (WHERE {where})"
    return {
        "n_ticks": f"count(*) {agg_filter}",
        "mr": f"avg(mr) {agg_filter}",
        "u": f"IF(count(u) {agg_filter} = count(*) {agg_filter}, sqrt(avg(u * u) {agg_filter}), NULL)",
        "lod": f"try_divide(avg(lod) {agg_filter}, sqrt(count(*) {agg_filter}))",
    }


def resample_with_uncertainty(
    df: DataFrame,
    keys: Sequence[str],
    seconds: float = BUCKET_SECONDS,
    where: str = "true",
) -> DataFrame:
    """Aggregate measurements per bucket using :func:`uncertainty_aggregates`."""
    return resample(df, keys, seconds, **uncertainty_aggregates(where))


def resample_weighted(
    df: DataFrame, keys: Sequence[str], seconds: float = BUCKET_SECONDS
) -> DataFrame:
    """Compute the inverse-variance weighted mean of ``mr`` and its uncertainty per bucket.

    The mean is null if any ``mr`` or ``u`` in the bucket is missing. A zero uncertainty implies
    infinite weight, which gives a null mean with zero uncertainty.
    """
    weighted = df.selectExpr("*", "try_divide(1D, u * u) AS _weight")
    mean = "nanvl(try_divide(sum(_weight * mr), sum(_weight)), NULL)"
    return resample(
        weighted,
        keys,
        seconds,
        n_ticks="count(*)",
        mrw=f"IF(count(_weight * mr) = count(*), {mean}, NULL)",
        u_mrw="IF(min(u * u) = 0, 0D, sqrt(try_divide(1D, sum(_weight))))",
    )


def build_time_spine(
    buckets: DataFrame, keys: Sequence[str], seconds: float = BUCKET_SECONDS
) -> DataFrame:
    """Generate every bucket timestamp from each key's first to its last, including empty buckets."""
    step_micros = to_micros(seconds)
    chunk_micros = to_micros(seconds) * _STEPS_PER_CHUNK
    bounds = buckets.groupBy(*keys).agg(
        *aliased_columns(_first="min(ts)", _last="max(ts)")
    )
    chunks = bounds.withColumn(
        "_chunk", F.explode(time_cells("_first", "_last", seconds * _STEPS_PER_CHUNK))
    )
    start = f"greatest(unix_micros(_first), _chunk * {chunk_micros})"
    end = f"least(unix_micros(_last), (_chunk + 1) * {chunk_micros} - 1)"
    return (
        repartition_across_cores(chunks, *keys, "_chunk")
        .selectExpr(
            *keys, f"explode(sequence({start}, {end}, {step_micros}L)) AS _micros"
        )
        .selectExpr(*keys, "timestamp_micros(_micros) AS ts")
    )
