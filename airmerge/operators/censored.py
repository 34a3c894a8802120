"""Quantile estimation for left-censored data (Kaplan and Meier, 1958)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, aliased_columns
from airmerge.operators.execution import materialize

# Probabilities are rounded before comparison, so floating-point error cannot hide an exact 0.5.
PROBABILITY_DECIMALS = 9


def _running_sum(
    levels: DataFrame, keys: Sequence[str], value_col: str, direction: str
) -> DataFrame:
    """Add ``_passed``, the group's cumulative sum of ``value_col``, excluding the current level.

    The row-level window is partitioned by ``_range``, so the group-wide window only processes one
    subtotal per range.
    """
    partition_by = ", ".join(keys)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    range_offset = f"sum(_total) OVER (PARTITION BY {partition_by} ORDER BY _range {direction} {frame})"
    local_sum = f"sum({value_col}) OVER (PARTITION BY {partition_by}, _range ORDER BY level {direction} {frame})"
    totals = levels.groupBy(*keys, "_range").agg(
        *aliased_columns(_total=f"sum({value_col})")
    )
    offsets = totals.selectExpr(*keys, "_range", f"{range_offset} AS _offset")
    return levels.join(offsets, [*keys, "_range"]).selectExpr(
        *levels.columns, f"coalesce(_offset, 0) + coalesce({local_sum}, 0) AS _passed"
    )


def censored_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles per group, treating ``level`` as an upper bound unless ``detected``.

    The CDF at ``x`` is the product of ``1 - d / r`` over the detected levels above it, where ``d``
    rows are detected at that level and ``r`` rows are at or below it. ``unresolved`` is the
    probability mass below all detected levels. A quantile is the lowest detected level whose CDF
    reaches its probability, or null if it falls in the unresolved mass. Also returns ``n_rows``,
    ``n_detected`` and ``detected_mean``. ``keys`` must not be null; groups may be of any size.
    """
    counts = df.groupBy(*keys, "level").agg(
        *aliased_columns(n="count(*)", d="count_if(detected)")
    )
    partitioned = counts.repartitionByRange(*keys, "level")
    levels = materialize(partitioned.selectExpr("*", "spark_partition_id() AS _range"))
    # Only the lowest level can have d = r. Its factor is zero, so the logarithm is left null.
    factors = materialize(
        _running_sum(levels, keys, "n", "ASC").selectExpr(
            *levels.columns, "log1p(-d / (_passed + n)) AS _log_factor"
        )
    )
    unresolved = "IF(count(_log_factor) < count(*), 0D, exp(sum(_log_factor)))"

    def quantile_sql(probability: float) -> str:
        meets_threshold = f"round(exp(_passed), {PROBABILITY_DECIMALS}) >= {literal(float(probability))}"
        is_resolved = f"round({unresolved}, {PROBABILITY_DECIMALS}) < {literal(float(probability))}"
        return f"IF({is_resolved}, min(level) FILTER (WHERE d > 0 AND {meets_threshold}), NULL)"

    aggregates = aliased_columns(
        n_rows="sum(n)",
        n_detected="sum(d)",
        detected_mean="try_divide(sum(d * level), sum(d))",
        unresolved=unresolved,
        **{name: quantile_sql(probability) for name, probability in quantiles.items()},
    )
    return (
        _running_sum(factors, keys, "_log_factor", "DESC")
        .groupBy(*keys)
        .agg(*aggregates)
    )
