"""Analyse the effect of quality flags and averaging on NO and NO2 detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.functions.atmosphere import flag_below_lod
from airmerge.functions.clock import (
    BUCKET_SECONDS,
    HOUR,
    as_utc,
    overlapping_time_buckets,
)
from airmerge.functions.sql import aliased_columns
from airmerge.instruments.nox import (
    GOOD,
    REDUCED,
    SERIES_KEYS,
    SUSPECT,
    TICK_SECONDS,
    get_screened_ticks,
)
from airmerge.operators.density import grouped_density
from airmerge.operators.resample import (
    resample,
    resample_weighted,
    uncertainty_aggregates,
)
from airmerge.operators.reshape import unpivot_compound
from airmerge.plans.campaign import Campaign
from airmerge.session import get_task_count

# Tick filter predicates, ordered from strictest to most lenient.
QUALITY_LEVELS = {
    "good": f"flag = {GOOD}",
    "reduced": f"flag IN ({GOOD}, {REDUCED})",
    "suspect": "true",
}

RECOVERY_PERIODS_MS = (100, 1000, 10000, 60000)

# Target number of readings per aggregation task, regardless of archive size.
READINGS_PER_TASK = 1_000_000


def nox_ticks(
    spark: SparkSession,
    data_dir: str,
    flight: str | None = None,
    period: Sequence[datetime] | None = None,
    worst_flag: int = SUSPECT,
) -> DataFrame:
    """Aggregate airborne NO and NO2 readings into 0.1 s measurements (ticks).

    Ticks with a flag above ``worst_flag`` are dropped; reduced-quality and suspect ticks are kept
    by default. ``mr`` is ``mr_raw`` with spikes beyond a million pptv masked. The ``flight`` and
    inclusive ``period`` filters are pushed down to the scan. Naive datetimes are treated as UTC.
    """
    readings = Campaign(spark, data_dir).airborne("nox_readings")
    if flight is not None:
        readings = readings.filter(F.col("flight_id") == flight)
    if period is not None:
        readings = readings.filter(F.col("ts").between(*map(as_utc, period)))
    return get_screened_ticks(readings, worst_flag)


def nox_weighted_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample NO and NO2 ticks to 10 s using an inverse-variance weighted mean."""
    buckets = resample_weighted(Campaign(spark, data_dir).ticks, SERIES_KEYS)
    return buckets.select("flight_id", "ts", "species", "n_ticks", "mrw", "u_mrw")


def _repartition_by_time_block(
    ticks: DataFrame, seconds: float, n_readings: int
) -> DataFrame:
    """Repartition ticks by flight and time block, added as the ``_block`` column.

    Input ticks are scattered across partitions, so partial aggregation would hold a wide buffer for
    nearly every tick. Adaptive query execution uses compressed sizes and cannot account for that.
    """
    n_partitions = max(
        get_task_count(ticks.sparkSession), n_readings // READINGS_PER_TASK
    )
    blocks = ticks.withColumn("_block", overlapping_time_buckets("ts", seconds))
    return blocks.repartition(n_partitions, "flight_id", "_block")


def _get_ticks_and_reading_count(campaign: Campaign) -> tuple[DataFrame, int]:
    return campaign.ticks, campaign.readings("nox_readings").count()


def compare_quality_levels(ticks: DataFrame, n_readings: int = 0) -> DataFrame:
    """Summarise each series at every quality level in a single pass over the ticks.

    ``n_readings`` is the number of source readings and determines the partition count.
    """
    aggregates = {}
    for level, predicate in QUALITY_LEVELS.items():
        level_aggregates = {
            **uncertainty_aggregates(predicate),
            "n_values": f"count(mr) FILTER (WHERE {predicate})",
        }
        aggregates.update(
            {f"{level}_{name}": sql for name, sql in level_aggregates.items()}
        )
    measures = {
        name: f"{{0}}_{name}" for name in ("n_ticks", "n_values", "mr", "u", "lod")
    }
    blocks = _repartition_by_time_block(ticks, BUCKET_SECONDS, n_readings)
    buckets = resample(blocks, [*SERIES_KEYS, "_block"], **aggregates)
    return (
        unpivot_compound(buckets, SERIES_KEYS, "admitted", QUALITY_LEVELS, measures)
        .withColumn("below_lod", flag_below_lod())
        .groupBy(*SERIES_KEYS, "admitted")
        .agg(
            *aliased_columns(
                n_ticks="sum(n_ticks)",
                mean_mr="try_divide(sum(mr * n_values), sum(n_values))",
                n_buckets="count_if(n_ticks > 0)",
                n_detected="count_if(NOT below_lod)",
            )
        )
    )


def nox_quality_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flight's results with and without reduced-quality and suspect ticks."""
    return compare_quality_levels(
        *_get_ticks_and_reading_count(Campaign(spark, data_dir))
    )


def detection_by_period(
    ticks: DataFrame, periods_ms: Sequence[int], n_readings: int = 0
) -> DataFrame:
    """Count the detected buckets in each series for several averaging periods.

    Each period must be a multiple of the previous one. Its sums are rolled up from the previous
    period's buckets along with the accumulated counts, so ticks are read once and never duplicated.
    All periods up to an hour share one shuffle, whose partition count depends on ``n_readings``.
    """
    if any(longer % shorter for shorter, longer in zip(periods_ms, periods_ms[1:])):
        raise ValueError("each period must be a multiple of the one before")
    sums = {"n": "1L"}
    for name, value in {"mr": "mr", "u": "u * u", "lod": "lod"}.items():
        sums.update({f"{name}_sum": value, f"{name}_n": f"bigint({name} IS NOT NULL)"})
    below_lod = flag_below_lod(
        mr="try_divide(mr_sum, mr_n)",
        u="IF(u_n = n, sqrt(u_sum / n), NULL)",
        lod="try_divide(lod_sum, lod_n) / sqrt(n)",
    )
    count_exprs = {
        "n_buckets": "1L",
        "n_judged": "bigint(_below IS NOT NULL)",
        "n_detected": "bigint(_below <=> false)",
    }

    def build_sum_exprs(names) -> dict[str, str]:
        return {name: f"sum({name})" for name in names}

    block_seconds = max(
        (period / 1000 for period in periods_ms if period <= HOUR * 1000), default=HOUR
    )
    blocks = _repartition_by_time_block(ticks, block_seconds, n_readings)
    buckets = blocks.select(*SERIES_KEYS, "_block", "ts", *aliased_columns(**sums))
    count_cols = []
    for period in periods_ms:
        if period / 1000 != TICK_SECONDS:
            keys = (
                [*SERIES_KEYS, "_block"]
                if period / 1000 <= block_seconds
                else SERIES_KEYS
            )
            buckets = resample(
                buckets, keys, period / 1000, **build_sum_exprs([*sums, *count_cols])
            )
        period_counts = {f"{name}_{period}": sql for name, sql in count_exprs.items()}
        buckets = buckets.withColumn("_below", below_lod).select(
            "*", *aliased_columns(**period_counts)
        )
        count_cols += period_counts
    totals = buckets.groupBy(*SERIES_KEYS).agg(
        *aliased_columns(**build_sum_exprs(count_cols))
    )
    measures = {name: f"{name}_{{0}}" for name in count_exprs}
    return unpivot_compound(
        totals, SERIES_KEYS, "period_ms", periods_ms, measures
    ).selectExpr("*", "try_divide(n_detected, n_judged) AS detected_share")


def lod_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of data above the limit of detection as the averaging period increases."""
    ticks, n_readings = _get_ticks_and_reading_count(Campaign(spark, data_dir))
    return detection_by_period(ticks, RECOVERY_PERIODS_MS, n_readings)


def approx_tick_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the log10 mixing ratio density over all ticks, by species and detection status."""
    flagged_ticks = Campaign(spark, data_dir).ticks.withColumn(
        "below_lod", flag_below_lod()
    )
    keys = ["species", "below_lod"]
    densities = grouped_density(
        flagged_ticks.filter("mr > 0 AND below_lod IS NOT NULL"), keys, "log10(mr)"
    )
    return densities.selectExpr(
        *keys, "grid_no", "n_samples AS n_ticks", "x", "density"
    )
