"""Flight conditions during each canister's fill interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import literals, aliased_columns
from airmerge.instruments.lab import FILL_TIME_COLUMNS, FILL_BUCKET_SECONDS
from airmerge.instruments.nox import SPECIES
from airmerge.operators.intervals import (
    aggregate_over_intervals,
    moments_over_intervals,
    overlapping_intervals,
)
from airmerge.operators.reshape import unpivot_compound
from airmerge.plans.campaign import Campaign

NATIVE_CORE_CHANNELS = ("ALT_GIN", "O3_TECO")


def canister_nested_buckets(
    spark: SparkSession, data_dir: str, lab_dir: str | None = None
) -> DataFrame:
    """Collect each lab record's 10 s buckets into an array to show variation during the fill."""
    campaign = Campaign(spark, data_dir, lab_dir=lab_dir)
    nested = aggregate_over_intervals(
        campaign.lab.select("sample_id", *FILL_TIME_COLUMNS),
        campaign.core,
        FILL_TIME_COLUMNS,
        FILL_BUCKET_SECONDS,
        _rows="sort_array(collect_list(struct(ts, flight_id, alt_gin, o3_teco)))",
        o3_spread="max(o3_teco) - min(o3_teco)",
    )
    bucket_expr = (
        "named_struct('flight_id', _row.flight_id,"
        f" 'offset_s', (unix_micros(_row.ts) - unix_micros({FILL_TIME_COLUMNS[0]})) / 1e6,"
        " 'alt_gin', _row.alt_gin, 'o3_teco', _row.o3_teco)"
    )
    return nested.selectExpr(
        "sample_id",
        "coalesce(array_size(_rows), 0L) AS n_buckets",
        f"coalesce(transform(_rows, _row -> {bucket_expr}), array()) AS buckets",
        "o3_spread",
    )


def canister_native_means(
    spark: SparkSession, data_dir: str, lab_dir: str | None = None
) -> DataFrame:
    """Average full-rate altitude, ozone, NO and NO2 over each exact fill interval.

    Unlike the 10 s bucket means, these are also defined when no bucket starts within the fill.
    """
    campaign = Campaign(spark, data_dir, lab_dir=lab_dir)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{name.lower()}'" for name in NATIVE_CORE_CHANNELS
    )
    core = (
        campaign.files.keep(campaign.archive.table("core_readings"))
        .filter(f"name IN ({literals(NATIVE_CORE_CHANNELS)})")
        .selectExpr(
            "ts", f"CASE name {when_clauses} END AS name", "nanvl(value, NULL) AS value"
        )
    )
    nox = campaign.mixing_ratios.selectExpr(
        "ts", "species || '_mr' AS name", "mr AS value"
    )
    channels = [
        *map(str.lower, NATIVE_CORE_CHANNELS),
        *(f"{species}_mr" for species in SPECIES),
    ]
    fills = campaign.lab.select("sample_id", *FILL_TIME_COLUMNS)
    moments = moments_over_intervals(
        fills, core.union(nox), FILL_TIME_COLUMNS, FILL_BUCKET_SECONDS, ["name"]
    )
    stat_columns = aliased_columns(
        n_values="coalesce(n, 0)", mean_value="mean", sd_value="sd"
    )
    return (
        unpivot_compound(fills, fills.columns, "name", channels, {})
        .join(moments, [*FILL_TIME_COLUMNS, "name"], "left")
        .select("sample_id", "name", *stat_columns)
    )


def audit_labels(samples: DataFrame, flights: DataFrame) -> DataFrame:
    """Validate each manually entered flight label against the flights airborne during the fill.

    The status is ``bad_times``, ``on_ground``, ``ok`` or ``wrong_label``. For a wrong label,
    ``likely_flight`` is the flight with the longest overlap with the fill interval.
    """
    labels = samples.selectExpr(
        "sample_id", "lower(trim(flight)) AS typed_flight", *FILL_TIME_COLUMNS
    )
    negated_overlap = "unix_micros(overlap_start) - unix_micros(overlap_end)"
    matches = (
        overlapping_intervals(
            labels, FILL_TIME_COLUMNS, flights, ("start_ts", "end_ts")
        )
        .groupBy("sample_id")
        .agg(
            *aliased_columns(
                _flights="count(*)",
                _confirmed="bool_or(flight_id <=> typed_flight)",
                _longest=f"min_by(flight_id, struct({negated_overlap}, flight_id))",
            )
        )
    )
    status_expr = f"""CASE
        WHEN ({FILL_TIME_COLUMNS[0]} <= {FILL_TIME_COLUMNS[1]}) IS NOT TRUE THEN 'bad_times'
        WHEN _flights IS NULL THEN 'on_ground'
        WHEN _confirmed THEN 'ok'
        ELSE 'wrong_label'
    END"""
    return labels.join(matches, "sample_id", "left").selectExpr(
        "sample_id",
        "typed_flight",
        "coalesce(_flights, 0) AS n_flights",
        f"{status_expr} AS status",
        "IF(_confirmed, typed_flight, _longest) AS likely_flight",
    )


def canister_label_audit(
    spark: SparkSession, data_dir: str, lab_dir: str | None = None
) -> DataFrame:
    """Validate the manually entered flight label and fill times of every lab record."""
    campaign = Campaign(spark, data_dir, lab_dir=lab_dir)
    return audit_labels(campaign.lab, campaign.manifest.flights)
