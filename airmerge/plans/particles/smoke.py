"""Biomass burning analysis based on black carbon and aerosol composition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.clock import BUCKET_SECONDS
from airmerge.functions.numeric import correlation
from airmerge.functions.sql import literal, aliased_columns
from airmerge.models.factors import fit_two_factors, split_by_factor
from airmerge.operators.execution import materialize
from airmerge.operators.joins import CLOCK_KEYS, merge_instruments
from airmerge.operators.nearby import moving_median
from airmerge.operators.ordered import summarise_runs, with_session_ids
from airmerge.operators.reshape import to_long
from airmerge.plans.campaign import Campaign
from airmerge.sources.output import OutputFolder
from airmerge.sources.tables import literal_table

BACKGROUND_SECONDS = 300
PLUME_EXCESS_UGM3 = 0.05
MIN_PLUME_BUCKETS = 2

PLUME_TRACERS = ("org", "so4", "co2_drymole", "ch4_drymole")
MIN_RATIO_PAIRS = 4

FACTOR_SPECIES = ("nh4", "no3", "org", "so4")


def select_plume_buckets(black_carbon: DataFrame, *instruments: DataFrame) -> DataFrame:
    """Select buckets with black carbon more than ``PLUME_EXCESS_UGM3`` above its moving median.

    Adds ``excess``, the other instruments' columns, and a ``plume_no`` for each run of consecutive
    buckets.
    """
    mass_df = black_carbon.select(*CLOCK_KEYS, "mass_bc_ugm3")
    enhanced_df = (
        moving_median(mass_df, ["flight_id"], "mass_bc_ugm3", BACKGROUND_SECONDS)
        .selectExpr(*mass_df.columns, "mass_bc_ugm3 - local_median AS excess")
        .filter(f"round(excess, 9) > {literal(PLUME_EXCESS_UGM3)}")
    )
    return with_session_ids(
        merge_instruments(enhanced_df, *instruments),
        ["flight_id"],
        BUCKET_SECONDS,
        "plume_no",
    )


def find_plumes(
    black_carbon: DataFrame, *instruments: DataFrame, **aggregates: str
) -> DataFrame:
    """Return the time range, bucket count and ``aggregates`` of each plume.

    Runs shorter than ``MIN_PLUME_BUCKETS`` are dropped.
    """
    buckets = select_plume_buckets(black_carbon, *instruments)
    runs = summarise_runs(buckets, ["flight_id", "plume_no"], **aggregates)
    return runs.filter(f"n_buckets >= {MIN_PLUME_BUCKETS}").drop("plume_no")


def smoke_plumes(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Detect the smoke plumes on each flight and compute their size and mean organic mass."""
    campaign = Campaign(spark, data_dir, particle_dir)
    return find_plumes(
        campaign.black_carbon,
        campaign.aerosol,
        peak_mass="max(mass_bc_ugm3)",
        excess_sum=f"{BUCKET_SECONDS} * sum(excess)",
        mean_org="avg(org)",
    )


def plume_enhancement_ratios(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Compute the regression slope of each tracer against black carbon per smoke plume.

    Dilution affects both equally, so the slope reflects the fire and the smoke's age rather than
    the plume's concentration where it was sampled.
    """
    campaign = Campaign(spark, data_dir, particle_dir)
    buckets = select_plume_buckets(
        campaign.black_carbon, campaign.aerosol, campaign.gas
    )
    plume_keys = ["flight_id", "plume_no"]
    bc_mass_expr = "IF(value IS NULL, NULL, mass_bc_ugm3)"
    return (
        to_long(buckets, [*plume_keys, "ts", "mass_bc_ugm3"], PLUME_TRACERS, "tracer")
        .groupBy(*plume_keys, "tracer")
        .agg(
            correlation(bc_mass_expr, "value").alias("correlation"),
            *aliased_columns(
                start_ts="min(ts)",
                n_pairs="count(value)",
                ratio=f"regr_slope(value, {bc_mass_expr})",
            ),
        )
        .filter(f"n_pairs >= {MIN_RATIO_PAIRS} AND correlation IS NOT NULL")
        .select("flight_id", "start_ts", "tracer", "n_pairs", "ratio", "correlation")
    )


def aerosol_source_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
) -> DataFrame:
    """Apportion each complete aerosol sample between two source factors of fixed composition.

    Factor 1 accounts for more of the organic mass, so it is the smoke-like factor. Both profiles
    are saved as ``aerosol_factor_profiles``. Negative readings are clipped to zero.
    """
    samples = materialize(
        Campaign(spark, data_dir, particle_dir)
        .aerosol.dropna(subset=list(FACTOR_SPECIES))
        .selectExpr(
            *CLOCK_KEYS, *(f"greatest({name}, 0D) AS {name}" for name in FACTOR_SPECIES)
        )
    )
    profiles = fit_two_factors(samples, FACTOR_SPECIES, order_by="org")
    rows = [
        (factor, *profile) for factor, profile in enumerate(profiles.tolist(), start=1)
    ]
    schema = ", ".join(["factor INT", *(f"{name} DOUBLE" for name in FACTOR_SPECIES)])
    table = OutputFolder(spark, output_dir).table("aerosol_factor_profiles")
    table.replace(literal_table(spark, rows, schema))
    return split_by_factor(samples, CLOCK_KEYS, FACTOR_SPECIES, profiles)
