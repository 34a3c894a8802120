"""Detect fresh aircraft exhaust plumes, where NOx and CO2 rise together for a few seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import literal, aliased_columns
from airmerge.instruments.nox import SPECIES
from airmerge.operators.execution import materialize
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.nearby import excess_over_median
from airmerge.operators.ordered import with_session_ids
from airmerge.operators.resample import resample
from airmerge.plans.campaign import Campaign
from airmerge.plans.nox.signal import estimate_inlet_lag, remove_inlet_lag

# A 1 s sample is enhanced if NOx (pptv) and CO2 (ppmv) both exceed their rolling medians by more
# than these thresholds.
EXCESS_LIMITS = {"nox": 200.0, "co2": 0.5}
BACKGROUND_SECONDS = 60

MAX_GAP_SECONDS = 5
MIN_SECONDS = 2


def find_exhaust(samples_1s: DataFrame) -> DataFrame:
    """Sessionize enhanced 1 s ``nox`` and ``co2`` samples and sum the excess per session.

    The ratio of the sums is unaffected by dilution or by one inlet broadening a plume more than
    the other. Samples missing either gas are excluded, including from the background.
    """
    predicates = (
        f"round({gas}_excess, 6) > {literal(threshold)}"
        for gas, threshold in EXCESS_LIMITS.items()
    )
    excesses = excess_over_median(
        samples_1s, ["flight_id"], list(EXCESS_LIMITS), BACKGROUND_SECONDS
    )
    enhanced = excesses.filter(" AND ".join(predicates)).drop(*EXCESS_LIMITS)
    return (
        with_session_ids(enhanced, ["flight_id"], MAX_GAP_SECONDS)
        .groupBy("flight_id", "session_id")
        .agg(
            *aliased_columns(
                start_ts="min(ts)",
                end_ts="max(ts)",
                n_seconds="count(*)",
                nox_excess="sum(nox_excess)",
                co2_excess="sum(co2_excess)",
            )
        )
        .filter(f"n_seconds >= {MIN_SECONDS}")
        .selectExpr("* EXCEPT (session_id)", "nox_excess / co2_excess AS ratio")
    )


def exhaust_emission_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fresh exhaust plumes and compute their NOx/CO2 emission ratios in pptv per ppmv.

    CO2 is first shifted back by the flight's inlet lag, which is comparable to a plume's duration.
    NOx is read once and reused for lag estimation and plume detection. Test flights are included.
    """
    campaign = Campaign(spark, data_dir)
    means = {
        f"{species}_mr": f"avg(mr) FILTER (WHERE species = '{species}')"
        for species in SPECIES
    }
    samples_1s = materialize(
        resample(campaign.mixing_ratios, ["flight_id"], 1, **means)
    )
    lags = estimate_inlet_lag(
        samples_1s.selectExpr(*CLOCK_KEYS, "'no' AS species", "no_mr AS mr"),
        campaign.files.keep(campaign.archive.table("gas_readings")),
    )
    co2 = resample(
        remove_inlet_lag(campaign, lags), ["flight_id"], 1, co2="avg(co2_drymole)"
    )
    nox = samples_1s.selectExpr(*CLOCK_KEYS, "no_mr + no2_mr AS nox")
    return find_exhaust(nox.join(co2, list(CLOCK_KEYS)))
