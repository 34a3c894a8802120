"""Threshold-based detection of stratospheric air."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.atmosphere import (
    STRATOSPHERE_MIN_ALTITUDE_M,
    flag_stratospheric,
)
from airmerge.functions.sql import aliased_columns
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.ordered import summarise_runs, with_session_ids
from airmerge.plans.campaign import Campaign

MAX_EPISODE_GAP_SECONDS = 30
METHANE_CANDIDATES_PPBV = range(1800, 2001)


def flag_track(track: DataFrame) -> DataFrame:
    """Flag buckets by ozone and humidity; ``is_confirmed`` also requires low methane."""
    return track.select(
        *CLOCK_KEYS,
        "alt_gin",
        "o3_teco",
        "rh_liq",
        "ch4_drymole",
        flag_stratospheric("o3_teco", "rh_liq").alias("is_stratospheric"),
        flag_stratospheric("o3_teco", "rh_liq", "ch4_drymole").alias("is_confirmed"),
    )


def stratospheric_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the reported 10 s samples that were taken in stratospheric air."""
    campaign = Campaign(spark, data_dir)
    return flag_track(campaign.track(campaign.core, campaign.gas))


def find_episodes(flags: DataFrame) -> DataFrame:
    """Sessionise each flight's flagged high-altitude buckets into episodes, with gaps up to 30 s."""
    stratospheric = flags.filter(
        f"is_stratospheric AND alt_gin > {STRATOSPHERE_MIN_ALTITUDE_M}"
    )
    return summarise_runs(
        with_session_ids(
            stratospheric, ["flight_id"], MAX_EPISODE_GAP_SECONDS, "_episode"
        ),
        ["flight_id", "_episode"],
        n_confirmed="count_if(is_confirmed)",
        max_o3="max(o3_teco)",
        min_rh="min(rh_liq)",
        mean_alt="avg(alt_gin)",
        mean_ch4="avg(ch4_drymole)",
    ).drop("_episode")


def stratospheric_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each crossing of a stratospheric intrusion."""
    return find_episodes(stratospheric_flags(spark, data_dir))


def score_methane_thresholds(
    flags: DataFrame, candidates: range = METHANE_CANDIDATES_PPBV
) -> DataFrame:
    """Score each integer methane threshold as a predictor of ``is_stratospheric``.

    Each sample is counted once, at the lowest threshold above its value. Cumulative sums then give
    every threshold's confusion matrix, so the window holds one row per candidate at any input size.
    """
    samples = flags.filter(
        f"alt_gin > {STRATOSPHERE_MIN_ALTITUDE_M} AND ch4_drymole IS NOT NULL"
    )
    binned = samples.selectExpr(
        f"CASE WHEN ch4_drymole < {candidates.start - 1} THEN {candidates.start}"
        f" WHEN ch4_drymole >= {candidates.stop - 1} THEN {candidates.stop}"
        " ELSE floor(round(ch4_drymole, 6)) + 1 END AS threshold",
        "is_stratospheric",
    )
    thresholds = flags.sparkSession.range(candidates.start, candidates.stop, 1, 1).toDF(
        "threshold"
    )
    running_window = "OVER (ORDER BY threshold)"
    global_window = "OVER ()"
    f1 = "try_divide(2 * n_true_pos, 2 * n_true_pos + n_false_pos + n_false_neg)"
    return (
        binned.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            *aliased_columns(
                yes="count_if(is_stratospheric)", no="count_if(NOT is_stratospheric)"
            )
        )
        .selectExpr(
            "int(threshold) AS threshold",
            f"sum(yes) {running_window} AS n_true_pos",
            f"sum(no) {running_window} AS n_false_pos",
            f"sum(yes) {global_window} - sum(yes) {running_window} AS n_false_neg",
            f"sum(no) {global_window} - sum(no) {running_window} AS n_true_neg",
        )
        .filter(f"threshold < {candidates.stop}")
        .selectExpr("*", f"coalesce({f1}, 0D) AS f1")
        .selectExpr(
            "*", "row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best"
        )
    )


def methane_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the methane threshold that best predicts the ozone and humidity flag, by F1 score."""
    return score_methane_thresholds(stratospheric_flags(spark, data_dir))
