"""Extract full-rate NO and NO2 from the archive for requested time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.atmosphere import flag_below_lod
from airmerge.functions.clock import as_utc
from airmerge.instruments.manifest import CurrentFiles
from airmerge.instruments.nox import MEASURES, quality_predicate, aggregate_to_ticks
from airmerge.operators.intervals import assign_intervals, build_pushdown_predicate
from airmerge.plans.campaign import Campaign
from airmerge.plans.nox.detection import QUALITY_LEVELS
from airmerge.sources.tables import literal_table

REQUEST_SCHEMA = (
    "label_id BIGINT, flight_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP"
)


def extract_excerpts(
    readings: DataFrame,
    files: CurrentFiles,
    requests: DataFrame,
    quality: str = "suspect",
) -> DataFrame:
    """Aggregate the current readings in each requested flight interval into ticks.

    ``requests`` follows ``REQUEST_SCHEMA``, with inclusive bounds. Excerpts are meant for
    instrument diagnostics, so time on the ground is included and spikes are not masked. A tick that
    crosses a bound uses only the readings inside the interval. ``quality`` is the lowest quality
    level to include. Requests may overlap, and those with null or reversed bounds match no rows.
    """
    if quality not in QUALITY_LEVELS:
        raise ValueError(f"quality must be one of {', '.join(QUALITY_LEVELS)}")
    requests = requests.select("label_id", "flight_id", "start_ts", "end_ts")
    candidates = readings.filter(build_pushdown_predicate(requests, "flight_id"))
    matched_readings = files.keep(
        assign_intervals(candidates, requests, keys=["flight_id"])
    )
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{level}'"
        for level, predicate in QUALITY_LEVELS.items()
    )
    return (
        aggregate_to_ticks(matched_readings, keys=["label_id", "flight_id"])
        .filter(f"{quality_predicate()} AND {QUALITY_LEVELS[quality]}")
        .selectExpr(
            "label_id",
            "ts",
            "species",
            "flight_id",
            *MEASURES,
            f"CASE {when_clauses} END AS quality",
        )
        .withColumn("below_lod", flag_below_lod())
    )


def requested_periods(
    campaign: Campaign, flight: str | None, period: Sequence[datetime] | None
) -> DataFrame:
    """Return ``REQUEST_SCHEMA`` rows for all crew labels, one flight's labels, or one period."""
    if period is None:
        labels = campaign.archive.table("air_mass_labels")
        return labels if flight is None else labels.filter(labels.flight_id == flight)
    if flight is None:
        raise ValueError("a period needs a flight")
    return literal_table(
        campaign.spark, [(0, flight, *map(as_utc, period))], REQUEST_SCHEMA
    )


def nox_excerpts(
    spark: SparkSession,
    data_dir: str,
    flight: str | None = None,
    period: Sequence[datetime] | None = None,
    quality: str = "suspect",
) -> DataFrame:
    """Extract 10 Hz NO and NO2 from the archive for every interval labelled by the crew.

    ``flight`` restricts the result to that flight's labels. If ``period`` is also given, only that
    period is extracted, with ``label_id`` 0. Naive datetimes are treated as UTC.
    """
    campaign = Campaign(spark, data_dir)
    requests = requested_periods(campaign, flight, period)
    return extract_excerpts(
        campaign.archive.table("nox_readings"), campaign.files, requests, quality
    )
