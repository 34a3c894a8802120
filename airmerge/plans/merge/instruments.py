"""Per-instrument 10 s tables, bucketed so that they can be joined without a shuffle.

Reprocessing one instrument, e.g. with new calibrations, only resamples that instrument's readings.
Merging any subset of instruments then costs only a scan of their tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airmerge.operators.joins import CLOCK_KEYS, merge_instruments
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.stages import MANIFEST, CampaignRun, Stage
from airmerge.session import run_concurrently, get_task_count
from airmerge.sources.output import OutputFolder


def _build_instrument_stage(name: str, *inputs: str) -> Stage:
    return Stage(
        f"instruments/{name}",
        lambda campaign: getattr(campaign, name),
        name,
        inputs,
        (MANIFEST,),
    )


CLOCK_STAGE = _build_instrument_stage("core", "core_readings")
INSTRUMENT_STAGES = {
    stage.provides: stage
    for stage in (
        _build_instrument_stage("nox", "nox_readings"),
        _build_instrument_stage("gas", "gas_readings", "gas_calibrations"),
        _build_instrument_stage("aerosol", "particle_files"),
        _build_instrument_stage("black_carbon", "particle_files"),
    )
}


def _select_stages(instruments: Sequence[str]) -> list[Stage]:
    if not set(instruments) <= set(INSTRUMENT_STAGES):
        raise ValueError(f"choose instruments among {', '.join(INSTRUMENT_STAGES)}")
    return [
        CLOCK_STAGE,
        *(INSTRUMENT_STAGES[name] for name in dict.fromkeys(instruments)),
    ]


def save_instruments(
    run: CampaignRun,
    instruments: Sequence[str] = tuple(INSTRUMENT_STAGES),
    buckets: int | None = None,
) -> list[str]:
    """Write any missing or stale core and instrument tables and return their names.

    Rows are bucketed by flight and time, so long flights do not cause skew. ``buckets`` defaults
    to the saved core table's bucket count, falling back to the session's task count.
    """
    stages = _select_stages(instruments)
    spark = run.campaign.spark
    run.check_inputs(stages)
    run.build_stages([MANIFEST])
    campaign = run.saved(MANIFEST)
    core_metadata = run.output.bucketed(CLOCK_STAGE.name).note()
    buckets = buckets or (
        core_metadata["buckets"] if core_metadata else get_task_count(spark)
    )

    def save_if_stale(stage: Stage) -> bool:
        table = run.output.bucketed(stage.name)
        metadata = {**run.origin(stage), "buckets": buckets}
        if is_stale := table.note() != metadata:
            with campaign.archive.naming_failed_reads():
                table.replace(stage.build(campaign), CLOCK_KEYS, buckets, metadata)
        return is_stale

    saved_flags = run_concurrently(
        spark, (partial(save_if_stale, stage) for stage in stages)
    )
    return [
        stage.provides for stage, was_saved in zip(stages, saved_flags) if was_saved
    ]


def merge_saved_instruments(
    output: OutputFolder, instruments: Sequence[str] = tuple(INSTRUMENT_STAGES)
) -> DataFrame:
    """Join the saved instrument tables to the core table using a bucketed join."""
    return merge_instruments(
        *(output.bucketed(stage.name).read() for stage in _select_stages(instruments))
    )


def bucketed_instrument_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
    instruments: Sequence[str] = tuple(INSTRUMENT_STAGES),
) -> DataFrame:
    """Bring each instrument's 10 s table up to date, then join them without a shuffle."""
    run = CampaignRun(
        Campaign(spark, data_dir, particle_dir), OutputFolder(spark, output_dir)
    )
    save_instruments(run, instruments)
    return merge_saved_instruments(run.output, instruments)
