"""Replay an archive through the live tables, to test them on past flights before a campaign.

The raw tables are partitioned into a few batches, with rows left unchanged. The stream restarts
from its checkpoint for each batch and stops after it. Partitioning by row hash gives the worst-case
arrival order: every time bucket, tick and position fix is split across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airmerge.plans.campaign import Campaign
from airmerge.session import run_concurrently
from airmerge.sources.output import OutputFolder
from airmerge.sources.storage import Location
from airmerge.streaming import flights, means, merge
from airmerge.streaming.live_table import Inbox, LiveTable

REPLAY_BATCHES = 3

LiveJob = Callable[[Campaign, Inbox, OutputFolder], LiveTable]


def replay(
    job: LiveJob,
    campaign: Campaign,
    tables: Sequence[str],
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay ``tables`` through a live job in a temporary directory and return the final table."""
    spark = campaign.spark
    output = OutputFolder(spark)
    inbox = Inbox(output.location / "inbox")
    staging_dir = output.location / "waiting"

    def stage_batches(table: str) -> None:
        partition_expr = f"pmod(xxhash64(*), {n_batches}) AS delivery"
        df = campaign.archive.table(table).selectExpr("*", partition_expr)
        df.write.partitionBy("delivery").parquet((staging_dir / table).path)

    def move_to_inbox(batch_dir: Location, table: str, batch_id: int) -> None:
        if batch_dir.exists():
            batch_dir.move_to(inbox.location(table) / f"delivery-{batch_id}")

    setup_tasks = [
        partial(job, campaign, inbox, output),
        *(partial(stage_batches, t) for t in tables),
    ]
    live_table, *_ = run_concurrently(spark, setup_tasks)
    for batch_id in range(n_batches):
        for table in tables:
            move_to_inbox(staging_dir / table / f"delivery={batch_id}", table, batch_id)
        live_table.catch_up()
    return live_table.read()


def stream_core_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream aircraft readings into 10 s means. The final result matches the batch job's."""
    return replay(means.live_core_means, Campaign(spark, data_dir), ["core_readings"])


def stream_nox_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw NO and NO2 into 10 s values with uncertainty and detection flag."""
    return replay(means.live_nox_detection, Campaign(spark, data_dir), ["nox_readings"])


def stream_particle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream particle export files into 10 s means per resolved flight."""
    return replay(
        means.live_particle_means, Campaign(spark, data_dir), ["particle_files"]
    )


def stream_instrument_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join aircraft and greenhouse gas streams on a common time grid; flag stratospheric air."""
    tables = ["core_readings", "gas_readings"]
    return replay(means.live_core_with_gas, Campaign(spark, data_dir), tables)


def stream_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream file arrival events into a table of latest revisions."""
    return replay(
        flights.live_current_files, Campaign(spark, data_dir), ["archive_files"]
    )


def stream_airborne_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the wheel state stream into airborne intervals, split at touchdowns."""
    return replay(
        flights.live_airborne_sessions, Campaign(spark, data_dir), ["wheel_states"]
    )


def stream_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream full-rate positions into each flight's coverage of the study regions."""
    return replay(
        flights.live_region_coverage, Campaign(spark, data_dir), ["core_readings"]
    )


def stream_live_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all seven merge inputs into the campaign table, without a precomputed manifest."""
    return replay(merge.live_merge, Campaign(spark, data_dir), merge.MERGE_INPUTS)
