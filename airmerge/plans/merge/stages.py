"""The pipeline from raw tables to the two published merged tables.

Each stage writes a table that downstream stages read. Each table stores lineage metadata, so a
restart rebuilds only the stages that are incomplete or stale.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import aliased_columns
from airmerge.instruments.manifest import Manifest
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.session import run_concurrently
from airmerge.sources.output import OutputFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that builds one table from raw ``inputs`` and the upstream stages ``after``.

    Downstream stages access it through the :class:`Campaign` attribute named by ``provides``.
    A ``published`` table is partitioned by flight and has a CSV export.
    """

    name: str
    build: Callable[[Campaign], DataFrame]
    provides: str
    inputs: tuple[str, ...]
    after: tuple[Stage, ...] = ()
    time_column: str = "ts"
    keys: tuple[str, ...] = CLOCK_KEYS
    published: bool = False


MANIFEST = Stage(
    "flight_manifest",
    lambda campaign: campaign.manifest.table(),
    provides="manifest",
    inputs=("archive_files", "wheel_states"),
    time_column="start_ts",
    keys=("file_id",),
)
AEROSOL = Stage(
    "tidy_aerosol",
    lambda campaign: campaign.aerosol,
    provides="aerosol",
    inputs=("particle_files",),
    after=(MANIFEST,),
)
BLACK_CARBON = Stage(
    "tidy_black_carbon",
    lambda campaign: campaign.black_carbon,
    provides="black_carbon",
    inputs=("particle_files",),
    after=(MANIFEST,),
)
MERGE = Stage(
    "campaign_merge",
    lambda campaign: campaign.merged,
    provides="merged",
    inputs=("core_readings", "nox_readings", "gas_readings", "gas_calibrations"),
    after=(MANIFEST, AEROSOL, BLACK_CARBON),
    published=True,
)
CANISTERS = Stage(
    "canister_merge",
    lambda campaign: campaign.canisters,
    provides="canisters",
    inputs=("lab_samples",),
    after=(MERGE,),
    time_column="start_sample_date_time",
    keys=("sample_id",),
    published=True,
)
STAGES = (MANIFEST, AEROSOL, BLACK_CARBON, MERGE, CANISTERS)


def stages_up_to(name: str) -> tuple[Stage, ...]:
    """Return the pipeline stages up to and including the named one."""
    return STAGES[: [stage.name for stage in STAGES].index(name) + 1]


def _resolve_dependencies(stage: Stage) -> list[Stage]:
    upstream = (
        dependency
        for parent in stage.after
        for dependency in _resolve_dependencies(parent)
    )
    return list(dict.fromkeys([*upstream, stage]))


class CampaignRun:
    """Runs a campaign's pipeline stages and writes their tables to one output directory."""

    def __init__(self, campaign: Campaign, output: OutputFolder):
        self.campaign = campaign
        self.output = output

    def run(
        self, stages: Sequence[Stage] = STAGES, redo: Sequence[Stage] = ()
    ) -> list[str]:
        """Run :meth:`build_stages`, then sync the CSV exports of the published stages."""
        built = self.build_stages(stages, redo)
        export_tasks = (
            partial(self.publish, stage) for stage in stages if stage.published
        )
        run_concurrently(self.campaign.spark, export_tasks)
        return built

    def build_stages(
        self, stages: Sequence[Stage] = STAGES, redo: Sequence[Stage] = ()
    ) -> list[str]:
        """Build the stages that are incomplete, stale or in ``redo``, and return their names.

        Independent stages run concurrently.
        """
        self.check_inputs(stages)
        built, pending = [], list(stages)
        while pending:
            ready = [stage for stage in pending if not set(stage.after) & set(pending)]
            to_build = [
                stage for stage in ready if stage in redo or not self.is_finished(stage)
            ]
            run_concurrently(
                self.campaign.spark, (partial(self._build, stage) for stage in to_build)
            )
            built += [stage.name for stage in to_build]
            pending = [stage for stage in pending if stage not in ready]
        return built

    def rebuild(self, stage: Stage) -> DataFrame:
        """Rebuild a stage's table and export, reusing saved upstream tables, and return the table."""
        self.build_stages(_resolve_dependencies(stage), redo=[stage])
        if stage.published:
            self.publish(stage)
        return self.output.table(stage.name).read()

    def check_inputs(self, stages: Sequence[Stage]) -> None:
        """Validate raw table schemas, failing fast on a missing column or type mismatch."""
        input_names = {name for stage in stages for name in stage.inputs}
        tables = [
            name
            for name in sorted(input_names)
            if not self.campaign.export_folder(name)
        ]
        self.campaign.archive.check(tables)

    def origin(self, stage: Stage) -> dict:
        """Return a stage's current lineage: input fingerprints, overrides and upstream versions."""
        versions = {
            s.name: self.output.table(s.name).versions.require() for s in stage.after
        }
        return {
            "inputs": {name: self.campaign.fingerprint(name) for name in stage.inputs},
            "given": sorted(self.campaign.given),
            "stages": {name: version.number for name, version in versions.items()},
        }

    def is_finished(self, stage: Stage) -> bool:
        """Return whether a stage was fully written and its stored lineage is still current."""
        return self.output.table(stage.name).note() == self.origin(stage)

    def _build(self, stage: Stage) -> None:
        """Build and save one stage from its saved upstream tables."""
        log.info("building %s", stage.name)
        lineage = self.origin(stage)
        table = self.output.table(stage.name)
        save = table.replace_by_flight if stage.published else table.replace
        with self.campaign.archive.naming_failed_reads():
            save(stage.build(self.saved(*stage.after)), lineage)

    def publish(self, stage: Stage) -> None:
        """Sync a stage's CSV export with its saved table."""
        self.output.csv(stage.name).mirror(self.output.table(stage.name))

    def saved(self, *stages: Stage) -> Campaign:
        """Return the campaign with the given stages' tables read from the output directory."""
        tables = {
            stage.provides: self.output.table(stage.name).read() for stage in stages
        }
        if MANIFEST in stages:
            can_broadcast = self.campaign.archive.fits_broadcast("archive_files")
            tables["manifest"] = Manifest.from_table(tables["manifest"], can_broadcast)
        return self.campaign.using(**tables)

    def summary(self) -> DataFrame:
        """Return the saved row count and first and last timestamps per stage and flight."""
        combined = union_by_name(
            self.output.table(stage.name)
            .read()
            .selectExpr(
                f"'{stage.name}' AS stage", "flight_id", f"{stage.time_column} AS ts"
            )
            for stage in STAGES
        )
        aggregates = aliased_columns(
            n_rows="count(*)", first_ts="min(ts)", last_ts="max(ts)"
        )
        return combined.groupBy("stage", "flight_id").agg(*aggregates)


def tidy_aerosol(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
) -> DataFrame:
    """Save 10 s means of aerosol composition, assigned to the flights airborne at the time."""
    campaign = Campaign(spark, data_dir, particle_dir)
    return CampaignRun(campaign, OutputFolder(spark, output_dir)).rebuild(AEROSOL)


def tidy_black_carbon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
) -> DataFrame:
    """Save 10 s means of black carbon, assigned to the flights airborne at the time."""
    campaign = Campaign(spark, data_dir, particle_dir)
    return CampaignRun(campaign, OutputFolder(spark, output_dir)).rebuild(BLACK_CARBON)


def campaign_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
) -> DataFrame:
    """Rebuild and publish the campaign's main table: five instruments on one 10 s time grid.

    There is one row per core time bucket. No interpolation or inlet lag correction is applied.
    """
    campaign = Campaign(spark, data_dir, particle_dir)
    return CampaignRun(campaign, OutputFolder(spark, output_dir)).rebuild(MERGE)


def canister_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
    lab_dir: str | None = None,
) -> DataFrame:
    """Save and publish each canister's valid values with the mean conditions during its fill."""
    campaign = Campaign(spark, data_dir, particle_dir, lab_dir)
    return CampaignRun(campaign, OutputFolder(spark, output_dir)).rebuild(CANISTERS)


def merge_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
) -> DataFrame:
    """Publish the merged table as CSV and read the exported files back."""
    export = OutputFolder(spark, output_dir).csv(MERGE.name)
    export.publish(Campaign(spark, data_dir, particle_dir).merged)
    return export.read()


def campaign_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
    lab_dir: str | None = None,
) -> DataFrame:
    """Execute the full pipeline in two runs and return row counts per stage and flight.

    The first run stops after writing the particle tables. The second finds those tables in the
    output directory and resumes from there, as it would after a failure.
    """
    output = OutputFolder(spark, output_dir)
    for stages in (stages_up_to(BLACK_CARBON.name), STAGES):
        run = CampaignRun(Campaign(spark, data_dir, particle_dir, lab_dir), output)
        run.run(stages)
    return run.summary()
