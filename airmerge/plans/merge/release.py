"""Publish releases of the two merged tables, with a change log against the previous release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import aliased_columns
from airmerge.operators.changes import count_changes
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.stages import CANISTERS, MERGE, CampaignRun, Stage
from airmerge.plans.merge.stale import get_earliest_files
from airmerge.plans.merge.update import update_stages
from airmerge.sources.output import OutputFolder
from airmerge.sources.tables import SavedTable

PRODUCTS = (MERGE, CANISTERS)
CHANGE_LOG = "change_log"

_CHANGE_COUNT_COLUMNS = ("n_added", "n_removed", "n_changed")


def _build_change_log_entries(
    run: CampaignRun, product: Stage, change_log: SavedTable
) -> DataFrame:
    """Diff a product against its last release, reading only the partitions written since."""
    table = run.output.table(product.name)
    released_versions = change_log.note()
    if released_versions is None:
        counts = table.read().groupBy("flight_id").count()
        return counts.selectExpr("flight_id", "count AS n_rows", "count AS n_added")
    changed_dirs = table.versions.parts_changed_since(released_versions[product.name])
    old = table.read(released_versions[product.name], changed_dirs)
    new = table.read(folders=changed_dirs)
    # Only some weeks of a long flight may have been read, so carry previous row counts forward.
    changes = count_changes(old, new, product.keys).selectExpr(
        "flight_id", "n_added - n_removed AS n_rows", *_CHANGE_COUNT_COLUMNS
    )
    previous_entries = change_log.read().filter(
        f"product = '{product.name}' AND n_rows > 0"
    )
    combined = union_by_name([changes, previous_entries.select("flight_id", "n_rows")])
    sums = aliased_columns(
        **{name: f"sum({name})" for name in ("n_rows", *_CHANGE_COUNT_COLUMNS)}
    )
    return combined.groupBy("flight_id").agg(*sums)


def publish_release(run: CampaignRun) -> DataFrame:
    """Update both merged tables and their CSV exports, and return the release's change log.

    Only partitions containing a changed flight are rewritten. The log has one row per product and
    flight in this release or the previous one. It is written last and records the table versions,
    so the next run completes an interrupted release without losing any log entries.
    If there is no new input, nothing is written and the previous log is returned.
    """
    update_stages(run)
    change_log = run.output.table(CHANGE_LOG)
    versions = {
        stage.name: run.output.table(stage.name).versions.require().number
        for stage in PRODUCTS
    }
    if change_log.note() == versions:
        return change_log.read()

    def build_entries(product: Stage) -> DataFrame:
        changes = _build_change_log_entries(run, product, change_log)
        count_exprs = (
            f"coalesce({name if name in changes.columns else 0}, 0L) AS {name}"
            for name in _CHANGE_COUNT_COLUMNS
        )
        return changes.selectExpr(
            f"'{product.name}' AS product", "flight_id", "n_rows", *count_exprs
        )

    entries = union_by_name(map(build_entries, PRODUCTS))
    return change_log.replace(
        entries.selectExpr(
            "*", f"{' + '.join(_CHANGE_COUNT_COLUMNS)} > 0 AS republished"
        ),
        versions,
    )


def campaign_release_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
    lab_dir: str | None = None,
) -> DataFrame:
    """Publish from each flight's earliest files, then from all files, and return the change log."""
    campaign = Campaign(spark, data_dir, particle_dir, lab_dir)
    output = OutputFolder(spark, output_dir)
    publish_release(
        CampaignRun(
            campaign.using(listing=get_earliest_files(campaign.listing)), output
        )
    )
    return publish_release(CampaignRun(campaign, output))
