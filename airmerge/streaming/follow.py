"""Keep a live table consistent with a changing manifest.

A stream filters readings against the manifest on arrival, so it would drop those that arrive
before their file is listed or their flight has ended. Each version of a live table is therefore
tied to one snapshot of the lookup tables. When they change, the inbox is replayed into a new
version, which replaces the old one once it has caught up.
"""

from __future__ import annotations

from airmerge.plans.campaign import Campaign
from airmerge.sources.output import OutputFolder
from airmerge.streaming import flights, means, merge
from airmerge.streaming.live_table import Inbox

_MANIFEST_TABLES = ("archive_files", "wheel_states")

# Maps each live job's name to its function and the raw lookup tables it depends on.
LIVE_JOBS = {
    job.__name__: (job, lookup_tables)
    for job, lookup_tables in (
        (merge.live_merge, ()),
        (means.live_core_means, _MANIFEST_TABLES),
        (means.live_core_with_gas, (*_MANIFEST_TABLES, "gas_calibrations")),
        (means.live_nox_detection, _MANIFEST_TABLES),
        (means.live_particle_means, _MANIFEST_TABLES),
        (flights.live_current_files, ()),
        (flights.live_airborne_sessions, ("archive_files",)),
        (flights.live_region_coverage, (*_MANIFEST_TABLES, "region_vertices")),
    )
}


def follow(name: str, campaign: Campaign, inbox: Inbox, output: OutputFolder) -> None:
    """Refresh ``output.live(name)``. Pass a new campaign each time and retain the inbox files."""
    job, lookup_tables = LIVE_JOBS[name]
    fingerprints = {table: campaign.fingerprint(table) for table in lookup_tables}

    def catch_up(path: str) -> None:
        job(campaign, inbox, OutputFolder(campaign.spark, path)).catch_up()

    versions = output.files(name)
    latest = versions.latest()
    if latest and latest.details.get("basis") == fingerprints:
        catch_up(latest.path)
    else:
        versions.publish(catch_up, basis=fingerprints)
