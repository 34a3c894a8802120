"""Inventory of archive files and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import literals, aliased_columns
from airmerge.instruments.manifest import get_latest_revisions, with_revision
from airmerge.operators.joins import lookup_join
from airmerge.operators.reshape import union_by_name
from airmerge.plans.archive.readings import HAS_VALUE, long_readings
from airmerge.plans.campaign import Campaign

# File types expected in the archive for every flight.
INCLUDED_FILE_TYPES = ("flight-sum.txt", "core.nc", "gas.na", "core-nitrates.nc")


def flight_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current archive files, each with its flight's airborne interval.

    A file is current if it has the highest revision for its flight and type, regardless of arrival
    time. All other jobs use readings from these files only.
    """
    return Campaign(spark, data_dir).manifest.table()


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery status of each expected file type for every planned or flown flight.

    The status is ``missing``, ``ok`` or ``tied``. A tie means that several files share the highest
    revision, and readings from all of them will be used.
    """
    campaign = Campaign(spark, data_dir)
    keys = ["flight_id", "file_type"]
    file_stats = (
        with_revision(campaign.listing)
        .groupBy(*keys, "revision")
        .agg(*aliased_columns(n="count(*)", landed_at="max(landed_at)"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_files="sum(n)",
                n_current="max_by(n, revision)",
                revision="max(revision)",
                last_landed_at="max(landed_at)",
            )
        )
    )
    flight_sources = [
        campaign.archive.table("flight_list").selectExpr(
            "flight_id", "true AS is_listed"
        ),
        campaign.listing.selectExpr("flight_id", "false AS is_listed"),
    ]
    expected_files = (
        union_by_name(flight_sources)
        .groupBy("flight_id")
        .agg(*aliased_columns(is_listed="max(is_listed)"))
        .selectExpr(
            "*", f"explode(array({literals(INCLUDED_FILE_TYPES)})) AS file_type"
        )
    )
    status = "CASE WHEN n_current = 1 THEN 'ok' WHEN n_current > 1 THEN 'tied' ELSE 'missing' END"
    return expected_files.join(file_stats, keys, "left").selectExpr(
        *keys,
        "is_listed",
        "coalesce(n_files, 0) AS n_files",
        "coalesce(n_current, 0) AS n_current",
        "revision",
        "last_landed_at",
        f"{status} AS status",
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per channel, the values that a file's latest revision added, removed or changed.

    Both revisions are compared in a single aggregation by timestamp, so readings are scanned once
    and only those from revised files are shuffled. Duplicates resolve to the maximum value.
    """
    campaign = Campaign(spark, data_dir)
    keys = ["flight_id", "file_type"]
    revisions = get_latest_revisions(campaign.listing, 2).select(
        "file_id", *keys, "age"
    )
    can_broadcast = campaign.archive.fits_broadcast("archive_files")
    readings = long_readings(campaign.archive).filter(HAS_VALUE).drop("flight_id")
    return (
        lookup_join(readings, revisions, ["file_id"], "inner", broadcast=can_broadcast)
        .groupBy(*keys, "name", "ts")
        .agg(
            *aliased_columns(
                new="max(IF(age = 1, value, NULL))", old="max(IF(age = 2, value, NULL))"
            )
        )
        .groupBy(*keys, "name")
        .agg(
            *aliased_columns(
                n_added="count_if(old IS NULL)",
                n_removed="count_if(new IS NULL)",
                n_changed="count_if(new != old)",
                n_same="count_if(new = old)",
                max_abs_change="max(abs(new - old))",
            )
        )
    )
