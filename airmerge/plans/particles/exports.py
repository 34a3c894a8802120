"""Catalog, read and audit the raw particle instrument exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import aliased_columns
from airmerge.instruments.particles import assign_flights
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.sources.archive import Archive
from airmerge.sources.file_tree import FileTree
from airmerge.sources.particle_exports import (
    classify_files,
    read_aerosol_exports,
    read_black_carbon_exports,
    read_size_scans,
)
from airmerge.sources.storage import Location


def particle_file_catalog(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """List the particle exports with the instrument and flight label parsed from each file name."""
    if particle_dir:
        files = FileTree(Location(spark, particle_dir)).files
    else:
        files = Archive(spark, data_dir).table("particle_files")
    return classify_files(files).select("path", "file_name", "instrument", "label")


def aerosol_file_read(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Read all aerosol composition files into one typed table with source file and line."""
    return read_aerosol_exports(Campaign(spark, data_dir, particle_dir).exports)


def black_carbon_file_read(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Read all black carbon files into one typed table with source file and line."""
    return read_black_carbon_exports(Campaign(spark, data_dir, particle_dir).exports)


def size_scan_read(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Read all size scan files into one row per scan, flagging the usable scans."""
    return read_size_scans(Campaign(spark, data_dir, particle_dir).exports)


def flight_relabel_audit(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Count aerosol and black carbon records by file and flight assignment outcome.

    A record is ``kept`` under its label, ``moved`` to another flight, or dropped with the reason
    ``no_time``, ``unknown_label`` or ``on_ground``.
    """
    campaign = Campaign(spark, data_dir, particle_dir)
    readers = (read_aerosol_exports, read_black_carbon_exports)
    records = union_by_name(reader(campaign.exports, ()) for reader in readers)
    outcome_expr = """CASE
        WHEN seconds IS NULL THEN 'no_time'
        WHEN take_off IS NULL THEN 'unknown_label'
        WHEN flight_id IS NULL THEN 'on_ground'
        WHEN flight_id = label THEN 'kept'
        ELSE 'moved'
    END"""
    return (
        assign_flights(records, campaign.manifest, "left")
        .groupBy("path", "label", *aliased_columns(outcome=outcome_expr), "flight_id")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
