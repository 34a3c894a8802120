"""Base tables shared by most jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airmerge.instruments.core import get_full_rate_positions, resample_core
from airmerge.instruments.gas import calibrate_readings, resample_gas
from airmerge.instruments.lab import merge_canisters
from airmerge.instruments.manifest import CurrentFiles, Manifest
from airmerge.instruments.nox import (
    resample_nox,
    get_screened_ticks,
    get_valid_mixing_ratios,
)
from airmerge.instruments.particles import resample_particles
from airmerge.instruments.sizes import filter_valid_scans
from airmerge.instruments.track import with_altitude_features, drop_test_flights
from airmerge.operators.execution import repartition_across_cores
from airmerge.operators.hours import FlightHours
from airmerge.operators.joins import merge_instruments
from airmerge.operators.regions import build_polygons
from airmerge.operators.segments import Segments, prefilter_by_segments
from airmerge.sources.archive import Archive, table_fingerprint
from airmerge.sources.file_tree import FileTree
from airmerge.sources.lab_exports import read_lab_folder
from airmerge.sources.particle_exports import (
    AEROSOL_SPECIES,
    BLACK_CARBON_CHANNELS,
    Exports,
    read_aerosol_exports,
    read_black_carbon_exports,
    read_size_scans,
)
from airmerge.sources.storage import Location
from airmerge.sources.text_tree import TextTree


class Campaign:
    """Query plans for the derived tables of one archive, each built on first access.

    The manifest is computed eagerly on access; all other tables stay lazy. ``particle_dir`` and
    ``lab_dir`` are directory trees of text exports that override the archive's
    ``particle_files`` and ``lab_samples`` tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        particle_dir: str | None = None,
        lab_dir: str | None = None,
    ):
        self.spark = spark
        self.archive = Archive(spark, data_dir)
        self.particle_dir = particle_dir
        self.lab_dir = lab_dir
        self.given: dict[str, object] = {}

    def using(self, **tables) -> Campaign:
        """Return a new campaign with the given tables overridden, e.g. by saved stage outputs."""
        campaign = Campaign(
            self.spark, self.archive.folder.path, self.particle_dir, self.lab_dir
        )
        campaign.given = {**self.given, **tables}
        for name, table in campaign.given.items():
            if not isinstance(getattr(Campaign, name, None), cached_property):
                raise AttributeError(f"a campaign has no table {name!r}")
            setattr(campaign, name, table)
        return campaign

    def during(self, hours: FlightHours) -> Campaign:
        """Return a campaign whose merge inputs and output are restricted to the given hours."""
        particles = {
            name: hours.keep(getattr(self, name))
            for name in ("aerosol", "black_carbon")
        }
        return self.using(hours=hours, manifest=self.manifest, **particles)

    def export_folder(self, table: str) -> str | None:
        """Return the text export directory that overrides a raw table, if any."""
        return {"particle_files": self.particle_dir, "lab_samples": self.lab_dir}.get(
            table
        )

    def fingerprint(self, table: str) -> dict:
        """Fingerprint a raw table's files to detect additions, deletions and modifications."""
        if export_dir := self.export_folder(table):
            return FileTree(Location(self.spark, export_dir)).fingerprint()
        return table_fingerprint(self.archive.location(table))

    @cached_property
    def listing(self) -> DataFrame:
        """All ingested archive files."""
        return self.archive.table("archive_files")

    @cached_property
    def files(self) -> CurrentFiles:
        """The files not superseded by a later revision."""
        if "manifest" in self.given:
            return self.manifest.files
        return CurrentFiles.of(
            self.listing, self.archive.fits_broadcast("archive_files")
        )

    @cached_property
    def manifest(self) -> Manifest:
        """The current files and each flight's airborne interval."""
        return Manifest.of(self.files, self.archive.table("wheel_states"))

    @cached_property
    def hours(self) -> FlightHours | None:
        """The optional flight-hour filter applied to readings; see :meth:`during`."""
        return None

    def readings(self, table: str) -> DataFrame:
        """Load a table's readings, including superseded ones."""
        df = self.archive.table(table)
        return self.hours.keep(df) if self.hours else df

    def airborne(self, table: str) -> DataFrame:
        """Load a table's current, airborne readings."""
        return self.manifest.airborne(self.readings(table))

    @cached_property
    def core(self) -> DataFrame:
        """The aircraft's core channels resampled to 10 s."""
        return resample_core(self.airborne("core_readings"))

    @cached_property
    def fixes(self) -> DataFrame:
        """The aircraft's position at full rate."""
        return get_full_rate_positions(self.airborne("core_readings"))

    @cached_property
    def ticks(self) -> DataFrame:
        """NO and NO2 at 0.1 s resolution."""
        return get_screened_ticks(self.airborne("nox_readings"))

    def ticks_near(self, segments: Segments) -> DataFrame:
        """Return ticks prefiltered to a superset of the time buckets that overlap the segments."""
        return get_screened_ticks(
            prefilter_by_segments(self.airborne("nox_readings"), segments)
        )

    @cached_property
    def mixing_ratios(self) -> DataFrame:
        """Only the valid NO and NO2 mixing ratios, at full rate."""
        return get_valid_mixing_ratios(self.airborne("nox_readings"))

    @cached_property
    def nox(self) -> DataFrame:
        """NO and NO2 resampled to 10 s."""
        return resample_nox(self.ticks)

    @cached_property
    def gas_readings(self) -> DataFrame:
        """Calibrated CO2 and CH4 at full rate."""
        calibrations = self.archive.table("gas_calibrations")
        return calibrate_readings(
            self.readings("gas_readings"), calibrations, self.files
        )

    @cached_property
    def gas(self) -> DataFrame:
        """CO2 and CH4 resampled to 10 s."""
        return resample_gas(self.gas_readings)

    @cached_property
    def exports(self) -> Exports:
        """The particle instruments' export files."""
        if self.particle_dir:
            return TextTree(FileTree(Location(self.spark, self.particle_dir)))
        files = self.archive.table("particle_files")
        # Repartition small tables: text compresses well, so even one or two splits are slow to parse.
        return (
            repartition_across_cores(files, "path")
            if self.archive.is_small("particle_files")
            else files
        )

    @cached_property
    def aerosol(self) -> DataFrame:
        """Aerosol composition resampled to 10 s."""
        return resample_particles(
            read_aerosol_exports(self.exports), self.manifest, AEROSOL_SPECIES
        )

    @cached_property
    def black_carbon(self) -> DataFrame:
        """Black carbon resampled to 10 s."""
        readings = read_black_carbon_exports(self.exports)
        return resample_particles(readings, self.manifest, BLACK_CARBON_CHANNELS)

    @cached_property
    def scans(self) -> DataFrame:
        """The valid particle size scans."""
        return filter_valid_scans(read_size_scans(self.exports))

    @cached_property
    def merged(self) -> DataFrame:
        """All five instruments joined on the aircraft's 10 s time grid."""
        return merge_instruments(
            self.core, self.nox, self.gas, self.aerosol, self.black_carbon
        )

    @cached_property
    def lab(self) -> DataFrame:
        """The lab sample records."""
        if self.lab_dir:
            return read_lab_folder(self.spark, self.lab_dir)
        return self.archive.table("lab_samples")

    @cached_property
    def canisters(self) -> DataFrame:
        """Valid lab values joined with the conditions during each canister fill."""
        return merge_canisters(self.lab, self.merged)

    @cached_property
    def regions(self) -> DataFrame:
        """The study region polygons."""
        return build_polygons(self.archive.table("region_vertices"))

    def reported(self, df: DataFrame) -> DataFrame:
        """Filter out rows from test flights."""
        flight_list = self.archive.table("flight_list")
        return drop_test_flights(
            df, flight_list, self.archive.fits_broadcast("flight_list")
        )

    def track(self, spine: DataFrame, *instruments: DataFrame) -> DataFrame:
        """Join 10 s tables and prepare them for reporting. Pass only the instruments you need."""
        return with_altitude_features(
            self.reported(merge_instruments(spine, *instruments))
        )
