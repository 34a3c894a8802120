"""Incremental five-instrument merge, maintained entirely from streaming inputs.

The manifest is not known in advance: a late row can supersede a file, calibrate it, or change a
landing time. Every row is therefore appended to a journal, indexed by file, flight and hour.
After each batch, the index is used to compare each hour's inputs before and after the batch for
the affected flights. Hours that differ are recomputed with the batch job's transformations. Each
batch thus appends only its new rows and reads only the journal rows of the affected flights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.clock import (
    DAY,
    HOUR,
    from_day_seconds,
    overlapping_time_buckets,
)
from airmerge.functions.sql import aliased_columns
from airmerge.instruments import nox
from airmerge.instruments.core import MERGED_CHANNELS, resample_core
from airmerge.instruments.gas import GAS_COLUMNS, calibrate_readings, resample_gas
from airmerge.instruments.manifest import CurrentFiles, Manifest, get_latest_revisions
from airmerge.instruments.particles import resample_particles
from airmerge.operators.execution import materialize
from airmerge.operators.hours import FLIGHT_HOUR, FlightHours
from airmerge.operators.joins import (
    CLOCK_KEYS,
    fits_broadcast,
    build_key_filter,
    merge_instruments,
)
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.session import run_concurrently
from airmerge.sources.output import OutputFolder
from airmerge.sources.particle_exports import (
    AEROSOL_SPECIES,
    BLACK_CARBON_CHANNELS,
    read_aerosol_exports,
    read_black_carbon_exports,
)
from airmerge.sources.schemas import RAW_TABLES
from airmerge.sources.tables import build_replacement_changes
from airmerge.streaming.journal import Journal
from airmerge.streaming.live_table import Inbox, LiveTable

MERGE_INPUTS = (
    "archive_files",
    "wheel_states",
    "core_readings",
    "nox_readings",
    "gas_readings",
    "gas_calibrations",
    "particle_files",
)

_PARTICLE_CHANNELS = AEROSOL_SPECIES + BLACK_CARBON_CHANNELS
_CHANNELS = (
    *(name.lower() for name in MERGED_CHANNELS.fast + MERGED_CHANNELS.slow),
    *(f"{species}_{measure}" for measure in nox.MEASURES for species in nox.SPECIES),
    *GAS_COLUMNS,
    *_PARTICLE_CHANNELS,
)

# Journal table schemas. Hours are numbered from the epoch. ``labels`` lists every hour that a
# particle label's rows have ever been assigned to, and ``stale`` the hours that each batch changed.
_TABLES = {
    **{name: RAW_TABLES[name] for name in MERGE_INPUTS},
    "particle_files": ", ".join(
        [
            "flight_id STRING, ts TIMESTAMP",
            *(f"{name} DOUBLE" for name in ("seconds", *_PARTICLE_CHANNELS)),
        ]
    ),
    "index": (
        "source STRING, file_id BIGINT, flight_id STRING, hour BIGINT, n_rows BIGINT,"
        " first_ts TIMESTAMP, last_ts TIMESTAMP"
    ),
    "labels": "hour BIGINT, label STRING, label_hour BIGINT",
    "stale": "flight_id STRING, hour BIGINT",
}


def _parse_particle_exports(files: DataFrame) -> DataFrame:
    """Parse incoming exports. Their date is not known yet, so ``ts`` is relative to the epoch."""
    readings = union_by_name(
        [read_aerosol_exports(files), read_black_carbon_exports(files)]
    )
    undated = readings.withColumn(
        "ts", from_day_seconds("timestamp_micros(0)", "seconds")
    )
    return undated.selectExpr(
        "label AS flight_id", "ts", "seconds", *_PARTICLE_CHANNELS
    )


def _union_input_streams(inbox: Inbox) -> DataFrame:
    """Union the inputs into one stream, so that a single checkpoint tracks all their offsets."""
    streams = {table: inbox.stream(table) for table in MERGE_INPUTS}
    streams["particle_files"] = _parse_particle_exports(streams["particle_files"])
    return union_by_name(
        df.withColumn("table", F.lit(name)) for name, df in streams.items()
    )


def _build_index_entries(journal: Journal) -> DataFrame:
    """Compute the latest batch's row count and time range per source, file, flight and hour."""
    source_dfs = (
        journal.last(name).withColumn("source", F.lit(name)) for name in MERGE_INPUTS
    )
    return (
        union_by_name(source_dfs)
        .filter("source != 'wheel_states' OR airborne")
        .groupBy(
            "source",
            "file_id",
            "flight_id",
            overlapping_time_buckets("ts", HOUR).alias("hour"),
        )
        .agg(*aliased_columns(n_rows="count(*)", first_ts="min(ts)", last_ts="max(ts)"))
    )


@dataclass(frozen=True)
class _IndexSnapshot:
    """Index ``entries`` for a set of flights, and the file ``listing`` to resolve revisions."""

    entries: DataFrame
    listing: DataFrame

    @classmethod
    def of(cls, journal: Journal, flights: DataFrame) -> _IndexSnapshot:
        """Load the snapshot for ``flights``, using filters that let scans skip other flights."""
        index = journal.table("index")
        listing = journal.table("archive_files")
        flight_entries = build_key_filter(flights, "flight_id")(
            index.filter("source != 'gas_calibrations'")
        )
        file_filter = build_key_filter(flight_entries, "file_id")
        entries = flight_entries.unionByName(
            file_filter(index.filter("source = 'gas_calibrations'"))
        )
        return cls(
            entries, build_key_filter(file_filter(listing), "flight_id")(listing)
        )

    def before(self, batch_id: int) -> _IndexSnapshot:
        """Return the snapshot as it was before the given batch."""
        return _IndexSnapshot(
            *(df.filter(f"batch < {batch_id}") for df in (self.entries, self.listing))
        )

    def files(self) -> DataFrame:
        """Return the latest revision of each file."""
        return get_latest_revisions(self.listing, 1).drop("age")

    def current(self) -> DataFrame:
        """Return entries for current files and for particle exports, which have no revisions."""
        file_entries = self.entries.join(self.files(), "file_id", "semi")
        return materialize(
            file_entries.unionByName(self.entries.filter("source = 'particle_files'"))
        )


def _airborne_intervals(entries: DataFrame) -> DataFrame:
    by_flight = entries.filter("source = 'wheel_states'").groupBy("flight_id")
    return by_flight.agg(
        *aliased_columns(start_ts="min(first_ts)", end_ts="max(last_ts)")
    )


def _hourly_contributions(entries: DataFrame) -> DataFrame:
    """Compute what the current index entries contribute to each hour of the merge.

    Entries are append-only, so an hour whose contribution totals are unchanged has unchanged
    values. A particle label only determines the date, so its contributions have no flight ID.
    """
    with_intervals = entries.join(_airborne_intervals(entries), "flight_id")
    clipped_bounds = {
        "start_ts": F.expr(f"greatest(start_ts, timestamp_seconds(hour * {HOUR}))"),
        "end_ts": F.expr(f"least(end_ts, timestamp_seconds((hour + 1) * {HOUR}))"),
    }
    airborne = with_intervals.filter(
        "source IN ('core_readings', 'nox_readings')"
    ).withColumns(clipped_bounds)
    calibrations = (
        entries.filter("source = 'gas_calibrations'")
        .groupBy("file_id")
        .agg(*aliased_columns(n_calibrations="sum(n_rows)"))
    )
    gas = entries.filter("source = 'gas_readings'").join(
        calibrations, "file_id", "left"
    )
    epoch_hour = (
        overlapping_time_buckets("start_ts", DAY) * (DAY // HOUR) + F.col("hour")
    ).alias("hour")
    particles = with_intervals.filter("source = 'particle_files'").select(
        epoch_hour, "n_rows", *aliased_columns(label="flight_id", label_hour="hour")
    )
    contributions = union_by_name(
        [airborne.filter("start_ts <= end_ts"), gas, particles]
    )
    return contributions.filter("hour IS NOT NULL").drop("batch", "first_ts", "last_ts")


def _find_affected_flights(journal: Journal) -> DataFrame:
    """Find the latest batch's flights, and those whose files it calibrated or may supersede."""
    related_files = build_key_filter(journal.last("archive_files"), "flight_id")(
        journal.table("archive_files")
    )
    file_filter = build_key_filter(
        union_by_name([related_files, journal.last("gas_calibrations")]), "file_id"
    )
    return journal.last("index").unionByName(file_filter(journal.table("index")))


def _append_and_index_batch(journal: Journal, batch_df: DataFrame) -> None:
    """Append a batch to the journal, with its index entries and the ``stale`` hours it changed."""
    journal.save_stacked(batch_df)
    journal.save("index", _build_index_entries(journal))
    snapshot = _IndexSnapshot.of(journal, _find_affected_flights(journal))
    current, previous = run_concurrently(
        journal.spark, [snapshot.current, snapshot.before(journal.batch).current]
    )
    signed_counts = _hourly_contributions(current).unionByName(
        _hourly_contributions(previous).withColumn("n_rows", F.expr("-n_rows"))
    )
    deltas = signed_counts.groupBy(*signed_counts.drop("n_rows").columns).agg(
        *aliased_columns(gain="sum(n_rows)")
    )
    changed = materialize(deltas.filter("gain != 0"))

    particle_changes = changed.filter("label IS NOT NULL")
    core_entries = build_key_filter(particle_changes, "hour")(
        journal.table("index").filter("source = 'core_readings'")
    )
    stale_hours = (
        union_by_name([changed, core_entries]).select(FLIGHT_HOUR).dropna().distinct()
    )
    write_tasks = [
        lambda: journal.save(
            "labels", particle_changes.select("hour", "label", "label_hour")
        ),
        lambda: journal.save("stale", stale_hours),
    ]
    run_concurrently(journal.spark, write_tasks)


def _build_manifest(journal: Journal, flights: DataFrame) -> Manifest:
    snapshot = _IndexSnapshot.of(journal, flights)
    files = materialize(snapshot.files())
    return Manifest(
        CurrentFiles(files, fits_broadcast(files)),
        _airborne_intervals(snapshot.current()),
    )


def _merge_stale_hours(journal: Journal, target_df: DataFrame) -> DataFrame:
    """Recompute the stale hours and return the changes that replace their rows in ``target_df``."""
    stale_hours = journal.last("stale").drop("batch")
    stale_labels = build_key_filter(stale_hours, "hour")(journal.table("labels"))
    label_hours = stale_labels.selectExpr(
        "label AS flight_id", "label_hour AS hour"
    ).distinct()
    lookups = [
        lambda: _build_manifest(journal, stale_hours.unionByName(label_hours)),
        lambda: FlightHours(stale_hours).keep,
        lambda: FlightHours(label_hours).keep(journal.table("particle_files")),
    ]
    manifest, stale_hour_filter, particles = run_concurrently(journal.spark, lookups)

    def read_airborne(source: str) -> DataFrame:
        return manifest.airborne(stale_hour_filter(journal.table(source)))

    gas = stale_hour_filter(journal.table("gas_readings"))
    calibrations = build_key_filter(manifest.files.rows, "file_id")(
        journal.table("gas_calibrations")
    )
    particles = particles.selectExpr(
        "flight_id AS label", "seconds", *_PARTICLE_CHANNELS
    )
    merged = merge_instruments(
        resample_core(read_airborne("core_readings")),
        nox.resample_nox(nox.get_screened_ticks(read_airborne("nox_readings"))),
        resample_gas(calibrate_readings(gas, calibrations, manifest.files)),
        resample_particles(particles, manifest, _PARTICLE_CHANNELS),
    )
    return build_replacement_changes(stale_hour_filter(target_df), merged, CLOCK_KEYS)


def open_journal(output: OutputFolder) -> Journal:
    """Open the live merge's journal as of its last recorded batch."""
    return Journal(
        output.files("live_merge_journal"), _TABLES, ("flight_id", "hour", "ts")
    )


def live_merge(campaign: Campaign, inbox: Inbox, output: OutputFolder) -> LiveTable:
    """Maintain the campaign's merged table as readings and manifest rows arrive in any order."""

    def build_changes(batch_df: DataFrame, table: LiveTable) -> DataFrame:
        journal = open_journal(output)
        journal.record(
            table.saved.note(), lambda: _append_and_index_batch(journal, batch_df)
        )
        return _merge_stale_hours(journal, table.read())

    schema = ", ".join(
        ["flight_id STRING, ts TIMESTAMP", *(f"{name} DOUBLE" for name in _CHANNELS)]
    )
    return LiveTable(
        output,
        "live_merge",
        _union_input_streams(inbox),
        CLOCK_KEYS,
        build_changes,
        schema,
    )
