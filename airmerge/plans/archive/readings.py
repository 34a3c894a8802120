"""Data quality checks for the raw aircraft and NOx readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.functions.clock import seconds_between, overlapping_time_buckets
from airmerge.functions.sql import literal, literals, aliased_columns
from airmerge.instruments.manifest import Manifest
from airmerge.instruments.nox import SPIKE_LIMIT_PPTV, channel_names
from airmerge.operators.joins import lookup_join
from airmerge.operators.ordered import with_lag_lead
from airmerge.operators.resample import resample
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.session import get_task_count
from airmerge.sources.archive import Archive
from airmerge.sources.flight_groups import FLIGHT_GROUP, flight_group, with_flight_group
from airmerge.sources.output import OutputFolder

LONG_TABLES = ("core_readings", "nox_readings")
CHANNEL_KEYS = ("source", "flight_id", "name")
HAS_VALUE = "value IS NOT NULL AND NOT isnan(value)"

_DUPLICATES_PER_BLOCK = 10_000

# A (flight, minute) with more than CROWDED_MINUTE_ROWS readings may be skewed by duplicates. If
# there are more than MAX_CROWDED_MINUTES of these, every minute is treated as skewed.
CROWDED_MINUTE_ROWS = 200_000
MAX_CROWDED_MINUTES = 2000

# Target row count per sort task. Readings compress too well for tasks to be sized by bytes.
SORTED_ROWS_PER_TASK = 500_000

DROPOUT_SECONDS = 10
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


def long_readings(archive: Archive) -> DataFrame:
    """Union the long-format tables, recording each row's table name in ``source``."""
    tables = (
        archive.table(name).selectExpr("*", f"'{name}' AS source")
        for name in LONG_TABLES
    )
    return union_by_name(tables)


def _with_manifest(readings: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``_current`` and the flight's interval, shuffling the readings at most once."""
    current_files = manifest.files.rows.selectExpr("file_id", "true AS _current")
    if manifest.files.is_small:
        flagged = lookup_join(readings, current_files, ["file_id"], broadcast=True)
        return manifest.with_interval(flagged, "left")
    join_key = "struct(file_id, flight_id) AS _pair"
    lookup = (
        readings.select("file_id", "flight_id")
        .distinct()
        .join(current_files, "file_id", "left")
        .join(manifest.flights, "flight_id", "left")
        .selectExpr(join_key, "_current", "start_ts", "end_ts")
    )
    return lookup_join(readings.selectExpr("*", join_key), lookup, ["_pair"])


def _with_rejection_reason(readings: DataFrame, manifest: Manifest) -> DataFrame:
    reason = f"""CASE
        WHEN _current IS NULL THEN 'superseded'
        WHEN start_ts IS NULL OR ts < start_ts OR ts > end_ts THEN 'not_airborne'
        WHEN NOT ({HAS_VALUE}) THEN 'missing'
        WHEN source = 'nox_readings' AND name IN ({literals(channel_names(statistics=["mr"]))})
            AND abs(value) > {literal(SPIKE_LIMIT_PPTV)} THEN 'spike'
    END"""
    return _with_manifest(readings, manifest).selectExpr(
        *readings.columns, f"{reason} AS _fault"
    )


def _skewed_minute_condition(readings: DataFrame) -> Column | None:
    """Return a predicate for minutes that are skewed in any flight, or ``None`` if there are none."""
    minute = F.coalesce(overlapping_time_buckets("ts", 60), F.lit(0))
    row_counts = readings.groupBy("flight_id", minute.alias("minute")).count()
    skewed = row_counts.filter(f"count > {CROWDED_MINUTE_ROWS}").head(
        MAX_CROWDED_MINUTES + 1
    )
    if len(skewed) > MAX_CROWDED_MINUTES:
        return F.lit(True)
    return minute.isin([row.minute for row in skewed]) if skewed else None


def _with_validation_result(
    readings: DataFrame, manifest: Manifest, n_partitions: int
) -> DataFrame:
    """Add ``_fault`` and ``_accepted``, accepting only the first occurrence of each valid reading."""
    # Valid readings sort before their invalid duplicates. Putting ts first resolves most sort
    # comparisons on the first key.
    window = "OVER (PARTITION BY ts, flight_id, source ORDER BY name, value, _fault, file_id)"
    is_duplicate = " AND ".join(
        f"{name} <=> lag({name}) {window}" for name in ("name", "value")
    )
    partitioned = _with_rejection_reason(readings, manifest).repartitionByRange(
        n_partitions, "flight_id", "ts"
    )
    return partitioned.selectExpr(
        "*", f"_fault IS NULL AND NOT ({is_duplicate}) AS _accepted"
    )


def _validate_preaggregated(
    readings: DataFrame, manifest: Manifest, n_partitions: int
) -> DataFrame:
    """Pre-aggregate identical rows map-side, validate them once, then explode to the original count."""
    outcomes = (
        "stack(2, 'accepted', bigint(_accepted),"
        " coalesce(_fault, 'repeat'), count - bigint(_accepted))"
    )
    return (
        _with_validation_result(
            readings.groupBy(*readings.columns).count(), manifest, n_partitions
        )
        .selectExpr(*readings.columns, f"{outcomes} AS (outcome, copies)")
        .filter("copies > 0")
        .selectExpr(
            "*", f"explode(sequence(copies, 1, -{_DUPLICATES_PER_BLOCK})) AS _left"
        )
        .selectExpr("*", f"explode(sequence(1, least(_left, {_DUPLICATES_PER_BLOCK})))")
        .select(*readings.columns, "outcome")
    )


def validate_readings(readings: DataFrame, manifest: Manifest) -> DataFrame:
    """Add an ``outcome`` to every reading: its first rejection reason, or ``accepted``.

    The reasons are ``superseded``, ``not_airborne``, ``missing``, ``spike`` and ``repeat``. Among
    valid readings that differ only by file, the one with the lowest ``file_id`` is accepted.

    Duplicates are detected in one distributed sort by flight and time, which is also the write
    order. A sort cannot split identical rows across partitions, so skewed minutes are
    pre-aggregated. For other minutes, that would add a shuffle while barely reducing the row count.
    """
    n_partitions = max(
        get_task_count(readings.sparkSession), readings.count() // SORTED_ROWS_PER_TASK
    )

    def validate_rows(df: DataFrame) -> DataFrame:
        outcome = "IF(_accepted, 'accepted', coalesce(_fault, 'repeat')) AS outcome"
        return _with_validation_result(df, manifest, n_partitions).selectExpr(
            *df.columns, outcome
        )

    is_skewed = _skewed_minute_condition(readings)
    if is_skewed is None:
        return validate_rows(readings)
    validated_skewed = _validate_preaggregated(
        readings.filter(is_skewed), manifest, n_partitions
    )
    return validate_rows(readings.filter(~is_skewed)).unionByName(validated_skewed)


def _with_flight_group(readings: DataFrame, manifest: Manifest) -> DataFrame:
    """Add the flight group, preferring a broadcast lookup as it is cheaper than computing per row."""
    if not manifest.files.is_small:
        return with_flight_group(readings)
    groups = with_flight_group(manifest.files.rows.select("flight_id").distinct())
    joined = lookup_join(readings, groups, ["flight_id"], broadcast=True)
    group_expr = f"coalesce({FLIGHT_GROUP}, {flight_group()}) AS {FLIGHT_GROUP}"
    return joined.selectExpr(*readings.columns, group_expr)


def readings_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the raw readings as accepted or quarantined, and count them per channel and outcome.

    The ``validated_readings`` table is partitioned by ``status`` and flight group. It has one row
    per reading, with its ``outcome``, and the counts are computed from it.
    """
    campaign = Campaign(spark, data_dir)
    campaign.archive.check(LONG_TABLES)
    validated = validate_readings(
        long_readings(campaign.archive), campaign.manifest
    ).selectExpr("*", "IF(outcome = 'accepted', 'accepted', 'quarantined') AS status")
    table = OutputFolder(spark, output_dir).table("validated_readings")
    return (
        table.replace(
            _with_flight_group(validated, campaign.manifest),
            partition_by=["status", FLIGHT_GROUP],
        )
        .groupBy(*CHANNEL_KEYS, "outcome")
        .agg(*aliased_columns(n_rows="count(*)", first_ts="min(ts)", last_ts="max(ts)"))
    )


def find_dropouts(
    airborne: DataFrame, min_seconds: float = DROPOUT_SECONDS
) -> DataFrame:
    """Find in-flight gaps longer than ``min_seconds`` during which a channel has no value.

    No such gap fits inside a bucket of that length, so readings are first pre-aggregated map-side
    to each bucket's first and last timestamp. A null or NaN reading only shows that its channel
    exists; its timestamp is set to take-off, which is already a gap boundary.
    """
    series_keys = [*CHANNEL_KEYS, "start_ts", "end_ts"]
    timestamps = airborne.selectExpr(
        *series_keys, f"IF({HAS_VALUE}, ts, start_ts) AS ts"
    )
    buckets = resample(
        timestamps, series_keys, min_seconds, first_ts="min(ts)", last_ts="max(ts)"
    )
    gaps = (
        "stack(2, coalesce(_previous, start_ts), first_ts,"
        " last_ts, IF(_next IS NULL, end_ts, NULL)) AS (gap_start, gap_end)"
    )
    return (
        with_lag_lead(
            buckets, CHANNEL_KEYS, {"_previous": ("last_ts", -1), "_next": ("ts", 1)}
        )
        .selectExpr(*CHANNEL_KEYS, gaps)
        .withColumn("gap_s", seconds_between("gap_start", "gap_end"))
        .filter(f"gap_s > {literal(min_seconds)}")
    )


def channel_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps longer than 10 s in each raw channel, including those at take-off and landing."""
    campaign = Campaign(spark, data_dir)
    return find_dropouts(campaign.manifest.airborne(long_readings(campaign.archive)))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles for each raw channel in the current files, with rank error within 0.001.

    Ground readings and spikes are included, since the goal is to profile the raw file contents.
    Only a small sketch per channel and task is shuffled.
    """
    campaign = Campaign(spark, data_dir)
    probabilities = literals(percentile / 100 for percentile in PERCENTILES)
    quantiles = f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})"
    pairs = f"arrays_zip(array({literals(PERCENTILES)}), _values)"
    return (
        campaign.files.keep(long_readings(campaign.archive).filter(HAS_VALUE))
        .groupBy("source", "name")
        .agg(*aliased_columns(n_values="count(*)", _values=quantiles))
        .selectExpr("*", f"inline({pairs}) AS (percentile, value)")
        .select("source", "name", "percentile", "n_values", "value")
    )
