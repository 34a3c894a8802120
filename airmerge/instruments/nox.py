"""NO and NO2, each as a mixing ratio ``mr``, an uncertainty ``u`` and a detection limit ``lod``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmerge.functions.atmosphere import flag_below_lod
from airmerge.functions.clock import BUCKET_SECONDS
from airmerge.functions.numeric import mask_outside
from airmerge.functions.sql import literals, index_of
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.resample import resample, uncertainty_aggregates
from airmerge.operators.reshape import unpivot_compound

SPECIES = ("no", "no2")
MEASURES = ("mr", "u", "lod")
STATISTICS = (*MEASURES, "flag")
SERIES_KEYS = ("flight_id", "species")

TICK_SECONDS = 0.1
SPIKE_LIMIT_PPTV = 1e6

# Quality flags. Anything higher is invalid.
GOOD, REDUCED, SUSPECT = 0, 1, 2


def channel_names(
    species: Sequence[str] = SPECIES, statistics: Sequence[str] = STATISTICS
) -> list[str]:
    """Return the raw channel names, such as ``no2_mr``."""
    return [f"{gas}_{statistic}" for gas in species for statistic in statistics]


def quality_predicate(max_flag: int = SUSPECT) -> str:
    """Return a SQL predicate for ticks of acceptable quality. A null flag counts as suspect."""
    return f"coalesce(flag, {SUSPECT}) <= {max_flag}"


def _despiked_mixing_ratio() -> Column:
    return mask_outside("mr", -SPIKE_LIMIT_PPTV, SPIKE_LIMIT_PPTV).alias("mr")


def mask_spikes(ticks: DataFrame) -> DataFrame:
    """Set physically impossible ``mr`` values to null, keeping the originals in ``mr_raw``."""
    mr_raw = F.expr("mr AS mr_raw")
    return ticks.select(
        *CLOCK_KEYS, "species", mr_raw, _despiked_mixing_ratio(), "u", "lod", "flag"
    )


def aggregate_to_ticks(
    readings: DataFrame,
    species: Sequence[str] = SPECIES,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = ("flight_id",),
) -> DataFrame:
    """Compute the means of ``measures`` and the worst ``flag`` per key, tick and species.

    Species are pivoted into one row, which halves the shuffle. Channel names are first encoded as
    integers, so the string comparison runs once per reading rather than once per aggregate.
    """
    statistics = [*measures, "flag"]
    channels = channel_names(species, statistics)
    encoded = readings.filter(f"name IN ({literals(channels)})").selectExpr(
        *keys,
        "ts",
        f"{index_of('name', channels)} AS _channel",
        "nanvl(value, NULL) AS value",
    )
    aggregates = {
        name: f"{'max' if name.endswith('flag') else 'avg'}(value) FILTER (WHERE _channel = {i})"
        for i, name in enumerate(channels)
    }
    for i, gas in enumerate(species):
        aggregates[f"{gas}_seen"] = f"bool_or(_channel DIV {len(statistics)} = {i})"
    wide = resample(encoded, keys, TICK_SECONDS, **aggregates)
    columns = {name: f"{{0}}_{name}" for name in [*statistics, "seen"]}
    return unpivot_compound(wide, [*keys, "ts"], "species", species, columns).filter(
        "seen"
    )


def get_screened_ticks(readings: DataFrame, max_flag: int = SUSPECT) -> DataFrame:
    """Average readings to 0.1 s ticks, drop those of poor quality and mask spikes."""
    return mask_spikes(aggregate_to_ticks(readings).filter(quality_predicate(max_flag)))


def get_valid_mixing_ratios(
    readings: DataFrame, species: Sequence[str] = SPECIES
) -> DataFrame:
    """Return the non-null ``mr`` of :func:`get_screened_ticks`, reading only half the channels."""
    ticks = aggregate_to_ticks(readings, species, ["mr"]).filter(quality_predicate())
    return ticks.select(*CLOCK_KEYS, "species", _despiked_mixing_ratio()).filter(
        "mr IS NOT NULL"
    )


def resample_nox(ticks: DataFrame, seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Aggregate ticks per flight and time bucket into columns like ``no_mr`` and ``no2_lod``."""
    aggregates = {
        f"{species}_{measure}": uncertainty_aggregates(f"species = '{species}'")[
            measure
        ]
        for measure in MEASURES
        for species in SPECIES
    }
    return resample(ticks, ["flight_id"], seconds, **aggregates)


def unpivot_species(buckets: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the output of :func:`resample_nox` to one row per species."""
    measures = {measure: f"{{0}}_{measure}" for measure in MEASURES}
    return unpivot_compound(buckets, id_columns, "species", SPECIES, measures)


def with_detection_columns(measurements: DataFrame) -> DataFrame:
    """Add the error bounds ``mr_low`` and ``mr_high``, and the ``below_lod`` flag."""
    with_bounds = measurements.selectExpr("*", "mr - u AS mr_low", "mr + u AS mr_high")
    return with_bounds.withColumn("below_lod", flag_below_lod())
