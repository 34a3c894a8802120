"""Air canister samples, collected in flight and analysed for organic compounds in a laboratory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airmerge.operators.intervals import average_over_intervals
from airmerge.operators.reshape import unpivot_compound
from airmerge.sources.schemas import lab_species

FILL_TIME_COLUMNS = ("start_sample_date_time", "stop_sample_date_time")

# Fills take about 30 seconds. Wider buckets prevent an interval with a mistyped date from
# exploding into millions of buckets.
FILL_BUCKET_SECONDS = 600

CANISTER_COLUMNS = (
    "sample_id",
    "flight_id",
    "swas_case",
    "swas_bottle",
    *FILL_TIME_COLUMNS,
    "gc_date_time",
    "comments",
)

# Merged channels averaged over each fill interval: position, ambient state and air composition.
STATE_CHANNELS = (
    "lat_gin",
    "lon_gin",
    "alt_gin",
    "ps_rvsm",
    "ps_rvsm_flag",
    "tat_nd_r",
    "tat_nd_r_flag",
)
TRACER_CHANNELS = (
    "o3_teco",
    "no_mr",
    "no2_mr",
    "co2_drymole",
    "ch4_drymole",
    "chl",
    "nh4",
    "no3",
    "org",
    "so4",
    "mass_bc_ugm3",
    "n_bc",
)


def get_compound_columns(canisters_df: DataFrame) -> list[str]:
    """Return the laboratory species columns in the output of :func:`merge_canisters`."""
    excluded_columns = {*CANISTER_COLUMNS, *STATE_CHANNELS, *TRACER_CHANNELS}
    return [name for name in canisters_df.columns if name not in excluded_columns]


def unpivot_lab_columns(samples_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot each sample to one row per species, with ``value``, ``uncertainty`` and ``flag``."""
    measures = {
        "value": "nanvl(`{0}_ppb_v`, NULL)",
        "uncertainty": "nanvl(`{0}_uncertainty_ppb_v`, NULL)",
        "flag": "`{0}_flag`",
    }
    return unpivot_compound(
        samples_df, id_columns, "species", lab_species(samples_df.columns), measures
    )


def select_valid_values(samples_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Select ``id_columns`` and one value column per species, null unless its flag is 0 (good)."""
    value_exprs = (
        f"IF(`{species}_flag` = 0, nanvl(`{species}_ppb_v`, NULL), NULL) AS `{species}`"
        for species in lab_species(samples_df.columns)
    )
    return samples_df.selectExpr(*id_columns, *value_exprs)


def merge_canisters(samples_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Join samples with any species flagged good to the channel means over their fill interval.

    A bucket is included if it starts within the interval. The manually entered flight ID is
    unreliable, so buckets are joined on time only. Channels missing from ``merged_df`` are skipped.
    """
    has_good_flag = " OR ".join(
        f"`{species}_flag` = 0" for species in lab_species(samples_df.columns)
    )
    valid_df = samples_df.filter(has_good_flag).selectExpr(
        "*", "lower(flight) AS flight_id"
    )
    canisters_df = select_valid_values(valid_df, CANISTER_COLUMNS)
    channels = [
        name for name in STATE_CHANNELS + TRACER_CHANNELS if name in merged_df.columns
    ]
    averaged_df = average_over_intervals(
        canisters_df, merged_df, FILL_TIME_COLUMNS, FILL_BUCKET_SECONDS, channels
    )
    return averaged_df.selectExpr(
        *(f"`{name}`" for name in [*canisters_df.columns, *channels])
    )
