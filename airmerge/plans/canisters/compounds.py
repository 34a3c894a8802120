"""Organic compounds in the canisters: sampling locations, composition and tracer correlations."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.atmosphere import tag_variables
from airmerge.functions.numeric import correlation, is_non_constant
from airmerge.functions.sql import literal, aliased_columns, quoted
from airmerge.instruments.lab import (
    FILL_TIME_COLUMNS,
    STATE_CHANNELS,
    TRACER_CHANNELS,
    get_compound_columns,
    merge_canisters,
)
from airmerge.operators.ordered import with_row_number
from airmerge.operators.regions import join_regions
from airmerge.operators.reshape import select_columns, to_long, unpivot_compound
from airmerge.plans.campaign import Campaign
from airmerge.sources.tables import literal_table

# Tracers of stratospheric air (ozone, methane) and of smoke (CO2, organics, black carbon).
CORRELATED_TRACERS = ("o3_teco", "co2_drymole", "ch4_drymole", "org", "mass_bc_ugm3")

# Label template for a canister's map marker.
MARKER_TEXT = "Region: %s<br>Bottle Index: %s<br>SWAS Case: %s<br>SWAS Bottle: %s"


def number_bottles(canisters: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region`` (default ``other``) and a ``bottle_index`` per flight and region.

    Bottles are numbered by fill time. All fill conditions except position are dropped.
    """
    unused_columns = {*STATE_CHANNELS, *TRACER_CHANNELS, "comments"} - {
        "lon_gin",
        "lat_gin",
    }
    projected = select_columns(canisters, without=sorted(unused_columns))
    with_region = join_regions(projected, regions, "lon_gin", "lat_gin").fillna(
        {"region": "other"}
    )
    order_by = [FILL_TIME_COLUMNS[0], "swas_case", "swas_bottle", "sample_id"]
    return with_row_number(
        with_region, ["flight_id", "region"], order_by, "bottle_index"
    )


def locate_bottles(canisters: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the position and map marker label of each numbered bottle."""
    label_args = "region, bottle_index, coalesce(swas_case, 'NA'), coalesce(string(swas_bottle), 'NA')"
    return number_bottles(canisters, regions).selectExpr(
        "sample_id",
        "region",
        "flight_id",
        "bottle_index",
        "swas_case",
        "swas_bottle",
        "lon_gin",
        "lat_gin",
        f"format_string({literal(MARKER_TEXT)}, {label_args}) AS label",
    )


def stack_compounds(canisters: DataFrame, regions: DataFrame) -> DataFrame:
    """Unpivot each numbered bottle's compounds into stacked bar segments, ordered by name.

    Cumulative sums are computed across the columns of each row, so no window function is needed.
    """
    segments, cumulative_sum = [], "0D"
    for name in sorted(get_compound_columns(canisters)):
        segments.append(f"{literal(name)}, {quoted(name)}, {cumulative_sum}")
        cumulative_sum = f"{cumulative_sum} + coalesce({quoted(name)}, 0D)"
    stack_expr = (
        f"stack({len(segments)}, {', '.join(segments)}) AS (species, value, stack_low)"
    )
    return (
        number_bottles(canisters, regions)
        .selectExpr("*", f"{cumulative_sum} AS total", stack_expr)
        .filter("value IS NOT NULL")
        .selectExpr(
            "sample_id",
            "region",
            "species",
            "flight_id",
            "bottle_index",
            "value",
            "stack_low",
            "stack_low + value AS stack_high",
            "total",
        )
    )


def canister_locations(
    spark: SparkSession, data_dir: str, lab_dir: str | None = None
) -> DataFrame:
    """Assign canisters to study regions and number the bottles per flight and region."""
    campaign = Campaign(spark, data_dir, lab_dir=lab_dir)
    return locate_bottles(
        merge_canisters(campaign.lab, campaign.core), campaign.regions
    )


def canister_composition(
    spark: SparkSession, data_dir: str, lab_dir: str | None = None
) -> DataFrame:
    """Return each numbered bottle's composition as stacked bar segments."""
    campaign = Campaign(spark, data_dir, lab_dir=lab_dir)
    return stack_compounds(
        merge_canisters(campaign.lab, campaign.core), campaign.regions
    )


def canister_variables(
    spark: SparkSession,
    data_dir: str,
    particle_dir: str | None = None,
    lab_dir: str | None = None,
) -> DataFrame:
    """Return each canister's compounds and in-flight tracers in long format, tagged by ``kind``."""
    canisters = Campaign(spark, data_dir, particle_dir, lab_dir).canisters
    compounds = get_compound_columns(canisters)
    id_columns = ["sample_id", "flight_id", "alt_gin"]
    kind = tag_variables("name", compounds).alias("kind")
    variables = to_long(canisters, id_columns, [*compounds, *TRACER_CHANNELS])
    return variables.select("sample_id", "name", "flight_id", "alt_gin", kind, "value")


def correlate_with_tracers(canisters: DataFrame) -> DataFrame:
    """Regress each compound on each tracer, using the canisters where both are non-null."""
    compounds = get_compound_columns(canisters)
    keys = ["species", "tracer"]
    by_compound = unpivot_compound(
        canisters, CORRELATED_TRACERS, "species", compounds, {"y": "`{0}`"}
    )
    regressions = (
        unpivot_compound(
            by_compound, ["species", "y"], "tracer", CORRELATED_TRACERS, {"x": "{0}"}
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy(*keys)
        .agg(
            correlation("x", "y").alias("correlation"),
            is_non_constant("x").alias("_varies"),
            *aliased_columns(
                n="count(*)", slope="regr_slope(y, x)", intercept="regr_intercept(y, x)"
            ),
        )
    )
    pairs = product(compounds, CORRELATED_TRACERS)
    pairs_df = literal_table(
        canisters.sparkSession, pairs, "species STRING, tracer STRING"
    )
    return pairs_df.join(regressions, keys, "left").selectExpr(
        *keys,
        "coalesce(n, 0) AS n_pairs",
        "correlation",
        "IF(_varies, slope, NULL) AS slope",
        "IF(_varies, intercept, NULL) AS intercept",
    )


def voc_tracer_correlation(
    spark: SparkSession,
    data_dir: str,
    particle_dir: str | None = None,
    lab_dir: str | None = None,
) -> DataFrame:
    """Correlate each organic compound with the in-flight tracers of smoke and stratospheric air."""
    return correlate_with_tracers(
        Campaign(spark, data_dir, particle_dir, lab_dir).canisters
    )
