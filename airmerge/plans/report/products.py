"""Build analysis-ready data products from particle and laboratory export directories."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.size_bins import SizeGrid
from airmerge.functions.sql import aliased_columns
from airmerge.instruments.lab import merge_canisters
from airmerge.instruments.sizes import regrid_scans
from airmerge.operators.execution import materialize
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.plans.canisters.compounds import locate_bottles, stack_compounds
from airmerge.plans.report.series import particle_instrument_series
from airmerge.session import run_concurrently
from airmerge.sources.output import OutputFolder
from airmerge.sources.particle_exports import classify_files

PRODUCT_FOLDER = "products"


@dataclass(frozen=True)
class Product:
    """Definition of a data product.

    ``uses`` lists the campaign tables it depends on. ``name`` and ``value`` are the grouping and
    measure columns used to summarise it.
    """

    build: Callable[[Campaign, SizeGrid | None], DataFrame]
    uses: tuple[str, ...]
    name: str
    value: str


def _build_particle_series(campaign: Campaign, grid: SizeGrid | None) -> DataFrame:
    track = campaign.track(campaign.core, campaign.aerosol, campaign.black_carbon)
    return particle_instrument_series(track)


def _build_size_distributions(campaign: Campaign, grid: SizeGrid | None) -> DataFrame:
    regridded_df = regrid_scans(campaign.scans, grid.bins() if grid else None)
    return classify_files(regridded_df).selectExpr(
        *regridded_df.columns, "label AS flight_id"
    )


PRODUCTS = {
    "particle_series": Product(
        _build_particle_series, ("exports", "core"), "name", "value"
    ),
    "size_distributions": Product(
        _build_size_distributions, ("exports",), "bin_no", "n_out"
    ),
    "canister_locations": Product(
        lambda campaign, _: locate_bottles(campaign.canisters, campaign.regions),
        ("core", "canisters"),
        "region",
        "lat_gin",
    ),
    "canister_composition": Product(
        lambda campaign, _: stack_compounds(campaign.canisters, campaign.regions),
        ("core", "canisters"),
        "species",
        "value",
    ),
}


def _with_shared_tables(campaign: Campaign, required_tables: set[str]) -> Campaign:
    """Share inputs across products to avoid repeated directory listings and aircraft data scans."""
    shared_tables = {}
    if "exports" in required_tables:
        shared_tables["exports"] = campaign.exports
    if "core" in required_tables:
        shared_tables.update(
            manifest=campaign.manifest, core=materialize(campaign.core)
        )
    if "canisters" in required_tables:
        shared_tables["canisters"] = materialize(
            merge_canisters(campaign.lab, shared_tables["core"])
        )
    return campaign.using(**shared_tables)


def save_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    particle_dir: str | None = None,
    lab_dir: str | None = None,
    grid: SizeGrid | None = None,
    products: Sequence[str] = tuple(PRODUCTS),
) -> dict[str, DataFrame]:
    """Build and overwrite the selected ``PRODUCTS``, and return the saved tables.

    Only the inputs of the selected products are read. Without a ``grid``, each size scan file keeps
    its own bins. A size distribution's ``flight_id`` is the label parsed from its file name.
    """
    products = list(dict.fromkeys(products))
    if not products or not set(products) <= set(PRODUCTS):
        raise ValueError(f"choose products among {', '.join(PRODUCTS)}")
    required_tables = {
        table for product in products for table in PRODUCTS[product].uses
    }
    campaign = _with_shared_tables(
        Campaign(spark, data_dir, particle_dir, lab_dir), required_tables
    )
    output = OutputFolder(spark, output_dir)

    def save_product(product: str) -> DataFrame:
        df = PRODUCTS[product].build(campaign, grid)
        return output.table(f"{PRODUCT_FOLDER}/{product}").replace(df)

    return dict(
        zip(
            products,
            run_concurrently(spark, (partial(save_product, name) for name in products)),
        )
    )


def describe_products(saved_products: Mapping[str, DataFrame]) -> DataFrame:
    """Count and average the values of saved products, per flight and name."""
    values_df = union_by_name(
        df.selectExpr(
            f"'{product}' AS product",
            "flight_id",
            f"string({PRODUCTS[product].name}) AS name",
            f"{PRODUCTS[product].value} AS value",
        )
        for product, df in saved_products.items()
    )
    agg_exprs = aliased_columns(
        n_rows="count(*)", n_values="count(value)", mean_value="avg(value)"
    )
    return values_df.groupBy("product", "flight_id", "name").agg(*agg_exprs)
