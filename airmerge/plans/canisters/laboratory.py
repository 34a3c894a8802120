"""Reshape, export and upsert lab sample records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import aliased_columns
from airmerge.instruments.lab import select_valid_values, unpivot_lab_columns
from airmerge.plans.campaign import Campaign
from airmerge.session import run_concurrently
from airmerge.sources.lab_exports import (
    read_lab_folder,
    species_columns,
    write_csv_by_layout,
)
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import lab_species

# Cases and bottles are reused, so the key includes the fill start time.
CANISTER_KEYS = ("swas_case", "swas_bottle", "start_sample_date_time")

NUM_DELIVERIES = 2


def lab_species_long(
    spark: SparkSession, data_dir: str, lab_dir: str | None = None
) -> DataFrame:
    """Unpivot lab results to one row per record and species, regardless of quality flag."""
    samples = Campaign(spark, data_dir, lab_dir=lab_dir).lab
    return unpivot_lab_columns(samples, ["sample_id", "flight"]).selectExpr(
        "sample_id",
        "species",
        "lower(flight) AS flight_id",
        "value",
        "uncertainty",
        "flag",
        "flag <=> 0 AS is_good",
    )


def export_lab_lines(samples: DataFrame, output: OutputFolder) -> str:
    """Write lab records as CSV files under ``lab_exports`` and return the directory path.

    As in the lab's source files, each export has columns only for the species that it reports.
    """
    optional_columns = species_columns(samples)
    version = output.files("lab_exports").publish(
        lambda path: write_csv_by_layout(
            samples, path, "lab_file", optional_columns, "sample_id"
        )
    )
    return version.path


def lab_file_stack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lab_dir: str | None = None,
) -> DataFrame:
    """Export lab records as CSV and read the files back into one typed DataFrame."""
    samples = Campaign(spark, data_dir, lab_dir=lab_dir).lab
    export_dir = export_lab_lines(samples, OutputFolder(spark, output_dir))
    return read_lab_folder(spark, export_dir, lab_species(samples.columns))


def merge_lab_delivery(batch: DataFrame, output: OutputFolder) -> None:
    """Upsert a batch of lab records into ``canister_analyses``, keeping the latest per canister.

    A record only replaces the existing one if it was analysed later, so batches may arrive out of
    order or be replayed. Records with an incomplete canister key go to ``unidentified_analyses``.
    """
    target_table = output.table("canister_analyses")
    unidentified_table = output.table("unidentified_analyses")
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in CANISTER_KEYS)
    incoming = select_valid_values(
        batch.filter(has_key), [*CANISTER_KEYS, "sample_id", "gc_date_time"]
    )
    existing = target_table.read_or_empty(incoming.schema).join(
        incoming, list(CANISTER_KEYS), "semi"
    )
    latest_records = (
        incoming.unionByName(existing)
        .groupBy(*CANISTER_KEYS)
        .agg(
            *aliased_columns(_line="max_by(struct(*), struct(gc_date_time, sample_id))")
        )
        .select("_line.*")
    )
    writes = [
        lambda: target_table.upsert(latest_records, CANISTER_KEYS),
        lambda: unidentified_table.upsert(
            batch.filter(f"NOT ({has_key})"), ["sample_id"]
        ),
    ]
    run_concurrently(batch.sparkSession, writes)


def canister_reanalysis_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    lab_dir: str | None = None,
) -> DataFrame:
    """Upsert all lab files in ``deliveries`` batches and return the latest record per canister."""
    output = OutputFolder(spark, output_dir)
    samples = Campaign(spark, data_dir, lab_dir=lab_dir).lab.selectExpr(
        "*", f"pmod(xxhash64(lab_file), {deliveries}) AS _delivery"
    )
    for batch_id in range(deliveries):
        merge_lab_delivery(
            samples.filter(f"_delivery = {batch_id}").drop("_delivery"), output
        )
    return output.table("canister_analyses").read()
