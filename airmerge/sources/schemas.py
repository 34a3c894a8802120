"""Schema definitions and validation for the raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql.types import StructType

RAW_TABLES = {
    "flight_list": "flight_id STRING, campaign STRING, test_flight BOOLEAN",
    "archive_files": (
        "file_id BIGINT, path STRING, flight_id STRING, file_type STRING, landed_at TIMESTAMP"
    ),
    "wheel_states": "file_id BIGINT, flight_id STRING, ts TIMESTAMP, airborne BOOLEAN",
    "core_readings": (
        "file_id BIGINT, flight_id STRING, ts TIMESTAMP, rate_group STRING, name STRING,"
        " value DOUBLE"
    ),
    "nox_readings": "file_id BIGINT, flight_id STRING, ts TIMESTAMP, name STRING, value DOUBLE",
    "gas_readings": (
        "file_id BIGINT, flight_id STRING, ts TIMESTAMP, co2_drymole DOUBLE, ch4_drymole DOUBLE,"
        " co2_flag INT, ch4_flag INT"
    ),
    "gas_calibrations": (
        "file_id BIGINT, flight_id STRING, species STRING, bias DOUBLE, uncert DOUBLE"
    ),
    "particle_files": "path STRING, landed_at TIMESTAMP, content STRING",
    "lab_samples": (
        "sample_id BIGINT, lab_file STRING, start_sample_date_time TIMESTAMP,"
        " stop_sample_date_time TIMESTAMP, gc_date_time TIMESTAMP, comments STRING, flight STRING,"
        " swas_case STRING, swas_bottle INT"
    ),
    "region_vertices": "region STRING, seq INT, lat DOUBLE, lon DOUBLE",
    "air_mass_labels": (
        "label_id BIGINT, flight_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, air_mass STRING"
    ),
}

# Suffixes and types of the laboratory table's three additional columns per species.
SPECIES_COLUMNS = {"_ppb_v": "DOUBLE", "_uncertainty_ppb_v": "DOUBLE", "_flag": "INT"}


def lab_species(columns: Iterable[str]) -> list[str]:
    """Extract the species names, which may contain underscores, from laboratory column names."""
    species = (
        min((name.removesuffix(suffix) for suffix in SPECIES_COLUMNS), key=len)
        for name in columns
        if name.endswith(tuple(SPECIES_COLUMNS))
    )
    return list(dict.fromkeys(species))


def lab_schema(species: Sequence[str]) -> StructType:
    """Build the laboratory table's schema for the given species."""
    columns = (
        f"`{name}{suffix}` {dtype}"
        for name in species
        for suffix, dtype in SPECIES_COLUMNS.items()
    )
    return StructType.fromDDL(", ".join([RAW_TABLES["lab_samples"], *columns]))


def find_schema_problems(table_name: str, schema: StructType) -> list[str]:
    """List missing columns and type mismatches against a table's expected schema.

    Extra columns are allowed, as are ``TIMESTAMP_NTZ`` columns, which are read as UTC.
    """
    if table_name == "lab_samples":
        expected_schema = lab_schema(lab_species(schema.names))
    else:
        expected_schema = StructType.fromDDL(RAW_TABLES[table_name])
    dtypes = {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in schema
    }
    problems = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in dtypes:
            problems.append(f"column {field.name} is missing")
        elif dtypes[field.name] != expected_type:
            problems.append(
                f"column {field.name} is {dtypes[field.name]}, not {expected_type}"
            )
    return problems
