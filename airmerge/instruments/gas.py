"""Calibration and resampling of greenhouse gas analyser readings (CO2 and CH4)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.clock import BUCKET_SECONDS
from airmerge.functions.numeric import nan_to_null
from airmerge.instruments.manifest import CurrentFiles
from airmerge.operators.joins import lookup_join
from airmerge.operators.resample import resample_mean
from airmerge.operators.reshape import pivot_measures

GASES = ("co2", "ch4")
GAS_COLUMNS = tuple(
    f"{gas}_{suffix}"
    for suffix in ("drymole", "flag", "bias", "uncert")
    for gas in GASES
)


def calibrate_readings(
    readings_df: DataFrame, calibrations_df: DataFrame, files: CurrentFiles
) -> DataFrame:
    """Subtract each current file's bias from its timestamped readings and add uncertainty columns.

    A missing bias is treated as zero. A single join both filters to current files and attaches
    their calibration values.
    """
    measures = {"bias": "{0}_bias", "uncert": "{0}_uncert"}
    cleaned_df = calibrations_df.withColumns(
        {name: nan_to_null(name) for name in measures}
    )
    lookup_df = files.rows.select("file_id").join(
        pivot_measures(cleaned_df, ["file_id"], "species", GASES, measures),
        "file_id",
        "left",
    )
    filtered_df = files.screen(readings_df.filter("ts IS NOT NULL"))
    corrections = {
        f"{gas}_drymole": f"nanvl({gas}_drymole, NULL) - coalesce({gas}_bias, 0D)"
        for gas in GASES
    }
    return lookup_join(
        filtered_df, lookup_df, ["file_id"], "inner", broadcast=files.is_small
    ).selectExpr(
        "flight_id",
        "ts",
        *(f"{corrections.get(name, name)} AS {name}" for name in GAS_COLUMNS),
    )


def resample_gas(
    calibrated_df: DataFrame, seconds: float = BUCKET_SECONDS
) -> DataFrame:
    """Average calibrated readings per flight and time bucket.

    Uncertainty is averaged too, so it does not decrease with the number of readings.
    """
    return resample_mean(calibrated_df, ["flight_id"], GAS_COLUMNS, seconds)
