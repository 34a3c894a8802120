"""Campaign rules for detection limits, flight levels, stratospheric air and channel labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmerge.functions.sql import literals

# Stratospheric air has high ozone, low humidity and low methane. Detection applies only above the
# minimum altitude.
STRATOSPHERE_OZONE_PPBV = 300
STRATOSPHERE_HUMIDITY_PERCENT = 20
STRATOSPHERE_METHANE_PPBV = 1900
STRATOSPHERE_MIN_ALTITUDE_M = 6000

# Class IDs returned by ``classify_altitude``.
ALTITUDE_CLASSES = range(4)

# HTML axis labels, including units, for the plotted channels.
CHANNEL_LABELS = {
    "alt_gin": "Altitude / m",
    "o3_teco": "O<sub>3</sub> / ppbv",
    "rh_liq": "Relative Humidity / %",
    "no_mr": "NO / pptv",
    "no2_mr": "NO<sub>2</sub> / pptv",
    "nox_mr": "NO<sub>x</sub> / pptv",
    "co2_drymole": "CO<sub>2</sub> / ppmv",
    "ch4_drymole": "CH<sub>4</sub> / ppbv",
    "nh4": "NH<sub>4</sub> / &mu;g m<sup>-3</sup>",
    "no3": "NO<sub>3</sub> / &mu;g m<sup>-3</sup>",
    "org": "Organic / &mu;g m<sup>-3</sup>",
    "so4": "SO<sub>4</sub> / &mu;g m<sup>-3</sup>",
    "mass_bc_ugm3": "Black Carbon Mass / &mu;g m<sup>-3</sup>",
    "n_bc": "Black Carbon Number / cm<sup>-3</sup>",
}


def flag_below_lod(mr: str = "mr", u: str = "u", lod: str = "lod") -> Column:
    """Return whether the mixing ratio minus its uncertainty is below the limit of detection."""
    return F.expr(f"({mr}) - ({u}) < ({lod})")


def classify_altitude(altitude: str) -> Column:
    """Return the cruise level: 1 for 9000-9400 m, 2 up to 9600 m, 3 above 10000 m, else 0."""
    return F.expr(
        f"CASE WHEN {altitude} BETWEEN 9000 AND 9400 THEN 1"
        f" WHEN {altitude} BETWEEN 9400 AND 9600 THEN 2"
        f" WHEN {altitude} > 10000 THEN 3 ELSE 0 END"
    )


def flag_stratospheric(ozone: str, humidity: str, methane: str | None = None) -> Column:
    """Flag stratospheric air: false if any condition fails, otherwise null if an input is null."""
    conditions = [
        f"{ozone} > {STRATOSPHERE_OZONE_PPBV}",
        f"{humidity} < {STRATOSPHERE_HUMIDITY_PERCENT}",
    ]
    if methane:
        conditions.append(f"{methane} < {STRATOSPHERE_METHANE_PPBV}")
    return F.expr(" AND ".join(conditions))


def label_variables(name: str, labels: Mapping[str, str] = CHANNEL_LABELS) -> Column:
    """Return a channel's label, or null if it has none."""
    return F.expr(f"try_element_at(map({literals(chain(*labels.items()))}), {name})")


def tag_variables(name: str, compounds: Sequence[str]) -> Column:
    """Tag laboratory ``compounds`` as ``voc`` and aircraft variables as ``other``."""
    return F.expr(f"IF({name} IN ({literals(compounds)}), 'voc', 'other')")
