"""A small archive with realistic data quality issues and boundary values for every threshold.

All data is synthetic, including the deliberately corrupted exports.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

from airmerge.sources.schemas import RAW_TABLES, lab_schema
from tests.support import at, write_rows

COMPOUNDS = (
    "ethane propane iso_butane n_butane acetylene cis_2_butene benzene toluene".split()
)

# Per file: path, flight, day of arrival, and first and last airborne second. The first core file
# of a1 has the wrong date, a1 and a2 overlap, n1 crosses midnight and g1 stays on the ground.
FILES = [
    ("core_a1.nc", "a1", 1, -50000, -49800),
    ("core_r10_a1.nc", "a1", 2, 35400, 36200),
    ("resent_r99/core_r10_a1.nc", "a1", 3, 36100, 37200),
    ("core_r2_a1.nc", "a1", 4, 35400, 35900),
    ("core-nitrates_r0_a1.nc", "a1", 1, 35400, 35700),
    ("core-nitrates_r1_a1.nc", "a1", 2, 35400, 37200),
    ("gas_a1.na", "a1", 1, 35400, 37200),
    ("flight-sum_a1.txt", "a1", 1, 0, 0),
    ("core_a2.nc", "a2", 1, 37100, 41100),
    ("core-nitrates_a2.nc", "a2", 1, 37100, 41100),
    ("gas_a2.na", "a2", 1, 37100, 38000),
    ("core_t1.nc", "t1", 1, 122000, 122200),
    ("core-nitrates_t1.nc", "t1", 1, 122000, 122200),
    ("core_n1.nc", "n1", 1, 86300, 86600),
    ("gas_r0_n1.na", "n1", 1, 86300, 86600),
    ("gas_r1_n1.na", "n1", 2, 86400, 86600),
    ("core_g1.nc", "g1", 1, 500, 499),
    ("photo_g1.jpg", "g1", 1, 0, 0),
]

COMMENTS = [
    None,
    "",
    " padded ",
    'a "quoted", word',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nand\rcr",
    "ends with a break\n",
    "−30 °C",
    "#1",
    '""',
]


def _quantize_or_drop(rng: random.Random, value: float) -> float | None:
    """Round to a binary fraction so sums are exact in any order; sometimes return None or NaN."""
    return rng.choices([round(value * 1024) / 1024, None, math.nan], [96, 2, 2])[0]


def _plume_intensity(second: float) -> float:
    return math.exp(-(((second % 400 - 200) / 25) ** 2))


def _core_channels(second: float) -> dict[tuple[str, str], float]:
    altitude = [-5, 8500, 9400, 10000, 10500, 6000, 9500][int(second // 150) % 7]
    is_high_altitude = altitude >= 10000
    return {
        ("sps32", "LAT_GIN"): 0.3 * math.sin(second / 150),
        ("sps32", "LON_GIN"): (
            0.0 if second % 500 < 40 else 0.4 * math.cos(second / 150)
        ),
        ("sps32", "ALT_GIN"): altitude + (second % 7 if altitude == 9500 else 0),
        ("sps32", "PS_RVSM"): 300 + second % 5,
        ("sps32", "O3_TECO"): -1.0,
        ("Time", "O3_TECO"): (295 if is_high_altitude else 60) + second % 170 / 5,
        ("Time", "RH_LIQ"): (5 if is_high_altitude else 40) + second % 11,
        ("Time", "CABIN_T"): 293.0,
    }


def _nox_channels(rng: random.Random, second: float) -> dict[str, float]:
    channels = {"no3_mr": 1.0, "no_mr_old": 1.0}
    for species in ("no", "no2")[: 1 if second % 300 < 30 else 2]:
        mixing_ratio = rng.gauss(90, 30) + 600 * _plume_intensity(second)
        channels[f"{species}_mr"] = rng.choices(
            [mixing_ratio, 1e6, -2e6, 5e4], [400, 1, 1, 1]
        )[0]
        channels[f"{species}_u"] = rng.choices([20, 35, 0], [60, 60, 1])[0]
        channels[f"{species}_lod"] = 40
        channels[f"{species}_flag"] = rng.choices([0, 1, 2, 3], [30, 3, 2, 1])[0]
    return channels


def _generate_readings(rng: random.Random) -> dict[str, list[tuple]]:
    wheel_states, core, nox, gas = [], [], [], []
    for file_id, (path, flight_id, _, start, end) in enumerate(FILES):
        sample_seconds = [
            s for s in range(start - 30, end + 31) if s % 700 > 45 and s % 330 > 12
        ]
        if "core_" in path:
            for second in range(start - 30, end + 31, 5):
                is_airborne = start <= second <= end and (
                    second % 900 > 20 or second in (start, end)
                )
                wheel_states.append(
                    (
                        file_id,
                        flight_id,
                        at(second),
                        is_airborne or rng.choice([False, None]),
                    )
                )
            for second in (s + rng.choice([0, 0.03125]) for s in sample_seconds[::4]):
                for channel, value in _core_channels(second).items():
                    core.append(
                        (
                            file_id,
                            flight_id,
                            at(second),
                            *channel,
                            _quantize_or_drop(rng, value),
                        )
                    )
        elif "nitrates" in path:
            burst_seconds = [
                s + step / 20 for s in sample_seconds[::250] for step in range(30)
            ]
            for second in [*(s for s in sample_seconds if s % 4 == 0), *burst_seconds]:
                for name, value in _nox_channels(rng, second).items():
                    nox.append(
                        (
                            file_id,
                            flight_id,
                            at(second),
                            name,
                            _quantize_or_drop(rng, value),
                        )
                    )
        elif "gas" in path:
            for second in sample_seconds:
                ts = at(second) if second % 97 else None
                mixing_ratios = (
                    415 + 5 * _plume_intensity(second - 4),
                    1870 + second % 600 / 10,
                )
                values = [_quantize_or_drop(rng, ratio) for ratio in mixing_ratios]
                gas.append(
                    (file_id, flight_id, ts, *values, rng.choice([0, 1, None]), 0)
                )
    # A reading whose file_id references another flight's revised file.
    core.append((1, "t1", at(122105), "sps32", "ALT_GIN", 777.0))
    tables = {"wheel_states": wheel_states, "core_readings": core, "nox_readings": nox}
    return {
        name: rng.sample(rows, len(rows)) + rows[::40]
        for name, rows in {**tables, "gas_readings": gas}.items()
    }


def _format_size_scans(rows: list[tuple[str, str, str]], newline: str = "\n") -> str:
    blocks = zip(("Diameter", "Count", "t,tn"), *rows)
    return (2 * newline).join(newline.join(filter(None, block)) for block in blocks)


def _generate_exports(rng: random.Random) -> dict[str, str | None]:
    seconds = [35380 + step * 4.1 for step in range(600)]
    aerosol_lines = [
        f"{0.3 + 6 * _plume_intensity(s) + rng.random():.3f},{s:.1f},{rng.uniform(-0.1, 1):.3f},"
        f" {rng.random():.2e} ,{rng.random():.3f},7,8"
        for s in seconds
    ]
    header = '"Org_A1_export",time secs,SO4_A1,nh4_a1,no3_a1,org_a1,chl_zz'
    malformed_lines = [
        "",
        header,
        "1,35500",
        "NA,35510,#ERR,,NaN",
        "1,1e300",
        "2,,3",
        " ",
    ]
    black_carbon_lines = [
        f"{s:.1f},{0.01 * rng.random() + 0.5 * _plume_intensity(s):.5f},{s % 9:.2f}"
        for s in seconds
    ]
    scans = [
        ("10,20,40,80", "1,NaN,3,4", "35440,9"),
        ("10,20,40,80", "5,9,9,100", "35500,0"),
        ("11,22,44,88,170", "0,0,0,0,7", "35650.5"),
        ("10,10,40", "1,2,3", "35700,1"),
        ("10,20,40", "1,2", "35710,1"),
        ("0.2,0.5,900", "-4,2,1", "37150,3,extra"),
        ("10,20,40", "3,2,1", "NA,2"),
        ("10,20,40", "3,2,1", ""),
    ]
    return {
        "day/AMS_day_export.csv": "\r\n".join(
            [header, *aerosol_lines[:300], *malformed_lines, *aerosol_lines[300:]]
        ),
        "SP2 folder/AMS_N1.csv": "secs,org_n1,org_t1,a_b_c,secs_2\n86405,1,2,3,4\n35610,5,6\n",
        "_AMS_x.csv": "secs,org_n1\n86415,3\n",
        "_late/.å/SP2_n1.csv": "secs_bc,n_bc\n86415,8\n",
        "day/AMS_no_clock.csv": "org_a1\n1\n",
        "day/AMS_unreadable.csv": None,
        "day/SP2_A1_export.csv": "\n".join(
            ['"Secs BC","Mass BC (ugm3)",N BC', *black_carbon_lines, ""]
        ),
        "day/SP2 n1.csv": "n_bc,other,secs_bc\n4,0,86599.9999996\n5,0,86600.000001",
        "day/SP2_A1_export_export.csv": "secs_bc,n_bc\n35500,1\n",
        "day/SP2_G1.csv": "",
        "day/A1.csv": _format_size_scans(scans) + "\n\n\n",
        "copy/A1_export.csv": _format_size_scans(scans[:3], "\r\n"),
        "day/A2.csv": _format_size_scans(scans[5:6]),
        "day/T1.csv": "Diameter\n10,20,40\n\nCount\n1,2,3\n",
        "day/ams_notes.txt": "Pump swapped.\n\n\nInlet cold.\n",
    }


def _generate_lab_rows(rng: random.Random) -> list[tuple]:
    fill_intervals = [
        (35450 + 47 * step, 35450 + 47 * step + step % 5 * 9) for step in range(60)
    ]
    fill_intervals += [
        (35500, 39100),
        (36000, 35900),
        (None, 35600),
        (35600, None),
        (100, 130),
    ] * 2
    fill_intervals += [(37200, 37200), (37050, 37150), (122010, 122050)]
    rows = []
    for row_id, interval in enumerate(fill_intervals):
        results = [
            (
                (
                    _quantize_or_drop(rng, rng.uniform(-0.1, 3)),
                    0.125,
                    rng.choice([0, 0, 0, 1, None]),
                )
                if (index + row_id % 3) % 4 and row_id % 13
                else (None, None, None)
            )
            for index in range(len(COMPOUNDS))
        ]
        rows.append(
            (
                row_id,
                f"lab/{row_id % 3}.csv",
                *(None if second is None else at(second) for second in interval),
                rng.choice([None, at(200000.000001), at(300000)]),
                COMMENTS[row_id % len(COMMENTS)],
                rng.choice(["A1", "A1", " a1 ", "A2", None]),
                rng.choice(["B1", "B1", "B1", "b1", None]),
                rng.choice([1, 1, 1, 2, None]),
                *(value for result in results for value in result),
            )
        )
    return rows


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every raw table, keyed by table name."""
    rng = random.Random(0)
    region_polygons = {
        "East": [(-1, 0), (-1, 1), (1, 1), (1, 0), (-1, 0)],
        "Süd": [(0.05, -1), (-0.1, 0.1), (0.05, 1), (-1, 0.1), (0.05, -1)],
    }

    def get_file_type(path: str) -> str:
        return Path(path).name.split("_")[0] + Path(path).suffix

    return {
        "flight_list": [
            ("a1", "Å", False),
            ("a2", None, None),
            ("t1", "x", True),
            ("p1", "x"),
        ],
        "archive_files": [
            (file_id, path, flight_id, get_file_type(path), at(86400 * day))
            for file_id, (path, flight_id, day, _, _) in enumerate(FILES)
        ],
        **_generate_readings(rng),
        "gas_calibrations": [
            *[(6, "a1", "co2", 0.5, 0.25)] * 2,
            (6, "a1", "ch4", math.nan, 2.0),
            (14, "n1", "co2", 9.0, 9.0),
            (15, "n1", "ch4", -1.5, None),
        ],
        "particle_files": [
            (path, at(0), text) for path, text in _generate_exports(rng).items()
        ],
        "lab_samples": _generate_lab_rows(rng),
        "region_vertices": [
            (name, seq, *vertex)
            for name, vertices in region_polygons.items()
            for seq, vertex in enumerate(vertices)
        ],
        "air_mass_labels": [
            (1, "a1", at(35400), at(36100), "background"),
            (2, "a1", at(36050), at(36440), "stratosphere"),
            (3, "a1", at(36500), None, "smoke"),
            (4, "a2", at(37210), at(37490), "stratosphere"),
        ],
    }


def write_archive(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all raw tables to ``output_dir``. Any missing from ``tables`` are written empty."""
    for name, schema in {**RAW_TABLES, "lab_samples": lab_schema(COMPOUNDS)}.items():
        write_rows(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)
