"""Readers for particle instrument text exports, parsing each file according to its own header.

The readers accept a batch or streaming DataFrame of ``(path, content)``, or a directory tree. Each
header is resolved once to column positions, which are then joined to the file's lines. Files of any
layout are thus read in one scan, and files in a directory are read in splits, whatever their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import bind, literal, aliased_columns
from airmerge.functions.text import (
    base_name,
    parse_header_names,
    parse_number,
    parse_numeric_array,
    remove_first,
    split_lines,
)
from airmerge.sources.text_tree import TextTree

Exports = DataFrame | TextTree

AEROSOL_SPECIES = ("chl", "nh4", "no3", "org", "so4")
BLACK_CARBON_CHANNELS = ("mass_bc_ugm3", "n_bc")

# Tokens stripped from a file name to extract its flight label.
NAME_TOKENS = ("AMS", "SP2", "export", ".csv")

_BLOCKS = ("diameters", "counts", "times")


def classify_files(files_df: DataFrame) -> DataFrame:
    """Add ``file_name``, and the ``instrument`` and flight ``label`` parsed from it."""
    instrument = (
        "CASE WHEN contains(file_name, 'AMS') THEN 'AMS'"
        " WHEN contains(file_name, 'SP2') THEN 'SP2' ELSE 'SMPS' END"
    )
    trim_pattern = literal(r"(?U)^\s+|\s+$")
    return (
        files_df.withColumn("file_name", base_name("path"))
        .withColumn("_rest", remove_first("file_name", *NAME_TOKENS))
        .selectExpr(
            "* EXCEPT (_rest)",
            f"{instrument} AS instrument",
            f"regexp_replace(lower(replace(_rest, '_', '')), {trim_pattern}, '') AS label",
        )
    )


def _filter_instrument_files(files_df: DataFrame, instrument: str) -> DataFrame:
    return classify_files(files_df).filter(
        f"instrument = '{instrument}' AND content IS NOT NULL"
    )


def _read_file_headers(files: Exports, instrument: str) -> DataFrame:
    """Return an instrument's files, with at least their header line as ``content``."""
    if isinstance(files, TextTree):
        files = files.headers.selectExpr("path", "line AS content")
    return _filter_instrument_files(files, instrument)


def _read_lines(
    files: Exports, layouts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse the non-empty lines after the header.

    ``layouts_df`` has one row per file and label, in which each of ``columns`` holds its field's
    1-based position, or 0 if the file lacks that field.
    """
    layouts_df = layouts_df.filter("seconds > 0")
    selected_cols = ["path", "label", *columns]
    if isinstance(files, TextTree):
        lines_df = files.lines_with(layouts_df.select(*selected_cols))
    else:
        exploded = F.posexplode(split_lines("content")).alias("_index", "line")
        lines_df = layouts_df.select(*selected_cols, exploded).selectExpr(
            "*", "_index + 1L AS line_no"
        )
    parsed_cols = {
        name: parse_number(f"get(_fields, int({name}) - 1)") for name in columns
    }
    return (
        lines_df.filter("line_no > 1 AND line != ''")
        .selectExpr("path", "line_no", "label", *columns, "split(line, ',') AS _fields")
        .withColumns(parsed_cols)
        .drop("_fields")
    )


def read_aerosol_exports(
    files: Exports, species: Sequence[str] = AEROSOL_SPECIES
) -> DataFrame:
    """Read aerosol composition files into one row per line and flight label in the header.

    The time is the first column whose name contains ``secs``. The others are ``<species>_<label>``.
    """
    is_species_col = "NOT contains(_name, 'secs') AND _name RLIKE '^[^_]+_[^_]+$'"
    labels = f"transform(filter(_names, _name -> {is_species_col}), _name -> split_part(_name, '_', 2))"
    layouts_df = (
        _read_file_headers(files, "AMS")
        .select(
            "path",
            "content",
            parse_header_names("content", remove=["_export"]).alias("_names"),
        )
        .selectExpr("*", f"explode(array_distinct({labels})) AS label")
        .selectExpr(
            "*",
            "array_position(transform(_names, _name -> contains(_name, 'secs')), true) AS seconds",
            *(
                f"array_position(_names, '{name}_' || label) AS {name}"
                for name in species
            ),
        )
    )
    return _read_lines(files, layouts_df, ["seconds", *species])


def read_black_carbon_exports(
    files: Exports, channels: Sequence[str] = BLACK_CARBON_CHANNELS
) -> DataFrame:
    """Read black carbon files into one row per line, taking the flight label from the file name."""
    layouts_df = (
        _read_file_headers(files, "SP2")
        .select(
            "path", "label", "content", parse_header_names("content").alias("_names")
        )
        .selectExpr(
            "*",
            "array_position(_names, 'secs_bc') AS seconds",
            *(f"array_position(_names, '{name}') AS {name}" for name in channels),
        )
    )
    return _read_lines(files, layouts_df, ["seconds", *channels])


def _parse_scans_from_contents(files_df: DataFrame) -> DataFrame:
    """Build one row per ``scan`` by zipping the lines of a file's three blocks."""
    zipped_blocks = (
        "arrays_zip(slice(_lines, 2, _scans), slice(_lines, _gaps[0] + 2, _scans),"
        " slice(_lines, _gaps[1] + 2, _scans))"
    )
    min_block_rows = (
        "least(_gaps[0], _gaps[1] - _gaps[0], size(_lines) + 1 - _gaps[1]) - 2"
    )
    scans_expr = bind(
        "_gaps",
        "filter(sequence(1, size(_lines)), _at -> element_at(_lines, _at) = '')",
        bind(
            "_scans",
            f"IF(size(_gaps) = 2, {min_block_rows}, 0)",
            f"IF(_scans > 0, {zipped_blocks}, NULL)",
        ),
    )
    scans_type = f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in _BLOCKS)}>>"
    return (
        _filter_instrument_files(files_df, "SMPS")
        .select("path", split_lines("content").alias("_lines"))
        .selectExpr(
            "path", f"posexplode(CAST({scans_expr} AS {scans_type})) AS (_index, _scan)"
        )
        .selectExpr("path", "_index + 1 AS scan", "_scan")
    )


def _parse_scans_from_lines(files: TextTree) -> DataFrame:
    """Build one row per ``scan`` from a file's three blocks, which may be in different splits."""
    extents_df = (
        files.lines_with(_read_file_headers(files, "SMPS").select("path"))
        .filter("line != ''")
        .groupBy("path")
        .agg(*aliased_columns(_last="max(line_no)", _n_gaps="max(line_no) - count(*)"))
    )
    separators_df = (
        files.lines_with(extents_df.filter("_n_gaps = 2"))
        .filter("line = '' AND line_no < _last")
        .groupBy("path")
        .agg(*aliased_columns(_gaps="array(0L, min(line_no), max(line_no))"))
    )
    pivot_exprs = (
        f"max(IF(_block = {i}, line, NULL)) AS {name}" for i, name in enumerate(_BLOCKS)
    )
    return (
        files.lines_with(separators_df)
        .selectExpr("*", "int(line_no > _gaps[1]) + int(line_no > _gaps[2]) AS _block")
        .selectExpr("*", "int(line_no - _gaps[_block] - 1) AS scan")
        .filter("scan > 0 AND line != ''")
        .groupBy("path", "scan")
        .agg(
            *aliased_columns(
                _scan=f"struct({', '.join(pivot_exprs)})", _n_blocks="count(*)"
            )
        )
        .filter(f"_n_blocks = {len(_BLOCKS)}")
    )


def read_size_scans(files: Exports) -> DataFrame:
    """Read size scan files into one row per scan.

    A file has three blocks separated by single empty lines: diameters, counts and ``t,tn``. Each
    has a header followed by one line per scan. Files with any other structure are skipped. A scan
    is ``complete`` if no count is null, and ``usable`` if it also has at least three positive,
    strictly increasing diameters, one per count.
    """
    scans_df = (
        _parse_scans_from_lines(files)
        if isinstance(files, TextTree)
        else _parse_scans_from_contents(files)
    )
    parsed = F.struct(
        parse_numeric_array("_scan.diameters").alias("diameters"),
        parse_numeric_array("_scan.counts").alias("counts"),
        parse_numeric_array("_scan.times").alias("_times"),
    )
    is_increasing = "(_size, _at) -> _size > coalesce(get(diameters, _at - 1), 0D)"
    is_usable = (
        "complete AND size(diameters) = size(counts) AND size(counts) >= 3"
        f" AND forall(transform(diameters, {is_increasing}), _rises -> _rises <=> true)"
    )
    return (
        # The generator blocks predicate pushdown, so later filters do not parse the lines again.
        scans_df.select("path", "scan", F.inline(F.array(parsed)))
        .selectExpr(
            "path",
            "scan",
            "get(_times, 0) AS t",
            "get(_times, 1) AS tn",
            "diameters",
            "counts",
            "NOT exists(counts, _count -> _count IS NULL) AS complete",
        )
        .selectExpr("*", f"{is_usable} AS usable")
    )
