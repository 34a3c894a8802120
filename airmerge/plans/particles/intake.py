"""Ingest particle and laboratory export directories and record each file's status."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import aliased_columns
from airmerge.instruments.lab import FILL_TIME_COLUMNS
from airmerge.operators.joins import with_group_aggregates
from airmerge.operators.reshape import union_by_name
from airmerge.session import run_concurrently
from airmerge.sources.file_tree import FileTree
from airmerge.sources.lab_exports import read_lab_exports
from airmerge.sources.ledger import Ledger, SaveFn
from airmerge.sources.output import OutputFolder
from airmerge.sources.particle_exports import (
    classify_files,
    read_aerosol_exports,
    read_black_carbon_exports,
    read_size_scans,
)
from airmerge.sources.storage import Location
from airmerge.sources.text_tree import TextTree

INTAKE_FOLDER = "intake"

# Per output table, the columns that must be non-null to derive a row's timestamp.
TIME_COLUMNS = {
    "aerosol": ("seconds",),
    "black_carbon": ("seconds",),
    "size_scans": ("t",),
    "lab_samples": FILL_TIME_COLUMNS,
}

_PARTICLE_READERS = {
    "aerosol": read_aerosol_exports,
    "black_carbon": read_black_carbon_exports,
    "size_scans": read_size_scans,
}


def _save_and_count_rows(save: SaveFn, table_name: str, df: DataFrame) -> DataFrame:
    """Save ``df`` and return the total and timestamped counts of saved rows per ``path``."""
    has_time = " AND ".join(
        f"{column} IS NOT NULL" for column in TIME_COLUMNS[table_name]
    )
    count_exprs = aliased_columns(n_rows="count(*)", n_timed=f"count_if({has_time})")
    return save(table_name, df).groupBy("path").agg(*count_exprs)


def _ingest_particles(tree: FileTree, save: SaveFn) -> DataFrame:
    text_tree = TextTree(tree)

    def ingest_table(name: str) -> DataFrame:
        return _save_and_count_rows(save, name, _PARTICLE_READERS[name](text_tree))

    row_counts = run_concurrently(
        tree.spark, (partial(ingest_table, name) for name in _PARTICLE_READERS)
    )
    files = classify_files(text_tree.digests()).drop("file_name", "label")
    return files.join(union_by_name(row_counts), "path", "left")


def _ingest_lab(tree: FileTree, save: SaveFn) -> DataFrame:
    files = TextTree(tree).digests().selectExpr("*", "'LAB' AS instrument")
    return files.join(
        _save_and_count_rows(save, "lab_samples", read_lab_exports(tree)),
        "path",
        "left",
    )


# Maps each source type to its ingest function and target tables.
_INGESTORS = {
    "particle": (_ingest_particles, [*_PARTICLE_READERS]),
    "lab": (_ingest_lab, ["lab_samples"]),
}


def with_file_status(files: DataFrame) -> DataFrame:
    """Derive each file's ``status`` from its ``length``, ``digest`` and row counts.

    In order of precedence, the status is ``empty``, ``unusable`` (no timestamped rows), ``copy``
    (same instrument and digest as a file whose path sorts earlier) or ``accepted``. For duplicates,
    ``copy_of`` is the first such path.
    """
    with_first_path = with_group_aggregates(
        files, ["instrument", "digest"], {"_first": "min(path)"}, "path"
    )
    status_expr = """CASE
        WHEN length = 0 THEN 'empty'
        WHEN n_timed = 0 THEN 'unusable'
        WHEN path != _first THEN 'copy'
        ELSE 'accepted'
    END"""
    return with_first_path.fillna(0, ["n_rows", "n_timed"]).select(
        "instrument",
        "path",
        "n_rows",
        "n_timed",
        *aliased_columns(copy_of="nullif(_first, path)", status=status_expr),
    )


def ingest_exports(
    spark: SparkSession,
    output_dir: str,
    particle_dir: str | None = None,
    lab_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Ingest all exports in the given directories and return the file audit table.

    Overwrites the tables in ``TIME_COLUMNS`` and the ``files`` audit table under ``intake/``.
    Every row includes its source ``path``, and rows from duplicate files are saved too.

    Unless ``rebuild`` is set, later runs read only new or changed files, as tracked by
    :class:`Ledger`. Empty columns may then remain for species no longer present in any export.
    """
    output = OutputFolder(spark, output_dir)

    def ingest_source(source_type: str, source_dir: str) -> DataFrame:
        ingest_fn, table_names = _INGESTORS[source_type]
        tables = {name: output.table(f"{INTAKE_FOLDER}/{name}") for name in table_names}
        ledger = Ledger(output.table(f"{INTAKE_FOLDER}/{source_type}_ledger"), tables)
        return ledger.follow(FileTree(Location(spark, source_dir)), ingest_fn, rebuild)

    source_dirs = {"particle": particle_dir, "lab": lab_dir}
    tasks = [
        partial(ingest_source, source_type, path)
        for source_type, path in source_dirs.items()
        if path
    ]
    if not tasks:
        raise ValueError(
            "name a folder of particle exports, of laboratory exports, or both"
        )
    files = union_by_name(run_concurrently(spark, tasks))
    return output.table(f"{INTAKE_FOLDER}/files").replace(with_file_status(files))
