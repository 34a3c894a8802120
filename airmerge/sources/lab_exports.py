"""Read and write laboratory CSV exports, whose schema depends on the species reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.functions.sql import literal, aliased_columns
from airmerge.operators.joins import has_any_value, lookup_join
from airmerge.sources.csv_exports import CSV_DIALECT
from airmerge.sources.csv_tree import CsvTree
from airmerge.sources.file_tree import FileTree
from airmerge.sources.schemas import SPECIES_COLUMNS, lab_schema, lab_species
from airmerge.sources.storage import Location

ROWS_PER_FILE = 20_000


def read_lab_exports(tree: FileTree, species: Sequence[str] | None = None) -> DataFrame:
    """Read laboratory exports as the ``lab_samples`` table, with each record's source ``path``.

    If ``species`` is omitted, it is inferred from all headers. A record without a ``sample_id``
    gets its file's full path as ``lab_file``, and a surrogate key hashed from that path and its
    record number.
    """
    exports = CsvTree(tree)
    if species is None:
        species = lab_species(exports.columns())
    source_uri = f"{literal(tree.uri + '/')} || path"
    id_cols = {
        "sample_id": F.expr(f"coalesce(sample_id, xxhash64({source_uri}, record_no))"),
        "lab_file": F.expr(f"IF(sample_id IS NULL, {source_uri}, lab_file)"),
    }
    return exports.read(lab_schema(species)).withColumns(id_cols).drop("record_no")


def read_lab_folder(
    spark: SparkSession, path: str, species: Sequence[str] | None = None
) -> DataFrame:
    """Read a directory tree of laboratory exports as the ``lab_samples`` table."""
    return read_lab_exports(FileTree(Location(spark, path)), species).drop("path")


def species_columns(df: DataFrame) -> list[list[str]]:
    """Return the three column names per species, present only in exports that report it."""
    return [
        [name + suffix for suffix in SPECIES_COLUMNS]
        for name in lab_species(df.columns)
    ]


def format_csv_records(
    df: DataFrame,
    source_col: str,
    optional_groups: Sequence[Sequence[str]],
    spread_by: str,
) -> tuple[DataFrame, Column]:
    """Format rows as CSV, omitting ``optional_groups`` of columns that their source never fills.

    Returns the rows with ``layout`` and ``_record`` added, and an expression for the CSV header.
    """
    required_cols = [
        name
        for name in df.columns
        if not any(name in group for group in optional_groups)
    ]
    presence_flags = (
        f"IF({has_any_value(group)}, '1', '0')" for group in optional_groups
    )
    layouts_df = df.groupBy(source_col).agg(
        *aliased_columns(layout=" || ".join(["'1'", *presence_flags]))
    )

    def concat_present_groups(exprs):
        is_present = (
            F.expr(f"substring(layout, {i}, 1) = '1'") for i in range(1, len(exprs) + 1)
        )
        return F.concat_ws(",", *map(F.when, is_present, exprs))

    groups = [required_cols, *optional_groups]
    header = concat_present_groups([F.lit(",".join(group)) for group in groups])
    record = concat_present_groups(
        [F.to_csv(F.struct(*group), CSV_DIALECT) for group in groups]
    )
    joined_df = lookup_join(df, layouts_df, [source_col], "inner", spread_by=spread_by)
    return joined_df.withColumn("_record", record), header


def write_csv_by_layout(
    df: DataFrame,
    path: str,
    source_col: str,
    optional_groups: Sequence[Sequence[str]],
    spread_by: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write the output of :func:`format_csv_records` to files that each start with their header.

    Sources with the same columns share files. Spark's CSV sink supports only one header per job, so
    records and headers are formatted here and all layouts are written as text in a single pass.
    """
    records_df, header = format_csv_records(df, source_col, optional_groups, spread_by)
    n_partitions = 1 + df.count() // rows_per_file
    file_window = f"PARTITION BY layout, part ORDER BY {spread_by}"
    lines_df = (
        records_df.select("layout", spread_by, "_record")
        .selectExpr("*", f"pmod(xxhash64({spread_by}), {n_partitions}) AS part")
        .selectExpr("*", f"row_number() OVER ({file_window}) AS _line")
        .sortWithinPartitions("layout", "part", "_line")
    )
    text = F.concat_ws("\n", F.when(F.expr("_line = 1"), header), "_record")
    writer = lines_df.select("layout", "part", text.alias("text")).write
    writer.option("maxRecordsPerFile", 0).partitionBy("layout", "part").text(path)
