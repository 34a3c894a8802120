"""Reader for CSV files with differing headers.

Spark's CSV source assigns columns by position, so it silently misaligns files with different
headers. Here it only tokenises records, in one scan regardless of the number of layouts. Each
distinct header is then resolved to column positions, used to select and cast its files' fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from airmerge.functions.sql import literals, aliased_columns
from airmerge.operators.execution import materialize
from airmerge.operators.joins import fits_broadcast, lookup_join
from airmerge.sources.csv_splits import assemble_records
from airmerge.sources.file_tree import FileTree, path_in_tree
from airmerge.sources.tables import materialize_temp_table

MAX_COLUMNS = 5000

# The first scan parses this many fields. If a header has more, the files are scanned again.
DEFAULT_COLUMN_COUNT = 64

# Files up to this size are read by a single task. Larger ones justify the shuffle to split them.
STREAMED_BYTES = 128 << 20

_DIALECT = {"escape": '"', "columnNameOfCorruptRecord": "_misfit"}


def _cast_field_expr(text: str, field: StructField) -> str:
    """Build SQL to cast ``text`` to the field's type. Empty, NaN and invalid values become null."""
    if isinstance(field.dataType, StringType):
        return f"nullif({text}, '')"
    if isinstance(field.dataType, TimestampType):
        return f"from_csv({text}, 'time TIMESTAMP', map('timeZone', 'UTC')).time"
    cast_expr = f"try_cast({text} AS {field.dataType.simpleString()})"
    return (
        f"nanvl({cast_expr}, NULL)"
        if isinstance(field.dataType, DoubleType)
        else cast_expr
    )


def _parse_records(tree: FileTree, num_fields: int) -> DataFrame:
    """Materialize each record's first ``num_fields`` fields. ``at_most`` bounds its field count."""
    fields = [f"_{index}" for index in range(num_fields)]
    schema = ", ".join(f"{name} STRING" for name in [*fields, "_misfit"])
    reader = (
        tree.spark.read.format("csv").schema(schema).options(multiLine=True, **_DIALECT)
    )
    records = tree.scan(reader, up_to=STREAMED_BYTES).drop("split")
    if not tree.files.filter(f"length > {STREAMED_BYTES}").isEmpty():
        line_reader = tree.spark.read.format("text").option("lineSep", "\n")
        raw_records = assemble_records(tree.scan(line_reader, above=STREAMED_BYTES))
        parsed = F.inline(F.array(F.from_csv("text", schema, _DIALECT)))
        records = records.unionByName(raw_records.select("file", "place", parsed))
    comma_count = "octet_length(_misfit) - octet_length(replace(_misfit, ','))"
    return materialize_temp_table(
        records.selectExpr(
            "file",
            "place",
            f"array({', '.join(fields)}) AS fields",
            f"coalesce({comma_count} + 1, {num_fields}) AS at_most",
        )
    )


class CsvTree:
    """A file tree parsed as CSV with RFC 4180 quoting. Compressed files are decompressed.

    Lines end in LF or CRLF, and empty ones are skipped. Fields may contain line breaks, which are
    normalised to LF in CRLF files. Files larger than ``STREAMED_BYTES`` are split across tasks.
    """

    def __init__(self, tree: FileTree):
        self.uri = tree.uri
        self._scan(tree, DEFAULT_COLUMN_COUNT)
        max_header_fields = self._headers.selectExpr(
            "coalesce(max(at_most), 0)"
        ).head()[0]
        if max_header_fields > MAX_COLUMNS:
            raise ValueError(
                f"a file in {self.uri} has more than {MAX_COLUMNS} columns"
            )
        if max_header_fields > DEFAULT_COLUMN_COUNT:
            self._scan(tree, max_header_fields)

    def _scan(self, tree: FileTree, num_fields: int) -> None:
        self._rows = _parse_records(tree, num_fields)
        header_positions = materialize(
            self._rows.groupBy("file").agg(*aliased_columns(place="min(place)"))
        )
        self._is_small = fits_broadcast(header_positions)
        names_expr = (
            r"transform(fields, name -> trim(TRAILING '\r' FROM name)) AS names"
        )
        headers = self._lookup(header_positions, "file", "place")
        self._headers = materialize(
            headers.selectExpr("file", "place AS _first", names_expr, "at_most")
        )

    def _lookup(self, file_lookup: DataFrame, *keys: str) -> DataFrame:
        return lookup_join(
            self._rows,
            file_lookup,
            keys,
            "inner",
            broadcast=self._is_small,
            spread_by="place",
        )

    def columns(self) -> list[str]:
        """Return the sorted, distinct column names across all headers."""
        names = (
            self._headers.selectExpr("explode(names)")
            .dropna()
            .distinct()
            .head(MAX_COLUMNS + 1)
        )
        if len(names) > MAX_COLUMNS:
            raise ValueError(
                f"the files in {self.uri} have more than {MAX_COLUMNS} columns in all"
            )
        return sorted(name for (name,) in names)

    def read(self, schema: StructType) -> DataFrame:
        """Union the files by column name, adding ``path`` and ``record_no`` for row lineage.

        Missing columns are null, duplicate column names use the first occurrence, and timestamps
        without a zone are UTC. A file with none of the columns, such as a marker, yields no rows.
        """
        name_literals = literals(schema.names)
        positions = (
            f"transform(array({name_literals}), name -> array_position(names, name))"
        )
        layouts = (
            self._headers.select("names")
            .distinct()
            .selectExpr("names", f"CAST({positions} AS ARRAY<SMALLINT>) AS _at")
            .filter("array_max(_at) > 0")
        )
        files = self._headers.join(layouts, "names").selectExpr(
            "file", "_first", "_at", f"{path_in_tree('file')} AS path"
        )
        columns = {
            field.name: _cast_field_expr(f"get(fields, _at[{index}] - 1)", field)
            for index, field in enumerate(schema)
        }
        records = self._lookup(files, "file").filter("place > _first")
        return records.select(
            *aliased_columns(**columns),
            "path",
            *aliased_columns(record_no="place - _first"),
        )
