"""CSV exports of tables, for users without Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airmerge.functions.sql import literal, quoted
from airmerge.sources.flight_groups import FLIGHT_GROUP, partition_sort_order
from airmerge.sources.storage import Location, Version, VersionedFolder, differing_parts
from airmerge.sources.tables import SavedTable

# RFC 4180 quoting, untrimmed strings, and ISO 8601 UTC timestamps with microsecond precision.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_EXPORT_OPTIONS = {**CSV_DIALECT, "header": "true", "nullValue": "NA"}

CURRENT_MARKER = "_CURRENT"


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name != FLIGHT_GROUP
    ]
    arguments = f"{literal(pattern)}, {literal(replacement)}"
    return df.withColumns(
        {
            name: F.expr(f"regexp_replace({quoted(name)}, {arguments})")
            for name in string_columns
        }
    )


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    return _replace_in_string_columns(df, r"\A\\*NA\z", r"\\$0").write.options(
        **_EXPORT_OPTIONS
    )


class CsvExport:
    """A table published as CSV files, each with a header and with ``NA`` for nulls.

    A literal ``NA`` string, with any leading backslashes, is escaped with one more backslash. The
    ``_CURRENT`` marker file lists the subdirectories of the current export, one per line.
    """

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.versions = VersionedFolder(folder)

    def note(self) -> dict | None:
        """Return the latest committed export's metadata note, or ``None`` if none is committed."""
        latest = self.versions.latest()
        return latest.details["note"] if latest else None

    def publish(self, df: DataFrame, note: dict | None = None) -> str:
        """Replace the export with ``rows``, and return the folder that holds the new files."""
        details = {"schema": df.schema.jsonValue(), "note": note or {}}
        version = self.versions.publish(_build_csv_writer(df).csv, **details)
        self._announce(version)
        return version.path

    def mirror(self, table: SavedTable) -> None:
        """Sync the export with a saved table.

        If the table is partitioned by flight group, only partitions changed since the last sync
        are written.
        """
        source = table.versions.require()
        latest = self.versions.latest()
        note = (
            {"version": source.number}
            if source.parts is None
            else {"parts": source.parts}
        )
        previous_note = self.note() or {}
        if previous_note == note:
            self._announce(latest)
        elif source.parts is None:
            self.publish(table.read(source.number), note)
        else:
            stale_parts = (
                differing_parts(previous_note["parts"], source.parts)
                if "parts" in previous_note
                else None
            )
            df = table.read(source.number, stale_parts)
            partitioning = table.filing(source.number)
            sorted_df = partitioning.label(df).sortWithinPartitions(
                *partition_sort_order(df)
            )
            write = _build_csv_writer(sorted_df).partitionBy(FLIGHT_GROUP).csv
            schema = df.schema.jsonValue()
            self._announce(
                self.versions.publish_parts(
                    write, stale_parts, schema=schema, note=note
                )
            )

    def _folders(self, version: Version) -> list[str]:
        return (
            [version.path]
            if version.parts is None
            else self.versions.part_paths(version)
        )

    def _announce(self, version: Version) -> None:
        root = self.versions.folder
        text = "".join(
            f"{path.removeprefix(root.path + '/')}\n" for path in self._folders(version)
        )
        if (
            not (root / CURRENT_MARKER).exists()
            or (root / CURRENT_MARKER).read_text() != text
        ):
            (root / CURRENT_MARKER).write_text(text)

    def read(self, line_breaks: bool = False) -> DataFrame:
        """Read the export with its published schema, failing on malformed records.

        Set ``line_breaks`` if fields may span lines. Files then cannot be split across tasks.
        """
        version = self.versions.require()
        df = self.spark.read.options(**_EXPORT_OPTIONS).csv(
            self._folders(version),
            schema=StructType.fromJson(version.details["schema"]),
            mode="FAILFAST",
            enforceSchema=False,
            multiLine=line_breaks,
        )
        return _replace_in_string_columns(df, r"\A\\(\\*NA)\z", "$1")
