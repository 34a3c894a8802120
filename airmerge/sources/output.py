"""A job's output directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from airmerge.sources.bucketed import BucketedTable
from airmerge.sources.csv_exports import CsvExport
from airmerge.sources.storage import Location, VersionedFolder
from airmerge.sources.tables import SavedTable


class OutputFolder:
    """Named outputs under one path. Without a path, they are deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.location = Location(spark, path) if path else Location.scratch(spark)

    def table(self, name: str) -> SavedTable:
        """Open a Parquet table, which need not exist yet."""
        return SavedTable(self.location / name)

    def bucketed(self, name: str) -> BucketedTable:
        """Open a Parquet table bucketed for joins, which need not exist yet."""
        return BucketedTable(self.location / name)

    def live(self, name: str) -> SavedTable:
        """Open the current version of a table maintained by :mod:`airmerge.streaming.follow`."""
        return SavedTable(
            Location(self.location.spark, self.files(name).require().path) / name
        )

    def csv(self, name: str) -> CsvExport:
        """Open a table's CSV export."""
        return CsvExport(self.location / f"{name}_csv")

    def files(self, name: str) -> VersionedFolder:
        """Open a non-tabular output, such as a model."""
        return VersionedFolder(self.location / name)
