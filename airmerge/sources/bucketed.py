"""Bucketed tables for shuffle-free joins.

Spark reads bucketing metadata only from its catalog. An external table is registered there just
long enough to write or to plan a read, so the directory is self-contained and works across sessions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, quoted
from airmerge.sources.storage import Location, VersionedFolder


class BucketedTable:
    """A Parquet table bucketed by its keys, with one sorted file per bucket.

    Tables with the same keys and number of buckets join bucket by bucket, without a shuffle.
    """

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.versions = VersionedFolder(folder.qualified())

    def note(self) -> dict | None:
        """Return the latest committed version's metadata note, or ``None`` if none is committed."""
        latest = self.versions.latest()
        return latest.details["note"] if latest else None

    def replace(
        self, df: DataFrame, keys: Sequence[str], num_buckets: int, note: dict
    ) -> None:
        """Overwrite the table by publishing ``df`` as a new version."""
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )

        def write(path: str) -> None:
            with self._entry() as table_name:
                writer.saveAsTable(table_name, "parquet", path=path)

        layout = {
            "schema": df.schema.toDDL(),
            "keys": list(keys),
            "buckets": num_buckets,
        }
        self.versions.publish(write, note=note, **layout)

    def read(self) -> DataFrame:
        """Read the table, exposing its bucketing to the query planner."""
        version = self.versions.require()
        keys = ", ".join(map(quoted, version.details["keys"]))
        with self._entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({version.details['schema']}) USING parquet"
                f" CLUSTERED BY ({keys}) SORTED BY ({keys})"
                f" INTO {version.details['buckets']} BUCKETS LOCATION {literal(version.path)}"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _entry(self) -> Iterator[str]:
        table_name = f"airmerge_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            # Dropping an external table does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
