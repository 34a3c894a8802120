"""Versioned Parquet tables with a stored schema and support for overwrites and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airmerge.functions.sql import literal
from airmerge.operators.changes import REMOVED_COLUMN
from airmerge.operators.execution import materialize
from airmerge.operators.hours import FlightHours
from airmerge.operators.joins import KeySet
from airmerge.operators.reshape import union_by_name
from airmerge.sources.flight_groups import (
    FLIGHT_GROUP,
    PartitionLayout,
    partition_sort_order,
    flight_group,
    with_flight_group,
)
from airmerge.sources.storage import Location, Version, VersionedFolder

# Compact this many delta layers of the same level into one to limit read amplification.
UPDATES_PER_FOLD = 8

# Maximum size of pending deltas, chosen to stay within Spark's default broadcast threshold.
PENDING_BYTES = 8 << 20


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def materialize_temp_table(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet in the shared checkpoint directory to allow column pruning."""
    path = (Location.scratch(rows.sparkSession) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_replacement_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a change set that deletes the ``old`` rows and inserts the ``new`` rows."""
    deletes = old.selectExpr(*keys, f"true AS {REMOVED_COLUMN}")
    inserts = new.selectExpr("*", f"false AS {REMOVED_COLUMN}")
    return inserts.unionByName(deletes, allowMissingColumns=True)


class SavedTable:
    """A Parquet table in a :class:`VersionedFolder`.

    A table partitioned by flight is rewritten per flight group and read in a single scan. Small
    updates can also be stored as delta layers, which ``read`` merges in without shuffling the base
    rows. Every write accepts ``note`` metadata, which is committed atomically with the rows.
    """

    def __init__(self, location: Location):
        self.spark = location.spark
        self.versions = VersionedFolder(location)

    def note(self) -> dict | None:
        """Return the latest commit's note, or ``None`` if nothing has been committed."""
        latest = self.versions.latest()
        return latest.details["note"] if latest else None

    def replace(
        self,
        rows: DataFrame,
        note: dict | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the saved rows."""
        write = rows.write.partitionBy(*partition_by).parquet
        return self._read(
            self.versions.publish(write, **_build_version_metadata(rows, note))
        ).drop(FLIGHT_GROUP)

    def replace_parts(
        self,
        rows: DataFrame,
        partition_column: str,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Overwrite the partitions in ``folders`` (default: all) and return the newly saved rows.

        Other partitions are neither read nor written. Columns missing from either the existing or
        the new rows are filled with null, and ``partition_column`` is dropped from the schema.
        """
        existing_schema_dfs = [] if folders is None else [self.read(folders=[])]
        metadata = _build_version_metadata(
            union_by_name([*existing_schema_dfs, rows.drop(partition_column)]), None
        )
        published = self.versions.publish_parts(
            rows.write.partitionBy(partition_column).parquet, folders, **metadata
        )
        return self._read(
            published,
            [name for name, n in published.parts.items() if n == published.number],
        )

    def filing(self, version: int | None = None) -> PartitionLayout:
        """Return the partition layout of the given version (default: latest)."""
        snapshot = (
            self.versions.latest()
            if version is None
            else self.versions.require(version)
        )
        return PartitionLayout(
            snapshot.details.get("long_flights", ()) if snapshot else ()
        )

    def replace_by_flight(self, rows: DataFrame, note: dict | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, partitioned by flight, and return the saved rows.

        Counting the rows would recompute them, so a flight not already marked as long stays in its
        flight group until an update rewrites that partition.
        """
        return self._read(self._file(rows, note, self.filing()))

    def replace_flights(
        self, flights: DataFrame, rows: DataFrame, note: dict | None = None
    ) -> None:
        """Atomically replace the data for ``flights`` with the matching records in ``rows``.

        Only the affected flight groups are read and written. A null flight ID is treated as a
        regular key. A table not yet partitioned by flight is fully rewritten with that layout.
        """
        self.settle()
        flight_keys = KeySet(flights, "flight_id")
        folders = self._folders(flight_keys.keys)
        unchanged_rows = flight_keys.drop(self.read(folders=folders))
        self._refile(unchanged_rows.unionByName(flight_keys.keep(rows)), note, folders)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        note: dict | None = None,
        defer: bool = False,
    ) -> None:
        """Idempotently upsert rows by their non-null ``keys``.

        A row with ``_removed`` set to true deletes its key, unless the change set also contains a
        new row for that key. If the table is partitioned by flight, ``keys`` must include
        ``flight_id`` and the affected flight groups are rewritten. With ``defer``, or for any other
        table, only a delta layer is written until the pending deltas exceed ``PENDING_BYTES``.
        """
        if REMOVED_COLUMN not in changes.columns:
            changes = changes.selectExpr("*", f"false AS {REMOVED_COLUMN}")
        latest = self.versions.latest()
        if latest is None:
            self.replace(_select_upserts(changes), note)
        elif defer or latest.parts is None:
            self._add_layer(latest, changes, keys, note)
        else:
            changes = materialize(changes)
            folders = self._folders(changes.select(*keys))
            unchanged_rows = self.read(folders=folders).join(
                changes, list(keys), "anti"
            )
            rows = unchanged_rows.unionByName(_select_upserts(changes)).selectExpr(
                *_get_version_schema(latest).names
            )
            self._refile(rows, note, folders)

    def settle(self) -> None:
        """Compact pending deltas into the base table, preserving its content and note.

        A table keyed by flight is also partitioned by flight, so that later updates rewrite only
        the affected flight groups.
        """
        latest = self.versions.require()
        if not (delta_layers := latest.layers[1:]):
            return
        note = latest.details["note"]
        keys = latest.details["keys"]
        if "flight_id" in keys:
            folders = self._folders(self._changes(latest, delta_layers).select(*keys))
            self._refile(self.read(folders=folders), note, folders)
        else:
            self.replace(self.read(), note)

    def read(
        self, version: int | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version (default: latest), pruned to ``folders`` if it tracks partitions."""
        return self._read(self.versions.require(version), folders).drop(FLIGHT_GROUP)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        latest = self.versions.latest()
        return (
            self._read(latest)
            if latest
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def read_groups(self, flights: DataFrame) -> DataFrame:
        """Read the whole partitions containing ``flights``, without listing other partitions."""
        return self.read(folders=self._folders(flights.select("flight_id")))

    def read_hours(self, hours: FlightHours) -> DataFrame:
        """Read the given hours, scanning only their flight groups (or weeks, for long flights)."""
        return hours.keep(self.read(folders=self._folders(hours.starts())))

    def read_flight(self, flight_id: str) -> DataFrame:
        """Read one flight, pruning partitions if the table is partitioned by flight."""
        flight_df = literal_table(self.spark, [(flight_id,)], "flight_id STRING")
        rows = self._read(self.versions.require(), self._folders(flight_df))
        if FLIGHT_GROUP in rows.columns:
            rows = rows.where(f"{FLIGHT_GROUP} = {flight_group(literal(flight_id))}")
        return rows.where(f"flight_id = {literal(flight_id)}").drop(FLIGHT_GROUP)

    def superseded(self) -> list[str]:
        """List directories the current version no longer references, for a retention job."""
        return self.versions.superseded()

    def _folders(self, keys: DataFrame) -> list[str] | None:
        """Return the partition directories for ``keys``, or ``None`` if not partitioned by flight."""
        partitions = self.versions.base_parts()
        return None if partitions is None else self.filing().folders(keys, partitions)

    def _refile(
        self, rows: DataFrame, note: dict | None, folders: Sequence[str] | None
    ) -> None:
        """Rewrite the given partitions (all if ``None``), splitting out newly long flights."""
        self._file(rows, note, self.filing().with_long_flights_of(rows), folders)

    def _file(
        self,
        rows: DataFrame,
        note: dict | None,
        layout: PartitionLayout,
        folders: Sequence[str] | None = None,
    ) -> Version:
        # Both strategies limit the partitions each task writes and split large ones across tasks.
        # A global sort samples its input first, though, so it computes the last stage twice.
        labelled_rows = layout.label(rows)
        sort_order = partition_sort_order(rows)
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            sorted_rows = labelled_rows.hint(
                "rebalance", FLIGHT_GROUP
            ).sortWithinPartitions(*sort_order)
        else:
            sorted_rows = labelled_rows.orderBy(*sort_order)
        writer = sorted_rows.write.partitionBy(FLIGHT_GROUP)
        metadata = {
            **_build_version_metadata(rows, note),
            "long_flights": list(layout.long_flights),
        }
        return self.versions.publish_parts(writer.parquet, folders, **metadata)

    def _add_layer(
        self,
        latest: Version,
        changes: DataFrame,
        keys: Sequence[str],
        note: dict | None,
    ) -> None:
        n_updates = latest.details.get("n_updates", 0) + 1
        metadata = {
            **latest.details,
            "note": note or {},
            "keys": list(keys),
            "n_updates": n_updates,
        }
        metadata.pop("parts", None)

        def publish_layer(rows: DataFrame, previous_layers: Sequence[int]) -> Version:
            return self.versions.publish(
                rows.write.parquet, **{**metadata, "earlier": previous_layers}
            )

        if FLIGHT_GROUP in _get_version_schema(latest).names:
            changes = with_flight_group(changes)
        latest = publish_layer(
            changes.selectExpr("*", f"{latest.number} AS _update"), latest.layers
        )
        if (
            sum(self.versions.location(n).size_bytes() for n in latest.layers[1:])
            > PENDING_BYTES
        ):
            self.settle()
            return
        while n_updates % UPDATES_PER_FOLD == 0:
            n_updates //= UPDATES_PER_FOLD
            retained_layers = latest.layers[:-UPDATES_PER_FOLD]
            layers_to_compact = latest.layers[-UPDATES_PER_FOLD:]
            latest = publish_layer(
                _get_latest_changes(self._changes(latest, layers_to_compact), keys),
                retained_layers,
            )

    def _changes(self, version: Version, numbers: Sequence[int]) -> DataFrame:
        schema = (
            _get_version_schema(version)
            .add(REMOVED_COLUMN, "boolean")
            .add("_update", "integer")
        )
        paths = (self.versions.location(number).path for number in numbers)
        return self.spark.read.schema(schema).parquet(*paths)

    def _read(
        self, version: Version, folders: Sequence[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(_get_version_schema(version))
        if version.parts is not None:
            return reader.parquet(*self.versions.part_paths(version, folders))
        base_layer, *delta_layers = version.layers
        if not delta_layers:
            return reader.parquet(version.path)
        base_rows = self._read(self.versions.require(base_layer), folders)
        changes = self._changes(version, delta_layers)
        keys = version.details["keys"]
        union_inputs = base_rows.join(changes, keys, "anti"), _select_upserts(
            _get_latest_changes(changes, keys)
        )
        return union_by_name(df.selectExpr(*base_rows.columns) for df in union_inputs)


def _build_version_metadata(rows: DataFrame, note: dict | None) -> dict:
    return {"schema": rows.schema.jsonValue(), "note": note or {}}


def _get_version_schema(version: Version) -> StructType:
    return StructType.fromJson(version.details["schema"])


def _select_upserts(changes: DataFrame) -> DataFrame:
    return changes.where(f"NOT {REMOVED_COLUMN}").drop(REMOVED_COLUMN)


def _get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY _update DESC, {REMOVED_COLUMN}"
    )
    ranked = changes.selectExpr("*", f"row_number() OVER ({window_spec}) AS _age")
    return ranked.where("_age = 1").drop("_age")
