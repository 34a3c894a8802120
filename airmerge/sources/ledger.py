"""Incremental ingestion of a directory tree into saved tables, based on new or changed files.

A ledger records each ingested file's size, modification time and target partition. New files go to
new partitions. If a file is modified or deleted, its partition is invalidated and the remaining
files in that partition are reingested with the new ones. The ledger is committed last, so table
writes from an interrupted run are detected and redone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from airmerge.functions.sql import literals
from airmerge.sources.file_tree import FileTree
from airmerge.sources.tables import SavedTable

# Target input size per partition, and so roughly how much is reingested when one file changes.
PART_BYTES = 1 << 30

# Maximum files per incremental batch, since their paths are inlined in the scan's filter.
BATCH_FILES = 50_000

_LISTING_COLUMNS = ["path", "length", "modified"]

# Writes a DataFrame with a ``path`` column to the named table and returns the saved rows.
SaveFn = Callable[[str, DataFrame], DataFrame]

# Ingests a batch of files into every table and returns one row of ledger metadata per ``path``.
IngestFn = Callable[[FileTree, SaveFn], DataFrame]


class Ledger:
    """A persistent record of the ``files`` ingested into a set of ``tables``."""

    def __init__(self, files: SavedTable, tables: Mapping[str, SavedTable]):
        self.files = files
        self.tables = tables

    def follow(
        self, tree: FileTree, ingest_fn: IngestFn, rebuild: bool = False
    ) -> DataFrame:
        """Sync the tables with the tree's current files and return the ledger.

        Nothing is written if no file was added, deleted or changed in size or modification time.
        Runs a full refresh if ``rebuild`` is set or the ledger belongs to another tree.
        """
        metadata = self.files.note()
        if rebuild or metadata is None or metadata["tree"] != tree.uri:
            return self._add(tree, ingest_fn)
        while True:
            stale = self._stale_parts(tree)
            ingested_df = self.files.read()
            if stale:
                ingested_df = ingested_df.filter(f"folder NOT IN ({literals(stale)})")
            pending = tree.files.join(ingested_df, "path", "anti").head(BATCH_FILES)
            if pending or stale:
                ingested_df = self._add(
                    tree.only([file.path for file in pending]),
                    ingest_fn,
                    ingested_df,
                    stale,
                )
            if len(pending) < BATCH_FILES:
                return ingested_df

    def _stale_parts(self, tree: FileTree) -> list[str]:
        """Return partitions invalidated by a modified or deleted file, or by an interrupted run."""
        outdated_df = self.files.read().join(tree.files, _LISTING_COLUMNS, "anti")
        stale = {
            partition
            for (partition,) in outdated_df.select("folder").distinct().collect()
        }
        for name, version in self.files.note()["versions"].items():
            stale.update(self.tables[name].versions.parts_changed_since(version))
        return sorted(stale)

    def _add(
        self,
        batch: FileTree,
        ingest_fn: IngestFn,
        ingested_df: DataFrame | None = None,
        stale: list[str] | None = None,
    ) -> DataFrame:
        """Ingest a batch, replacing ``stale`` partitions, or all if ``ingested_df`` is omitted."""
        version = self.files.versions.next_number()
        n_partitions = batch.files.selectExpr(
            f"coalesce(sum(length), 0) DIV {PART_BYTES} + 1"
        ).head()[0]
        partition_expr = f"'{version}_' || pmod(xxhash64(path), {n_partitions})"
        new_partitions = [f"part={version}_{n}" for n in range(n_partitions)]
        replaced = None if ingested_df is None else stale + new_partitions

        def save_table(name: str, df: DataFrame) -> DataFrame:
            df = df.selectExpr("*", f"{partition_expr} AS part")
            if n_partitions > 1:
                # Rebalance to avoid writing a separate Parquet file for every small export.
                df = df.hint("rebalance", "part")
            return self.tables[name].replace_parts(df, "part", replaced)

        metadata_df = ingest_fn(batch, save_table).drop("length", "modified")
        files_df = batch.files.selectExpr("*", f"'part=' || {partition_expr} AS folder")
        files_df = files_df.join(metadata_df, "path", "left")
        versions = {
            name: table.versions.require().number for name, table in self.tables.items()
        }
        ledger_df = (
            files_df if ingested_df is None else ingested_df.unionByName(files_df)
        )
        return self.files.replace(ledger_df, {"tree": batch.uri, "versions": versions})
