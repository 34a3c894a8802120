"""Append-only storage of stream rows, for results that cannot be updated from aggregates alone."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from airmerge.session import run_concurrently
from airmerge.sources.storage import VersionedFolder

# Size-tiered compaction merges a tier once it has this many segments. The segment count and write
# amplification therefore grow only logarithmically with the journal's size.
SEGMENTS_PER_FOLD = 8
SMALL_SEGMENT_BYTES = 1 << 20


def _size_tier(size: int) -> int:
    return int(math.log(max(size / SMALL_SEGMENT_BYTES, 1), SEGMENTS_PER_FOLD))


class Journal:
    """Append-only tables written in batches. Each row records its ``batch`` number.

    ``schemas`` declares the tables. Each batch is written as a segment: a version of ``folder``
    with a subdirectory per table. Rows are sorted by ``sort_columns`` to enable data skipping.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        schemas: Mapping[str, str],
        sort_columns: Sequence[str],
    ):
        self.spark = folder.folder.spark
        self.folder = folder
        self.schemas = schemas
        self.order = sort_columns
        latest = folder.latest()
        self._state = latest.details if latest else {"segments": [], "batch": 0}

    @property
    def batch(self) -> int:
        """The number of the latest batch, including one still being written."""
        return self._state["batch"]

    def record(self, follows: dict | None, write: Callable[[], None]) -> None:
        """Atomically append everything that ``write`` saves as one batch.

        ``follows`` describes the preceding state and serves as an idempotency key, so a batch
        retried after a failure is not appended twice.
        """
        if self.batch and self._state["follows"] == follows:
            return
        while segments_to_compact := self._due_for_compaction():
            self._publish(
                partial(self._compact, segments_to_compact),
                replaced=segments_to_compact,
            )
        self._state = {**self._state, "batch": self.batch + 1, "follows": follows}
        self._publish(write)

    def save(self, name: str, rows: DataFrame) -> None:
        """Append rows to one table in the segment being written."""
        self._write(rows, f"table={name}")
        self._segment["tables"].append(name)

    def save_stacked(self, rows: DataFrame) -> None:
        """Route rows to tables by their ``table`` column in one write. Call before any ``save``."""
        self._write(rows, "", "table")
        entries = self.folder.location(self._segment["number"]).names()
        self._segment["tables"] += [
            name.partition("=")[2] for name in entries if "=" in name
        ]

    def table(self, name: str) -> DataFrame:
        """Read a table's rows from all batches."""
        return self._read(name, self._state["segments"])

    def last(self, name: str) -> DataFrame:
        """Read a table's rows from the latest batch."""
        return self._read(name, [self._segment])

    @property
    def _segment(self) -> dict:
        return self._state["segments"][-1]

    def _read(self, name: str, segments: Sequence[dict]) -> DataFrame:
        segment_numbers = (
            segment["number"] for segment in segments if name in segment["tables"]
        )
        paths = (
            (self.folder.location(number) / f"table={name}").path
            for number in segment_numbers
        )
        return self.spark.read.schema(f"{self.schemas[name]}, batch INT").parquet(
            *paths
        )

    def _order_of(self, rows: DataFrame) -> list[str]:
        return [name for name in (*self.order, "batch") if name in rows.columns]

    def _write(self, rows: DataFrame, subfolder: str, *partition_by: str) -> None:
        if "batch" not in rows.columns:
            rows = rows.selectExpr("*", f"{self.batch} AS batch")
        writer = rows.sortWithinPartitions(*partition_by, *self._order_of(rows)).write
        destination = self.folder.location(self._segment["number"]) / subfolder
        writer.partitionBy(*partition_by).parquet(destination.path)

    def _publish(
        self, write: Callable[[], None], replaced: Sequence[dict] = ()
    ) -> None:
        retained_segments = [
            segment for segment in self._state["segments"] if segment not in replaced
        ]
        new_segment = {"number": self.folder.next_number(), "tables": []}
        retained_numbers = [segment["number"] for segment in retained_segments]
        self._state = {
            **self._state,
            "segments": [*retained_segments, new_segment],
            "earlier": retained_numbers,
        }

        def write_and_record_size(path: str) -> None:
            write()
            new_segment["bytes"] = (
                self.folder.location(new_segment["number"]).make_folder().size_bytes()
            )

        self.folder.publish(write_and_record_size, **self._state)

    def _due_for_compaction(self) -> list[dict]:
        size_tiers = defaultdict(list)
        for segment in self._state["segments"]:
            size_tiers[_size_tier(segment["bytes"])].append(segment)
        return next(
            (tier for tier in size_tiers.values() if len(tier) >= SEGMENTS_PER_FOLD), []
        )

    def _compact(self, segments: Sequence[dict]) -> None:
        def compact_table(name: str) -> None:
            rows = self._read(name, segments)
            self.save(name, rows.repartitionByRange(*self._order_of(rows)))

        table_names = {name for segment in segments for name in segment["tables"]}
        run_concurrently(
            self.spark, (partial(compact_table, name) for name in table_names)
        )
