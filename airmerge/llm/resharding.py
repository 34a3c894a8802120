"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files. A min-cost flow determines how many bytes to transfer between
shards, and transfers are taken as contiguous row ranges from the end of the source shard. Only
files that lose rows are rewritten, each by the tasks that read it, so no text is shuffled. Target
shards just gain files. As with any scan, the driver holds only a few statistics per file.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airmerge.functions.sql import aliased_columns
from airmerge.llm.corpus import checkpoint_to_parquet, unnest_columns, working_tables
from airmerge.llm.flow import Transfer, plan_transfers
from airmerge.operators.execution import BROADCAST_ROWS
from airmerge.operators.joins import lookup_join
from airmerge.sources.storage import Location, VersionedFolder
from airmerge.sources.tables import literal_table

# Document size is the UTF-8 length plus a terminator byte, so even null text has a nonzero size.
TEXT_BYTES = "coalesce(bigint(octet_length(text)), 0) + 1"

# Cumulative sizes are computed in blocks of this many rows to spread a large file across tasks.
BLOCK_ROWS = 256


class _Span(NamedTuple):
    """A file's byte range ``[start, end)``, assigned to the ``target`` shard."""

    file: str
    start: int
    end: int
    target: int


def _allocate_capacities(
    total: int, weights: Sequence[float], slack: float
) -> list[int]:
    if not weights or min(weights) < 0 or sum(weights) <= 0 or slack < 0:
        raise ValueError(
            "weights and slack must not be negative, and some weight must be positive"
        )
    cum_weights = [0, *accumulate(map(Fraction, weights))]
    capacity = math.ceil(total * (1 + Fraction(slack)))
    return [
        upper - lower
        for lower, upper in pairwise(
            capacity * w // cum_weights[-1] for w in cum_weights
        )
    ]


def _plan_spans(
    files: Sequence[str], file_sizes: dict, transfers: Iterable[Transfer]
) -> Iterator[_Span]:
    """Map one shard's transfers to byte ranges in its files, placing retained data first."""
    pending = sorted(transfers, key=lambda t: (t.source == t.target, -t.target))
    remaining = 0
    for file in files:
        start = 0
        while start < file_sizes.get(file, 0):
            if not remaining:
                _, target, remaining = pending.pop()
            length = min(remaining, file_sizes[file] - start)
            yield _Span(file, start, start + length, target)
            start = start + length
            remaining = remaining - length


def _list_files(df: DataFrame) -> list[str]:
    files_df = df.select(df.metadataColumn("_metadata").file_path).distinct()
    return sorted(file for (file,) in files_df.collect())


@dataclass(frozen=True)
class ShardSet:
    """A corpus split into ``shards``, each an ordered list of file URIs. Files are immutable.

    ``transfers`` is the plan that produced this shard set from the previous one.
    """

    spark: SparkSession
    schema: StructType
    shards: Sequence[Sequence[str]]
    transfers: Sequence[Transfer] = ()

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> ShardSet:
        """Create one shard per non-empty Parquet file at ``path``, without partition discovery."""
        df = spark.read.parquet(path, recursiveFileLookup=True)
        return cls(spark, df.schema, [[file] for file in _list_files(df)])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardSet:
        """Load the latest committed result of :meth:`reshard` from ``folder``."""
        metadata = VersionedFolder(Location(spark, folder)).require().details
        transfers = [Transfer(*entry) for entry in metadata["transfers"]]
        return cls(
            spark,
            StructType.fromJson(metadata["schema"]),
            metadata["shards"],
            transfers,
        )

    def with_files(self, path: str) -> ShardSet:
        """Append each non-empty Parquet file at ``path`` as a new shard, ready for resharding.

        Resharding with the previous weights then distributes the new rows across the existing
        shards. If those were balanced, none of their rows move. The files must have the same
        columns as the shard set and must not already belong to it.
        """
        new_set = self.of_files(self.spark, path)
        expected, actual = (
            sorted(field.simpleString() for field in shard_set.schema)
            for shard_set in (self, new_set)
        )
        if actual != expected:
            raise ValueError(f"{path} has the columns {actual}, not {expected}")
        if {file for files in self.shards for file in files} & {
            file for (file,) in new_set.shards
        }:
            raise ValueError(f"{path} has files that are in the set already")
        return replace(self, shards=[*self.shards, *new_set.shards], transfers=())

    def read_shard(self, shard_id: int) -> DataFrame:
        """Read one shard in the same format as :meth:`read`, opening only that shard's files."""
        if not 0 <= shard_id < len(self.shards):
            raise IndexError(f"there is no shard {shard_id} among {len(self.shards)}")
        pruned_shards = [
            files if n == shard_id else [] for n, files in enumerate(self.shards)
        ]
        return replace(self, shards=pruned_shards).read()

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a contiguous zero-based index per shard.

        Existing columns with those names are overwritten.
        """
        file_positions = [
            (file, n, i)
            for n, files in enumerate(self.shards)
            for i, file in enumerate(files)
        ]
        df = self._rows(file for file, *_ in file_positions)
        offsets_df = (
            df.groupBy("file")
            .count()
            .join(
                literal_table(
                    self.spark, file_positions, "file STRING, shard INT, n INT"
                ),
                "file",
            )
            .selectExpr(
                "*", "sum(count) OVER (PARTITION BY shard ORDER BY n) - count AS before"
            )
        )
        joined_df = _lookup(
            df, offsets_df.select("file", "shard", "before"), len(file_positions)
        )
        return unnest_columns(joined_df, shard="shard", slot="before + row_no")

    def reshard(
        self,
        weights: Sequence[float],
        folder: str | None = None,
        size: str = TEXT_BYTES,
        slack: float = 0,
        zones: Sequence[Hashable] = (),
    ) -> ShardSet:
        """Create one proportionally sized shard per weight and save the shard set in ``folder``.

        ``size`` is a SQL expression; nulls and values below 1 count as 1, and ``"1"`` balances row
        counts exactly. A shard may exceed its share by the fraction ``slack`` if that reduces data
        movement. Ties between minimal plans are broken by the least movement across ``zones``.
        Documents are assigned by their midpoint and never split, so each transfer is accurate to
        within one document.

        The new shard set references unchanged files in place, so do not delete them. It is
        committed only once complete. Without a folder, it lasts for the application's lifetime.
        Rows are identified by position only, so nulls, ties and duplicates need no special
        handling. All columns pass through unchanged, and empty input produces empty shards.
        """
        shard_by_file = {
            file: shard for shard, files in enumerate(self.shards) for file in files
        }
        with working_tables():
            row_sizes_df = checkpoint_to_parquet(
                self._rows(shard_by_file, f"greatest(bigint({size}), 1)").drop("row")
            )
            file_sizes = dict(row_sizes_df.groupBy("file").sum("size").collect())
            shard_sizes = [
                sum(file_sizes.get(file, 0) for file in files) for files in self.shards
            ]
            transfers = plan_transfers(
                shard_sizes,
                _allocate_capacities(sum(shard_sizes), weights, slack),
                zones,
            )
            by_source = defaultdict(list)
            for transfer in transfers:
                by_source[transfer.source].append(transfer)
            spans = [
                span
                for n in by_source
                for span in _plan_spans(self.shards[n], file_sizes, by_source[n])
            ]
            row_ranges = self._pieces(row_sizes_df, spans, file_sizes)

        affected_files = {
            file for file, _, _, target in row_ranges if target != shard_by_file[file]
        }
        shards = [[] for _ in weights]
        for file in (
            file
            for file in shard_by_file
            if file in file_sizes and file not in affected_files
        ):
            shards[shard_by_file[file]].append(file)

        def write(path: str) -> None:
            for target, file in self._rewrite(
                [r for r in row_ranges if r[0] in affected_files], path
            ):
                shards[target].append(file)

        location = (
            Location(self.spark, folder) if folder else Location.scratch(self.spark)
        )
        metadata = {
            "schema": self.schema.jsonValue(),
            "shards": shards,
            "transfers": transfers,
        }
        VersionedFolder(location).publish(write, **metadata)
        return replace(self, shards=shards, transfers=transfers)

    def _rows(self, files: Iterable[str], size: str = "0") -> DataFrame:
        """Read files as ``file``, ``split``, ``row_no``, ``size`` and a ``row`` struct."""
        paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            metadata.file_path,
            metadata.file_block_start,
            metadata.row_index,
            F.expr(size),
            F.struct("*"),
        ).toDF("file", "split", "row_no", "size", "row")

    def _pieces(
        self, row_sizes_df: DataFrame, spans: Sequence[_Span], file_sizes: dict
    ) -> list[tuple]:
        """Convert byte spans to ``(file, first row, last row, target)`` ranges, possibly empty."""
        partial_spans = [
            span for span in spans if span.end - span.start < file_sizes[span.file]
        ]
        full_ranges = [
            (span.file, 0, file_sizes[span.file], span.target)
            for span in set(spans) - set(partial_spans)
        ]
        bounds_df = literal_table(
            self.spark,
            partial_spans,
            "file STRING, start BIGINT, end BIGINT, target INT",
        )
        df = _lookup(
            row_sizes_df, bounds_df.select("file").distinct(), len(partial_spans)
        )
        df = df.selectExpr(
            "file", "row_no", "size", f"row_no DIV {BLOCK_ROWS} AS block"
        )
        offsets_df = (
            df.groupBy("file", "block")
            .agg(*aliased_columns(bytes="sum(size)"))
            .selectExpr(
                "*",
                "sum(bytes) OVER (PARTITION BY file ORDER BY block) - bytes AS before",
            )
        )
        end_offset = (
            "before + sum(size) OVER (PARTITION BY file, block ORDER BY row_no)"
        )
        midpoints_df = df.join(offsets_df, ["file", "block"]).selectExpr(
            "file", "row_no", f"{end_offset} - (size + 1) DIV 2 AS middle"
        )
        ranges_df = (
            _lookup(midpoints_df, bounds_df, len(partial_spans))
            .filter("middle >= start AND middle < end")
            .groupBy("file", "start", "target")
            .agg(*aliased_columns(first="min(row_no)", last="max(row_no)"))
        )
        return full_ranges + list(
            map(tuple, ranges_df.select("file", "first", "last", "target").collect())
        )

    def _rewrite(
        self, row_ranges: Sequence[tuple], path: str
    ) -> Iterator[tuple[int, str]]:
        """Write each row range to separate files and yield ``(target, file)`` pairs in order."""
        file_positions = {
            file: (n, i)
            for n, files in enumerate(self.shards)
            for i, file in enumerate(files)
        }
        # Sort retained ranges first so that their rows keep the same slots.
        row_ranges = sorted(
            row_ranges,
            key=lambda r: (file_positions[r[0]][0] != r[3], file_positions[r[0]], r[1]),
        )
        indexed_ranges = [(i, *row_range[:3]) for i, row_range in enumerate(row_ranges)]
        ranges_df = literal_table(
            self.spark, indexed_ranges, "n INT, file STRING, first BIGINT, last BIGINT"
        )
        partition_col = "piece"
        sort_col = f"row_no_{uuid.uuid4().hex}"
        while partition_col in map(str.lower, self.schema.names):
            partition_col += "_"
        (
            _lookup(
                self._rows({file for file, *_ in row_ranges}),
                ranges_df,
                len(row_ranges),
                "split",
            )
            .filter("row_no >= first AND row_no <= last")
            .selectExpr(
                f"printf('%010d-%015d', n, split) AS {partition_col}",
                f"row_no AS {sort_col}",
                "row.*",
            )
            .sortWithinPartitions(partition_col, sort_col)
            .drop(sort_col)
            .write.option("maxRecordsPerFile", 0)
            .parquet(path, partitionBy=partition_col)
        )
        for file in _list_files(self.spark.read.schema(self.schema).parquet(path)):
            yield row_ranges[int(re.findall(r"=(\d+)-", file)[-1])][3], file


def _lookup(
    df: DataFrame, lookup_df: DataFrame, n_rows: int, salt: str = "row_no"
) -> DataFrame:
    should_broadcast = n_rows <= BROADCAST_ROWS
    return lookup_join(
        df, lookup_df, ["file"], "inner", broadcast=should_broadcast, spread_by=salt
    )
