"""Read text files of any size with line numbers.

Spark reads a large file in splits, so a task knows neither the file's header nor its own line
offset. The scanned lines are therefore materialized and aggregated to one summary row per split.
Only the summaries are shuffled by file. They are then joined back to the lines as a lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.operators.execution import materialize
from airmerge.operators.joins import fits_broadcast, lookup_join
from airmerge.sources.file_tree import FileTree, path_in_tree
from airmerge.sources.tables import materialize_temp_table

_SPLIT_KEYS = ["file", "split"]


class TextTree:
    """A line reader for a tree of LF- or CRLF-delimited files, which may be compressed.

    ``lines`` contains every ``line`` with its ``path`` and 1-based ``line_no``. ``headers``
    contains the first line of each file. Invalid UTF-8 bytes are replaced, so that a badly encoded
    unit symbol does not make a file unreadable.
    """

    def __init__(self, tree: FileTree):
        self.files = tree.files
        self._rows = materialize_temp_table(
            tree.scan(tree.spark.read.format("text").option("lineSep", "\n"))
        )
        split_stats = self._rows.groupBy(*_SPLIT_KEYS).agg(
            *aliased_columns(
                _first="min(place)",
                _lines="count(*)",
                _bytes="sum(octet_length(value) + 1)",
            )
        )
        file_window = "OVER (PARTITION BY file)"
        self._splits = materialize(
            split_stats.selectExpr("*", f"{path_in_tree('file')} AS path")
            .join(self.files, "path")
            .selectExpr(
                *_SPLIT_KEYS,
                "path",
                "_first",
                "sum(_lines) OVER (PARTITION BY file ORDER BY split) - _lines AS _before",
                f"IF(sum(_bytes) {file_window} = length + 1, sum(_lines) {file_window}, 0) AS _unended",
            )
        )
        self._is_small = fits_broadcast(self._splits)
        header_positions = self._splits.filter("_before = 0").selectExpr(
            "_first AS place"
        )
        self.lines = self._lines(self._rows)
        self.headers = materialize(
            self._lines(self._lookup(self._rows, header_positions, ["place"], "semi"))
        )

    def _lookup(
        self, rows: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
    ) -> DataFrame:
        """Join lines to a lookup table with at most one row per split."""
        return lookup_join(
            rows, lookup, join_keys, how, broadcast=self._is_small, spread_by="place"
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        with_offsets = self._lookup(rows, self._splits, _SPLIT_KEYS, "inner")
        return with_offsets.selectExpr("*", "place - _first + _before + 1 AS line_no")

    def _lines(self, rows: DataFrame) -> DataFrame:
        ends_in_crlf = r"endswith(text, '\r') AND line_no != _unended"
        strip_cr_expr = f"IF({ends_in_crlf}, left(text, length(text) - 1), text)"
        decoded = self._numbered(rows).selectExpr("*", "make_valid_utf8(value) AS text")
        return decoded.selectExpr("path", "line_no", f"{strip_cr_expr} AS line")

    def lines_with(self, file_metadata: DataFrame) -> DataFrame:
        """Join the lines to a narrow table of file metadata on ``path``."""
        file_metadata = materialize(file_metadata)
        can_broadcast = fits_broadcast(file_metadata)
        return lookup_join(
            self.lines,
            file_metadata,
            ["path"],
            "inner",
            broadcast=can_broadcast,
            spread_by="line_no",
        )

    def digests(self) -> DataFrame:
        """Return each file's ``path``, ``length`` and content ``digest`` for duplicate detection.

        Each line is hashed with its line number, so a file's splits can be hashed in parallel.
        """
        hash_exprs = (f"bit_xor(xxhash64({seed}, line_no, value))" for seed in (0, 1))
        hashes = aliased_columns(_hashes=f"array({', '.join(hash_exprs)})")
        return self.files.join(
            self._numbered(self._rows).groupBy("path").agg(*hashes), "path", "left"
        ).selectExpr(
            "path",
            "length",
            "array_append(coalesce(_hashes, array()), length) AS digest",
        )
