"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) is online and needs only lengths, so each task tokenizes its
documents, assigns them to context windows and writes their token ids in one streaming pass. Open
windows are tracked by id and buffer no tokens. Each task finishes by emitting moves that compact
its remaining open windows, and those moves are applied on read.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.llm.corpus import checkpoint_to_parquet
from airmerge.llm.tokens import Encoder
from airmerge.llm.words import sanitize_text, split_by_bytes
from airmerge.operators.joins import fits_broadcast

_SLICE_BYTES = 2 << 20
_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
)


class Move(NamedTuple):
    """A move of ``length`` tokens from ``offset`` in one window to ``to_offset`` in ``to_id``."""

    sequence_id: int
    offset: int
    length: int
    to_id: int
    to_offset: int


_COLUMN_TYPES = {
    **dict.fromkeys(_PIECE_COLUMNS + Move._fields, "bigint"),
    "ids": "binary",
}


def choose_fill_level(level_counts: np.ndarray, length: int) -> int:
    """Return the fill level of the window to add a piece to, or 0 to open a new window.

    ``level_counts`` holds the number of partially filled windows at each level, and is 0 at both
    ends. The choice minimises the resulting sum of squared counts. Ties go to the fullest window.
    """
    source_counts = level_counts[:-length]
    target_counts = level_counts[length:]
    cost_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
    cost_delta[0] = 0
    cost_delta[:-1] += 2 * target_counts[:-1] + 1
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


class WindowPacker:
    """Tracks a task's open windows, assigning sequential ids from 0."""

    def __init__(self, capacity: int):
        self.capacity, self.n_opened = capacity, 0
        self.levels = np.zeros(capacity + 1, np.int64)
        self.waiting = defaultdict(deque)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a window at the best fill level (FIFO); return window id and offset."""
        level = choose_fill_level(self.levels, length)
        if level:
            self.levels[level] -= 1
            window_id = self.waiting[level].popleft()
        else:
            window_id, self.n_opened = self.n_opened, self.n_opened + 1
        if level + length < self.capacity:
            self.levels[level + length] += 1
            self.waiting[level + length].append(window_id)
        return window_id, level

    def close(self) -> Iterator[Move]:
        """Yield moves that fill the fullest windows with tokens from the ends of the emptiest.

        A source window's moves cover all its tokens. Any that remain get a move to the same window.
        """
        windows = deque(
            (window_id, level)
            for level in sorted(self.waiting)
            for window_id in self.waiting[level]
        )
        source_id = None
        while windows:
            target_id, level = windows.pop()
            if target_id == source_id:
                yield Move(target_id, 0, level, target_id, 0)
            while level < self.capacity and windows:
                source_id, remaining = windows.popleft()
                length = min(remaining, self.capacity - level)
                yield Move(source_id, remaining - length, length, target_id, level)
                level += length
                if remaining > length:
                    windows.appendleft((source_id, remaining - length))


def _to_record_batch(
    column_names: tuple[str, ...], rows: list[tuple]
) -> pa.RecordBatch:
    columns = dict(zip(column_names, zip(*rows)))
    nulls = [None] * len(rows)
    types = {
        name: sql_type.replace("bigint", "int64")
        for name, sql_type in _COLUMN_TYPES.items()
    }
    return pa.record_batch(
        {name: pa.array(columns.get(name, nulls), types[name]) for name in types}
    )


def _apply_moves(packed_rows: DataFrame) -> DataFrame:
    """Split the pieces in source windows at move boundaries and assign their new positions."""
    moves = packed_rows.filter("to_id IS NOT NULL").selectExpr(
        "sequence_id", "offset AS low", "offset + length AS high", "to_id", "to_offset"
    )
    moves = moves.hint("broadcast" if fits_broadcast(moves) else "shuffle_hash")
    return (
        packed_rows.filter("to_id IS NULL")
        .select(*_PIECE_COLUMNS)
        .join(moves, "sequence_id", "left")
        .selectExpr("*", "greatest(low - offset, 0) AS skipped")
        .selectExpr("*", "least(high - offset, length) - skipped AS taken")
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "substring(ids, int(4 * skipped + 1), int(4 * taken)) AS ids",
            "doc_tokens",
            "coalesce(to_id, sequence_id) AS sequence_id",
            "offset + skipped + coalesce(to_offset - low, 0) AS offset",
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int = 2048
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into sequences of ``capacity`` tokens, with one row per piece.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document, its token ``ids``
    as little-endian 32-bit integers, ``doc_tokens``, a ``sequence_id``, and its ``offset`` in that
    sequence. Each document ends with ``eos_token_id``. ``tokenizer_file`` is read on the driver and
    broadcast to the executors.

    A document is split only if it is longer than a sequence, or to fill the windows still open at
    the end of a partition, which leaves at most one incomplete sequence per partition. Sequence ids
    increase by partition and then by creation order, so they follow the order of a sorted input and
    a failed task can be retried independently.

    A null or empty text produces only ``eos_token_id``. Duplicate rows and rows with null ids are
    packed normally. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def iter_pieces(texts: pa.RecordBatch, packer: WindowPacker) -> Iterator[tuple]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_tokenizer.value:
            broadcast_tokenizer.value["encoder"] = Encoder(
                broadcast_tokenizer.value["definition"]
            )
        encoded = broadcast_tokenizer.value["encoder"].encode(texts["text"])
        eos = np.array([eos_token_id], "<u4")
        for doc_id, ids in zip(texts["doc_id"].tolist(), encoded):
            ids = np.concatenate([ids, eos])
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                yield doc_id, start, len(piece), piece.tobytes(), len(
                    ids
                ), *packer.place(len(piece))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(capacity)
        for batch in batches:
            for chunk in split_by_bytes(batch["text"], _SLICE_BYTES):
                yield _to_record_batch(
                    _PIECE_COLUMNS, list(iter_pieces(batch[chunk], packer))
                )
                pa.default_memory_pool().release_unused()
        yield _to_record_batch(Move._fields, list(packer.close()))

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    packed_rows = texts.mapInArrow(
        pack_partition,
        ", ".join(f"{name} {sql_type}" for name, sql_type in _COLUMN_TYPES.items()),
    )
    partition_offset = F.expr("shiftleft(bigint(spark_partition_id()), 32)")
    global_ids = {
        name: partition_offset + F.col(name) for name in ("sequence_id", "to_id")
    }
    return _apply_moves(checkpoint_to_parquet(packed_rows.withColumns(global_ids)))
