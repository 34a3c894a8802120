"""Tokenize and hash batches of texts on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit memory use: intermediate arrays are about 20 times the size of the input text.
BATCH_SLICE_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str) -> Column:
    """Prepare a text column for Python: convert nulls to empty and replace invalid UTF-8."""
    return F.expr(f"make_valid_utf8(coalesce(string({column}), ''))")


def split_by_bytes(
    texts: pa.Array, target_bytes: int = BATCH_SLICE_BYTES
) -> list[slice]:
    """Split a batch at text boundaries into slices of roughly ``target_bytes`` each."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // target_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(bounds)]


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per value of the integer column ``key``. Batches must be sorted by it."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = [
            0,
            *(np.flatnonzero(np.diff(batch[key].to_numpy())) + 1).tolist(),
            len(batch),
        ]
        return (batch[start:end] for start, end in pairwise(bounds) if end > start)

    runs = (run for batch in batches for run in split_by_key(batch))
    return (
        pa.Table.from_batches(group)
        for _, group in groupby(runs, lambda run: run[key][0])
    )


def map_texts(
    func: Callable[..., pa.Array], return_type: str, text_col: str, *other_cols: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a text column and any additional columns."""

    def apply(*columns):
        results = [
            func(*(column[part] for column in columns))
            for part in split_by_bytes(columns[0])
        ]
        # Python workers are reused across tasks and would otherwise hold memory the JVM needs.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)(sanitize_text(text_col), *other_cols)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and an array of boundary offsets."""
    offsets = prefix_sums(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying. Inverse of :func:`texts_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.cumsum(np.pad(values, (1, 0)))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment between consecutive ``bounds``."""
    return np.diff(prefix_sums(values)[bounds])


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
    return (hashes ^ (hashes >> np.uint64(29))).view(np.int64)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with a 64-bit hash for each word.

    Text ``i`` contains the words in ``bounds[i]:bounds[i + 1]``. ``starts`` holds each word's byte
    offset in ``data``, the concatenation of all texts with a newline after each.
    """

    def __init__(
        self, texts: pa.Array, normalise: Callable[[bytes], bytes] | None = None
    ):
        terminated = pc.binary_join_element_wise(texts.cast("binary"), b"", b"\n")
        self.data, offsets = texts_to_buffers(terminated)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = edges[::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

        words = buffers_to_texts(
            self.data[in_word], prefix_sums(edges[1::2] - self.starts)
        )
        self._encoded = words.dictionary_encode()
        self.hashes = self.hashed(normalise)

    def hashed(self, normalise: Callable[[bytes], bytes] | None) -> np.ndarray:
        """Return the hash of each normalised word, computed once per distinct word."""
        vocab = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        normalised = map(normalise, vocab) if normalise else vocab
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalised), np.uint64, len(vocab)
        )
        return hashes[self._encoded.indices.to_numpy()]

    def fits(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a complete ``n``-gram within their text."""
        return (
            np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes)) >= n
        )

    def window_hashes(self, n: int) -> np.ndarray:
        """Hash the ``n``-gram starting at each word. Valid only where :meth:`fits` is true."""
        padded = np.pad(self.hashes, (0, n))
        ngram_hashes = np.zeros_like(self.hashes)
        for shift in range(n):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded[shift : shift + len(ngram_hashes)]
        return _mix_hashes(ngram_hashes)

    def run_hashes(self, bounds: np.ndarray) -> np.ndarray:
        """Hash each segment between consecutive ``bounds``. The segments must cover all words."""
        positions = np.arange(len(self.hashes)) - np.repeat(
            bounds[:-1], np.diff(bounds)
        )
        return segment_sums(
            _mix_hashes(self.hashes + positions.astype(np.uint64) * _HASH_MULTIPLIER),
            bounds,
        )
