"""A Bloom filter for key sets that are too large to broadcast.

This is the split-block variant used by Parquet: each key hashes to one block of eight words and
sets one bit per word. Blocks are stored as rows of a bounded-size table, so a membership test is a
broadcast join and a few bitwise operations in the same stage as the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import aliased_columns
from airmerge.operators import joins
from airmerge.operators.execution import materialize

# The false positive rate is about 0.1% at the target load and about 50% at the maximum.
KEYS_PER_BLOCK = 32
MAX_KEYS_PER_BLOCK = 160

_WORD_COLUMNS = [f"_word{i}" for i in range(8)]


class BloomFilter:
    """Bloom filter over the ``key`` column, with its block count capped at the broadcast limit."""

    def __init__(self, keys_df: DataFrame, key: str):
        n_keys = keys_df.count()
        n_blocks = min(math.ceil((n_keys + 1) / KEYS_PER_BLOCK), joins.BROADCAST_ROWS)
        self._block = f"pmod(xxhash64(0, {key}), {n_blocks})"
        self._bits = {
            word: f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * i}) & 63))"
            for i, word in enumerate(_WORD_COLUMNS)
        }
        self._blocks = None
        if n_keys <= n_blocks * MAX_KEYS_PER_BLOCK:
            word_aggs = aliased_columns(
                **{word: f"bit_or({bit})" for word, bit in self._bits.items()}
            )
            self._blocks = materialize(
                keys_df.groupBy(*aliased_columns(_block=self._block)).agg(*word_aggs)
            )

    def screen(self, df: DataFrame) -> DataFrame:
        """Return matching rows plus any false positives, or all rows if the filter is saturated."""
        if self._blocks is None:
            return df
        bit_checks = [f"({word} & {bit}) != 0" for word, bit in self._bits.items()]
        might_contain = F.expr(" AND ".join([f"_block = {self._block}", *bit_checks]))
        return df.join(self._blocks.hint("broadcast"), might_contain, "semi")
