"""Equi-joins for skewed lookups and for merging instruments on a common time base."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from airmerge.functions.sql import literals, aliased_columns
from airmerge.operators.execution import BROADCAST_ROWS, materialize

CLOCK_KEYS = ("flight_id", "ts")

# Salt by minute so that each bucket's rows can still be combined map-side.
NUM_SALTS = 16
MINUTE = "unix_seconds(ts) DIV 60"

MAX_LISTED_KEYS = 2000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast: bool = False,
    spread_by: str = MINUTE,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with about one row per key.

    Pass ``broadcast=True`` only after checking the lookup's size. Otherwise the join is salted by
    a hash of ``spread_by``, so that a hot key is split over several tasks. Later stages cannot
    reuse a salted partitioning, which leaves adaptive execution free to split those tasks further.
    """
    if broadcast:
        return rows.join(lookup.hint("broadcast"), list(keys), how)
    salted_rows = rows.selectExpr("*", f"pmod(hash({spread_by}), {NUM_SALTS}) AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS _salt"
    )
    # Spark's size estimate ignores the replication, so prevent an automatic broadcast.
    return salted_rows.join(
        replicated_lookup.hint("shuffle_hash"), [*keys, "_salt"], how
    ).drop("_salt")


def fits_broadcast(lookup: DataFrame) -> bool:
    """Check by row count whether a narrow table is small enough to broadcast."""
    return lookup.count() <= BROADCAST_ROWS


def size_aware_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str = MINUTE
) -> DataFrame:
    """Materialize the lookup and run a left :func:`lookup_join`, broadcasting it if it fits."""
    lookup = materialize(lookup)
    return lookup_join(
        rows, lookup, keys, broadcast=fits_broadcast(lookup), spread_by=spread_by
    )


def build_key_filter(
    wanted: DataFrame, key: str, max_listed: int = MAX_LISTED_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that keeps the rows whose ``key`` (a string or integer) is in ``wanted``.

    Up to ``max_listed`` keys become an ``IN`` list, which lets a Parquet scan skip the row groups
    of other keys. Larger sets use a semi-join, which is salted if the keys cannot be broadcast.
    """
    keys = wanted.select(key).dropna().distinct()
    key_values = [row[key] for row in keys.head(max_listed + 1)]
    if len(key_values) > max_listed:
        keys = materialize(keys)
        can_broadcast = fits_broadcast(keys)
        return lambda rows: lookup_join(
            rows, keys, [key], "semi", broadcast=can_broadcast, spread_by="*"
        )
    return lambda rows: rows.filter(
        f"{key} IN ({literals(key_values)})" if key_values else "false"
    )


class KeySet:
    """The distinct values of a column, including null, used to filter other tables."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.keys = materialize(rows.select(key).distinct())
        self._is_small = fits_broadcast(self.keys)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Keep the rows whose key is in the set."""
        return self._join(rows, "semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Drop the rows whose key is in the set."""
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        # Use a struct for a null-safe join: structs compare equal even when their fields are null.
        key_struct = f"struct({self.key}) AS _key"
        join_inputs = rows.selectExpr("*", key_struct), self.keys.selectExpr(key_struct)
        joined = lookup_join(
            *join_inputs, ["_key"], how, broadcast=self._is_small, spread_by="*"
        )
        return joined.drop("_key")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    spread_by: str = MINUTE,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without partition skew."""
    rows = materialize(rows)
    group_aggregates = rows.groupBy(*keys).agg(*aliased_columns(**aggregates))
    return size_aware_lookup_join(rows, group_aggregates, keys, spread_by)


def has_any_value(columns: Sequence[str]) -> str:
    """Return a SQL aggregate that is true if a group has a non-null value in any of ``columns``."""
    return f"count(coalesce({', '.join(columns)})) > 0"


def merge_instruments(
    time_base: DataFrame, *instruments: DataFrame, keys: Sequence[str] = CLOCK_KEYS
) -> DataFrame:
    """Left join each instrument onto ``time_base``, dropping unmatched instrument rows.

    Tables that were just resampled are already partitioned by the keys and join without a shuffle.
    """
    return reduce(
        lambda merged, instrument: merged.join(instrument, list(keys), "left"),
        instruments,
        time_base,
    )
