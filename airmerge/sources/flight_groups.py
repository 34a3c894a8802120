"""Partitioning of saved tables and their CSV exports: one partition per hundred flights.

Partitioning by flight would create too many small files. The number of groups grows with the
archive, and reading or rewriting one flight touches at most a hundred. A very long flight would
skew its group, so it is partitioned by week instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmerge.functions.clock import DAY, overlapping_time_buckets
from airmerge.functions.sql import literals

FLIGHT_GROUP = "flight_group"

# Above this row count (three weeks of time buckets), a flight is larger than a typical group.
LONG_FLIGHT_ROWS = 200_000

# Long flight IDs are inlined in query plans. Any beyond this limit stay in their regular groups.
MAX_LONG_FLIGHTS = 1000

# Precedes the week number in a partition name, and appears nowhere else in it.
_WEEK_MARKER = "_week"


def flight_group(flight_id: str = "flight_id") -> str:
    """Return a SQL expression for a flight's group: ``k0012xx`` for ``k001234``, ``xx`` for null.

    The value is truncated and sanitized so that its directory name is portable across file systems.
    """
    prefix = rf"regexp_replace(lower(coalesce({flight_id}, '')), '[0-9]{{1,2}}\\z', '')"
    return f"regexp_replace(left({prefix}, 64), '[^a-z0-9]', '-') || 'xx'"


def with_flight_group(df: DataFrame) -> DataFrame:
    """Add the ``flight_group`` column, derived from ``flight_id``."""
    return df.selectExpr("*", f"{flight_group()} AS {FLIGHT_GROUP}")


def partition_sort_order(df: DataFrame) -> list[str | Column]:
    """Return sort keys (group, flight, time) that enable data skipping within a partition."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return [FLIGHT_GROUP, "flight_id", *(timestamp_cols or [F.xxhash64(*df.columns)])]


@dataclass(frozen=True)
class PartitionLayout:
    """The assignment of a table's rows to partitions.

    Rows are partitioned by flight group, except for ``long_flights``. Each of those gets its own
    partition, or one per week since the epoch if the table has a ``ts`` timestamp column.
    """

    long_flights: Sequence[str] = ()

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        grouped_df = with_flight_group(df)
        if not self.long_flights:
            return grouped_df
        flight_key = F.expr(f"{FLIGHT_GROUP} || '_' || lower(hex(xxhash64(flight_id)))")
        if ("ts", "timestamp") in df.dtypes:
            flight_key = F.concat_ws(
                _WEEK_MARKER,
                flight_key,
                overlapping_time_buckets("ts", 7 * DAY).cast("string"),
            )
        partition_key = F.when(F.expr(self._is_long), flight_key).otherwise(
            F.col(FLIGHT_GROUP)
        )
        return grouped_df.withColumn(FLIGHT_GROUP, partition_key)

    def folders(self, keys: DataFrame, existing: Iterable[str] = ()) -> list[str]:
        """Return the partition directories for ``keys``: a ``flight_id`` and optionally a ``ts``.

        Without ``ts``, all of a long flight's ``existing`` weekly partitions are included.
        """
        names_df = (
            self.label(keys)
            .selectExpr(f"'{FLIGHT_GROUP}=' || {FLIGHT_GROUP}")
            .distinct()
        )
        matched = {name for (name,) in names_df.collect()}
        if "ts" not in keys.columns:
            matched |= {
                name for name in existing if name.partition(_WEEK_MARKER)[0] in matched
            }
        return sorted(matched)

    def with_long_flights_of(self, df: DataFrame) -> PartitionLayout:
        """Return a layout that adds the long flights in ``df``, which must hold complete groups."""
        by_flight = df.filter(f"flight_id IS NOT NULL AND NOT {self._is_long}").groupBy(
            "flight_id"
        )
        long_flights_df = by_flight.count().filter(f"count > {LONG_FLIGHT_ROWS}")
        limit = max(MAX_LONG_FLIGHTS - len(self.long_flights), 0)
        longest = long_flights_df.orderBy(F.desc("count"), "flight_id").head(limit)
        return PartitionLayout(
            [*self.long_flights, *(row.flight_id for row in longest)]
        )

    @property
    def _is_long(self) -> str:
        return (
            f"flight_id IN ({literals(self.long_flights)})"
            if self.long_flights
            else "false"
        )
