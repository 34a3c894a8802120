"""Manifest of the latest archive file revisions and each flight's airborne interval."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.functions.text import file_revision
from airmerge.operators.bloom import BloomFilter
from airmerge.operators.execution import materialize
from airmerge.operators.joins import lookup_join

FILE_COLUMNS = ("file_id", "path", "flight_id", "file_type", "revision")


def with_revision(listing_df: DataFrame) -> DataFrame:
    """Add a ``revision`` column parsed from each file name."""
    return listing_df.withColumn("revision", file_revision("path"))


def get_latest_revisions(listing_df: DataFrame, top_n: int) -> DataFrame:
    """Return the files in the latest ``top_n`` revisions per flight and file type.

    Groups with fewer revisions are dropped. Adds ``age``, the revision's rank (1 for the latest).
    """
    files_df = with_revision(listing_df)
    group_keys = ["flight_id", "file_type"]
    aggs = aliased_columns(
        _top=f"slice(sort_array(collect_set(revision), false), 1, {top_n})"
    )
    revisions_df = (
        files_df.groupBy(*group_keys).agg(*aggs).filter(f"size(_top) = {top_n}")
    )
    return (
        files_df.join(revisions_df, group_keys)
        .selectExpr(*FILE_COLUMNS, "array_position(_top, revision) AS age")
        .filter("age > 0")
    )


@dataclass(frozen=True)
class CurrentFiles:
    """The files with the latest revision per flight and file type, including ties.

    ``is_small`` means the listing was verified to be small enough to broadcast. Otherwise,
    readings are prefiltered with a Bloom filter at scan time, before a salted shuffle join.
    """

    rows: DataFrame
    is_small: bool = False

    @classmethod
    def of(cls, listing_df: DataFrame, is_small: bool = False) -> CurrentFiles:
        """Eagerly materialise the current files, since batch and streaming queries reuse them."""
        return cls(
            materialize(get_latest_revisions(listing_df, 1).drop("age")), is_small
        )

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self.rows, "file_id")

    def screen(self, readings_df: DataFrame) -> DataFrame:
        """Drop most superseded readings with a Bloom filter if the lookup join needs a shuffle."""
        return readings_df if self.is_small else self._filter.screen(readings_df)

    def keep(self, readings_df: DataFrame) -> DataFrame:
        """Drop readings from superseded files."""
        candidates_df = self.screen(readings_df)
        return lookup_join(
            candidates_df, self.rows, ["file_id"], "semi", broadcast=self.is_small
        )


def get_airborne_intervals(wheel_states_df: DataFrame) -> DataFrame:
    """Return each flight's first and last airborne timestamps, ignoring intermediate landings."""
    airborne_df = wheel_states_df.filter("airborne")
    return airborne_df.groupBy("flight_id").agg(
        *aliased_columns(start_ts="min(ts)", end_ts="max(ts)")
    )


@dataclass(frozen=True)
class Manifest:
    """The current files and the airborne interval of each flight that took off.

    Each file belongs to one flight, so ``flights`` never has more rows than the file listing.
    """

    files: CurrentFiles
    flights: DataFrame

    @classmethod
    def of(cls, files: CurrentFiles, wheel_states_df: DataFrame) -> Manifest:
        """Eagerly materialise the airborne intervals so wheel states are scanned only once."""
        return cls(
            files, materialize(get_airborne_intervals(files.keep(wheel_states_df)))
        )

    @classmethod
    def from_table(cls, df: DataFrame, is_small: bool = False) -> Manifest:
        """Restore a manifest from the output of :meth:`table`."""
        intervals_df = df.filter("start_ts IS NOT NULL").select(
            "flight_id", "start_ts", "end_ts"
        )
        return cls(
            CurrentFiles(df.select(*FILE_COLUMNS), is_small), intervals_df.distinct()
        )

    def table(self) -> DataFrame:
        """Return the current files with their flight's interval, null if it never took off."""
        joined_df = self.files.rows.join(self.flights, "flight_id", "left")
        return joined_df.select(*FILE_COLUMNS, "start_ts", "end_ts")

    def with_interval(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``start_ts`` and ``end_ts`` of each row's flight."""
        return lookup_join(
            df, self.flights, ["flight_id"], how, broadcast=self.files.is_small
        )

    def airborne(self, readings_df: DataFrame) -> DataFrame:
        """Filter to current files' readings from take-off to landing, and add that interval.

        If the manifest is too large to broadcast, batch queries run both lookups on the distinct
        ``(file_id, flight_id)`` pairs, so the readings themselves are shuffled only once.
        """
        if self.files.is_small or readings_df.isStreaming:
            current_df = self.with_interval(self.files.keep(readings_df))
        else:
            readings_df = self.files.screen(readings_df)
            join_keys = ["file_id", "flight_id"]
            file_ids_df = self.files.rows.select("file_id")
            pairs_df = (
                readings_df.select(*join_keys).distinct().join(file_ids_df, "file_id")
            )
            current_df = lookup_join(
                readings_df,
                pairs_df.join(self.flights, "flight_id"),
                join_keys,
                "inner",
            )
        return current_df.filter("ts >= start_ts AND ts <= end_ts")
