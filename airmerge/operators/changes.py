"""Row-level change detection between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns, quoted

# Relative tolerance for floating-point differences caused by summation order.
FLOAT_TOLERANCE = "1e-9"

# Tombstone flag that marks a deleted key.
REMOVED_COLUMN = "_removed"


def _equality_condition(column: str, dtype: str) -> str:
    old_col = f"old.{quoted(column)}"
    new_col = f"new.{quoted(column)}"
    if dtype != "double":
        return f"{old_col} <=> {new_col}"
    is_close = f"abs({old_col} - {new_col}) <= {FLOAT_TOLERANCE} * greatest(abs({old_col}), abs({new_col}), 1D)"
    return f"({old_col} <=> {new_col} OR ({is_close}) IS TRUE)"


def _compare_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, returning ``old`` and ``new`` structs and an ``unchanged`` flag."""
    is_unchanged = " AND ".join(
        _equality_condition(name, dtype) for name, dtype in new_df.dtypes
    )
    return (
        old_df.selectExpr(*keys, "struct(*) AS old")
        .join(new_df.selectExpr(*keys, "struct(*) AS new"), list(keys), "full")
        .selectExpr("*", f"{is_unchanged} AS unchanged")
    )


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows inserted or updated in ``new_df``, plus deleted keys flagged as ``_removed``.

    Rows are matched on ``keys``, which must not be null.
    """
    fields = (
        name if name in keys else f"new.{quoted(name)}" for name in new_df.columns
    )
    change = f"struct({', '.join(fields)}, new IS NULL AS {REMOVED_COLUMN})"
    # Avoid a filter here: Catalyst would infer a constraint for every subset of the columns.
    return _compare_rows(old_df, new_df, keys).selectExpr(
        f"inline(IF(unchanged, NULL, array({change})))"
    )


def count_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each flight's rows in ``new_df``, and those added, removed and changed since ``old_df``.

    Rows are matched on ``keys``, which must not be null. A row that moves between flights counts as
    removed from the old flight and added to the new one.
    """
    is_matched = (
        "old IS NOT NULL AND new IS NOT NULL AND old.flight_id <=> new.flight_id"
    )
    unpivot_expr = "stack(2, old.flight_id, old IS NOT NULL, false, new.flight_id, new IS NOT NULL, true)"
    counts = aliased_columns(
        n_rows="count_if(is_new)",
        n_added="count_if(is_new AND NOT matched)",
        n_removed="count_if(NOT is_new AND NOT matched)",
        n_changed="count_if(is_new AND matched AND NOT unchanged)",
    )
    return (
        _compare_rows(old_df, new_df, keys)
        .selectExpr("*", f"{is_matched} AS matched")
        .selectExpr(
            "matched", "unchanged", f"{unpivot_expr} AS (flight_id, is_there, is_new)"
        )
        .filter("is_there")
        .groupBy("flight_id")
        .agg(*counts)
    )


def changed_flights(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the IDs of flights with added, removed or changed rows."""
    changes = count_changes(old_df, new_df, keys)
    return changes.filter("n_added + n_removed + n_changed > 0").select("flight_id")
