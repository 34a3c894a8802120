"""Column selection and reshaping between long and wide formats."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, aliased_columns, quoted


def select_columns(
    df: DataFrame,
    names: Sequence[str] = (),
    containing: Sequence[str] = (),
    without: Sequence[str] = (),
    not_containing: Sequence[str] = (),
) -> DataFrame:
    """Select ``names``, then columns matching a substring in ``containing``, deduplicated in order.

    If both are empty, all columns are selected. Columns listed in ``without`` (which need not
    exist) or matching a substring in ``not_containing`` are then dropped. Substring matching is
    literal and case-insensitive.
    """

    def match_columns(substrings: Sequence[str]) -> list[str]:
        return [
            name
            for substring in substrings
            for name in df.columns
            if substring.lower() in name.lower()
        ]

    selected = (
        dict.fromkeys([*names, *match_columns(containing)])
        if names or containing
        else df.columns
    )
    excluded = {*without, *match_columns(not_containing)}
    return df.selectExpr(*(quoted(name) for name in selected if name not in excluded))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_name(
    df: DataFrame, column: str, into: Sequence[str], sep: str = "_"
) -> DataFrame:
    """Replace a column of compound names such as ``no2_mr`` with one column per part."""
    part_exprs = [
        f"get(_parts, {index}) AS {quoted(name)}" for index, name in enumerate(into)
    ]
    split_df = df.selectExpr(
        "*", f"split({quoted(column)}, {literal(re.escape(sep))}) AS _parts"
    )
    return split_df.selectExpr(f"* EXCEPT ({quoted(column)}, _parts)", *part_exprs)


def unpivot_compound(
    df: DataFrame,
    ids: Sequence[str],
    pivot_column: str,
    pivot_values: Iterable[str | int],
    measures: Mapping[str, str],
) -> DataFrame:
    """Unpivot several measures into one row per pivot value, keeping nulls and without a shuffle.

    ``measures`` maps each output column to an expression template where ``{0}`` is the pivot value.
    For example, ``no`` and ``no2`` with ``{"mr": "{0}_mr"}`` unpivot ``no_mr`` and ``no2_mr``
    into ``mr``.
    """
    row_exprs = [
        ", ".join(
            [
                literal(value),
                *(template.format(value) for template in measures.values()),
            ]
        )
        for value in pivot_values
    ]
    columns = ", ".join(map(quoted, [pivot_column, *measures]))
    return df.selectExpr(
        *ids, f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"
    )


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    pivot_column: str = "name",
) -> DataFrame:
    """Unpivot columns of the same type into ``(name, value)`` rows, keeping null values."""
    return unpivot_compound(df, ids, pivot_column, columns, {"value": "`{0}`"})


def pivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    pivot_column: str,
    pivot_values: Sequence[str],
    measures: Mapping[str, str],
    aggregate: str = "max",
) -> DataFrame:
    """Invert :func:`unpivot_compound` in one shuffle, resolving duplicates with ``aggregate``."""
    agg_exprs = {
        template.format(
            value
        ): f"{aggregate}(IF({pivot_column} = {literal(value)}, {measure}, NULL))"
        for measure, template in measures.items()
        for value in pivot_values
    }
    return df.groupBy(*ids).agg(*aliased_columns(**agg_exprs))


def to_wide(
    df: DataFrame, ids: Sequence[str], names: Sequence[str], aggregate: str = "max"
) -> DataFrame:
    """Pivot ``(name, value)`` rows into one column per name; missing values are null."""
    return pivot_measures(df, ids, "name", names, {"value": "{0}"}, aggregate)


def nest(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], into: str
) -> DataFrame:
    """Collect each group's ``columns`` into a sorted array of structs. Intended for small groups."""
    array_expr = f"sort_array(collect_list(struct({', '.join(columns)})))"
    return df.groupBy(*keys).agg(*aliased_columns(**{into: array_expr}))


def unnest(df: DataFrame, column: str) -> DataFrame:
    """Explode an array of structs into rows, inverting :func:`nest`."""
    return df.selectExpr("*", f"inline({column})").drop(column)
