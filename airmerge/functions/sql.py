"""Helpers for building columns from SQL expressions.

A SQL expression takes one JVM call, whereas every ``Column`` operator takes a dozen or more. For
the wide aggregations in this package, that cuts plan construction from seconds to milliseconds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(int(value))


def literals(values: Iterable[str | float | int]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def index_of(column: str, values: Iterable[str]) -> str:
    """Build SQL that maps a column value to its 0-based index in ``values``, or null if absent."""
    cases = (
        f"WHEN {literal(value)} THEN {index}" for index, value in enumerate(values)
    )
    return f"CASE {column} {' '.join(cases)} END"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns, for ``agg`` or ``select``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def bind(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Catalyst does not eliminate common subexpressions inside lambdas, so the value would otherwise
    be recomputed for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def pairwise(values: str, body: str) -> str:
    """Build SQL that applies ``body`` to consecutive array elements ``_this`` and ``_next``."""
    pair_count = f"greatest(size({values}) - 1, 0)"
    return (
        f"zip_with(slice({values}, 1, {pair_count}), slice({values}, 2, {pair_count}),"
        f" (_this, _next) -> {body})"
    )
