"""Expressions for parsing file names, headers and numbers from text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmerge.functions.sql import literal

REVISION_PATTERN = "_r([0-9]+)"

# A cast alone would also accept "NaN", "Infinity", "1f" and hexadecimal numbers.
_DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def _remove_first_sql(text: str, tokens: Sequence[str]) -> str:
    for token in tokens:
        text = (
            f"regexp_replace({text}, {literal('(?s)^(.*?)' + re.escape(token))}, '$1')"
        )
    return text


def _parse_number_sql(field: str) -> str:
    value = f"try_cast({field} AS DOUBLE)"
    is_decimal = f"{field} RLIKE {literal(_DECIMAL_PATTERN)}"
    return f"IF({is_decimal} AND abs({value}) < double('inf'), {value}, NULL)"


def base_name(path: str) -> Column:
    """Return the part of a path after the last slash."""
    return F.expr(f"substring_index({path}, '/', -1)")


def remove_first(text: str, *tokens: str) -> Column:
    """Remove the first occurrence of each literal token, in order."""
    return F.expr(_remove_first_sql(text, tokens))


def file_revision(path: str, pattern: str = REVISION_PATTERN) -> Column:
    """Extract the revision from a path's base name. Defaults to 0 and fails on 32-bit overflow."""
    digits = f"regexp_extract(substring_index({path}, '/', -1), {literal(pattern)}, 1)"
    overflow_error = f"raise_error('the revision of ' || {path} || ' is too large')"
    return F.expr(
        f"coalesce(try_cast('0' || coalesce({digits}, '') AS INT), {overflow_error})"
    )


def split_lines(content: str) -> Column:
    """Split text on LF or CRLF, ignoring trailing empty lines."""
    return F.expr(
        rf"split(trim(TRAILING '\n' FROM replace({content}, '\r\n', '\n')), '\n')"
    )


def parse_header_names(content: str, remove: Sequence[str] = ()) -> Column:
    """Parse the header line of comma-separated text into snake_case column names.

    The first occurrence of each token in ``remove`` is removed from each name before conversion.
    """
    fields = rf"split(substring_index({content}, '\n', 1), ',')"
    cleaned = f"regexp_replace(lower({_remove_first_sql('_name', remove)}), '[^a-z0-9]+', '_')"
    return F.expr(f"transform({fields}, _name -> btrim({cleaned}, '_'))")


def parse_number(field: str) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces. Invalid input yields null."""
    return F.expr(_parse_number_sql(field))


def parse_numeric_array(line: str) -> Column:
    """Parse each field of a comma-separated line using the rules of :func:`parse_number`."""
    return F.expr(
        f"transform(split({line}, ','), _field -> {_parse_number_sql('_field')})"
    )
