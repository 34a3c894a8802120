"""Record boundary detection for multiline CSV files that are read in parallel splits.

A task cannot know whether its split starts inside quotes, so it evaluates both cases. Each split
is summarised in one row, and only those rows are shuffled by file to resolve the actual state.
Throughout, pairs are indexed by the initial quote state: 0 is outside quotes and 1 is inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, aliased_columns
from airmerge.operators.joins import size_aware_lookup_join
from airmerge.sources.tables import materialize_temp_table

# Matches complete fields followed by an unclosed quoted field. A quote only opens at the start of a
# field, so a stray one elsewhere, such as an inch mark, is ignored.
_QUOTED = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = literal(rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z')

_LINE_WINDOW = "PARTITION BY file, split ORDER BY place"
_SPLIT_WINDOW = "PARTITION BY file ORDER BY split"
_HAS_TEXT = r"value NOT IN ('', '\r')"


def _state_pair_expr(template: str) -> str:
    return f"array({template.format(0)}, {template.format(1)})"


def _with_start_states(df: DataFrame, window: str) -> DataFrame:
    """Derive each row's ``starts`` quote states from ``ends``, for both initial window states.

    A row preserves the state, flips it, or resets it to a fixed value. A row's start state is thus
    that of the last reset (or the initial state), toggled once for every flip since.
    """
    over_preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_reset = (
        f"last(IF(ends[0] = ends[1], ends[0] + flips, NULL), true) {over_preceding}"
    )
    return (
        df.selectExpr(
            "*", f"count(IF(ends[0] > ends[1], 1, NULL)) {over_preceding} AS flips"
        )
        .selectExpr("*", f"{last_reset} AS settled")
        .selectExpr(
            "*",
            f"{_state_pair_expr('int((coalesce(settled, {0}) + flips) % 2)')} AS starts",
        )
        .drop("flips", "settled")
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote ``state`` and the number of records ``before`` it."""
    summaries = lines.groupBy("file", "split").agg(
        *aliased_columns(
            ends=_state_pair_expr("max_by(ends[starts[{0}]], place)"),
            begun=_state_pair_expr("max(begun[{0}])"),
            crlf=r"min_by(endswith(value, '\r'), place)",
        )
    )
    return _with_start_states(summaries, _SPLIT_WINDOW).selectExpr(
        "file",
        "split",
        "starts[0] AS state",
        f"sum(begun[starts[0]]) OVER ({_SPLIT_WINDOW}) - begun[starts[0]] AS before",
        f"first(crlf) OVER ({_SPLIT_WINDOW}) AS crlf",
    )


def assemble_records(raw_lines: DataFrame) -> DataFrame:
    """Assemble a file tree's scanned lines into records with ``file``, ``place`` and ``text``.

    ``place`` is the 1-based record number within the file. Empty lines between records are skipped.
    If a file's first line ends in CRLF, all its CRLFs are normalised to LF. An unclosed quote
    extends to the end of the file.
    """
    end_states = f"""array(int(value RLIKE {_UNCLOSED_QUOTE_PATTERN}), int(('"' || value) RLIKE {_UNCLOSED_QUOTE_PATTERN}))"""
    record_counts = _state_pair_expr(
        f"sum(int(starts[{{0}}] = 0 AND {_HAS_TEXT})) OVER ({_LINE_WINDOW})"
    )
    line_states = _with_start_states(
        raw_lines.selectExpr("*", f"{end_states} AS ends"), _LINE_WINDOW
    )
    lines = materialize_temp_table(
        line_states.selectExpr("*", f"{record_counts} AS begun")
    )

    fragments = (
        size_aware_lookup_join(
            lines, _resolve_split_states(lines), ["file", "split"], spread_by="place"
        )
        .filter(f"starts[state] = 1 OR {_HAS_TEXT}")
        .selectExpr(
            "file",
            "struct(split, place) AS line",
            "before + begun[state] AS place",
            r"IF(crlf AND endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
            "starts[state] = 0 AND ends[0] = 0 AS is_whole",
        )
    )
    text_agg = aliased_columns(
        text=r"concat_ws('\n', sort_array(collect_list(struct(line, text))).text)"
    )
    multiline_records = (
        fragments.filter("NOT is_whole").groupBy("file", "place").agg(*text_agg)
    )
    return (
        fragments.filter("is_whole")
        .select("file", "place", "text")
        .unionByName(multiline_records)
    )
