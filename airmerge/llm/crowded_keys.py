"""Split hot segment keys shared by many lines without losing any near-duplicate pairs.

Two lines within the edit distance threshold that share a segment stay within it after removing
that segment and the prefix and suffix common to all lines with their key. The remainder can
therefore be segmented again. For templated lines only the variable part remains, so the hot key
splits into many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.llm.corpus import checkpoint_to_parquet
from airmerge.llm.edit_distance import common_prefix_length, segment_probes
from airmerge.operators.execution import repartition_across_cores
from airmerge.operators.joins import fits_broadcast, lookup_join
from airmerge.operators.reshape import union_by_name

KEY_COUNTS = {"n_indexed": "count_if(indexed)", "n_probes": "count(*)"}

_PARENT_COLUMNS = ("parent", "parent_pairs", "on_trial")


def _lookup(entries: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    broadcast = fits_broadcast(lookup_df)
    return lookup_join(
        entries, lookup_df, ["key"], how, broadcast=broadcast, spread_by="line_id"
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each key's common prefix and suffix from ``rest``, found via string min and max."""
    aggregates = aliased_columns(
        shortest="min(length(rest))",
        least="min(rest)",
        greatest="max(rest)",
        least_back="min(reverse(rest))",
        greatest_back="max(reverse(rest))",
    )
    suffix_length = common_prefix_length(
        "least_back", "greatest_back", "(shortest - head)"
    )
    affix_lengths = (
        entries.groupBy("key")
        .agg(*aggregates)
        .selectExpr(
            "*", f"{common_prefix_length('least', 'greatest', 'shortest')} AS head"
        )
        .selectExpr("key", "head", f"{suffix_length} AS tail")
    )
    return _lookup(entries, checkpoint_to_parquet(affix_lengths)).selectExpr(
        "* EXCEPT (rest, head, tail)",
        "substring(rest, head + 1, length(rest) - head - tail) AS rest",
    )


def _with_segment_keys(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each ``entry`` into subkeys of its ``parent`` key, with their segment positions."""
    start, end = (
        f"int({index} * other_size DIV {max_edits + 1})"
        for index in ("part", "(part + 1)")
    )
    return (
        entries.selectExpr("*", "length(rest) AS size")
        .selectExpr(
            "*", f"inline({segment_probes(max_edits)}) AS (surplus, part, shift)"
        )
        .selectExpr("*", "size - surplus AS other_size")
        .selectExpr("*", f"{start} + shift + 1 AS start", f"{end} - {start} AS width")
        .filter("other_size >= 0 AND start >= 1 AND start + width <= size + 1")
        .selectExpr(
            "entry",
            "line_id",
            "start",
            "width",
            "on_trial",
            "key AS parent",
            "double(n_indexed) * n_probes AS parent_pairs",
            "xxhash64(key, other_size, part, substring(rest, start, width)) AS key",
            "indexed AND surplus = 0 AND shift = 0 AS indexed",
        )
    )


def refine_keys(entries: DataFrame, max_edits: int, crowd: int) -> DataFrame:
    """Repeatedly split keys that index more than ``crowd`` lines into subkeys.

    ``entries`` has ``line_id``, ``key``, ``indexed``, the ``KEY_COUNTS`` columns and ``rest`` (the
    line without the key's segment). A split that does not halve a key's candidate pairs is accepted
    provisionally, since it may separate outliers that obscure a common template. If the next split
    also fails, those keys are left unsplit.
    """
    columns, results = ["line_id", "key", "indexed", *KEY_COUNTS], []
    entries = checkpoint_to_parquet(
        repartition_across_cores(entries, "line_id").selectExpr(
            "*", "false AS on_trial"
        )
    )
    while not entries.isEmpty():
        stripped = _strip_common_affixes(entries)
        entries = checkpoint_to_parquet(
            stripped.selectExpr("*", "monotonically_increasing_id() AS entry")
        )
        refined = checkpoint_to_parquet(_with_segment_keys(entries, max_edits))
        key_counts = refined.groupBy(*_PARENT_COLUMNS, "key").agg(
            *aliased_columns(**KEY_COUNTS)
        )
        key_counts = checkpoint_to_parquet(
            key_counts.filter("n_indexed > 0 AND n_probes > 1")
        )
        split_status = (
            key_counts.groupBy(*_PARENT_COLUMNS)
            .agg(
                *aliased_columns(
                    failed="2 * sum(double(n_indexed) * n_probes) > parent_pairs"
                )
            )
            .selectExpr("parent", "failed", "failed AND on_trial AS stays")
        )
        unsplit_keys = checkpoint_to_parquet(
            split_status.filter("stays").selectExpr("parent AS key")
        )
        accepted_keys = key_counts.join(split_status.filter("NOT stays"), "parent")
        refined = _lookup(
            refined,
            checkpoint_to_parquet(accepted_keys.select("key", *KEY_COUNTS, "failed")),
        )
        results += [
            _lookup(entries, unsplit_keys, "semi"),
            refined.filter(f"n_indexed <= {crowd}"),
        ]
        entries = checkpoint_to_parquet(
            repartition_across_cores(refined.filter(f"n_indexed > {crowd}"), "entry")
            .join(entries.select("entry", "rest"), "entry")
            .selectExpr(
                *columns,
                "overlay(rest, '', start, width) AS rest",
                "failed AS on_trial",
            )
        )
    return union_by_name(df.select(*columns) for df in [*results, entries])
