"""Build a trie of conversation prefixes using van Emde Boas recursion.

A trie of height ``2h`` splits into an upper trie and a forest of subtrees, each of height ``h``.
The top-down pass splits every sequence at half depth and hashes the prefix to an ID, so the suffix
can be processed independently under that ID. Prefixes and suffixes are rows of one table, so all
tries at a recursion level are processed together. The bottom-up pass propagates each subtree's
totals to its ancestors above the split. The number of steps is therefore logarithmic in the length
of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import aliased_columns
from airmerge.llm.corpus import checkpoint_to_parquet, staged_result
from airmerge.llm.curriculum import WORD_COUNT
from airmerge.operators.joins import fits_broadcast, lookup_join
from airmerge.operators.reshape import union_by_name

# Maximum number of turns (a power of two) and of IDs collected into a single row.
BLOCK_TURNS = 512
RUN_IDS = 4096

_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


def _hash128_sql(*exprs: str) -> str:
    """Return a SQL expression for a 128-bit hash of ``exprs``."""
    halves = (
        f"'{half}', xxhash64('{half}', {', '.join(exprs)})" for half in ("high", "low")
    )
    return f"named_struct({', '.join(halves)})"


_ROOT_ID = _hash128_sql("0")


def number_turns(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Return ``conv_id``, 1-based ``depth``, ``n_turns``, ``digest`` and ``words`` for each turn.

    Turns are numbered in blocks, so a conversation may be of any length. Text is shuffled only for
    blocks with duplicate turn numbers, where role and text are needed as tie-breakers.
    """
    keys = ["conv_id", "part"]
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn) DIV {block_turns}, {-(2**63)}L) AS part",
        "turn",
        *(f"coalesce({name}, '') AS {name}" for name in ("role", "text")),
    )
    counts = aliased_columns(
        size="count(*)", n_numbers="size(collect_set(struct(turn)))"
    )
    block_stats = checkpoint_to_parquet(
        turns.groupBy(*keys)
        .agg(*counts)
        .selectExpr(
            *keys,
            "n_numbers < size AS has_ties",
            "sum(size) OVER (PARTITION BY conv_id ORDER BY part) - size AS before",
            "sum(size) OVER (PARTITION BY conv_id) AS n_turns",
        )
    )
    tied_blocks = block_stats.filter("has_ties").select(*keys, "has_ties")
    hashed_turns = lookup_join(
        turns,
        tied_blocks,
        keys,
        broadcast=fits_broadcast(tied_blocks),
        spread_by="text",
    ).select(
        *keys,
        "turn",
        *aliased_columns(digest=_hash128_sql("role", "text"), words=WORD_COUNT),
        *aliased_columns(tie="IF(has_ties, struct(role, text), NULL)"),
    )
    depth = "before + row_number() OVER (PARTITION BY conv_id, part ORDER BY turn, tie)"
    return hashed_turns.join(block_stats, keys).selectExpr(
        "conv_id", f"{depth} AS depth", "n_turns", "digest", "words"
    )


def _cut(segments: DataFrame, half: int) -> DataFrame:
    """Split each path segment from ``parent`` to ``node`` after its first ``half`` turns."""
    upper = f"struct(parent, cut AS node, slice(turns, 1, {half}) AS turns)"
    lower = f"struct(cut AS parent, node, slice(turns, {half + 1}, {half}) AS turns)"
    split_id = _hash128_sql("parent", f"slice(turns, 1, {half}).digest")
    return (
        segments.selectExpr("*", f"{split_id} AS cut")
        .selectExpr("conv_id", "n_turns", f"inline(array({upper}, {lower}))")
        .filter("size(turns) > 0")
    )


def _hash_prefixes(turns: DataFrame, height: int, block_turns: int) -> DataFrame:
    """Add ``parent`` and ``node``, the hashes of the prefixes before and after each turn.

    Segments are arrays of up to ``block_turns`` turns. For long conversations, the prefixes at
    block boundaries are hashed by recursing on the much shorter sequence of blocks.
    """
    size = min(height, block_turns)

    def collect_blocks(df: DataFrame) -> DataFrame:
        sorted_turns = aliased_columns(
            turns="sort_array(collect_list(struct(depth, digest, words)))"
        )
        block = aliased_columns(block=f"(depth - 1) DIV {size} + 1")
        return df.groupBy("conv_id", "n_turns", *block).agg(*sorted_turns)

    is_long = f"n_turns >= {size}" if height > size else "false"
    endpoints = aliased_columns(
        parent=_ROOT_ID, node=_hash128_sql(_ROOT_ID, "turns.digest")
    )
    segments = collect_blocks(turns.filter(f"NOT ({is_long})")).select("*", *endpoints)
    if height > size:
        long_blocks = collect_blocks(turns.filter(is_long))
        summary = aliased_columns(
            n_turns=f"ceil(n_turns / {size})",
            digest=_hash128_sql("turns.digest"),
            words="0L",
        )
        block_digests = long_blocks.select(
            "conv_id", *aliased_columns(depth="block"), *summary
        )
        boundaries = _hash_prefixes(block_digests, height // size, block_turns)
        boundaries = boundaries.selectExpr(
            "conv_id", "depth AS block", "parent", "node"
        )
        segments = segments.unionByName(
            long_blocks.join(boundaries, ["conv_id", "block"])
        )
    while size := size // 2:
        segments = _cut(segments, size)
    return segments.selectExpr(
        "conv_id", "n_turns", "parent", "node", "inline(turns)"
    ).drop("digest")


def _subtree_contributions(
    node_counts: DataFrame, prefixes: DataFrame, height: int
) -> list[DataFrame]:
    """Return rows that sum with ``node_counts`` to subtree totals in a trie of ``height`` levels.

    A subtree's ancestors are looked up via any conversation that passes through its root.
    """
    if height == 1:
        return []
    half = height // 2
    within_halves = _subtree_contributions(node_counts, prefixes, half)
    subtree_roots = (
        union_by_name([node_counts, *within_halves])
        .filter(f"(depth - 1) % {height} = {half}")
        .groupBy("node", *aliased_columns(trie=f"(depth - 1) DIV {height}"))
        .agg(
            *aliased_columns(
                conv_id="max(conv_id)",
                **{name: f"sum({name})" for name in _TOTAL_COLUMNS},
            )
        )
    )
    path_nodes = prefixes.selectExpr(
        "conv_id", "node", "depth", "n_turns", f"(depth - 1) DIV {height} AS trie"
    )
    ancestors = path_nodes.filter(
        f"depth > 0 AND (depth - 1) % {height} < {half} AND n_turns > trie * {height} + {half}"
    )
    contributions = ancestors.join(
        subtree_roots.drop("node"), ["conv_id", "trie"]
    ).select("node", "depth", *_TOTAL_COLUMNS)
    return [*within_halves, checkpoint_to_parquet(contributions)]


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node_runs(node: tuple, runs: Iterator[tuple]) -> dict:
        hasher = hashlib.sha256(next(runs)[2].encode())
        for run in runs:
            hasher.update(f",{run[2]}".encode())
        return {"high": node[0], "low": node[1], "ends_sha256": hasher.hexdigest()}

    runs = (run for batch in batches for run in zip(*batch.to_pydict().values()))
    node_hashes = (hash_node_runs(*group) for group in groupby(runs, itemgetter(0, 1)))
    while records := list(islice(node_hashes, RUN_IDS)):
        yield pa.RecordBatch.from_pylist(records)


def _hash_terminal_ids(terminals: DataFrame, run_ids: int) -> DataFrame:
    """Hash the IDs of the conversations that end at each ``node``.

    IDs are sorted and concatenated into runs in parallel. SHA-256 is sequential, so each node's
    runs are then streamed through the hasher without holding them all in memory.
    """
    ids = "concat_ws(',', CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>))"
    return (
        terminals.select("node.*", "conv_id")
        .repartitionByRange("high", "low", "conv_id")
        .sortWithinPartitions("high", "low", "conv_id")
        .selectExpr("*", f"monotonically_increasing_id() DIV {run_ids} AS run")
        .groupBy("high", "low", "run")
        .agg(*aliased_columns(ids=ids))
        .repartition("high", "low")
        .sortWithinPartitions("high", "low", "run")
        .drop("run")
        .mapInArrow(_hash_runs, "high BIGINT, low BIGINT, ends_sha256 STRING")
        .selectExpr("struct(high, low) AS node", "ends_sha256")
    )


def _described(
    nodes: DataFrame, prefixes: DataFrame, contributions: DataFrame, run_ids: int
) -> DataFrame:
    """Add each node's parent, child count, subtree totals and hash of terminal conversation IDs.

    Most nodes belong to a single conversation, as does their only child, if any, so only shared
    nodes need a lookup. These can have very many children and conversations, so the joins are
    salted to handle skew.
    """
    shared = nodes.filter("n_convs > 1")
    join_shared = partial(
        lookup_join, broadcast=fits_broadcast(shared), spread_by="conv_id"
    )
    parents = shared.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    with_parents = join_shared(nodes, parents, ["parent"]).select(
        "*", *aliased_columns(n_children="IF(n_convs = 1, 1 - n_leaves, 0)")
    )
    children = join_shared(nodes, parents, ["parent"], "semi").selectExpr(
        "parent AS node", "1L AS n_children"
    )
    terminals = join_shared(
        prefixes.filter("depth = n_turns"),
        shared.filter("n_ends > 1"),
        ["node"],
        "semi",
    )

    attributes = ("conv_id", "depth", "parent_conv_id", "n_convs", "first_end")
    counts = ("n_children", *_TOTAL_COLUMNS)
    return (
        union_by_name([with_parents, children, contributions])
        .groupBy("node")
        .agg(
            *(F.max(c).alias(c) for c in attributes),
            *(F.sum(c).alias(c) for c in counts),
        )
        .join(_hash_terminal_ids(terminals, run_ids), "node", "left")
        .selectExpr(
            "conv_id",
            "depth",
            "IF(depth > 0, coalesce(parent_conv_id, conv_id), NULL) AS parent_conv_id",
            "n_convs",
            *counts,
            "coalesce(ends_sha256, sha2(coalesce(string(first_end), ''), 256)) AS ends_sha256",
        )
    )


@staged_result
def prefix_trie(
    turns: DataFrame, block_turns: int = BLOCK_TURNS, run_ids: int = RUN_IDS
) -> DataFrame:
    """Build the trie described in :func:`build_conversation_trie` from :func:`number_turns` rows.

    An empty conversation is a single row whose ``depth`` and ``n_turns`` are 0. Neither
    ``block_turns`` nor ``run_ids`` affects the result.
    """
    if block_turns < 2 or block_turns.bit_count() > 1:
        raise ValueError("block_turns must be a power of two, and at least 2")
    turns = checkpoint_to_parquet(turns)
    max_depth = turns.selectExpr("greatest(max(depth), 1)").head()[0]
    height = 1 << (max_depth - 1).bit_length()
    root_columns = aliased_columns(depth="0L", node=_ROOT_ID, words="0L")
    root_rows = turns.filter("depth <= 1").select("conv_id", "n_turns", *root_columns)
    prefixes = checkpoint_to_parquet(
        union_by_name(
            [_hash_prefixes(turns.filter("depth > 0"), height, block_turns), root_rows]
        )
    )

    nodes = checkpoint_to_parquet(
        prefixes.groupBy("node", "parent", "depth").agg(
            *aliased_columns(
                conv_id="min(conv_id)",
                n_convs="count(*)",
                n_ends="count_if(depth = n_turns)",
                first_end="min(IF(depth = n_turns, conv_id, NULL))",
                n_leaves="bigint(max(n_turns) = depth)",
                saved_tokens="(count(*) - 1) * max(words)",
            )
        )
    )
    node_counts = nodes.select("node", "depth", "conv_id", *_TOTAL_COLUMNS)
    contributions = _subtree_contributions(node_counts, prefixes, height)
    first_level = union_by_name([node_counts, *contributions]).filter("depth = 1")
    root_counts = first_level.select(*aliased_columns(node=_ROOT_ID), *_TOTAL_COLUMNS)
    return _described(
        nodes, prefixes, union_by_name([*contributions, root_counts]), run_ids
    )


def build_conversation_trie(conversations: DataFrame) -> DataFrame:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows, with one row per node.

    A node is a distinct sequence of the first ``depth`` turns, and the root has depth 0.
    ``n_convs`` counts the conversations with that prefix, and ``conv_id`` is their minimum ID, so
    ``(conv_id, depth)`` identifies the node. Each node has a ``parent_conv_id`` and ``n_children``.
    Over its subtree, including itself, ``n_leaves`` counts the leaf nodes and ``saved_tokens`` the
    words saved by processing every prefix only once. ``ends_sha256`` is the hash of the IDs of the
    conversations that end at the node, sorted ascending and comma-separated.

    Turns are ordered by ``turn`` (nulls first), then role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and texts of any length are compared in
    full by 128-bit hash. Extra columns and rows with a null ``conv_id`` are ignored. Empty input
    returns an empty result with no root.
    """
    return prefix_trie(number_turns(conversations))
