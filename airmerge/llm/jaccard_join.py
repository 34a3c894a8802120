"""Exact Jaccard similarity join on word shingles, using count-vector R-trees.

Documents with identical shingle sets are deduplicated into one node. Nodes are assigned to cells
(candidate blocks) so that every similar pair shares a cell, and each cell is self-joined using an
R-tree (see ``count_tree``). Connected components are then computed from the resulting edges.
Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import aliased_columns
from airmerge.llm.components import (
    connected_components,
    with_representatives,
    with_roots,
)
from airmerge.llm.corpus import (
    DOCUMENT_KEY,
    join_documents,
    checkpoint_to_parquet,
    staged_result,
    unnest_columns,
)
from airmerge.llm.count_tree import merge_similar
from airmerge.llm.tiles import all_meetings, assign_tiles, pair_adjacent_tiles
from airmerge.llm.words import TokenizedTexts, map_texts
from airmerge.operators.execution import repartition_across_cores

SETS_PER_TILE = 512

# Splitting cells takes several extra steps to find the same edges, so it is only worthwhile when a
# cell has more than this many unconnected tiles.
DIRECT_TILES = 16

# Sets with more shingles than this take up multiple slots in a tile.
_SHINGLES_PER_SLOT = 2048

_SUMMARY_SCHEMA = "digest BINARY, size BIGINT, must_share INT, prefix ARRAY<BIGINT>"


@dataclass(frozen=True)
class _Shingling:
    """Shingling and matching steps that run on the executors."""

    n_words: int
    threshold: Fraction

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = TokenizedTexts(texts, bytes.lower)
        windows = words.window_hashes(self.n_words)
        text_hashes = words.run_hashes(words.bounds)
        for i, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            if end - start < self.n_words:
                yield text_hashes[i : i + (end > start)]
            else:
                shingles = np.sort(windows[start : end - self.n_words + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _margin(self, size: int) -> int:
        return min(self._least_overlap(size), size // 10 + 2)

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct shingle hashes of each text."""
        return pa.array(list(self._sets(texts)), pa.list_(pa.int64()))

    def summaries(self, texts: pa.Array) -> pa.Array:
        """Summarize each shingle set with a digest and a ``prefix`` of its smallest hashes.

        The prefix length is the number of shingles a similar set can be missing, plus a margin.
        The prefixes of two similar sets therefore overlap by at least the smaller margin.
        """
        sets = list(self._sets(texts))
        sizes = [len(shingles) for shingles in sets]
        prefix_lengths = (
            size - self._least_overlap(size) + self._margin(size) for size in sizes
        )
        columns = {
            "digest": pa.array(
                [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "binary"
            ),
            "size": pa.array(sizes, "int64"),
            "must_share": pa.array(
                [self._margin(self._least_overlap(n)) for n in sizes], "int32"
            ),
            "prefix": pa.array(
                [s[:n] for s, n in zip(sets, prefix_lengths)], pa.list_(pa.int64())
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Self-join the sets in each ``meeting`` group and yield one edge per root merge."""
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["meeting"].tolist(), batch["root"].tolist(), batch["shingles"]
            )
        )
        for _, members in groupby(rows, itemgetter(0)):
            _, roots, shingle_lists = zip(*members)
            roots = np.array(roots)
            sets = [s.values.to_numpy() for s in shingle_lists]
            new_roots = merge_similar(sets, roots, self.threshold)
            if (changed := new_roots != roots).any():
                yield pa.record_batch(
                    {"node": roots[changed], "other": new_roots[changed]}
                )


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Keep the first document per non-empty set and assign a ``node`` id ordered by size bucket."""
    return checkpoint_to_parquet(
        summaries.filter("size > 0")
        .groupBy("digest")
        .agg(*aliased_columns(first="min(struct(doc, size, must_share, prefix))"))
        .selectExpr(
            "digest",
            "first.*",
            "shiftleft(bigint(4 * log2(first.size)), 56) + monotonically_increasing_id() AS node",
        )
    )


def _assign_cells(sets: DataFrame, tile_sets: int) -> DataFrame:
    """Assign sets to cells by prefix filtering, so that every similar pair shares a cell.

    If two prefixes share ``k`` shingles, the rarest remains after each prefix drops its ``k - 1``
    most frequent ones. This filters out boilerplate and leaves most sets with no cell. A shingle's
    cell is keyed by the largest set containing it, so the many shingles shared by near-duplicates
    map to one cell and the smaller sets are the ones replicated. ``can_share`` is an upper bound on
    a prefix's overlap with any prefix that shares no rarer cell with it.
    """
    postings = sets.selectExpr("node", "explode(prefix) AS shingle")
    frequencies = postings.groupBy("shingle").agg(
        *aliased_columns(holders="count(*)", cell="max(node)")
    )
    candidate_cells = (
        postings.join(
            checkpoint_to_parquet(frequencies.filter("holders > 1")).hint(
                "shuffle_hash"
            ),
            "shingle",
        )
        .groupBy("node")
        .agg(
            *aliased_columns(
                rarest="sort_array(collect_list(struct(holders, shingle, cell))).cell"
            )
        )
    )
    cells_expr = (
        "array_distinct(slice(rarest, 1, greatest(size(rarest) - must_share + 1, 0)))"
    )
    member_expr = "struct(cell AS cell, size(rarest) - array_position(rarest, cell) + 1 AS can_share)"
    return checkpoint_to_parquet(
        candidate_cells.join(sets, "node").selectExpr(
            "node",
            "size",
            f"least(greatest(size / {_SHINGLES_PER_SLOT}, 1) / {tile_sets}, 1) AS load",
            f"inline(transform({cells_expr}, cell -> {member_expr}))",
        )
    )


def _reassign_skewed_cells(
    crowd: DataFrame, shingles: DataFrame, threshold: Fraction, tile_sets: int
) -> DataFrame:
    """Reassign the nodes in ``crowd`` using full shingle sets, which prune far more than prefixes.

    A set is removed from a cell if it has too many rare shingles to match even the cell's smallest
    member (positional filtering; Xiao et al., WWW 2008). This avoids an all-pairs comparison of
    texts that share a template but differ in content.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    full_sets = (
        shingles.join(crowd, "node", "semi")
        .selectExpr("node", "shingles AS prefix", "bigint(size(shingles)) AS size")
        .selectExpr(
            "*",
            f"(size * {numerator} + {denominator - 1}) DIV {denominator} AS must_share",
        )
    )
    members = _assign_cells(full_sets, tile_sets)
    min_sizes = checkpoint_to_parquet(
        members.groupBy("cell").agg(*aliased_columns(smallest="min(size)"))
    )
    return members.join(min_sizes, "cell").filter(
        f"can_share * {numerator + denominator} >= (size + smallest) * {numerator}"
    )


def _flag_largest_component(members: DataFrame) -> DataFrame:
    largest = (
        members.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(*aliased_columns(largest="max(struct(count, root)).root"))
    )
    return members.join(checkpoint_to_parquet(largest), "cell").selectExpr(
        "*", "root = largest AS guest"
    )


def _join_cells(
    members: DataFrame, shingles: DataFrame, shingling: _Shingling, tile_sets: int
) -> DataFrame:
    """Self-join each cell and return the component root of every matched node.

    Single-tile cells are joined in one pass. In larger cells, adjacent tiles are first compared in
    a ring, which connects a large group of near-duplicates in linear time. Only members outside the
    cell's largest component then need comparing with all others. That takes quadratic time if there
    are too many, in which case cells with more than one tile of such members are split first.
    """

    def find_edges(tile_pairs: DataFrame) -> DataFrame:
        rows = tile_pairs.join(shingles, "node").select("meeting", "root", "shingles")
        sorted_rows = repartition_across_cores(rows, "meeting").sortWithinPartitions(
            "meeting"
        )
        return sorted_rows.mapInArrow(shingling.links, "node BIGINT, other BIGINT")

    tiled = checkpoint_to_parquet(
        assign_tiles(members.selectExpr("*", "node AS root", "false AS guest"))
    )
    roots = connected_components(find_edges(pair_adjacent_tiles(tiled)))
    # With up to three tiles, the ring has already covered every tile pair.
    large_cells = tiled.filter("all_tiles > 3")
    if large_cells.isEmpty():
        return roots

    def reassign_tiles(cells: DataFrame) -> DataFrame:
        member_roots = checkpoint_to_parquet(
            with_roots(cells.select("node", "cell", "load"), roots)
        )
        return assign_tiles(_flag_largest_component(member_roots))

    pending = reassign_tiles(large_cells)
    if not pending.filter(f"own_tiles > {DIRECT_TILES}").isEmpty():
        split_cells = _reassign_skewed_cells(
            pending.filter("own_tiles > 1"), shingles, shingling.threshold, tile_sets
        )
        pending = pending.filter("own_tiles = 1").unionByName(
            reassign_tiles(split_cells)
        )
    return connected_components(find_edges(all_meetings(pending)).union(roots))


@staged_result
def _find_representatives(
    docs: DataFrame, threshold: float, n_words: int, tile_sets: int
) -> DataFrame:
    """Return each row's ``doc`` key, set ``size`` and component representative (``leader``)."""
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError("threshold must be in (0, 1], and n_words at least 1")
    shingling = _Shingling(n_words, Fraction(threshold).limit_denominator(1_000_000))
    summaries = checkpoint_to_parquet(
        docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
        .select(
            "doc",
            map_texts(shingling.summaries, _SUMMARY_SCHEMA, "text").alias("summary"),
        )
        .select("doc", "summary.*")
    )
    sets = _deduplicate_sets(summaries)
    members = _assign_cells(sets, tile_sets)
    shingles = checkpoint_to_parquet(
        join_documents(
            docs.select("doc_id", "text"), sets.join(members, "node", "semi")
        )
        .select("node", "row.text")
        .dropDuplicates(["node"])
        .select(
            "node",
            map_texts(shingling.shingles, "ARRAY<BIGINT>", "text").alias("shingles"),
        )
    )
    roots = _join_cells(members, shingles, shingling, tile_sets)
    representatives = checkpoint_to_parquet(
        with_representatives(sets, roots, "doc").select("digest", "leader")
    )
    return summaries.join(representatives, "digest", "left").selectExpr(
        "doc", "size", "coalesce(leader, doc) AS leader"
    )


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``(doc_id, text)`` row.

    Two documents match if their sets of ``n_words``-word shingles, after ASCII lowercasing, have a
    Jaccard similarity of at least ``threshold``. ``component_id`` is the smallest id in the
    connected component. ``tile_sets`` bounds per-task memory and does not affect the result.

    Texts are never truncated. A text shorter than ``n_words`` is a single shingle. Null or blank
    texts have no shingles and match nothing. Every input row produces an output row, including
    duplicates, and rows with the same id but different text are separate documents. Rows with a
    null id can match but never supply a component's id. Other columns are ignored. Empty input
    returns an empty result.
    """
    return _find_representatives(docs, threshold, n_words, tile_sets).selectExpr(
        "doc.id AS doc_id", "size AS n_shingles", "leader.id AS component_id"
    )


@staged_result
def _retained_doc_keys(
    texts: DataFrame, former: DataFrame | None, *settings
) -> DataFrame:
    """Return the ``doc`` keys that :func:`drop_near_duplicates` keeps."""
    candidates = _find_representatives(texts, *settings).filter("doc.id <=> leader.id")
    representatives = (
        candidates.groupBy("leader").agg(*aliased_columns(doc="min(doc)")).select("doc")
    )
    if former is None:
        return representatives
    # Join previous texts separately, or every document would be a candidate for its old version.
    duplicate_ids = (
        _find_representatives(former, *settings)
        .filter("doc.id != leader.id")
        .selectExpr("doc.id AS id")
    )
    return representatives.join(duplicate_ids, F.expr("doc.id = id"), "anti")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    tile_sets: int = SETS_PER_TILE,
    former: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per :func:`jaccard_components` component, preserving all columns.

    The row with the smallest id is kept. Ties are broken by text hash, and exact duplicates are
    kept once. ``former`` holds ``doc_id`` and a previous version of each ``text``. It is
    self-joined, and a document is also dropped if its previous text is connected to a smaller id.
    """
    retained_keys = _retained_doc_keys(
        docs.select("doc_id", "text"), former, threshold, n_words, tile_sets
    )
    return unnest_columns(join_documents(docs, retained_keys).dropDuplicates(["doc"]))
