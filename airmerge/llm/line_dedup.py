"""Corpus-wide removal of exact and near-duplicate lines. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import literal, aliased_columns
from airmerge.llm.corpus import (
    DOCUMENT_KEY,
    join_documents,
    checkpoint_to_parquet,
    staged_result,
    unnest_columns,
)
from airmerge.llm.crowded_keys import KEY_COUNTS, refine_keys
from airmerge.llm.edit_distance import (
    MAX_EDITS,
    unigram_sketch,
    bigram_sketch,
    segment_keys,
    passes_sketch_filter,
    within_edit_distance,
)
from airmerge.operators.execution import repartition_across_cores

# A key that indexes more lines than this is treated as a hot key.
SHARD_LINES = 512

# A task compares at most this many shards of one key against an equal volume of probes.
_TILE_SHARDS = 8

# A sketch costs more than a few comparisons, so only sketch lines with more candidates than this.
_SKETCH_CANDIDATE_LIMIT = 16

_WHITESPACE = " \t\v\f\r"


def _ltrim_sql(line: str) -> str:
    return f"trim(LEADING {literal(_WHITESPACE)} FROM {line})"


def _trim_sql(line: str) -> str:
    """Build SQL to trim whitespace. Spark's right trim scans the string, so check the end first."""
    ends_with_space = " OR ".join(
        f"endswith({line}, {literal(char)})" for char in _WHITESPACE
    )
    return f"IF({ends_with_space}, btrim({line}, {literal(_WHITESPACE)}), {_ltrim_sql(line)})"


def _distinct_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's first position (``place``) and segment keys, without its text."""
    lines = (
        docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
        .selectExpr("doc", r"posexplode(split(text, '\n')) AS (line_no, line)")
        .selectExpr("struct(doc, line_no) AS place", f"{_trim_sql('line')} AS line")
        .filter("line != ''")
        .selectExpr("*", "length(line) AS size")
        .selectExpr(
            "xxhash64(line) AS digest",
            "crc32(binary(line)) AS checksum",
            f"struct(place, size, {segment_keys('line', 'size', max_edits, min_chars)} AS keys)"
            " AS occurrence",
        )
    )
    first_occurrences = lines.groupBy("digest", "checksum").agg(
        *aliased_columns(first="min(occurrence)")
    )
    return checkpoint_to_parquet(
        first_occurrences.selectExpr(
            "monotonically_increasing_id() AS line_id", "first.*"
        )
    )


def _find_candidates(docs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the text and shared keys (``buckets``) of the few lines that share a segment key."""
    entries = lines.selectExpr(
        "line_id", "size", "posexplode(keys) AS (slot, key)"
    ).selectExpr("line_id", "size", "key", f"slot <= {max_edits} AS indexed")
    aggregations = aliased_columns(
        **KEY_COUNTS,
        may_match=f"count(*) > 2 OR count(*) = 2 AND max(size) - min(size) <= {max_edits}",
    )
    shared_keys = (
        entries.groupBy("key").agg(*aggregations).filter("n_indexed > 0 AND may_match")
    )
    candidates_by_doc = (
        entries.join(checkpoint_to_parquet(shared_keys).hint("shuffle_hash"), "key")
        .groupBy("line_id")
        .agg(
            *aliased_columns(
                buckets="collect_list(struct(key, indexed, n_indexed, n_probes))"
            )
        )
        .hint("shuffle_hash")
        .join(lines, "line_id")
        .groupBy("place.doc")
        .agg(
            *aliased_columns(
                wanted="collect_list(struct(line_id, place, size, buckets))"
            )
        )
    )
    line_sql = _trim_sql("lines[one.place.line_no]")
    needs_sketch = f"array_max(buckets.n_probes) > {_SKETCH_CANDIDATE_LIMIT}"
    sketches = {"pairs": bigram_sketch("line"), "letters": unigram_sketch("line")}
    candidates = (
        join_documents(
            docs.select("doc_id", "text"), checkpoint_to_parquet(candidates_by_doc)
        )
        .selectExpr("wanted", r"split(row.text, '\n') AS lines")
        .selectExpr(
            f"inline(transform(wanted, one -> struct(one AS one, {line_sql} AS line)))"
        )
        .select("one.*", "line")
    )
    sketch_exprs = (
        f"IF({needs_sketch}, {sketch}, NULL) AS {name}"
        for name, sketch in sketches.items()
    )
    return checkpoint_to_parquet(
        repartition_across_cores(candidates, "line_id").selectExpr("*", *sketch_exprs)
    )


def _build_candidate_entries(
    candidates: DataFrame, max_edits: int, min_chars: int, shard_lines: int
) -> DataFrame:
    """Return one row per candidate and key, replacing hot keys with more selective ones."""
    entries = candidates.selectExpr("* EXCEPT (buckets)", "inline(buckets)")
    hot_key_entries = entries.filter(f"n_indexed > {shard_lines}")
    if hot_key_entries.isEmpty():
        return entries
    segments_sql = segment_keys("line", "size", max_edits, min_chars, placed=True)
    remainder_sql = "overlay(line, '', segment.start, segment.width) AS rest"
    remainders = (
        hot_key_entries.selectExpr("*", f"explode({segments_sql}) AS segment")
        .filter("segment.key = key")
        .selectExpr("line_id", "key", "indexed", *KEY_COUNTS, remainder_sql)
    )
    refined = refine_keys(remainders, max_edits, shard_lines).join(
        candidates.drop("buckets"), "line_id"
    )
    return entries.filter(f"n_indexed <= {shard_lines}").unionByName(
        checkpoint_to_parquet(refined)
    )


def _find_near_duplicates(
    entries: DataFrame, max_edits: int, shard_lines: int
) -> DataFrame:
    """Return the ``line_id`` of each line within ``max_edits`` of an earlier line.

    A semi-join stops at a line's first match, so pairs are never materialized. For any remaining
    hot key, the index side is salted into shards and the probe side into lanes. The first pass
    probes a single shard, which resolves nearly all lines in a large near-duplicate cluster. Only
    unmatched lines probe the remaining shards. Each lane and group of shards (``visit``) forms a
    tile of bounded size that can run in any task.
    """
    entries = entries.selectExpr(
        "*",
        f"ceil(n_indexed / {shard_lines}) AS shards",
        f"ceil(n_probes / {shard_lines * _TILE_SHARDS}) AS lanes",
    )
    comparison_columns = ("pairs", "letters", "place", "size", "line")
    index = entries.filter("indexed").selectExpr(
        "*", "pmod(xxhash64(line_id), shards) AS shard"
    )
    join_keys = ("key", "lane", "visit")
    conditions = [
        *(f"{name} = other_{name}" for name in join_keys),
        passes_sketch_filter("letters", "other_letters", max_edits, flips=2),
        passes_sketch_filter("pairs", "other_pairs", max_edits),
        "other_place < place",
        within_edit_distance("line", "size", "other_line", "other_size", max_edits),
    ]

    def find_matches(probes: DataFrame, shards: DataFrame) -> DataFrame:
        probe_side = probes.selectExpr("*", "pmod(xxhash64(line_id), lanes) AS lane")
        index_side = shards.selectExpr(
            *(f"{name} AS other_{name}" for name in ("key", *comparison_columns)),
            f"shard DIV {_TILE_SHARDS} AS other_visit",
            "explode(sequence(0, lanes - 1)) AS other_lane",
        )
        index_side = repartition_across_cores(
            index_side, *(f"other_{name}" for name in join_keys)
        ).hint("merge")
        matches = repartition_across_cores(probe_side, *join_keys).join(
            index_side, F.expr(" AND ".join(conditions)), "semi"
        )
        return checkpoint_to_parquet(matches.select("line_id"))

    # A literal 0 for `visit` would be constant-folded out of the join keys.
    initial_probes = entries.selectExpr("*", "least(shards, 0) AS visit")
    initial_matches = find_matches(initial_probes, index.filter("shard = 0"))
    remaining_probes = (
        entries.filter("shards > 1")
        .join(initial_matches, "line_id", "anti")
        .selectExpr(
            "*", f"explode(sequence(0, (shards - 1) DIV {_TILE_SHARDS})) AS visit"
        )
    )
    return initial_matches.union(
        find_matches(remaining_probes, index.filter("shard > 0"))
    )


@staged_result
def _retained_line_numbers(
    docs: DataFrame, max_edits: int, min_chars: int, shard_lines: int
) -> DataFrame:
    """Return the line numbers to retain (``kept``) for each ``doc`` key."""
    lines = _distinct_lines(docs, max_edits, min_chars)
    entries = _build_candidate_entries(
        _find_candidates(docs, lines, max_edits), max_edits, min_chars, shard_lines
    )
    near_duplicates = _find_near_duplicates(entries, max_edits, shard_lines)
    return (
        lines.join(near_duplicates.hint("shuffle_hash"), "line_id", "anti")
        .groupBy("place.doc")
        .agg(*aliased_columns(kept="collect_list(place.line_no)"))
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    shard_lines: int = SHARD_LINES,
) -> DataFrame:
    """Remove from ``text`` every line that is within ``max_edits`` of an earlier line.

    Lines are compared by code point, ignoring leading and trailing whitespace, and are ordered by
    ``doc_id`` and then by position. The earlier line may itself have been removed. Lines shorter
    than ``min_chars`` must match exactly, since a few edits can turn them into unrelated lines.
    Adds ``n_kept_lines`` and ``n_removed_lines``. ``shard_lines`` does not affect the result.

    Blank lines are preserved but not counted, null texts stay null, and long lines are compared in
    full. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id
    and text are treated as one document and get the same result. Other columns pass through unless
    they share a name with an output column. Empty input produces empty output.
    """
    if not 0 <= max_edits <= min(MAX_EDITS, min_chars - 1):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and below min_chars"
        )
    retained_lines = _retained_line_numbers(docs, max_edits, min_chars, shard_lines)
    blank_lines_sql = f"filter(sequence(0, array_size(lines) - 1), i -> {_ltrim_sql('lines[i]')} = '')"
    return unnest_columns(
        join_documents(docs, retained_lines, "left")
        .selectExpr(
            "row", "coalesce(kept, array()) AS kept", r"split(row.text, '\n') AS lines"
        )
        .selectExpr("*", f"{blank_lines_sql} AS blank"),
        text=r"array_join(transform(sort_array(concat(kept, blank)), i -> lines[i]), '\n')",
        n_kept_lines="bigint(size(kept))",
        n_removed_lines="coalesce(array_size(lines) - array_size(blank) - size(kept), 0L)",
    )


def restore_original_text(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and its ``text`` from before line deduplication.

    An original matches if it has the same id and contains the document's first line.
    """
    first_line_hash = aliased_columns(
        opening=r"min(xxhash64(substring_index(text, '\n', 1)))"
    )
    fingerprints = checkpoint_to_parquet(docs.groupBy("doc_id").agg(*first_line_hash))
    return (
        originals.select("doc_id", "text")
        .join(fingerprints.hint("shuffle_hash"), "doc_id")
        .filter(r"exists(split(text, '\n'), line -> xxhash64(line) = opening)")
        .select("doc_id", "text")
    )
