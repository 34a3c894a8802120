"""Curriculum data mixing with source weights that vary during training. Runs entirely in the JVM.

A schedule linearly interpolates a source's ``weights`` at evenly spaced points from the start of
training to the end. Its integral gives the source's cumulative word demand, and a document is
scheduled at the position where that demand reaches the document's midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airmerge.functions.sql import bind, literal, literals, aliased_columns, pairwise
from airmerge.llm.corpus import nest_columns, checkpoint_to_parquet, unnest_columns
from airmerge.operators.joins import fits_broadcast, lookup_join
from airmerge.session import get_task_count

WORD_COUNT = r"bigint(regexp_count(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+'))"
DOCUMENT_HASH = "xxhash64(doc_id, text)"

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    schedule_arrays = ", ".join(
        f"array({literals(map(float, weights))})" for weights in schedules
    )
    schedule_index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(schedules)}"
    )
    sources = docs.select("source").distinct()
    return sources.selectExpr(
        "source", f"array({schedule_arrays})[{schedule_index}] AS weights"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule and add its cumulative integral (``areas``) and mean (``weight``)."""
    is_valid = "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf')) AND n = 1"
    weights = f"""CASE
        WHEN ({is_valid}) IS NOT TRUE
            THEN raise_error('each source needs one schedule of finite weights, none below zero')
        WHEN size(weights) = 1 THEN concat(weights, weights)
        ELSE weights END"""
    areas = (
        f"aggregate({pairwise('weights', '(_this + _next) / 2')}, array(0D),"
        " (sums, area) -> array_append(sums, element_at(sums, -1) + area))"
    )
    return (
        schedules.groupBy(*aliased_columns(origin="struct(source)"))
        .agg(
            *aliased_columns(
                n="count(*)", weights="CAST(first(weights) AS ARRAY<DOUBLE>)"
            )
        )
        .selectExpr("origin", f"{weights} AS weights")
        .selectExpr("*", f"{areas} AS areas")
        .selectExpr("*", "element_at(areas, -1) / (size(areas) - 1) AS weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity.

    Sources saturate in order of capacity per unit weight. Each source yields a candidate rate (words
    per unit weight) that assumes all earlier sources are saturated. The true rate is the maximum.
    """
    ascending = "try_divide(capacity, weight) NULLS LAST, origin"
    descending = "try_divide(capacity, weight) DESC NULLS FIRST, origin DESC"
    remaining_budget = (
        f"{literal(float(budget))} * sum(source_size) OVER ()"
        f" - coalesce(sum(capacity) OVER (ORDER BY {ascending} {_PRECEDING_ROWS_FRAME}), 0)"
    )
    return (
        sources.selectExpr("*", f"{max_repeats}D * source_size AS capacity")
        .selectExpr(
            "*",
            f"try_divide({remaining_budget}, sum(weight) OVER (ORDER BY {descending})) AS rate",
        )
        .selectExpr(
            "*", "least(capacity, coalesce(weight * max(rate) OVER (), 0)) AS target"
        )
    )


def _inverse_cdf(fraction: str) -> str:
    """Build SQL for the position (0 to 1) where a schedule reaches ``fraction`` of its integral."""
    remaining_area = "(_area - areas[_k])"
    weight = "weights[_k]"
    root = f"sqrt(greatest({weight} * {weight} + 2 * (weights[_k + 1] - {weight}) * {remaining_area}, 0))"
    position = f"(_k + coalesce(try_divide(2 * {remaining_area}, {weight} + {root}), 0)) / (size(areas) - 1)"
    segment_index = (
        "least(size(filter(areas, area -> area <= _area)), size(areas) - 1) - 1"
    )
    return bind(
        "_area",
        f"{fraction} * element_at(areas, -1)",
        bind("_k", segment_index, position),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_repeats: int = 2,
    size: str = WORD_COUNT,
    identity: str = DOCUMENT_HASH,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each ``(doc_id, text, source)`` row is used in training.

    ``schedules`` has ``source`` and ``weights`` columns. The mix contains ``budget`` times the corpus
    word count, allocated by mean weight and capped at ``max_repeats`` epochs per source. Each source
    is cycled in a seeded random order until it is within half a document of its target. Adds
    ``size``, ``source_size``, ``target``, ``taken`` (words, including repeats) and ``positions``
    (the training position of each use, from 0 to 1). Single-partition windows process only one
    summary row per source. ``size`` and ``identity`` are SQL expressions; if they reference
    precomputed columns, ``text`` is not required.

    A null source is treated as a regular source, and sources without a schedule are not sampled.
    Null and blank texts have size 0 and are not sampled; long texts are never truncated. Null ids
    and duplicate rows are treated as regular documents. Duplicates share a sampling hash, so they
    are read consecutively and the target cutoff may fall between them. Existing columns with the
    output names are overwritten. Empty input produces empty output.
    """
    # Compute running totals per hash range so that a skewed source is spread across all tasks.
    range_bits = (8 * get_task_count(docs.sparkSession)).bit_length()
    hashed_docs = nest_columns(
        docs,
        "struct(source) AS origin",
        f"{size} AS size",
        f"xxhash64({seed}, {identity}) AS draw",
    ).selectExpr("*", f"shiftright(draw, {64 - range_bits}) AS part")
    bucket_sizes = checkpoint_to_parquet(
        hashed_docs.groupBy("origin", "part").agg(*aliased_columns(words="sum(size)"))
    )
    source_sizes = bucket_sizes.groupBy("origin").agg(
        *aliased_columns(source_size="sum(words)")
    )
    targets = _allocate_budget(
        source_sizes.join(_integrate_schedules(schedules), "origin", "left"),
        budget,
        max_repeats,
    ).select("origin", "source_size", "target", "weights", "areas")
    offsets = bucket_sizes.selectExpr(
        "origin",
        "part",
        "sum(words) OVER (PARTITION BY origin ORDER BY part) - words AS before",
    ).join(targets, "origin")

    preceding_words = f"coalesce(sum(size) OVER (PARTITION BY origin, part ORDER BY draw {_PRECEDING_ROWS_FRAME}), 0)"
    epoch_midpoints = f"transform(sequence(0, {max_repeats - 1}), epoch -> epoch * source_size + middle)"
    return unnest_columns(
        hashed_docs.join(
            checkpoint_to_parquet(offsets).hint("shuffle_hash"), ["origin", "part"]
        )
        .selectExpr("*", f"before + {preceding_words} + size / 2 AS middle")
        .selectExpr(
            "*",
            f"filter({epoch_midpoints}, mark -> size > 0 AND mark < target) AS marks",
        ),
        size="size",
        source_size="source_size",
        target="target",
        taken="size * size(marks)",
        positions=f"transform(marks, mark -> {_inverse_cdf('mark / target')})",
    )


def expand_in_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per document use, range-sorted by ``position`` and then id."""
    exploded = nest_columns(plan).selectExpr(
        "row", "explode(row.positions) AS position"
    )
    return (
        unnest_columns(exploded, position="position")
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def _with_sampling_hash(docs: DataFrame, seed: int) -> DataFrame:
    return nest_columns(
        docs, "struct(source) AS origin", f"xxhash64({seed}, {DOCUMENT_HASH}) AS draw"
    )


def _with_repeat_counts(
    hashed_docs: DataFrame, repeat_counts: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Add each row's repeat count (``uses``) and ``sources`` columns through a per-source lookup.

    Sources are read in sampling hash order, so the ``(origin, draw, uses)`` rows of ``repeat_counts``
    reduce to one cutoff per source: the ``last`` document of its final epoch. The documents are not
    shuffled as long as the cutoffs fit in a broadcast.
    """
    cutoffs = repeat_counts.groupBy("origin").agg(
        *aliased_columns(last="max(struct(uses, draw))")
    )
    cutoffs = checkpoint_to_parquet(
        cutoffs if sources is None else cutoffs.join(sources, "origin", "left")
    )
    joined = lookup_join(
        hashed_docs,
        cutoffs,
        ["origin"],
        broadcast=fits_broadcast(cutoffs),
        spread_by="draw",
    )
    return joined.selectExpr("*", "last.uses - int(draw > last.draw) AS uses")


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, as often as :func:`plan_curriculum` uses it.

    Planning runs on a narrow projection, so the text is neither shuffled nor sorted. Rows with the
    same id and text all get the repeat count of the first duplicate.
    """
    doc_sizes = checkpoint_to_parquet(
        docs.select("source", *aliased_columns(size=WORD_COUNT, key=DOCUMENT_HASH))
    )
    plan = plan_curriculum(
        doc_sizes, schedules, budget, max_repeats, "size", "key", seed
    )
    repeat_counts = plan.select(
        *aliased_columns(
            origin="struct(source)",
            draw=f"xxhash64({seed}, key)",
            uses="size(positions)",
        )
    )
    non_blank_docs = docs.filter(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    sampled_docs = _with_repeat_counts(
        _with_sampling_hash(non_blank_docs, seed), repeat_counts
    ).filter("uses > 0")
    return unnest_columns(sampled_docs.selectExpr("row", "explode(sequence(1, uses))"))


def sort_mix_by_training_order(
    mixed_docs: DataFrame, schedules: DataFrame, seed: int = 0
) -> DataFrame:
    """Range-sort the output of :func:`mix_documents` by training position, then by id.

    Positions are recomputed from the rows alone. Sampling hashes are uniform, so a document's
    normalised hash is the fraction of its source read before it, up to sampling error. Copies that
    are still adjacent are assigned to epochs round-robin. Sources without a schedule sort first.
    """
    hashed_docs = _with_sampling_hash(mixed_docs, seed)
    repeat_counts = hashed_docs.groupBy("origin", "draw").agg(
        *aliased_columns(uses="count(*)")
    )
    normalise_hash = "({0} / pow(2, 64) + 0.5D)".format
    fraction = f"try_divide(turn % uses + {normalise_hash('draw')}, last.uses - 1 + {normalise_hash('last.draw')})"
    numbered_docs = hashed_docs.selectExpr("*", "monotonically_increasing_id() AS turn")
    scheduled_docs = _with_repeat_counts(
        numbered_docs, repeat_counts, _integrate_schedules(schedules)
    )
    positioned_docs = scheduled_docs.selectExpr(
        "row", f"{_inverse_cdf(fraction)} AS position"
    )
    return unnest_columns(positioned_docs.orderBy("position", "row.doc_id"))
