import math
from collections import Counter

import numpy as np
import pytest

from airmerge.llm.curriculum import (
    DOCUMENT_HASH,
    assign_schedules_round_robin,
    expand_in_training_order,
    mix_documents,
    sort_mix_by_training_order,
    plan_curriculum,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SCHEDULE_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def test_redistributes_excess_budget_from_capped_sources(table):
    sources = ["B"] * 10 + ["a"] * 30 + ["é"] * 150 + [None] * 10
    docs = table(
        SOURCE_DOCUMENT_SCHEMA,
        [(i, generate_prose(i, 10), source) for i, source in enumerate(sources)],
    )
    schedules = assign_schedules_round_robin(docs, [(3, 5, 7), (2,), (1.5, 0.5)])
    plan_df = plan_curriculum(docs, schedules)
    rows = plan_df.collect()
    taken_by_source = Counter()
    for row in rows:
        taken_by_source[row.source] += row.taken
    assert {row.source: row.target for row in rows} == {
        "B": 200,
        "a": 600,
        "é": 2000,
        None: 200,
    }
    assert taken_by_source == {"B": 200, "a": 600, "é": 2000, None: 200}
    assert {row.taken for row in rows} == {10, 20}
    assert_rows(plan_curriculum(docs.repartition(7), schedules), plan_df)


def test_positions_follow_inverse_cdf_of_each_schedule(table):
    source_weights = {"flat": [1.0], "rising": [0.0, 2.0], "early": [4.0, 0.0, 0.0]}
    docs = table(
        SOURCE_DOCUMENT_SCHEMA,
        [(i, "two words", source) for i in range(50) for source in source_weights],
    )
    plan_df = plan_curriculum(
        docs, table(SCHEDULE_SCHEMA, list(source_weights.items())), budget=2
    )
    rows = expand_in_training_order(plan_df).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    inverse_cdfs = {
        "flat": float,
        "rising": math.sqrt,
        "early": lambda u: (1 - (1 - u) ** 0.5) / 2,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        source_rows = [row for row in rows if row.source == source]
        expected = [inverse_cdf((i + 0.5) / 100) for i in range(100)]
        assert [row.position for row in source_rows] == pytest.approx(expected)
        assert len({row.doc_id for row in source_rows[:50]}) == 50


def test_plan_and_mix_match_sequential_reference(table):
    source_weights = {"a": [3.0, 5.0, 7.0], "b": [2.0, 2.0], None: [1.5, 1.0, 0.5]}
    sources = ["a", "b", "b", None, None, None]
    docs = table(
        SOURCE_DOCUMENT_SCHEMA,
        [(n, generate_prose(n, n % 23), sources[n % 6]) for n in range(900)],
    )
    rows = (
        docs.selectExpr("*", f"xxhash64(0, {DOCUMENT_HASH}) AS draw")
        .orderBy("draw")
        .collect()
    )
    sizes = {
        source: sum(row.doc_id % 23 for row in rows if row.source == source)
        for source in source_weights
    }
    targets = {}
    remaining_budget = 1.5 * sum(sizes.values())
    for source, weight, remaining_weight in [("a", 5, 8), ("b", 2, 3), (None, 1, 1)]:
        targets[source] = float(
            min(2 * sizes[source], remaining_budget * weight / remaining_weight)
        )
        remaining_budget -= targets[source]

    times = np.linspace(0, 1, 20_001)
    positions = {row.doc_id: [] for row in rows}
    for source, weights in source_weights.items():
        rates = np.interp(
            (times[1:] + times[:-1]) / 2, np.linspace(0, 1, len(weights)), weights
        )
        cumulative_demand = np.append(0, rates.cumsum()) / rates.sum() * targets[source]
        words_read = 0
        for doc_id in [
            row.doc_id for row in rows if row.source == source and row.text
        ] * 2:
            if (midpoint := words_read + doc_id % 23 / 2) < targets[source]:
                positions[doc_id].append(
                    float(np.interp(midpoint, cumulative_demand, times))
                )
            words_read += doc_id % 23
    schedules = table(SCHEDULE_SCHEMA, source_weights.items())
    plan_df = plan_curriculum(docs, schedules).select("doc_id", "target", "positions")
    assert_rows(
        plan_df,
        [
            (n, targets[sources[n % 6]], doc_positions)
            for n, doc_positions in positions.items()
        ],
        1e-6,
    )

    mixed_rows = sort_mix_by_training_order(
        mix_documents(docs, schedules), schedules
    ).collect()
    mix_positions = [positions[row.doc_id].pop(0) for row in mixed_rows]
    assert not any(positions.values()) and mix_positions == pytest.approx(
        sorted(mix_positions), abs=0.05
    )


def test_hash_ties_are_read_sequentially_and_position_ties_break_by_doc_id(table):
    docs = table(SOURCE_DOCUMENT_SCHEMA, [(2, "x y", "a")] * 2 + [(1, "x y", "b")] * 2)
    plan_df = plan_curriculum(docs, assign_schedules_round_robin(docs, [(1,)]))
    assert_rows(plan_df.select("doc_id", "taken"), [(1, 4), (1, 2), (2, 4), (2, 2)])
    assert [row.doc_id for row in expand_in_training_order(plan_df).collect()] == [
        1,
        2,
    ] * 3


def test_edge_case_rows(table):
    rows = [(1, None, "a"), (2, " \n", "b"), (None, "x y z", "a"), (5, "x", "unlisted")]
    rows += [(3, "w " * 100_000, "a")] * 2 + [(4, "x", "unwanted")]
    schedules = table(
        SCHEDULE_SCHEMA, [("a", [1.0]), ("b", [1.0]), ("unwanted", [0.0])]
    )
    docs = with_clashing_columns(table(SOURCE_DOCUMENT_SCHEMA, rows), "size", "weights")
    result = plan_curriculum(docs, schedules, budget=3).collect()
    assert_clashing_columns_survive(result)
    assert_rows(
        [(row.doc_id, row.size, row.taken) for row in result],
        [(1, 0, 0), (2, 0, 0), (None, 2, 4), (5, 1, 0), (4, 1, 0)]
        + [(3, 100_000, 200_000)] * 2,
    )


def test_negative_weight_raises(table):
    with pytest.raises(Exception, match="none below zero"):
        plan_curriculum(
            table(SOURCE_DOCUMENT_SCHEMA, [(1, "x", "a")]),
            table(SCHEDULE_SCHEMA, [("a", [1.0, -1.0])]),
        )


def test_empty_input(table):
    docs = table(SOURCE_DOCUMENT_SCHEMA, [])
    assert (
        expand_in_training_order(
            plan_curriculum(docs, assign_schedules_round_robin(docs, [(1,)]))
        ).count()
        == 0
    )
