import random
from collections import Counter
from itertools import permutations, product

import pytest

from airmerge.llm.flow import SINK, SOURCE, Arc, min_cost_flow, plan_transfers
from airmerge.llm.resharding import ShardSet
from tests.llm.support import DOCUMENT_SCHEMA, generate_prose
from tests.support import collect_rows, stopping_at, write_rows


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    endpoints = [
        (SOURCE, 0),
        (SOURCE, 1),
        (2, SINK),
        (3, SINK),
        *rng.sample([*permutations(range(4), 2)], 5),
    ]
    arcs = [Arc(*pair, rng.randint(1, 2), rng.randint(0, 6)) for pair in endpoints]

    def evaluate_objective(flows):
        balance = Counter()
        for arc, flow in zip(arcs, flows):
            balance.update({arc.tail: -flow, arc.head: flow})
        cost = sum(arc.cost * flow for arc, flow in zip(arcs, flows))
        return any(balance[node] for node in range(4)), balance[SOURCE], cost

    candidate_flows = [*product(*(range(arc.capacity + 1) for arc in arcs))]
    actual = tuple(min_cost_flow(arcs))
    assert actual in candidate_flows and evaluate_objective(actual) == min(
        map(evaluate_objective, candidate_flows)
    )


@pytest.mark.parametrize("n_old, n_new", [(1, 16), (9, 9), (40, 7), (5000, 6000)])
def test_plan_minimises_cross_shard_and_cross_zone_transfers(n_old, n_new):
    rng = random.Random(n_old)
    sizes = [rng.randint(0, 10**12) for _ in range(n_old)]
    capacities = [sum(sizes) // n_new + rng.randint(1, 10**9) for _ in range(n_new)]
    zones = rng.choices("abc", k=max(n_old, n_new))
    plan = plan_transfers(sizes, capacities, zones)

    sent = Counter()
    received = Counter()
    zone_surplus = Counter()
    surplus = Counter(dict(enumerate(sizes)))
    surplus.subtract(dict(enumerate(capacities)))
    for shard, amount in surplus.items():
        zone_surplus[zones[shard]] += amount
    for source, target, size in plan:
        sent[source] += size
        received[target] += size
    assert [sent[n] for n in range(n_old)] == sizes
    assert all(received[n] <= capacities[n] for n in received)
    assert sum(size for a, b, size in plan if a != b) == (+surplus).total()
    assert (
        sum(size for a, b, size in plan if zones[a] != zones[b])
        == (+zone_surplus).total()
    )


def rows_by_shard(shard_set):
    """Return each shard's rows ordered by slot, asserting that slots are contiguous from 0."""
    grouped_rows = [[] for _ in shard_set.shards]
    for *row, shard, slot in sorted(
        collect_rows(shard_set.read()), key=lambda row: row[-1]
    ):
        assert slot == len(grouped_rows[shard])
        grouped_rows[shard].append(tuple(row))
    return grouped_rows


def total_bytes(rows):
    return sum(len((row[1] or "").encode()) + 1 for row in rows)


def test_reshard_balances_shards_and_reuses_unaffected_files(spark, tmp_path):
    schema = f"{DOCUMENT_SCHEMA}, piece INT, file STRING, `a.b` INT, _metadata INT, row_no INT"
    rows = [(n, generate_prose(n, n % 40) + "é") for n in range(1200)] + [
        (None, None),
        (7, ""),
        (7, ""),
    ]
    rows = [(*row, 1, "mine", 2, 3, 4) for row in rows]
    for name, file_rows in {
        "a": rows[300:],
        "b [1] 5%": rows[:200],
        "c": rows[200:300],
        "d": [],
    }.items():
        write_rows(tmp_path / "in" / f"{name}.parquet", file_rows, schema)
    old = ShardSet.of_files(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    new = old.reshard([1, 1, 1, 1], output_dir)
    before = rows_by_shard(old)
    after = rows_by_shard(new)

    assert Counter(row for shard_rows in after for row in shard_rows) == Counter(rows)
    max_row_bytes = max(total_bytes([row]) for row in rows)
    assert all(
        abs(total_bytes(shard_rows) - total_bytes(rows) / 4) <= max_row_bytes
        for shard_rows in after
    )
    assert [shard[0] for shard in new.shards[1:3]] == [
        shard[0] for shard in old.shards[1:]
    ]
    assert before[0][: len(after[0])] == after[0] and after[1][:200] == before[1]

    with stopping_at("out/"):
        new.reshard([1], output_dir)
    assert ShardSet.load(spark, output_dir) == new
    assert new.reshard([1, 1, 1, 1], slack=0.05).shards == new.shards
    assert list(map(len, rows_by_shard(new.reshard([1, 0, 2], size="1")))) == [
        401,
        0,
        802,
    ]


def test_new_files_are_balanced_across_shards_without_moving_existing_rows(
    spark, tmp_path
):
    rows = [(n, generate_prose(n, n % 20)) for n in range(600)] + [(None, None)]
    for name, file_rows in {
        "old": rows[:400],
        "new/a": rows[400:450],
        "new/b": rows[450:],
    }.items():
        write_rows(tmp_path / f"{name}.parquet", file_rows, DOCUMENT_SCHEMA)
    write_rows(tmp_path / "other.parquet", [(1,)], "doc_id BIGINT")
    single_shard = ShardSet.of_files(spark, str(tmp_path / "old.parquet"))
    old = single_shard.reshard([1] * 3)
    new = old.with_files(str(tmp_path / "new")).reshard([1] * 3)
    after = rows_by_shard(new)

    assert [
        new_shard[: len(old_shard)]
        for old_shard, new_shard in zip(old.shards, new.shards)
    ] == old.shards
    assert Counter(row for shard_rows in after for row in shard_rows) == Counter(rows)
    max_row_bytes = max(total_bytes([row]) for row in rows)
    assert all(
        abs(total_bytes(shard_rows) - total_bytes(rows) / 3) <= max_row_bytes
        for shard_rows in after
    )

    last_shard_df = new.read_shard(2)
    assert set(collect_rows(last_shard_df)) == {
        (*row, 2, slot) for slot, row in enumerate(after[2])
    }
    assert len(last_shard_df.inputFiles()) == len(new.shards[2])
    with pytest.raises(IndexError):
        new.read_shard(3)
    for name, error_message in {
        "old": "in the set already",
        "other": "has the columns",
    }.items():
        with pytest.raises(ValueError, match=error_message):
            single_shard.with_files(str(tmp_path / f"{name}.parquet"))


def test_document_larger_than_target_shard_size_is_not_split(spark, tmp_path):
    rows = [(1, "a"), (2, generate_prose(0, 200_000)), (3, "b")]
    write_rows(tmp_path / "in.parquet", rows, DOCUMENT_SCHEMA)
    actual = ShardSet.of_files(spark, str(tmp_path / "in.parquet")).reshard([1] * 5)
    assert rows_by_shard(actual) == [rows[:1], [], rows[1:2], [], rows[2:]]


def test_handles_empty_input(spark, tmp_path):
    write_rows(tmp_path / "in.parquet", [], f"{DOCUMENT_SCHEMA}, shard STRING")
    actual = ShardSet.of_files(spark, str(tmp_path / "in.parquet")).reshard([1, 1])
    assert actual.shards == [[], []] and actual.read().isEmpty()
    assert actual.read().dtypes[2:] == [("shard", "int"), ("slot", "bigint")]
