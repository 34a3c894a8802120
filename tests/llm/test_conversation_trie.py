"""Tests for the conversation trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from airmerge.llm.conversation_trie import (
    build_conversation_trie,
    number_turns,
    prefix_trie,
)
from airmerge.operators import joins
from tests.llm.support import generate_prose, with_clashing_columns, split_words
from tests.support import assert_rows

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def brute_force_trie(rows, empty_conv_ids=()):
    """Yield the expected trie rows by enumerating every conversation prefix and its subtree."""
    conversations = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    ids_by_prefix = defaultdict(list)
    sorted_turns = sorted(
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, _, _, role, text in sorted_turns:
        conversations[conv_id] += ((role, text),)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        )
        yield (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            parents.count(prefix),
            sum(node not in parents for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(split_words(node[-1][1]))
                for node in subtree
                if node
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def test_deep_branches_and_duplicates_match_brute_force(table):
    rng, conversations = random.Random(0), [["hello there"] * 19]
    for _ in range(60):
        prefix = rng.choice(conversations)[: rng.randint(0, 20)]
        conversations.append(
            prefix + rng.choices(["a", "b c", "d e f"], k=rng.randint(0, 4))
        )
    conversations += [conversations[0][:4]] * 30 + [conversations[0][:16], []]
    conv_ids = rng.sample(range(-50, 5000), len(conversations))
    rows = [
        (conv_id, 3 * i - 7, "user", text)
        for conv_id, texts in zip(conv_ids, conversations)
        for i, text in enumerate(texts)
    ]
    empty_conv_ids = [
        conv_id for conv_id, texts in zip(conv_ids, conversations) if not texts
    ]
    empty_convs = table(
        "conv_id BIGINT, depth BIGINT, n_turns BIGINT",
        [(conv_id, 0, 0) for conv_id in empty_conv_ids],
    )
    turns = number_turns(table(TURN_SCHEMA, rng.sample(rows, len(rows))), block_turns=8)
    actual = prefix_trie(turns.unionByName(empty_convs, True), block_turns=4, run_ids=4)
    assert_rows(actual, list(brute_force_trie(rows, empty_conv_ids)))


def test_handles_edge_case_rows_and_column_name_collisions(table):
    long_text = generate_prose(0, 100_000)
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", long_text),
            (2, -5, "", ""),
            (2, 9, "user", long_text),
        ],
        *[
            (3, 0, None, ""),
            (3, 1, "user", long_text + "!"),
            (4, 0, "ab", "c"),
            (5, 0, "a", "bc"),
        ],
        *[
            (6, 1, "user", "b"),
            (6, 1, "user", "a"),
            (7, 0, "user", "a"),
            (7, 1, "user", "b"),
        ],
        *[
            (8, None, "user", "a"),
            (8, None, "user", "a"),
            (9, 0, "user", "a"),
            (9, 0, "bot", "z"),
        ],
    ]
    input_df = with_clashing_columns(
        table(TURN_SCHEMA, [*rows, (None, 0, "user", "a")]), "depth", "words"
    )
    assert_rows(build_conversation_trie(input_df), list(brute_force_trie(rows)))


def test_handles_skew_when_shared_nodes_exceed_broadcast_threshold(table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = [(conv_id, 0, "user", "good morning") for conv_id in range(90)]
    rows += [
        (conv_id, 1, "bot", f"reply {conv_id % 50}")
        for conv_id in range(90)
        if conv_id % 3
    ]
    assert_rows(
        build_conversation_trie(table(TURN_SCHEMA, rows)), list(brute_force_trie(rows))
    )


def test_single_conversation_has_no_shared_nodes(table):
    rows = [(7, 0, "user", "anyone there")]
    assert_rows(
        build_conversation_trie(table(TURN_SCHEMA, rows)), list(brute_force_trie(rows))
    )


def test_empty_input_returns_empty_trie(table):
    assert build_conversation_trie(table(TURN_SCHEMA, [])).isEmpty()
