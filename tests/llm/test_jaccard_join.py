import random
from fractions import Fraction

import numpy as np
import pytest

from airmerge.llm import jaccard_join
from airmerge.llm.count_tree import CountTree
from airmerge.llm.jaccard_join import drop_near_duplicates, jaccard_components
from airmerge.llm.tiles import all_meetings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_survive,
    connected_components,
    min_member_id,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def brute_force(rows, percent=80, n=5):
    word_lists = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in word_lists
    ]
    components = connected_components(
        len(rows),
        lambda a, b: shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b]),
    )
    return [
        (row[0], len(shingles), min_member_id(rows, component))
        for row, shingles, component in zip(rows, shingle_sets, components)
    ]


def make_near_duplicates():
    """Generate near-duplicate clusters by editing earlier texts; all texts share a common prefix."""
    rng, texts = random.Random(1), []
    for cluster_id, (n_words, n_copies) in enumerate(
        [(120, 150), (40, 30), (12, 20), (600, 20)]
    ):
        members = [generate_prose(cluster_id, n_words).split()]
        for _ in range(n_copies):
            words = list(rng.choice(members[:12]))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = generate_prose(
                    rng.getrandbits(20), 1
                ).split()
            members.append(words)
        texts += map(" ".join, members)
    texts += [generate_prose(100 + seed, seed) for seed in range(40)]
    rng.shuffle(texts)
    return [
        (doc_id, f"{generate_prose(99, 20)} {text}")
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "percent, n_words, tile_sets", [(80, 5, 512), (80, 5, 4), (55, 2, 16)]
)
def test_components_match_brute_force(table, percent, n_words, tile_sets):
    rows = make_near_duplicates()
    expected = brute_force(rows, percent, n_words)
    assert 10 < len({row[2] for row in expected}) < 200
    result_df = jaccard_components(
        table(DOCUMENT_SCHEMA, rows), percent / 100, n_words, tile_sets
    )
    assert_rows(result_df, expected)


def test_splitting_all_skewed_cells_preserves_links(table, monkeypatch):
    monkeypatch.setattr(jaccard_join, "DIRECT_TILES", 0)
    rows = make_near_duplicates()
    assert_rows(
        jaccard_components(table(DOCUMENT_SCHEMA, rows), tile_sets=2), brute_force(rows)
    )


def test_avoids_all_pairs_comparison_for_templated_documents(table, monkeypatch):
    rng = random.Random(2)
    template = generate_prose(7, 150).split()

    def fill_template(doc_id, n_slots):
        slots = rng.sample(range(5, 145, 5), n_slots)
        return " ".join(
            f"x{doc_id}" if i in slots else word for i, word in enumerate(template)
        )

    # Four substituted words put a text just below the threshold for all but a copy of itself.
    rows = [
        (doc_id, fill_template(doc_id, min(doc_id // 15, 4))) for doc_id in range(400)
    ]
    rows.append((400, rows[-1][1] + " end"))
    compared_node_counts = []

    def spy_all_meetings(tiled_df):
        compared_node_counts.append(tiled_df.select("node").distinct().count())
        return all_meetings(tiled_df)

    monkeypatch.setattr(jaccard_join, "all_meetings", spy_all_meetings)
    expected = brute_force(rows[1:])
    assert expected[-1] == (400, 147, 399)
    assert_rows(
        jaccard_components(table(DOCUMENT_SCHEMA, rows[1:]), tile_sets=8), expected
    )
    assert 0 < sum(compared_node_counts) < 70


def test_edge_case_rows_and_exact_threshold(table):
    def make_numbered_words(start, end):
        return " ".join(f"w{number}" for number in range(start, end))

    long_text = generate_prose(5, 200_000)
    rows = [
        (1, make_numbered_words(0, 9)),
        (2, make_numbered_words(0, 8)),
        (3, make_numbered_words(100, 204)),
        (4, make_numbered_words(100, 183)),
        (5, None),
        (6, None),
        (7, " \n"),
        (8, "Two\tWORDS"),
        (9, "two words"),
        (9, "two words"),
        (9, "another text under that id"),
        (10, "É"),
        (11, "é"),
        (None, "two words"),
        (None, "alone"),
        (12, long_text),
        (13, long_text + " and more"),
    ]
    expected = brute_force(rows)
    assert [row[2] for row in expected[:4]] == [1, 1, 3, 4]
    assert_rows(
        jaccard_components(with_clashing_columns(table(DOCUMENT_SCHEMA, rows), "size")),
        expected,
    )


def test_keeps_one_row_per_component(table):
    text = generate_prose(0, 100)
    rows = [
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    deduped_rows = drop_near_duplicates(
        with_clashing_columns(table(DOCUMENT_SCHEMA, rows))
    ).collect()
    assert sorted(row[:2] for row in deduped_rows) == [
        (2, text + " end"),
        (4, None),
        (5, ""),
    ]
    assert_clashing_columns_survive(deduped_rows)


def test_empty_input(table):
    assert jaccard_components(table(DOCUMENT_SCHEMA, [])).count() == 0


def test_count_tree_returns_only_similar_candidates():
    sets = list(np.random.default_rng(0).integers(1 << 62, size=(300, 50)))
    tree = CountTree([*sets, sets[17][:45]])
    pairs = [
        {set_id, candidate_id}
        for position, set_id in enumerate(tree.order)
        for candidate_id in tree.candidates(position, Fraction(4, 5))
    ]
    assert len(tree.levels) == 3 and pairs == [{17, 300}]


def test_drops_document_if_current_or_previous_text_is_duplicate(table):
    schema = "doc_id BIGINT, text STRING"
    shared_text = generate_prose(0, 100)
    current_rows = [
        (1, shared_text),
        (2, "tane ri"),
        (3, generate_prose(3, 50)),
        (4, generate_prose(3, 50)),
        (5, None),
    ]
    previous_rows = [
        (1, shared_text),
        (2, f"{shared_text}\ntane ri"),
        (3, generate_prose(30, 50)),
        (4, generate_prose(40, 50)),
    ]
    deduped_df = drop_near_duplicates(
        table(schema, current_rows), former=table(schema, previous_rows)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 5]
