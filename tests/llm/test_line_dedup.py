import random
import string

import pytest

from airmerge.llm.crowded_keys import refine_keys
from airmerge.llm.edit_distance import (
    unigram_sketch,
    bigram_sketch,
    segment_keys,
    passes_sketch_filter,
    within_edit_distance,
)
from airmerge.llm.line_dedup import dedup_lines
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_survive,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, text, n_edits, alphabet="abé😀"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", range(5))
def test_banded_edit_distance_is_exact_and_blocking_has_no_false_negatives(
    table, edits
):
    rng = random.Random(edits)
    texts = ["".join(rng.choices("ab é", k=rng.randint(0, 70))) for _ in range(700)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, edits + 2)))
        for text in texts
    ]
    pairs_df = table("a STRING, b STRING", pairs).selectExpr(
        "*", "length(a) AS m", "length(b) AS n"
    )
    index_keys_expr = f"slice({segment_keys('a', 'm', edits, 5)}, 1, {edits + 1})"
    candidate_expr = (
        f"arrays_overlap({index_keys_expr}, {segment_keys('b', 'n', edits, 5)})"
    )
    candidate_expr += (
        f" AND {passes_sketch_filter(bigram_sketch('a'), bigram_sketch('b'), edits)}"
    )
    candidate_expr += f" AND {passes_sketch_filter(unigram_sketch('a'), unigram_sketch('b'), edits, flips=2)}"
    result_df = pairs_df.selectExpr(
        "a", "b", within_edit_distance("a", "m", "b", "n", edits), candidate_expr
    )
    for left, right, is_close, is_candidate in result_df.collect():
        assert is_close == (edit_distance(left, right) <= edits), (left, right)
        assert is_candidate or not is_close or min(len(left), len(right)) < 5, (
            left,
            right,
        )


@pytest.mark.parametrize("shard_lines", [512, 3, 1])
def test_removed_lines_match_brute_force(table, shard_lines):
    rng = random.Random(0)
    seed_lines = [generate_prose(seed, 6).replace(" ", "-") for seed in range(6)] + [
        "short"
    ]
    lines = [
        apply_random_edits(rng, rng.choice(seed_lines), rng.randint(0, 4))
        for _ in range(160)
    ]
    lines += [seed_lines[0] + "".join(rng.choices("abc", k=6)) for _ in range(80)]

    def is_duplicate(line, earlier):
        is_candidate = (
            min(len(line), len(earlier)) >= 20 and abs(len(line) - len(earlier)) <= 2
        )
        return line == earlier or is_candidate and edit_distance(line, earlier) <= 2

    keep_mask = [
        not any(is_duplicate(line, earlier) for earlier in lines[:i])
        for i, line in enumerate(lines)
    ]
    docs, expected = [], []
    for start in range(0, len(lines), 4):
        kept_lines = [lines[i] for i in range(start, start + 4) if keep_mask[i]]
        docs.append((start, "\n".join(lines[start : start + 4])))
        expected.append(
            (start, "\n".join(kept_lines), len(kept_lines), 4 - len(kept_lines))
        )
    assert 20 < sum(keep_mask) < len(set(lines)) - 20
    assert_rows(
        dedup_lines(table(DOCUMENT_SCHEMA, docs[::-1]), shard_lines=shard_lines),
        expected,
    )


def test_splits_skewed_template_key_without_losing_near_duplicates(table):
    rng = random.Random(1)
    codes = ["".join(rng.choices(string.ascii_letters, k=6)) for _ in range(1000)]
    codes += [apply_random_edits(rng, code, 2) for code in codes[:200]]
    remainders = [
        f"Your order {code} has been sent, and will arrive in a few days."
        for code in codes
    ]
    remainders.append(
        "Something else that happens to have the same segment in it as well"
    )
    entries_df = table("line_id BIGINT, rest STRING", enumerate(remainders)).selectExpr(
        "*", "0L AS key", "true AS indexed", "1201L AS n_indexed", "1201L AS n_probes"
    )
    refined_pdf = refine_keys(entries_df, 2, crowd=50).toArrow().to_pandas()
    assert refined_pdf.groupby("key").indexed.sum().max() <= 50
    index_keys, probe_keys = (
        pdf.groupby("line_id").key.agg(set)
        for pdf in (refined_pdf[refined_pdf.indexed], refined_pdf)
    )
    assert all(index_keys[n] & probe_keys[1000 + n] for n in range(200))


def test_edge_case_rows(table):
    long_line = generate_prose(1, 20_000)
    notice = "All rights reserved, 2019."
    rows = [
        (1, f"{notice}\n\n{long_line}\n\nEnd"),
        (1, f"{notice}\n\n{long_line}\n\nEnd"),
        (2, f" \t{notice.replace('19', '24')}\r\nx{long_line}x\nEnd\nAnd\nAnd"),
        (None, f"{notice}\nmine"),
        (3, None),
        (4, ""),
        (5, "\n \n"),
    ]
    result = dedup_lines(
        with_clashing_columns(table(DOCUMENT_SCHEMA, rows), "n_kept_lines")
    ).collect()
    assert_clashing_columns_survive(result)
    assert_rows(
        [
            (row.doc_id, row.text, row.n_kept_lines, row.n_removed_lines)
            for row in result
        ],
        [(*rows[0], 3, 0), (*rows[0], 3, 0), (2, "And", 1, 4), (None, "mine", 1, 1)]
        + [(3, None, 0, 0), (4, "", 0, 0), (5, "\n \n", 0, 0)],
    )


def test_deduplicates_lines_across_documents_with_same_id(table):
    result = dedup_lines(
        table(DOCUMENT_SCHEMA, [(1, "same\na"), (1, "same\nb")])
    ).collect()
    assert sorted(row.n_removed_lines for row in result) == [0, 1]


def test_empty_input(table):
    assert dedup_lines(table(DOCUMENT_SCHEMA, [])).count() == 0
