import random
from itertools import accumulate, groupby, pairwise

import pyarrow as pa

from airmerge.llm.passage_dedup import dedup_passages
from airmerge.llm.words import TokenizedTexts
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_survive,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows


def test_keeps_first_occurrence_of_each_normalised_line(table):
    rng = random.Random(0)
    seen = set()
    rows = []
    expected = []
    for doc_id in range(60):
        lines, kept_lines = [], []
        for number in rng.choices(range(120), k=5):
            variants = [
                f"straße nr {number}",
                f"STRASSE  Nr.\t{number}!",
                f"(Straße) ｎｒ {number}",
            ]
            lines.append(rng.choice(variants))
            kept_lines += lines[-1:] * (number not in seen)
            seen.add(number)
        rows.append((doc_id, "\n".join(lines)))
        expected.append((doc_id, "\n".join(kept_lines), 3 * (5 - len(kept_lines))))
    actual = dedup_passages(
        table(DOCUMENT_SCHEMA, rows[::-1]), min_words=1, inline_words=None
    )
    assert_rows(actual.drop("removed", "n_unit_words"), expected)


def test_removes_inline_passages_with_offsets_into_original_text(table):
    texts = {}
    for number in range(40):
        passage = generate_prose(number, 50).replace(" ", "\n", number % 2)
        for doc_id in (number, 100 + number):
            texts[doc_id] = (
                f"😀 {generate_prose(1000 + doc_id, number)} <{doc_id}> {passage} <{doc_id}>"
            )
        texts[200 + number] = (
            f"{generate_prose(2000 + number, 80)}\nSubscribe to our newsletter."
        )
    for row in dedup_passages(table(DOCUMENT_SCHEMA, list(texts.items()))).collect():
        original = texts[row.doc_id]
        if 100 <= row.doc_id < 200:
            [span] = row.removed
            assert (
                30 <= row.n_removed_words <= 50
                and span.first_doc_id == row.doc_id - 100
            )
            assert row.text == original[: span.start] + original[span.end :]
            assert original[span.start : span.end] in texts[span.first_doc_id]
        else:
            assert (row.text, row.removed) == (original, [])


def test_defaults_match_reference_and_distinguish_line_from_inline_duplicates(table):
    rng = random.Random(1)
    passages = [generate_prose(n, 8 + 4 * n).replace(".", "") for n in range(25)]
    texts = [
        "".join(rng.choice(passages) + rng.choice(" \n\n") for _ in range(5))
        for _ in range(40)
    ]

    def filter_to_long_runs(positions):
        runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
        return {
            pos
            for run in (list(run) for _, run in runs)
            if len(run) >= 30
            for _, pos in run
        }

    first_seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        words, hashes = text.split(), TokenizedTexts(pa.array([text])).window_hashes(30)
        line_spans = pairwise(
            accumulate((len(line.split()) for line in text.splitlines()), initial=0)
        )
        windows = [range(start, start + 21) for start in range(len(words) - 49)]
        inline_spans = {
            (pos, pos + 30)
            for window in windows
            for pos in window
            if hashes[pos] == hashes[window].min()
        }
        duplicate_positions = {"line": set(), "stretch": set()}
        for kind, spans in (("line", line_spans), ("stretch", sorted(inline_spans))):
            for start, end in spans:
                if first_seen.setdefault((kind, *words[start:end]), (doc_id, end)) <= (
                    doc_id,
                    start,
                ):
                    duplicate_positions[kind].update(range(start, end))
        removed_positions = filter_to_long_runs(
            duplicate_positions["line"] | duplicate_positions["stretch"]
        )
        kept_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                kept_words,
                len(removed_positions),
                len(filter_to_long_runs(duplicate_positions["line"])),
            )
        )
    assert any(0 < n_line_words < n_removed for *_, n_removed, n_line_words in expected)
    actual = dedup_passages(table(DOCUMENT_SCHEMA, enumerate(texts))).collect()
    assert_rows(
        [
            (n, text.split(), n_removed, n_line_words)
            for n, text, n_removed, _, n_line_words in actual
        ],
        expected,
    )


def test_deduplicates_paragraphs_in_rank_order(table):
    rows = [(1, "a\nb\n\nc\nd\n\ne", 0.1), (2, "a\n\nc d", 0.9)]
    docs = table(f"{DOCUMENT_SCHEMA}, quality DOUBLE", rows)
    actual = dedup_passages(
        docs, "paragraph", min_words=1, inline_words=None, rank="-quality"
    )
    assert_rows(actual.select("doc_id", "text"), [(1, "a\nb\n\ne"), (2, "a\n\nc d")])


def test_handles_edge_case_rows(table):
    long_text = generate_prose(0, 100_000)
    line = generate_prose(1, 35)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    rows += [(5, f"{line}\n{line}")]
    actual = dedup_passages(
        with_clashing_columns(table(DOCUMENT_SCHEMA, rows), "removed")
    ).collect()
    assert_clashing_columns_survive(actual)
    assert_rows(
        [(row.doc_id, row.text, row.n_removed_words) for row in actual],
        [
            (1, long_text, 0),
            (1, long_text, 0),
            (None, "", 100_000),
            (2, None, 0),
            (3, "", 0),
            (4, " \n", 0),
        ]
        + [(5, line, 35)],
    )


def test_handles_empty_input(table):
    assert dedup_passages(table(DOCUMENT_SCHEMA, [])).count() == 0
