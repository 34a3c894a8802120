import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airmerge.llm import tokens
from airmerge.llm.packing import WindowPacker, choose_fill_level, pack_documents
from airmerge.llm.queries import tokenizer_file
from tests.llm.support import DOCUMENT_SCHEMA, generate_prose, with_clashing_columns
from tests.support import assert_rows


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_CHUNKS", 300)
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    encoder = tokens.Encoder(path.read_text())
    reference_tokenizer = Tokenizer.from_file(str(path))
    parts = [
        *"   \n\n\t\r.,!'aZ9é中😀\x00\x1c\x85\xa0  　",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    texts.append("".join(filter(str.isalpha, map(chr, range(0x110000)))))
    for batch in (pa.array(texts)[:1000], pa.array(texts)[1000:], pa.array([""])):
        expected = reference_tokenizer.encode_batch(
            batch.tolist(), add_special_tokens=False
        )
        assert [ids.tolist() for ids in encoder.encode(batch)] == [
            encoding.ids for encoding in expected
        ]


def test_chosen_fill_level_minimises_sum_of_squares():
    rng = np.random.default_rng(0)
    for length in rng.integers(1, 13, 300):
        level_counts = np.pad(rng.integers(3, size=11), 1)

        def placement_cost(level):
            updated_counts = level_counts.copy()
            updated_counts[[level, level + length]] += [-1, 1]
            return (updated_counts[1:-1] ** 2).sum(), -level

        feasible_levels = [
            level for level in range(13 - length) if level == 0 or level_counts[level]
        ]
        assert choose_fill_level(level_counts, length) == min(
            feasible_levels, key=placement_cost
        )


def test_documents_with_complementary_lengths_are_not_split():
    packer = WindowPacker(10)
    assert list(map(packer.place, [7, 6, 4, 3, 10])) == [
        (0, 0),
        (1, 0),
        (1, 6),
        (0, 7),
        (2, 0),
    ]
    assert not list(packer.close())


def test_open_window_count_is_unbounded():
    packer = WindowPacker(2048)
    placements = list(map(packer.place, [1100] * 6000 + [948] * 6000))
    assert placements == [
        (window, offset) for offset in (0, 1100) for window in range(6000)
    ]
    assert not list(packer.close())


def test_end_to_end_packing_matches_reference(table):
    rng, capacity, windows, last_used = random.Random(3), 32, [], {}
    sizes = [rng.randint(1, 80) if n % 2 else rng.randint(18, 29) for n in range(150)]

    def placement_cost(window_id, length):
        levels = [
            len(window) + length * (n == window_id)
            for n, window in enumerate([*windows, []])
        ]
        sum_of_squares = sum(
            n * n for level, n in Counter(levels).items() if 0 < level < capacity
        )
        return (
            levels[window_id] > capacity,
            sum_of_squares,
            -levels[window_id],
            last_used.get(window_id),
        )

    for doc_id, size in enumerate(sizes):
        for start in range(0, size, capacity):
            segment = [(doc_id, pos) for pos in range(size)][start : start + capacity]
            window_id = min(
                range(len(windows) + 1), key=lambda n: placement_cost(n, len(segment))
            )
            windows += [[]] * (window_id == len(windows))
            windows[window_id] += segment
            last_used[window_id] = doc_id, start
    open_windows = [n for n in last_used if len(windows[n]) < capacity]
    open_windows = [
        windows[n]
        for n in sorted(open_windows, key=lambda n: (len(windows[n]), last_used[n]))
    ]
    assert len(open_windows) > 10
    while (
        len(
            open_windows := [
                window for window in open_windows if 0 < len(window) < capacity
            ]
        )
        > 1
    ):
        gap = capacity - len(open_windows[-1])
        open_windows[-1] += open_windows[0][-gap:]
        del open_windows[0][-gap:]

    docs = table(
        DOCUMENT_SCHEMA, [(n, " the" * (size - 1)) for n, size in enumerate(sizes)]
    ).coalesce(1)
    segments = pack_documents(docs, tokenizer_file(), 1, capacity).collect()
    assert_rows(
        [
            (row.sequence_id, row.offset + n, row.doc_id, row.start + n)
            for row in segments
            for n in range(row.length)
        ],
        [
            (n, offset, *token)
            for n, window in enumerate(windows)
            for offset, token in enumerate(window)
        ],
    )


def test_sequences_are_contiguous_and_preserve_all_tokens(table):
    rows = [(i, generate_prose(i, i % 90)) for i in range(300)]
    rows += [
        (300, None),
        (None, "no id"),
        (301, generate_prose(0, 30_000)),
        (7, generate_prose(7, 7)),
    ]
    docs = with_clashing_columns(
        table(DOCUMENT_SCHEMA, rows), "ids", "start"
    ).repartition(3)
    segments = pack_documents(docs, tokenizer_file(), 1, capacity=128).collect()

    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual, fill_levels = Counter(), defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (
            segment.offset == fill_levels[segment.sequence_id]
            and segment.length == len(ids) > 0
        )
        fill_levels[segment.sequence_id] += segment.length
        actual.update(
            (segment.doc_id, segment.doc_tokens, *token)
            for token in enumerate(ids, segment.start)
        )
    assert actual == expected
    assert (
        max(fill_levels.values()) == 128
        and sum(level < 128 for level in fill_levels.values()) <= 3
    )


def test_empty_input(table):
    assert pack_documents(table(DOCUMENT_SCHEMA, []), tokenizer_file(), 1).count() == 0
