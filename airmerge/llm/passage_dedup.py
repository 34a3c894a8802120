"""Deduplicate passages by hashing lines or paragraphs."""

from __future__ import annotations

import re
import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.llm.corpus import (
    DOCUMENT_KEY,
    join_documents,
    checkpoint_to_parquet,
    staged_result,
    unnest_columns,
)
from airmerge.llm.words import TokenizedTexts, map_texts

# Minimum number of line breaks that separate two units.
UNIT_BREAKS = {"line": 1, "paragraph": 2}

_WORD = re.compile(r"\S+", re.ASCII)
_UNITS_SCHEMA = "ARRAY<STRUCT<digest: BIGINT, word: INT, n_words: INT, whole: BOOLEAN>>"
_SPAN_FIELDS = ("start", "end", "n_words", "first_doc_id", "n_unit_words")
_SPANS_SCHEMA = (
    f"ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _SPAN_FIELDS)}>>"
)


def _normalise_word(word: bytes) -> bytes:
    if not word.isascii():
        word = unicodedata.normalize("NFKC", word.decode()).casefold().encode()
    return word.lower().strip(string.punctuation.encode()) or word


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum over each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_spans(duplicates: list[dict]) -> list[list]:
    """Merge sorted adjacent or overlapping units into ``[start word, end word, first_doc_id]``."""
    spans = []
    for unit in duplicates:
        if spans and unit["word"] <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], unit["end_word"])
        else:
            spans.append([unit["word"], unit["end_word"], unit["first_doc_id"]])
    return spans


@dataclass(frozen=True)
class _PassageProcessor:
    """Executor-side logic for fingerprinting passages and removing duplicates."""

    breaks: int
    min_words: int
    inline_words: int | None

    def _whole(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        line_numbers = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.starts)
        bounds = np.union1d(
            np.flatnonzero(np.diff(line_numbers) >= self.breaks) + 1, words.bounds
        )
        return words.run_hashes(bounds), bounds[:-1], np.diff(bounds)

    def _inline(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Select the lowest-hash ``min_words`` shingle per ``inline_words`` window (winnowing)."""
        width = self.inline_words - self.min_words + 1
        sentinel = np.iinfo(np.int64).min
        is_valid = words.fits(self.min_words)
        hashes = np.where(is_valid, words.window_hashes(self.min_words), sentinel)
        minima = _sliding_extreme(
            np.minimum, np.pad(hashes, width - 1, constant_values=sentinel), width
        )
        starts = np.flatnonzero(
            is_valid & (hashes == _sliding_extreme(np.maximum, minima, width))
        )
        return hashes[starts], starts, np.full(len(starts), self.min_words)

    def find(self, texts: pa.Array) -> pa.Array:
        """Return each text's units, with their ``digest``, starting ``word`` and word count."""
        words = TokenizedTexts(texts, _normalise_word)
        extractors = [self._whole, self._inline] if self.inline_words else [self._whole]
        extracted = [extract(words) for extract in extractors]
        digests, starts, sizes = map(np.concatenate, zip(*extracted))
        order = np.argsort(starts, kind="stable")
        offsets = np.searchsorted(starts[order], words.bounds)
        relative_starts = starts[order] - np.repeat(words.bounds[:-1], np.diff(offsets))
        is_whole = order < len(extracted[0][0])
        units = pa.StructArray.from_arrays(
            [
                digests[order],
                relative_starts.astype(np.int32),
                sizes[order].astype(np.int32),
                is_whole,
            ],
            ["digest", "word", "n_words", "whole"],
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), units)

    def _long_runs(self, duplicates: list[dict]) -> list[list]:
        return [
            span
            for span in _merge_spans(duplicates)
            if span[1] - span[0] >= self.min_words
        ]

    def _cut(self, text: str, duplicates: list[dict] | None) -> dict | None:
        duplicate_spans = self._long_runs(duplicates or [])
        if not duplicate_spans:
            return None
        whole_unit_mask = np.zeros(duplicate_spans[-1][1], bool)
        for start, end, _ in self._long_runs(
            [unit for unit in duplicates if unit["whole"]]
        ):
            whole_unit_mask[start:end] = True
        word_offsets = [word.span() for word in _WORD.finditer(text)]
        retained_parts, removed_spans, cursor = [], [], 0
        for start, end, first_doc_id in duplicate_spans:
            prev_end = word_offsets[start - 1][1] if start else 0
            next_start = word_offsets[end][0] if end < len(word_offsets) else len(text)
            # Keep the whitespace on one side of the span so that adjacent lines are not joined.
            starts_line = not start or "\n" in text[prev_end : word_offsets[start][0]]
            if end == len(word_offsets):
                span = prev_end, next_start
            else:
                span = (
                    (word_offsets[start][0], next_start)
                    if starts_line
                    else (prev_end, word_offsets[end - 1][1])
                )
            retained_parts.append(text[cursor : span[0]])
            removed_spans.append(
                (*span, end - start, first_doc_id, whole_unit_mask[start:end].sum())
            )
            cursor = span[1]
        return {
            "text": "".join(retained_parts) + text[cursor:],
            "removed": removed_spans,
        }

    def remove(self, texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        """Return each deduplicated text with its removed spans, or null if it is unchanged."""
        spans_type = pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
        results = list(map(self._cut, texts.tolist(), duplicates.tolist()))
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed": spans_type})
        )


@staged_result
def _find_duplicate_units(
    docs: DataFrame, steps: _PassageProcessor, rank: str
) -> DataFrame:
    """Return a sorted ``repeats`` array of previously seen units for each ``doc`` key."""
    units_column = map_texts(steps.find, _UNITS_SCHEMA, "text").alias("units")
    units = checkpoint_to_parquet(
        docs.select(*aliased_columns(rank=rank, doc=DOCUMENT_KEY), units_column)
    ).selectExpr("rank", "doc", "inline(units)")
    first_occurrences = (
        units.groupBy("digest")
        .agg(*aliased_columns(copies="count(*)", first="min(struct(rank, doc, word))"))
        .filter("copies > 1")
        .selectExpr("digest", "first.doc AS first_doc", "first.word AS first_word")
    )
    duplicate_sql = "struct(word, word + n_words AS end_word, bigint(first_doc.id) AS first_doc_id, whole)"
    return (
        units.join(
            checkpoint_to_parquet(first_occurrences).hint("shuffle_hash"), "digest"
        )
        .filter("doc != first_doc OR word >= first_word + n_words")
        .groupBy("doc")
        .agg(*aliased_columns(repeats=f"sort_array(collect_set({duplicate_sql}))"))
    )


def dedup_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 30,
    inline_words: int | None = 50,
    rank: str = "0",
) -> DataFrame:
    """Remove duplicate passages from ``(doc_id, text)`` rows, keeping the first occurrence.

    Each ``unit`` (a line or paragraph) is hashed to 64 bits, ignoring case, spacing and punctuation
    around words. The occurrence with the lowest ``rank`` (a SQL expression), id and offset is kept.
    The others are removed where adjacent duplicates total at least ``min_words`` words, which
    preserves short lines that repeat by chance.

    A passage embedded in the middle of a line does not match any whole line, so shingles of
    ``min_words`` words are also used as units. They are selected by winnowing, which detects every
    duplicate passage of at least ``inline_words`` words. Up to ``inline_words - min_words`` words
    may remain at either end. Pass ``inline_words=None`` to hash whole units only.

    Adds ``n_removed_words`` and ``removed``, an array of spans. Each span has ``start`` and ``end``
    code point offsets into the original text, ``n_words``, and the ``first_doc_id`` in which its
    beginning first occurs. ``n_unit_words``, reported per span and per text, counts the words that
    whole-unit matching alone would have removed; the rest are due to shingle matches.

    Null and blank texts are unchanged, and long texts are not truncated. Null ids sort last, and
    ties on id are broken by a hash of the text. Rows with the same id and text are treated as one
    document. Other columns pass through unless they share a name with an output column. Empty input
    produces empty output.
    """
    if inline_words and not 2 <= min_words <= inline_words:
        raise ValueError("min_words must be from 2 to inline_words")
    processor = _PassageProcessor(UNIT_BREAKS[unit], min_words, inline_words)
    duplicates = _find_duplicate_units(docs, processor, rank)
    affected_text_sql = "IF(repeats IS NULL, NULL, row.text)"
    dedup_result = map_texts(
        processor.remove,
        f"text STRING, removed {_SPANS_SCHEMA}",
        affected_text_sql,
        "repeats",
    )
    return unnest_columns(
        join_documents(docs, duplicates, "left").select(
            "row", dedup_result.alias("cut")
        ),
        text="coalesce(cut.text, row.text)",
        n_removed_words="coalesce(aggregate(cut.removed, 0L, (n, span) -> n + span.n_words), 0)",
        removed="coalesce(cut.removed, array())",
        n_unit_words="coalesce(aggregate(cut.removed, 0L, (n, span) -> n + span.n_unit_words), 0)",
    )
