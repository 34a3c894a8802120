"""Encode texts as token ids on the executors."""

from __future__ import annotations

import json
import os
import string
from itertools import chain, count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airmerge.llm.words import buffers_to_texts, prefix_sums, texts_to_buffers

REMEMBERED_CHUNKS = 500_000

_ENCODE_BATCH_SIZE = 8192
_SPLIT_PUNCTUATION = ".,;:!?"


def _byte_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, else to a code point from 256 up."""
    fallback_chars = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    )


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes before which a byte-level tokenizer always splits.

    These are a space or newline after a visible character, and any of ``_SPLIT_PUNCTUATION`` after
    an ASCII letter.
    """
    padded = np.pad(data, (3, 0))
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 >> 2 != 0xE0 >> 2)
    at_punctuation = (
        _byte_table(_SPLIT_PUNCTUATION)[data] & _byte_table(string.ascii_letters)[prev1]
    )
    return ((data == 0x20) | (data == 0x0A)) & after_visible | at_punctuation


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    contents = [token["content"] for token in added_tokens]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and not any(
            text.isalpha() or set(text) & set(f" \n{_SPLIT_PUNCTUATION}")
            for text in contents
        )
    )


class Encoder:
    """Encodes text with a ``tokenizers`` definition, caching the ids of each distinct word.

    Caching makes encoding several times faster. Falls back to encoding whole texts if the tokenizer
    may use context across word boundaries.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_words(json.loads(definition))
        self.alphabet, self.merge = _byte_alphabet(), self.tokenizer.model.tokenize
        self.chunks = pa.array([], pa.large_binary())
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _chunk_ids(self, chunk: bytes) -> list[int]:
        text = chunk.decode()
        if self.by_word and text.removeprefix(" ").isalpha():
            # The pre-tokenizer would not split an alphabetic word, so apply the merges directly.
            byte_level_word = chunk.decode("latin-1").translate(self.alphabet)
            return [token.id for token in self.merge(byte_level_word)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache unseen chunks, and return each chunk's index in ``self.chunks``."""
        cached = self.chunks[:REMEMBERED_CHUNKS]
        encoded = pa.concat_arrays([cached, chunks]).dictionary_encode()
        self.chunks = encoded.dictionary
        lengths = [self.lengths[: len(cached)]]
        ids = [self.ids[: lengths[0].sum()]]
        for start in range(len(cached), len(self.chunks), _ENCODE_BATCH_SIZE):
            batch = self.chunks[start : start + _ENCODE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            batch_ids = list(map(self._chunk_ids, batch))
            lengths.append(np.fromiter(map(len, batch_ids), np.int64))
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
        self.lengths, self.ids = np.concatenate(lengths), np.concatenate(ids)
        return encoded.indices.to_numpy()[len(cached) :]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        data, offsets = texts_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[:-1] = _chunk_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        cache_idx = self._learn(buffers_to_texts(data, boundaries))

        lengths = self.lengths[cache_idx]
        starts = prefix_sums(lengths)
        gather_idx = np.repeat(
            prefix_sums(self.lengths)[cache_idx] - starts[:-1], lengths
        )
        gather_idx += np.arange(len(gather_idx))
        return np.split(
            self.ids[gather_idx], starts[np.searchsorted(boundaries, offsets[1:-1])]
        )
