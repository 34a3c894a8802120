"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. An n-gram is encoded by binding its letter
vectors, each rotated by its position, and a profile is the sum (bundle) of its n-gram vectors.
Signs are stored as bits, so binding is an XOR.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.llm.words import map_texts, sanitize_text, split_by_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Code points are hashed to vector indices of this many bits, so five letters fit in an int64.
_LETTER_BITS = 12
_LETTER_MASK = (1 << _LETTER_BITS) - 1
_BUNDLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class ProfileSpace:
    """Encoder that maps texts to profiles using random letter vectors."""

    dimensions: int = 2048
    n_letters: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 8 or not 1 <= self.n_letters <= 5:
            raise ValueError(
                "dimensions must be a multiple of 8, and n_letters from 1 to 5"
            )

    @cached_property
    def _rotated_letters(self) -> list[np.ndarray]:
        shape = (_LETTER_MASK + 1, self.dimensions // 8)
        vectors = np.random.default_rng(self.seed).integers(
            256, size=shape, dtype=np.uint8
        )
        return [
            np.roll(vectors, position, axis=1) for position in range(self.n_letters)
        ]

    def _ngrams(self, text: str) -> np.ndarray:
        """Return a text's bit-packed character n-grams, encoding each run of non-letters as 0."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        if not is_letter.any():
            return np.zeros(0, np.int64)
        symbols = np.where(is_letter, code_points % _LETTER_MASK + 1, 0)
        symbols = symbols[is_letter | np.append(True, is_letter[:-1])]
        ngrams = np.zeros(max(len(symbols) - self.n_letters + 1, 1), np.int64)
        for position in range(min(self.n_letters, len(symbols))):
            ngrams = ngrams << _LETTER_BITS | symbols[position : position + len(ngrams)]
        # Take the square root of counts so a heavily repeated word cannot dominate the profile.
        ngrams, counts = np.unique(ngrams, return_counts=True)
        return np.repeat(ngrams, np.sqrt(counts).round().astype(int))

    def profile(self, texts: Iterable[str]) -> np.ndarray:
        """Sum the n-gram vectors of ``texts``. Profiles are integer-valued, so they add exactly."""
        ngrams, counts = np.unique(
            np.concatenate([*map(self._ngrams, texts)]), return_counts=True
        )
        bundle = np.full(self.dimensions, counts.sum())
        for start in range(0, len(ngrams), _BUNDLE_BATCH_SIZE):
            chunk = slice(start, start + _BUNDLE_BATCH_SIZE)
            encoded = np.uint8(0)
            for position, vectors in enumerate(self._rotated_letters):
                encoded = (
                    encoded
                    ^ vectors[ngrams[chunk] >> position * _LETTER_BITS & _LETTER_MASK]
                )
            sign_bits = np.unpackbits(encoded, axis=1)
            bundle -= 2 * np.einsum(
                "i,ij->j", counts[chunk].astype(np.int32), sign_bits
            )
        return bundle


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one unit vector per language, in alphabetical order."""

    space: ProfileSpace
    languages: list[str]
    prototypes: np.ndarray

    def _nearest(self, text: str) -> tuple[str, float]:
        profile = self.space.profile([text]).astype(float)
        if not self.languages or not profile.any():
            return UNDETERMINED, 0.0
        similarities = self.prototypes @ profile / np.linalg.norm(profile)
        return self.languages[similarities.argmax()], float(
            similarities.max().clip(0, 1)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its cosine similarity ``score``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties resolve to the first language. Each row is classified independently
        on its full ``text``. Existing output columns are overwritten. Empty input returns an empty
        result.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            return pa.array(list(map(self._nearest, texts.tolist())), result_type)

        prediction = map_texts(predict_batch, "lang_pred STRING, score DOUBLE", "text")
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )


def fit_languages(
    docs: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguageModel:
    """Fit one prototype per language from all ``(text, lang)`` rows.

    Rows with a null language or no letters are ignored, and duplicate rows each count. Only the
    prototypes are collected to the driver; more than ``MAX_LANGUAGES`` raises ``ValueError``.
    """

    def compute_partial_profiles(batches):
        for batch in batches:
            sums = defaultdict(int)
            for chunk in split_by_bytes(batch["text"]):
                texts_by_lang = defaultdict(list)
                for lang, text in zip(
                    batch["lang"][chunk].tolist(), batch["text"][chunk].tolist()
                ):
                    texts_by_lang[lang].append(text)
                for lang, texts in texts_by_lang.items():
                    sums[lang] += space.profile(texts)
            if sums:
                yield pa.record_batch(
                    {"lang": list(sums), "profile": list(sums.values())}
                )

    rows = (
        docs.filter("lang IS NOT NULL")
        .select(
            *aliased_columns(lang="string(lang)"), sanitize_text("text").alias("text")
        )
        .mapInArrow(compute_partial_profiles, "lang STRING, profile ARRAY<BIGINT>")
        .selectExpr("lang", "posexplode(profile) AS (axis, value)")
        .groupBy("lang", "axis")
        .agg(*aliased_columns(value="sum(value)"))
        .groupBy("lang")
        .agg(
            *aliased_columns(
                profile="sort_array(collect_list(struct(axis, value))).value"
            )
        )
        .filter("exists(profile, value -> value != 0)")
        .orderBy("lang")
        .head(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    profiles = np.array([row["profile"] for row in rows], float).reshape(
        -1, space.dimensions
    )
    prototypes = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    return LanguageModel(space, [row["lang"] for row in rows], prototypes)
