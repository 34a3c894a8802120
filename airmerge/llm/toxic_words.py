"""Learn and detect marker words that indicate toxic text.

Most markers are rare. With feature hashing, bucket collisions with non-toxic words would mask their
signal, so words are identified by their full 64-bit hashes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import aliased_columns
from airmerge.llm.corpus import checkpoint_to_parquet
from airmerge.llm.words import TokenizedTexts, map_texts, prefix_sums, segment_sums

# A marker must be at least MARKER_RATIO times as likely to occur in a toxic document as in a
# non-toxic one, and must occur in a minimum number and fraction of the toxic documents.
MARKER_RATIO = 20
MIN_DOCUMENTS = 4
MIN_SHARE = 0.005

# Exceeding this limit indicates unusable labels and raises an error.
MAX_MARKERS = 1_000_000

# Fixed-point scale: log-likelihood ratios are rounded to integer hundredths.
_STEPS = 100

_PUNCTUATION = string.punctuation.encode()


def _normalise_word(word: bytes) -> bytes:
    return word.lower().strip(_PUNCTUATION)


def _distinct_word_hashes(
    words: TokenizedTexts, vocab: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of distinct normalised words, and their hashes grouped by text."""
    hashes = words.hashed(_normalise_word).view(np.int64)
    text_idx = np.repeat(np.arange(len(words.counts)), words.counts)
    if vocab is not None:
        in_vocab = vocab.take(np.searchsorted(vocab, hashes), mode="clip") == hashes
        text_idx = text_idx[in_vocab]
        hashes = hashes[in_vocab]
    order = np.lexsort((hashes, text_idx))
    text_idx, hashes = text_idx[order], hashes[order]
    is_first = (np.diff(text_idx, prepend=-1) != 0) | (np.diff(hashes, prepend=0) != 0)
    return (
        np.bincount(text_idx[is_first], minlength=len(words.counts)),
        hashes[is_first],
    )


def _vocabularies(texts: pa.Array) -> pa.Array:
    counts, hashes = _distinct_word_hashes(TokenizedTexts(texts))
    return pa.ListArray.from_arrays(prefix_sums(counts).astype(np.int32), hashes)


@dataclass(frozen=True)
class ToxicityMarkers:
    """Sorted marker word hashes and their break-even text lengths.

    ``reach`` is the word count at which a non-toxic text is as likely to contain the marker as a
    toxic text is.
    """

    hashes: np.ndarray
    reach: np.ndarray

    def toxicity(self, words: TokenizedTexts) -> np.ndarray:
        """Sum each text's distinct marker scores, ignoring case and surrounding punctuation.

        A marker's score is the log-likelihood ratio of it occurring in toxic text versus by chance
        in a non-toxic text of this length, clipped at zero.
        """
        if not len(self.hashes):
            return np.zeros(len(words.counts), np.int64)
        counts, matches = _distinct_word_hashes(words, self.hashes)
        ratios = self.reach[np.searchsorted(self.hashes, matches)] / np.repeat(
            words.counts, counts
        )
        scores = np.rint(_STEPS * np.log(ratios.clip(1))).astype(np.int64)
        return segment_sums(scores, prefix_sums(counts))


def fit_markers(
    docs: DataFrame, sample: DataFrame, n_nontoxic_words: float
) -> ToxicityMarkers:
    """Learn markers from a bounded-size ``sample`` with ``doc_id`` and ``toxic`` columns.

    ``n_nontoxic_words`` is the total word count of the sample's non-toxic documents.
    """
    labels_df = sample.filter("toxic IS NOT NULL")
    n_toxic, n_nontoxic = labels_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).head()
    odds_expr = f"count_if(toxic) / ((count_if(NOT toxic) + 0.5D) * {max(n_toxic, 1)})"
    markers_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(labels_df), "doc_id")
        .select(
            "toxic",
            F.explode(map_texts(_vocabularies, "ARRAY<BIGINT>", "text")).alias("word"),
        )
        .groupBy("word")
        .agg(*aliased_columns(n_toxic="count_if(toxic)", odds=odds_expr))
        .filter(f"n_toxic >= {max(MIN_DOCUMENTS, MIN_SHARE * n_toxic)}")
        .filter(f"odds * {n_nontoxic} >= {MARKER_RATIO}")
    )
    markers_df = checkpoint_to_parquet(markers_df)
    if markers_df.count() > MAX_MARKERS:
        raise ValueError(f"more than {MAX_MARKERS} words mark the toxic documents")
    table = markers_df.toArrow().sort_by("word")
    return ToxicityMarkers(
        table["word"].to_numpy(), table["odds"].to_numpy() * n_nontoxic_words
    )
