"""Quality rules: fixed thresholds on text statistics, plus an isolation forest for outliers."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.llm.corpus import bounded_sample
from airmerge.llm.isolation_forest import IsolationForest
from airmerge.llm.labels import find_best_threshold, aggregate_labels
from airmerge.llm.words import TokenizedTexts, map_texts, segment_sums

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Byte values counted by each statistic. Every UTF-8 code point has one byte outside 0x80-0xBF.
_COUNTED_BYTES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_letters": set(string.ascii_letters.encode()) | set(range(0xC0, 0x100)),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_stops": set(b".,;:!?"),
}
STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")

# All features are ratios, so length alone cannot make a document anomalous. They are quantized to
# steps a reader would notice, so the forest does not waste splits on noise in ordinary prose.
_FEATURES = (
    ("word_chars", "n_words", 1.0),
    ("n_symbols", "n_words", 0.1),
    ("n_symbols", "word_chars", 0.02),
    ("word_chars - n_letters - n_stops", "word_chars", 0.1),
    ("n_capitals", "word_chars", 0.2),
    ("n_stops", "n_words", 0.5),
    ("n_dup_lines", "n_lines", 0.5),
    ("n_repeat_words", "n_words", 0.5),
)
_FEATURE_VECTOR = "array({})".format(
    ", ".join(
        f"rint(({numerator}) / greatest({denominator}, 1) / {step}D)"
        for numerator, denominator, step in _FEATURES
    )
)
_BASE_FAILED = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
_SCORE_DIGITS = 4


def _count_repeated_words(words: TokenizedTexts, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(words.fits(ngram_size))
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    ngram_ids = pa.array(
        (words.window_hashes(ngram_size) + text_indices)[starts]
    ).dictionary_encode()
    ngram_ids = ngram_ids.indices.to_numpy()
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(ngram_size)
    ] = True
    return segment_sums(is_repeated, words.bounds)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    raw_texts = texts.cast("binary").tolist()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in raw_texts]
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    columns = {
        "n_words": words.counts,
        **{
            name: histograms[:, list(byte_set)].sum(axis=1)
            for name, byte_set in _COUNTED_BYTES.items()
        },
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _count_repeated_words(words),
    }
    return pa.record_batch(columns).to_struct_array()


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text``, and a ``base_failed`` flag.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, while
    ``n_symbols``, ``n_letters``, ``n_capitals`` and ``n_stops`` count character classes, with all
    non-ASCII characters treated as letters. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once in the text. A text fails the base rules if it has fewer than
    ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent repeated words.

    Null texts are treated as empty. Each row is processed independently, and existing columns that
    share a name with an output column are overwritten. Empty input produces empty output.
    """
    stats = map_texts(
        _compute_statistics, ", ".join(f"{name} BIGINT" for name in STATISTICS), "text"
    )
    docs_with_stats = docs.withColumns({name: stats[name] for name in STATISTICS})
    return docs_with_stats.withColumn("base_failed", F.expr(_BASE_FAILED))


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and the maximum anomaly score at which a document is kept."""

    forest: IsolationForest
    threshold: float = math.inf

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` to the output of :func:`with_rule_statistics`.

        The threshold is inclusive.
        """

        def score_batch(vectors):
            features = (
                vectors.flatten().to_numpy().reshape(len(vectors), len(_FEATURES))
            )
            return pa.array(self.forest.scores(features).round(_SCORE_DIGITS))

        anomaly_score = F.arrow_udf(score_batch, "double")(F.expr(_FEATURE_VECTOR))
        passes_rules = ~F.col("base_failed") & (anomaly_score <= self.threshold)
        return statistics.withColumns(
            {"anomaly_score": anomaly_score, "kept": passes_rules}
        )


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> QualityRules:
    """Fit an isolation forest and its threshold on labelled documents that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The forest is trained unsupervised on up to
    ``sample_rows`` labelled documents, and the threshold is calibrated on all of them. Null labels
    are ignored, and conflicting labels resolve to 0. If no negative example passes the base rules,
    the forest rejects nothing. ``statistics`` is read several times, so persist it first.
    """
    passing_docs = statistics.select("doc_id", *STATISTICS, "base_failed").filter(
        "NOT base_failed"
    )
    labelled_docs = passing_docs.join(
        aggregate_labels(labels).filter("good IS NOT NULL"), "doc_id"
    )
    sample = bounded_sample(
        labelled_docs.selectExpr("doc_id", f"{_FEATURE_VECTOR} AS point"), sample_rows
    )
    features = np.array([row["point"] for row in sample.collect()])
    rules = QualityRules(IsolationForest.grow(features, seed=seed))
    return replace(
        rules,
        threshold=find_best_threshold(rules.judge(labelled_docs), "anomaly_score"),
    )
