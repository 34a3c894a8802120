"""Select documents similar to those labelled high quality, using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw distributions are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its target-to-raw likelihood ratio. Taking the top ``k`` log weights after
adding Gumbel noise gives a weighted sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import literal
from airmerge.llm.corpus import bounded_sample, checkpoint_to_parquet, working_tables
from airmerge.llm.labels import find_best_threshold, aggregate_labels
from airmerge.llm.toxic_words import ToxicityMarkers, fit_markers
from airmerge.llm.words import (
    TokenizedTexts,
    map_texts,
    sanitize_text,
    split_by_bytes,
    segment_sums,
)
from airmerge.operators.quantiles import summarise_with_quantiles

NUM_BUCKETS = 1 << 18

# Log weights are normalized to this many n-grams to remove document length bias.
NOMINAL_NGRAMS = 256

# Pseudocount that smooths the target model towards the raw model, keeping rare n-grams neutral.
PRIOR_COUNT = 10

# Fixed-point scale for log ratios, so that weights do not depend on batching.
_UNIT = 2.0**-20
_COUNT_COLUMNS = ("raw", "target", "harmless")


class _Ngrams:
    """Unigram and bigram hash buckets for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts)
        self.bounds = words.bounds
        self.has_pair = words.fits(2)
        self.text = np.repeat(np.arange(len(texts)), words.counts)
        self.singles, self.pairs = (
            words.window_hashes(size) % NUM_BUCKETS for size in (1, 2)
        )

    def occurrences(self, text_mask: np.ndarray) -> np.ndarray:
        """Return the bucket of every n-gram in the texts selected by ``text_mask``."""
        word_mask = text_mask[self.text]
        return np.concatenate(
            [self.singles[word_mask], self.pairs[word_mask & self.has_pair]]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per bucket for the raw, target and non-toxic texts in a partition."""
    counts = {name: np.zeros(NUM_BUCKETS, np.int64) for name in _COUNT_COLUMNS}
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            ngrams = _Ngrams(batch["text"][chunk])
            for name, totals in counts.items():
                text_mask = (
                    batch[name][chunk].fill_null(False).to_numpy(zero_copy_only=False)
                )
                totals += np.bincount(
                    ngrams.occurrences(text_mask), minlength=NUM_BUCKETS
                )
    yield pa.record_batch({"bucket": np.arange(NUM_BUCKETS), **counts}).filter(
        counts["raw"] > 0
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log-likelihood ratios per bucket, plus toxicity marker words."""

    log_ratios: np.ndarray
    markers: ToxicityMarkers

    def _weigh(self, texts: pa.Array) -> pa.Array:
        ngrams = _Ngrams(texts)
        terms = (
            self.log_ratios[ngrams.singles]
            + self.log_ratios[ngrams.pairs] * ngrams.has_pair
        )
        total, count = (
            segment_sums(x, ngrams.bounds) for x in (terms, 1 + ngrams.has_pair)
        )
        columns = {
            "log_weight": pa.array(
                total * _UNIT * NOMINAL_NGRAMS / count.clip(1), mask=count == 0
            ),
            "toxicity": self.markers.toxicity(ngrams.words),
        }
        return pa.record_batch(columns).to_struct_array()

    def score(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``log_weight``, ``toxicity`` and ``sample_key`` (log weight plus Gumbel noise).

        The noise is derived from a hash of the id and text, so it is deterministic across runs.
        Documents with no words get a null ``sample_key``.
        """
        scores = map_texts(self._weigh, "log_weight DOUBLE, toxicity BIGINT", "text")
        uniform = f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {1 << 52}"
        sample_key = scores["log_weight"] - F.expr(f"ln(-ln({uniform}))")
        score_columns = {name: scores[name] for name in ("log_weight", "toxicity")}
        return docs.withColumns({**score_columns, "sample_key": sample_key})


def fit_importance(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> ImportanceModel:
    """Fit the raw model on all documents and the target on the good ones in a labelled sample."""
    labelled = checkpoint_to_parquet(
        aggregate_labels(labels).join(docs, "doc_id", "semi")
    )
    sample = checkpoint_to_parquet(bounded_sample(labelled, sample_rows))
    totals = (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(sample), "doc_id", "left")
        .selectExpr("text", "true AS raw", "good AS target", "NOT toxic AS harmless")
        .mapInArrow(
            _count_ngrams,
            ", ".join(f"{name} BIGINT" for name in ("bucket", *_COUNT_COLUMNS)),
        )
        .groupBy("bucket")
        .sum(*_COUNT_COLUMNS)
        .toArrow()
    )
    counts = np.zeros((len(_COUNT_COLUMNS), NUM_BUCKETS))
    counts[:, totals["bucket"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    raw, target, non_toxic = counts
    # Halve the count to estimate words: nearly every word starts a unigram and a bigram.
    markers = fit_markers(docs, sample, non_toxic.sum() / 2)

    expected = raw * target.sum() / max(raw.sum(), 1)
    log_ratios = np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return ImportanceModel(np.rint(log_ratios / _UNIT).astype(np.int32), markers)


def _calibrate_sample_size(keys: DataFrame, labels: DataFrame) -> int:
    """Return the sample size ``k`` that misclassifies the fewest labelled documents."""
    labelled = keys.join(aggregate_labels(labels).filter("good IS NOT NULL"), "doc_id")
    threshold = find_best_threshold(labelled, "rint(-sample_key)")
    return keys.filter(f"-sample_key <= {literal(threshold)}").count()


def _top_k_threshold(keys: DataFrame, k: int) -> float:
    """Return the cutoff for the top ``k`` sample keys, avoiding a single-partition sort."""
    n_rows = keys.count()
    if not 0 < k < n_rows:
        return -math.inf if k > 0 else math.inf
    quantiles = {"cut": (n_rows - k - 0.5) / (n_rows - 1)}
    pooled = keys.selectExpr("0 AS pool", "sample_key")
    return summarise_with_quantiles(
        pooled, ["pool"], "sample_key", quantiles, {}
    ).first()["cut"]


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    sample_rows: int = 50_000,
    seed: int = 0,
    with_text: bool = True,
) -> DataFrame:
    """Add the :meth:`ImportanceModel.score` columns plus ``drawn``, ``looks_toxic`` and ``kept``.

    ``labels`` has ``doc_id``, ``quality`` and optionally ``toxic``. The target model is fitted on
    up to ``sample_rows`` labelled documents. A few toxic words barely affect a long text's weight,
    so toxicity is modelled separately (see ``toxic_words``). ``looks_toxic`` is true when toxicity
    exceeds a threshold calibrated on all labels. A document is ``drawn`` if its sample key meets
    the top-``k`` cutoff for non-toxic documents, and ``kept`` if it is drawn and non-toxic. By
    default ``k`` is also calibrated on all labels. Texts are scored once and never shuffled. Scored
    rows are checkpointed, so set ``with_text=False`` if the output does not need ``text``.

    Null or blank texts are never drawn. Null labels are ignored and conflicts resolve to the worse
    label. With no labels, all weights are equal and all documents are kept by default. Rows with a
    null id are treated as unlabelled. Rows with the same id and text tie, and all ties at the
    cutoff are drawn. Existing output columns are overwritten. Empty input returns an empty result.
    """
    with working_tables():
        scored = fit_importance(docs, labels, sample_rows).score(docs, seed)
    scored = checkpoint_to_parquet(scored if with_text else scored.drop("text"))
    doc_scores = scored.select("doc_id", "sample_key", "toxicity")
    toxicity_labels = (
        aggregate_labels(labels)
        .filter("toxic IS NOT NULL")
        .selectExpr("doc_id", "NOT toxic AS good")
    )
    toxicity_threshold = find_best_threshold(
        doc_scores.join(toxicity_labels, "doc_id"), "toxicity"
    )
    looks_toxic = F.expr(f"toxicity > {literal(toxicity_threshold)}")

    keys = doc_scores.filter(~looks_toxic).filter("sample_key IS NOT NULL")
    cutoff = _top_k_threshold(
        keys, _calibrate_sample_size(keys, labels) if k is None else k
    )
    is_sampled = F.expr(f"(sample_key >= {literal(cutoff)}) IS TRUE")
    return scored.withColumns(
        {
            "drawn": is_sampled,
            "looks_toxic": looks_toxic,
            "kept": is_sampled & ~looks_toxic,
        }
    )
