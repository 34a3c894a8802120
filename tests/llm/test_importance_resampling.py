import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airmerge.llm import importance_resampling as resampling
from airmerge.llm import toxic_words
from airmerge.llm.importance_resampling import ImportanceModel, importance_resample
from airmerge.llm.toxic_words import ToxicityMarkers
from airmerge.llm.words import TokenizedTexts
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_survive,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def corpus():
    """Return synthetic documents and labels: 10% are all caps and 10% contain made-up insults."""
    corruptions = {0: str.upper, 1: "{} you grumbleworm and snarfle".format}
    rows = [
        (n, corruptions.get(n % 10, str)(generate_prose(n, 150))) for n in range(600)
    ]
    return rows, [(n, int(n % 10 != 0), int(n % 10 == 1)) for n in range(300)]


def test_rejects_unlabelled_low_quality_and_toxic_texts_and_keeps_clean_texts(table):
    rows, labels = corpus()
    rows += [
        (None, generate_prose(2, 150)),
        (600, None),
        (601, " "),
        (602, generate_prose(602, 400_000)),
        rows[5],
    ]
    labels += [(0, 1, 0), (2, None, None), (None, 0, 1), (9999, 0, 0)]
    docs = with_clashing_columns(table(DOCUMENT_SCHEMA, rows), "kept", "toxic", "good")
    result = importance_resample(
        docs, table(LABEL_SCHEMA, labels), sample_rows=250
    ).collect()
    assert_clashing_columns_survive(result)
    assert len(result) == len(rows)
    assert {row.doc_id for row in result if not row.kept} == {
        n for n in range(602) if n % 10 < 2
    }


@pytest.mark.parametrize("k, drawn", [(0, 0), (37, 37), (5000, 540)])
def test_selects_top_k_by_sample_key(table, k, drawn):
    rows, labels = corpus()
    result_df = importance_resample(
        table(DOCUMENT_SCHEMA, rows), table(LABEL_SCHEMA, labels), k
    )
    ranked = result_df.orderBy(
        "looks_toxic", "sample_key", ascending=[True, False]
    ).collect()
    assert [row.kept for row in ranked] == [True] * drawn + [False] * (600 - drawn)


def test_weights_keys_and_flags_match_reference(table):
    rows, labels = corpus()
    tokenized = {n: TokenizedTexts(pa.array([text])) for n, text in rows}
    ngrams = {
        n: [*words.window_hashes(1), *words.window_hashes(2)[:-1]]
        for n, words in tokenized.items()
    }
    buckets = {
        n: [h % resampling.NUM_BUCKETS for h in hashes] for n, hashes in ngrams.items()
    }
    raw_counts = Counter(
        bucket for doc_buckets in buckets.values() for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket for n, quality, _ in labels if quality for bucket in buckets[n]
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log(
            (target_counts[bucket] + 10) / (raw_counts[bucket] * target_fraction + 10)
        )
        for bucket in raw_counts
    }
    log_weights = {
        n: 256 * sum(map(log_ratios.get, doc_buckets)) / len(doc_buckets)
        for n, doc_buckets in buckets.items()
    }

    docs = table(DOCUMENT_SCHEMA, rows)
    doc_hashes = dict(docs.selectExpr("doc_id", "xxhash64(0, doc_id, text)").collect())
    keys = {
        n: log_weights[n] - math.log(-math.log(doc_hashes[n] % 2**64 / 2**64))
        for n in log_weights
    }
    boundary_keys = sorted(key for n, key in keys.items() if n % 10 != 1)[-201:-199]
    is_sampled = {n: key > sum(boundary_keys) / 2 for n, key in keys.items()}
    result_df = importance_resample(
        docs, table(LABEL_SCHEMA, labels), k=200, with_text=False
    )
    assert_rows(
        result_df.drop("toxicity"),
        [
            (
                n,
                log_weights[n],
                keys[n],
                is_sampled[n],
                n % 10 == 1,
                is_sampled[n] and n % 10 != 1,
            )
            for n in keys
        ],
        tolerance=1e-3,
    )


def test_sampling_probability_is_proportional_to_weight(table):
    log_ratios = np.zeros(resampling.NUM_BUCKETS, np.int32)
    heavy_log_ratio = math.log(3) / resampling.NOMINAL_NGRAMS / resampling._UNIT
    log_ratios[resampling._Ngrams(pa.array(["heavy"])).singles] = round(heavy_log_ratio)
    docs = table(
        DOCUMENT_SCHEMA, [(n, text) for n in range(2000) for text in ("heavy", "light")]
    )
    scored_df = ImportanceModel(
        log_ratios, ToxicityMarkers(np.empty(0), np.empty(0))
    ).score(docs)
    heavy_keys, light_keys = np.reshape(
        [row.sample_key for row in scored_df.collect()], (-1, 2)
    ).T
    assert np.mean(heavy_keys > light_keys) == pytest.approx(0.75, abs=0.03)


def test_toxic_word_matching_handles_case_punctuation_and_bucket_collisions(table):
    """The toxic words are synthetic."""
    vocabulary = [f"word{n}" for n in range(3000)]
    buckets = resampling._Ngrams(pa.array([" ".join(vocabulary)])).singles
    colliding_indices = np.flatnonzero(buckets == np.bincount(buckets).argmax())
    toxic_word = vocabulary[colliding_indices[0]]
    benign_word = vocabulary[colliding_indices[1]]
    suffixes = [
        f"{toxic_word} snarfle" if n % 10 == 0 else benign_word for n in range(300)
    ]
    suffixes += [
        f"{toxic_word.upper()}! (Snarfle)",
        f"{benign_word} snarfle",
        "snarfle, snarfle",
    ]
    docs = table(
        DOCUMENT_SCHEMA,
        [(n, f"{generate_prose(n, 40)} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    labels = table(LABEL_SCHEMA, [(n, 1, int(n % 10 == 0)) for n in range(300)])
    toxic_rows = importance_resample(docs, labels).filter("looks_toxic").collect()
    assert sorted(row.doc_id for row in toxic_rows) == list(range(0, 301, 10))


def test_toxicity_sums_surprisal_of_distinct_markers():
    """The toxic words are synthetic."""
    insults = "grumbleworm snarfle"
    hashes = np.sort(TokenizedTexts(pa.array([insults])).hashes.view(np.int64))
    texts = [
        f"{generate_prose(1, size - 3)} {insults} snarfle"
        for size in (100, 9000, 200_000)
    ]
    scores = ToxicityMarkers(hashes, np.full(2, 1e5)).toxicity(
        TokenizedTexts(pa.array([*texts, ""]))
    )
    assert scores.tolist() == [
        2 * round(100 * math.log(1e5 / n)) for n in (100, 9000)
    ] + [0, 0]


def test_exceeding_max_markers_raises(table, monkeypatch):
    monkeypatch.setattr(toxic_words, "MAX_MARKERS", 1)
    rows, labels = corpus()
    sample = table(
        "doc_id BIGINT, toxic BOOLEAN", [(n, bool(toxic)) for n, _, toxic in labels]
    )
    with pytest.raises(ValueError, match="more than 1 words"):
        toxic_words.fit_markers(table(DOCUMENT_SCHEMA, rows), sample, 1e4)


def test_empty_labels_or_documents(table):
    labels = table("doc_id BIGINT, quality INT", [])
    assert importance_resample(table(DOCUMENT_SCHEMA, []), labels).count() == 0
    result = importance_resample(
        table(DOCUMENT_SCHEMA, [(1, "a"), (2, "b c")]), labels
    ).collect()
    assert [(row.log_weight, row.kept) for row in result] == [(0, True)] * 2
