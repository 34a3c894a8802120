import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from airmerge.llm.lexical_search import TERM_PATTERN, LexicalIndex
from airmerge.llm.range_maxima import SHARD_DOCUMENTS, TopKHits, Shard, SparseTable
from tests.llm.support import DOCUMENT_SCHEMA, generate_prose, with_clashing_columns
from tests.support import assert_rows, stopping_at

QUERY_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text):
    return [term.encode().lower() for term in re.findall(TERM_PATTERN, text or "")]


def brute_force_ranking(docs, queries, k):
    """Yield the top k hits per query by scoring every document with BM25."""
    doc_term_freqs = [
        (doc_id, tf) for doc_id, text in docs if (tf := Counter(tokenize(text)))
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)

    def score_term(term, tf):
        idf = math.floor(
            1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 75 + 25 * tf.total() * len(doc_term_freqs) // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))

    for item_id, terms in ((item_id, tokenize(text)) for item_id, text in queries):
        hits = [
            (doc_id, sum(score_term(term, tf) for term in terms if term in tf))
            for doc_id, tf in doc_term_freqs
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1] > 0
        )


def test_sparse_table_returns_maximum_of_every_range():
    values = np.random.default_rng(0).integers(1, 50, 70)
    starts, ends = np.triu_indices(71)
    expected = [values[start:end].max(initial=0) for start, end in zip(starts, ends)]
    assert SparseTable(values, 70).maxima(starts, ends).tolist() == expected


@pytest.mark.parametrize("levels", [1, 3, 10**6])
def test_search_prunes_most_documents_even_with_ties(levels):
    rng, n_docs = np.random.default_rng(levels), 5000
    impacts = rng.integers(1, levels + 1, (3, n_docs)) * (
        rng.random((3, n_docs)) < [[1], [0.3], [0.02]]
    )
    term_indices, doc_indices = impacts.nonzero()
    doc_keys = np.column_stack([np.arange(n_docs), np.zeros(n_docs, int)])
    shard = Shard(
        doc_keys,
        np.searchsorted(term_indices, range(4)),
        doc_indices,
        impacts[term_indices, doc_indices],
    )
    top_k = TopKHits(10)
    query_term_freqs = np.array([1, 2, 5])
    assert shard.search(np.arange(3), query_term_freqs, top_k) < n_docs / 10
    scores = query_term_freqs @ impacts
    expected_docs = np.argsort(-scores, kind="stable")[:10]
    assert top_k.hits.tolist() == [[scores[doc], doc, 0] for doc in expected_docs]


def test_hits_match_brute_force(table):
    rng = random.Random(0)
    docs = [
        (n, generate_prose(n % 250, n % 250 // 3))
        for n in rng.sample(range(-100, 900), 700)
    ]
    docs += [
        (None, "Éa ÉA_tane-RI 中文"),
        (2**63 - 1, "Éa ÉA_tane-RI 中文"),
        (1000, None),
        (1001, ""),
    ]
    docs += [
        (1002, "?!"),
        (1003, generate_prose(0, 50_000) + " needle"),
        docs[0],
        docs[0],
    ]
    queries = [(n, generate_prose(n, n)) for n in range(25)]
    queries += [
        (None, "éa Éa 中文"),
        (30, None),
        (31, "unheard"),
        (32, "NEEDLE"),
        (32, "ta ta ta ne"),
    ]
    index = LexicalIndex.build(
        with_clashing_columns(table(DOCUMENT_SCHEMA, docs), "term").repartition(7)
    )
    queries_df = with_clashing_columns(
        table(QUERY_SCHEMA, queries), "query", "score", "doc_id"
    )
    assert_rows(index.search(queries_df), list(brute_force_ranking(docs, queries, 20)))
    assert_rows(
        index.search(queries_df, k=1, block_terms=200),
        list(brute_force_ranking(docs, queries, 1)),
    )


def test_ties_across_shards_break_by_doc_id(spark, table):
    n_docs = 2 * SHARD_DOCUMENTS
    docs = spark.range(n_docs, numPartitions=1).selectExpr(
        "-id AS doc_id", "'a' || id % 2 AS text"
    )
    hits_df = LexicalIndex.build(docs).search(table(QUERY_SCHEMA, [(1, "a0 a1")]), k=3)
    assert_rows(
        hits_df.select("rank", "doc_id"), [(rank, rank - n_docs) for rank in (1, 2, 3)]
    )


def test_saved_index_appends_batches_and_recovers_from_interruption(
    spark, table, tmp_path
):
    docs = [(n, generate_prose(n % 40, 5 + n % 30)) for n in range(150)] + [
        (None, None),
        (3, generate_prose(3, 8)),
    ]
    queries = [(n, generate_prose(n, 6)) for n in range(8)]
    index_path = str(tmp_path / "index")

    def append_batch(batch_name, rows):
        return LexicalIndex.extend(
            index_path, table(DOCUMENT_SCHEMA, rows).coalesce(1), batch_name
        )

    append_batch("first", docs[::3])
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    append_batch("empty", [])
    with stopping_at("index/"):
        append_batch("second", docs[1::3])
    hits_df = LexicalIndex.load(spark, index_path).search(table(QUERY_SCHEMA, queries))
    assert_rows(hits_df, list(brute_force_ranking(docs[::3], queries, 20)))

    with stopping_at("index/", after_finishing=True):
        append_batch("second", docs[1::3])
    append_batch("second", docs[1::3])
    hits_df = append_batch("third", docs[2::3]).search(table(QUERY_SCHEMA, queries))
    assert_rows(hits_df, list(brute_force_ranking(docs, queries, 20)))
    assert initial_mtimes == {file: file.stat().st_mtime_ns for file in initial_mtimes}


def test_empty_documents_or_queries(table):
    assert (
        LexicalIndex.build(table(DOCUMENT_SCHEMA, []))
        .search(table(QUERY_SCHEMA, [(1, "a")]))
        .isEmpty()
    )
    assert (
        LexicalIndex.build(table(DOCUMENT_SCHEMA, [(1, None)]))
        .search(table(QUERY_SCHEMA, []))
        .isEmpty()
    )
