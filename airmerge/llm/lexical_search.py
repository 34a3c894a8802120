"""Ranked keyword search over a corpus, using integer BM25 scores.

The index is partitioned by document into small shards, so a frequent term has a short posting list
in each shard and never becomes a hot key. Scores use corpus-wide statistics. Each task searches its
shards sequentially and uses the hits from earlier shards to prune most documents in later ones.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.functions.sql import literal, aliased_columns
from airmerge.llm.corpus import checkpoint_to_parquet, staged_result
from airmerge.llm.range_maxima import DOCUMENT_BITS, SHARD_DOCUMENTS, TopKHits, Shard
from airmerge.llm.words import (
    buffers_to_texts,
    sanitize_text,
    prefix_sums,
    split_by_bytes,
    iter_sorted_groups,
    texts_to_buffers,
)
from airmerge.operators.execution import repartition_across_cores
from airmerge.operators.reshape import union_by_name
from airmerge.sources.storage import Location, VersionedFolder

SHARD_BYTES = 6 << 20

# Queries are broadcast in blocks whose combined term and hit count is roughly this size.
BLOCK_TERMS = 500_000

# Terms are delimited by non-alphanumeric ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maps each byte to its lowercase form, or to 0 if it is a delimiter.
_CASE_FOLD_TABLE = np.array(
    [
        bytes([n]).lower()[0] if n > 0x7F or bytes([n]).isalnum() else 0
        for n in range(256)
    ],
    np.uint8,
)
_INDEX_SCHEMA = "term BINARY, size INT, docs ARRAY<INT>, counts ARRAY<INT>, ids ARRAY<BIGINT>, shard BIGINT"


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the terms of all texts in order, and the term count of each text."""
    data, offsets = texts_to_buffers(texts)
    lowercased = np.insert(_CASE_FOLD_TABLE[data], offsets[1:], 0)
    in_term = lowercased != 0
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    terms = buffers_to_texts(
        lowercased[in_term], prefix_sums(boundaries[1::2] - boundaries[::2])
    )
    term_offsets = np.searchsorted(boundaries[::2], offsets + np.arange(len(offsets)))
    return terms.dictionary_encode(), np.diff(term_offsets)


def _build_inverted_index(
    docs: pa.RecordBatch, shard_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's header row, followed by one posting list row per term."""
    docs = docs.sort_by("doc_id")
    terms, doc_lengths = _tokenize(docs["text"])
    keys = terms.indices.to_numpy().astype(np.int64) << DOCUMENT_BITS
    keys, counts = np.unique(
        keys | np.repeat(np.arange(len(docs)), doc_lengths), return_counts=True
    )
    doc_freqs = np.bincount(keys >> DOCUMENT_BITS, minlength=len(terms.dictionary))

    def build_batch(
        term: pa.Array,
        size: np.ndarray,
        doc_indices: np.ndarray,
        counts: np.ndarray,
        ids: pa.Array,
    ):
        offsets = prefix_sums(size).astype(np.int32)
        list_columns = (
            pa.ListArray.from_arrays(offsets, arr.astype(np.int32))
            for arr in (doc_indices, counts)
        )
        columns = [
            term,
            size.astype(np.int32),
            *list_columns,
            ids,
            np.full(len(term), shard_id),
        ]
        return pa.record_batch(
            columns, ["term", "size", "docs", "counts", "ids", "shard"]
        )

    ids = pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"])
    yield build_batch(
        pa.nulls(1, pa.binary()),
        np.array([len(docs)]),
        np.arange(len(docs)),
        doc_lengths,
        ids,
    )
    null_ids = pa.nulls(len(doc_freqs), ids.type)
    yield build_batch(
        terms.dictionary.cast("binary"),
        doc_freqs,
        keys % SHARD_DOCUMENTS,
        counts,
        null_ids,
    )


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards = (
        batch[chunk][start : start + SHARD_DOCUMENTS]
        for batch in batches
        for chunk in split_by_bytes(batch["text"], SHARD_BYTES)
        for start in range(0, chunk.stop - chunk.start, SHARD_DOCUMENTS)
    )
    for shard_id, docs in enumerate(shards):
        yield from _build_inverted_index(docs, shard_id)
        pa.default_memory_pool().release_unused()


def _build_index_rows(docs: DataFrame, first_shard_id: int = 0) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    shard_id = F.expr(
        f"{first_shard_id}L + shiftleft(bigint(spark_partition_id()), 32) + shard"
    )
    return texts.mapInArrow(_index_shards, _INDEX_SCHEMA).withColumn("shard", shard_id)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of ``queries``, each stored as term ids and frequencies, plus scoring statistics."""

    queries: dict[int, tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    n_documents: int
    n_terms: int

    def _shard(self, rows: pa.Table) -> Shard:
        """Compute impact scores from a header row and this block's postings, sorted by term id."""
        ids = rows["ids"][0].values
        doc_lengths = rows["counts"][0].values.to_numpy().astype(np.int64)
        id_columns = [
            ids.fill_null(np.iinfo(np.int64).max),
            ids.is_null().cast("int64"),
        ]
        doc_indices, term_freqs = (
            rows[name].combine_chunks()[1:].flatten().to_numpy().astype(np.int64)
            for name in ("docs", "counts")
        )
        doc_freqs = np.zeros(len(self.weights), np.int64)
        doc_freqs[rows["number"][1:].to_numpy()] = rows["size"][1:].to_numpy()
        # BM25 with k1 = 1.2 and b = 0.25, where a document of mean length has a norm of 100.
        norms = 75 + 25 * doc_lengths * self.n_documents // max(self.n_terms, 1)
        saturation = 10**9 * term_freqs // (1000 * term_freqs + 12 * norms[doc_indices])
        impacts = np.repeat(self.weights, doc_freqs) * saturation
        return Shard(
            np.column_stack(id_columns), prefix_sums(doc_freqs), doc_indices, impacts
        )

    def search(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` hits for each query across a task's shards."""
        top_hits = {query_id: TopKHits(k) for query_id in self.queries}
        for shard in map(self._shard, iter_sorted_groups(batches, "shard")):
            for query_id, terms in self.queries.items():
                shard.search(*terms, top_hits[query_id])
        results = [
            np.insert(top_k.hits, 0, query_id, axis=1)
            for query_id, top_k in top_hits.items()
        ]
        query_ids, scores, ids, is_null = np.vstack(
            [np.zeros((0, 4), np.int64), *results]
        ).T
        doc_ids = pa.array(ids, mask=is_null > 0)
        yield pa.record_batch({"query": query_ids, "doc_id": doc_ids, "score": scores})


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index, either built for one application or persisted and extended incrementally.

    Each row is a posting list: the ``docs`` in one ``shard`` that contain a ``term``, with the term
    frequencies in ``counts``. Each shard also has a header row with a null term, which holds the
    ``ids`` and lengths (in terms) of all its documents.
    """

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> LexicalIndex:
        """Index every term of every ``(doc_id, text)`` row in a single pass, without a shuffle.

        Only A to Z are lowercased. Null texts have no terms, and long texts are not truncated.
        Duplicate rows and rows with null ids are indexed normally. Other columns are ignored.
        """
        return cls(checkpoint_to_parquet(_build_index_rows(docs)))

    @classmethod
    def extend(cls, folder: str, docs: DataFrame, delivery: str) -> LexicalIndex:
        """Index documents as in :meth:`build`, append them to the index in ``folder``, and load it.

        Posting lists store term frequencies rather than scores, so existing data is neither read
        nor rewritten, and search results match those of a full rebuild. A delivery becomes visible
        only once it is complete. Delivery names that are already committed are skipped, so an
        interrupted job is safe to rerun.
        """
        spark = docs.sparkSession
        versions = VersionedFolder(Location(spark, folder))
        latest = versions.latest()
        shard_ends = dict(latest.details["shard_ends"]) if latest else {}

        def write_delivery(path: str) -> None:
            _build_index_rows(docs, max(shard_ends.values(), default=0)).write.parquet(
                path
            )
            written_rows = spark.read.schema(_INDEX_SCHEMA).parquet(path)
            shard_ends[delivery] = written_rows.selectExpr(
                "coalesce(max(shard) + 1, 0)"
            ).head()[0]

        if delivery not in shard_ends:
            versions.publish(
                write_delivery,
                shard_ends=shard_ends,
                earlier=latest.layers if latest else [],
            )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LexicalIndex:
        """Load all deliveries that :meth:`extend` has committed to ``folder``."""
        versions = VersionedFolder(Location(spark, folder))
        paths = (
            versions.location(version).path for version in versions.require().layers
        )
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(*paths))

    @staged_result
    def search(
        self, queries: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS
    ) -> DataFrame:
        """Return the exact top ``k`` documents for each ``(item_id, text)`` row.

        The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Terms are weighted
        by their frequency in the query. Ties are broken by ascending id, nulls last. Documents that
        score 0 are excluded, so a null or empty query, or an empty corpus, returns no rows. Each
        query row is evaluated independently, regardless of its id, and other columns are ignored.
        The index is scanned twice per query block; ``block_terms`` does not affect the result.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        lowercase_sql = (
            f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        )
        tokenized = checkpoint_to_parquet(
            queries.select("item_id", sanitize_text("text").alias("text")).selectExpr(
                "monotonically_increasing_id() AS query",
                "item_id",
                f"regexp_extract_all({lowercase_sql}, {literal(TERM_PATTERN)}, 0) AS terms",
            )
        )
        doc_lengths = self.rows.filter("term IS NULL").selectExpr(
            "explode(counts) AS n"
        )
        corpus_stats = doc_lengths.selectExpr(
            "count_if(n > 0)", "coalesce(sum(n), 0)"
        ).head()
        total_size = tokenized.selectExpr(
            f"coalesce(sum(size(terms) + {k}), 1)"
        ).head()[0]
        n_blocks = math.ceil(total_size / block_terms)
        blocks = (
            tokenized.filter(f"pmod(xxhash64(query), {n_blocks}) = {n}")
            for n in range(n_blocks)
        )
        rank_sql = "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST)"
        return (
            union_by_name(self._hits(block, k, *corpus_stats) for block in blocks)
            .selectExpr("*", f"{rank_sql} AS rank")
            .filter(f"rank <= {k}")
            .join(tokenized, "query")
            .select("item_id", "rank", "doc_id", "score")
        )

    def _hits(
        self, tokenized: DataFrame, k: int, n_documents: int, n_terms: int
    ) -> DataFrame:
        """Run one block of queries. Only the posting lists for their terms are shuffled."""
        spark = self.rows.sparkSession
        query_terms = tokenized.selectExpr("explode(terms) AS word").selectExpr(
            "binary(word) AS term"
        )
        idf_sql = f"floor(1000 * ln({2 * n_documents + 2}D / (2 * sum(size) + 1)))"
        term_weights = (
            self.rows.join(F.broadcast(query_terms.distinct()), "term", "semi")
            .groupBy("term")
            .agg(*aliased_columns(weight=idf_sql))
            .toArrow()
        )
        term_to_id = {
            term.decode(): i for i, term in enumerate(term_weights["term"].to_pylist())
        }
        queries = {
            query_id: np.unique(np.array(term_ids, np.int64), return_counts=True)
            for query_id, terms in tokenized.select("query", "terms").collect()
            if (term_ids := [term_to_id[term] for term in terms if term in term_to_id])
        }
        block = _QueryBlock(
            queries, term_weights["weight"].to_numpy(), n_documents, n_terms
        )
        broadcast_block = spark.sparkContext.broadcast(block)

        term_lookup = pa.table(
            {"term": term_weights["term"], "number": np.arange(len(term_weights))}
        )
        postings = self.rows.join(
            F.broadcast(spark.createDataFrame(term_lookup)), "term", "left"
        )
        query_postings = postings.filter("term IS NULL OR number IS NOT NULL").drop(
            "term"
        )
        sorted_postings = repartition_across_cores(
            query_postings, "shard"
        ).sortWithinPartitions("shard", "number")
        return sorted_postings.mapInArrow(
            lambda batches: broadcast_block.value.search(batches, k),
            "query BIGINT, doc_id BIGINT, score BIGINT",
        )
