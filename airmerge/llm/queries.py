"""Entry points that run each operator with production settings on a directory of corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.functions.sql import aliased_columns
from airmerge.llm.corpus import read_table, checkpoint_to_parquet
from airmerge.llm.curriculum import (
    DOCUMENT_HASH,
    WORD_COUNT,
    assign_schedules_round_robin,
    plan_curriculum,
)
from airmerge.llm.embedding_dedup import cluster_similar_vectors
from airmerge.llm.html_extraction import extract_main_text, fit_extractor
from airmerge.llm.importance_resampling import importance_resample
from airmerge.llm.jaccard_join import jaccard_components
from airmerge.llm.language_id import fit_languages
from airmerge.llm.lexical_search import LexicalIndex
from airmerge.llm.line_dedup import dedup_lines
from airmerge.llm.packing import pack_documents
from airmerge.llm.passage_dedup import dedup_passages
from airmerge.llm.quality_rules import fit_quality_rules, with_rule_statistics
from airmerge.llm.resharding import TEXT_BYTES, ShardSet

# Source weights at the start, middle and end of training. They average 5, 2 and 1, and the mix
# shifts towards the higher-weighted sources as training progresses.
SOURCE_SCHEDULES = ((3, 5, 7), (2, 2, 2), (1.5, 1, 0.5))

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

NUM_SHARDS = 16


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark non-anomalous documents passing the base rules as kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stats_df = checkpoint_to_parquet(with_rule_statistics(docs).drop("text"))
    rules = fit_quality_rules(stats_df, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.judge(stats_df).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labelled pages of varied layouts."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_extractor(pages))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a curriculum 1.5 times the corpus size and order documents by first position."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = checkpoint_to_parquet(
        docs.select(
            "doc_id", "source", *aliased_columns(size=WORD_COUNT, key=DOCUMENT_HASH)
        )
    )
    schedules = assign_schedules_round_robin(sizes_df, SOURCE_SCHEDULES)
    plan_df = plan_curriculum(sizes_df, schedules, size="size", identity="key")
    result_df = plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return result_df.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and mark one per cluster as kept."""
    clusters_df = cluster_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them.

    Documents with a null id are in neither the training set nor the holdout set.
    """
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(binary(string(doc_id))) % 4 = 2 AS held_out"
    )
    predictions_df = fit_languages(docs.filter("NOT held_out")).identify(docs)
    return predictions_df.selectExpr(
        "doc_id", "held_out IS TRUE AS held_out", "lang_pred", "score"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the highly rated ones and flag those sampled."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return importance_resample(
        docs, read_table(spark, data_dir, "labels"), with_text=False
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    segments_df = pack_documents(
        docs, tokenizer_file(tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return segments_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each text and report their locations."""
    return dedup_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 20 documents for each benchmark item as contamination candidates."""
    index = LexicalIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"))


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the corpus into 16 shards balanced by bytes and return each document's location."""
    shard_set = ShardSet.of_files(spark, f"{data_dir}/documents.parquet")
    summary_cols = aliased_columns(
        size=TEXT_BYTES, text_crc32="crc32(binary(coalesce(text, '')))", law="'bytes'"
    )
    df = shard_set.reshard([1] * NUM_SHARDS, output_dir).read()
    return df.select(
        "doc_id",
        *summary_cols,
        "shard",
        "slot",
        *aliased_columns(grown_shard="int(NULL)"),
    )
