"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All
but the last preserve their input columns, whatever their names. Long texts are never truncated, no
stage requires ordered or materialized input, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.llm.corpus import (
    DOCUMENT_KEY,
    nest_columns,
    apply_with_checkpoints,
    join_documents,
    read_table,
    unnest_columns,
)
from airmerge.llm.curriculum import (
    assign_schedules_round_robin,
    mix_documents,
    sort_mix_by_training_order,
)
from airmerge.llm.importance_resampling import importance_resample
from airmerge.llm.jaccard_join import drop_near_duplicates
from airmerge.llm.line_dedup import dedup_lines, restore_original_text
from airmerge.llm.packing import pack_documents
from airmerge.llm.queries import END_OF_DOCUMENT_ID, SOURCE_SCHEDULES, tokenizer_file


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    """Expose only ID and text, nesting the input columns so an operator cannot overwrite them."""
    nested = nest_columns(docs, "doc_id", "text")
    return nested.withColumn("row", F.col("row").withField("text", F.lit("")))


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling.

    Junk, toxic, null and blank texts are dropped. Duplicate rows are kept or dropped together.
    """
    keyed = docs.selectExpr("doc_id", "text", f"{DOCUMENT_KEY} AS doc")
    scored = importance_resample(
        keyed, read_table(spark, sf_dir, "labels"), with_text=False
    )
    return unnest_columns(
        join_documents(docs, scored.filter("NOT kept").select("doc"), "anti")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents with no lines left.

    Null and blank texts have no lines and are dropped. Rows with the same ID and text get the
    same result.
    """
    deduplicated = dedup_lines(_select_id_and_text(docs)).filter("n_kept_lines > 0")
    return unnest_columns(deduplicated, text="text", n_chars="bigint(length(text))")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Line deduplication removes the shared lines that would identify a near duplicate, so documents
    are compared on both their current text and their original text in ``documents``. Null and blank
    texts never match and are kept. Duplicate rows are reduced to one.
    """
    originals = restore_original_text(docs, read_table(spark, sf_dir, "documents"))
    return drop_near_duplicates(docs, former=originals)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per use in the curriculum, excluding null and blank texts.

    A null source is treated as its own source, and duplicate rows are used equally often.
    """
    return mix_documents(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the mixed documents into training order and pack them into 2048-token sequences.

    Every row is packed, including duplicates. A null or empty text is one end-of-document token.
    """
    sorted_docs = sort_mix_by_training_order(
        docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    )
    return pack_documents(sorted_docs, tokenizer_file(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output for the next one."""
    transforms = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return apply_with_checkpoints(read_table(spark, sf_dir, "documents"), transforms)
