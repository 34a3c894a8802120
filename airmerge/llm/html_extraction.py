"""Extract the main text of web pages with a conditional random field (CRF) over their blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import literal, quoted
from airmerge.llm.chain_crf import ChainCrf, LabelledChains
from airmerge.llm.corpus import bounded_sample, checkpoint_to_parquet, working_tables
from airmerge.llm.html_blocks import parse_page
from airmerge.llm.html_features import extract_block_features
from airmerge.llm.html_layouts import SyntheticLayout
from airmerge.llm.words import map_texts, sanitize_text
from airmerge.operators.execution import repartition_across_cores

MIN_FEATURE_PAGES = 3

_EXAMPLE_SCHEMA = pa.schema(
    {
        "seed": pa.int64(),
        "chain": pa.list_(pa.list_(pa.string())),
        "labels": pa.list_(pa.bool_()),
    }
)


def _unambiguous_article_sql(html: str) -> str:
    """Build SQL for the inner HTML of a page's only ``article``; null if it has nested containers."""
    inner_html = (
        f"regexp_extract({html}, {literal('(?is)<article[^>]*>(.*)</article>')})"
    )
    container_pattern = literal("(?i)<(article|aside|div|footer|form|nav|section)")
    return f"IF(({inner_html} != '' AND NOT {inner_html} RLIKE {container_pattern}), {inner_html}, NULL)"


def _build_example(seed: int, html: str, article: Sequence[str]) -> dict:
    texts, features = extract_block_features(html)
    article_texts = set(article)
    return {
        "seed": seed,
        "chain": features,
        "labels": [text in article_texts for text in texts],
    }


def _generate_examples(page: dict, n_layouts: int) -> Iterator[dict]:
    """Yield examples for the original page, its article in a synthetic layout, and filler layouts."""
    if page["main_text"] is None:
        article = [block.text for block in parse_page(page["article"] or "")[1]]
    else:
        article = [
            " ".join(line.split())
            for line in page["main_text"].split("\n")
            if line.strip()
        ]
    yield _build_example(page["seed"], page["html"], article)
    for layout_index in range(1, n_layouts + 1):
        layout = SyntheticLayout(page["seed"] + layout_index)
        if layout_index > 1:
            article = layout.filler_article()
        yield _build_example(page["seed"] + layout_index, layout.page(article), article)


def fit_extractor(
    pages: DataFrame,
    main_text_col: str | None = None,
    max_pages: int = 300,
    layouts: int = 2400,
) -> ChainCrf:
    """Train a CRF from scratch on the full ``html`` of up to ``max_pages`` labelled pages.

    ``main_text_col`` names a column of ground-truth text, one block per line. If it is omitted or
    null, a page counts as labelled when it has a single ``article`` with no nested containers.
    About ``layouts`` synthetic pages from ``html_layouts`` are added so that the model generalises
    to unseen sites; with no labelled pages, it trains on those alone. With neither, all weights
    remain zero and the model extracts nothing.
    """
    main_text_sql = f"string({quoted(main_text_col) if main_text_col else 'NULL'})"
    labelled_pages = (
        pages.select(
            sanitize_text("html").alias("html"),
            F.expr(main_text_sql).alias("main_text"),
        )
        .selectExpr("*", f"{_unambiguous_article_sql('html')} AS article")
        .filter("main_text IS NOT NULL OR article IS NOT NULL")
    )
    with working_tables():
        sample = checkpoint_to_parquet(bounded_sample(labelled_pages, max_pages))
        sample_size = sample.count()
        if not sample_size:
            sample = pages.sparkSession.sql(
                "SELECT '' AS html, '' AS main_text, '' AS article"
            )
        layouts_per_page = math.ceil(layouts / max(sample_size, 1))

        def generate_example_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for page in (page for batch in batches for page in batch.to_pylist()):
                yield pa.RecordBatch.from_pylist(
                    list(_generate_examples(page, layouts_per_page)), _EXAMPLE_SCHEMA
                )

        # The sample is bounded, so a single-partition window is safe.
        seed_sql = f"{layouts_per_page + 1}L * row_number() OVER (ORDER BY xxhash64(html, main_text)) AS seed"
        schema = "seed BIGINT, chain ARRAY<ARRAY<STRING>>, labels ARRAY<BOOLEAN>"
        examples_df = repartition_across_cores(
            sample.selectExpr("*", seed_sql), "seed"
        ).mapInArrow(generate_example_batches, schema)
        examples = examples_df.filter("size(labels) > 0").toArrow().sort_by("seed")
    if not len(examples):
        return ChainCrf({})
    chains, labels = (examples[name].combine_chunks() for name in ("chain", "labels"))
    return ChainCrf.fit(LabelledChains(chains, labels, MIN_FEATURE_PAGES))


def extract_page_text(html: str, model: ChainCrf) -> str:
    """Return the blocks of a page that the model classifies as main content, one per line."""
    texts, features = extract_block_features(html)
    return "\n".join(
        text for text, is_content in zip(texts, model.decode(features)) if is_content
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` classified as main content.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A ``<br>`` ends a block. Unclosed and unmatched tags are tolerated at any depth.
    Blocks with tied model scores are dropped, and null pages or pages without an article produce an
    empty string. Rows are processed independently, and an existing ``text`` column is overwritten.
    Empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, model) for html in html_batch.tolist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, "string", "html"))
