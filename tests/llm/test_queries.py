"""Validate queries on the sample corpus against SQL, labels or a reference computation."""

import re
import zlib
from html import unescape

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from airmerge.llm import queries
from airmerge.plans.statements import build_statement
from tests.llm.support import split_words
from tests.support import assert_rows, data_folder


def sample(name):
    return pd.read_parquet(f"{data_folder('sf0.01')}/{name}.parquet")


@pytest.fixture
def result(spark):
    return lambda query: query(spark, data_folder("sf0.01")).toArrow().to_pandas()


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "near_duplicate_vectors", "benchmark_matches"]
)
def test_joins_match_reference_sql(spark, name):
    connection = duckdb.connect()
    data_dir = data_folder("sf0.01")
    for table in ("documents", "embeddings", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(build_statement(name)).to_arrow_table()
    assert_rows(getattr(queries, name)(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [queries.quality_rule_verdicts, queries.resampled_documents]
)
def test_filters_agree_with_held_out_labels(spark, tmp_path, query):
    labels = sample("labels")
    sample("documents").to_parquet(tmp_path / "documents.parquet")
    labels[labels.doc_id % 3 > 0].to_parquet(tmp_path / "labels.parquet")
    predictions = query(spark, str(tmp_path)).toArrow().to_pandas()
    held_out = predictions.merge(labels).query("doc_id % 3 == 0 and toxic == 0")
    keep_rate = held_out.groupby("quality").kept.mean()
    assert (
        len(predictions) == len(sample("documents"))
        and keep_rate[1] > 0.9
        and keep_rate[0] < 0.2
    )


def test_page_texts_match_article_content(result):
    for page in result(queries.page_texts).merge(sample("pages")).itertuples():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_each_source_is_within_half_a_document_of_its_target(result):
    mix = result(queries.source_mix).merge(sample("documents"))
    sources = mix.groupby("source")
    assert mix["size"].tolist() == [len(split_words(text)) for text in mix.text]
    assert sources.target.first().sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        abs(sources.taken.sum() - sources.target.first()) <= sources["size"].max() / 2
    ).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_identifies_language_of_held_out_documents(result):
    actual = result(queries.document_languages).merge(sample("documents"))
    assert actual.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.98


def test_piece_checksums_match_reference_tokenizer(result):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    pieces = result(queries.packed_sequences)
    token_ids = {
        doc.doc_id: np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc in sample("documents").itertuples()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces.length.sum() == sum(map(len, token_ids.values()))
    assert pieces.length.sum() > 0.99 * 2048 * pieces.sequence_id.nunique()


def test_sixteen_shards_cover_all_texts_and_balance_bytes_within_one_document(result):
    actual = result(queries.balanced_shards).merge(
        sample("documents"), how="outer", validate="1:1"
    )
    encoded_texts = actual.text.str.encode("utf-8")
    shards = actual.groupby("shard")
    assert actual["size"].equals(encoded_texts.map(len) + 1)
    assert actual.text_crc32.equals(encoded_texts.map(zlib.crc32))
    assert (
        abs(shards["size"].sum() - actual["size"].sum() / 16) <= actual["size"].max()
    ).all()
    assert [sorted(slots) for _, slots in shards.slot] == [
        [*range(shards.size()[n])] for n in range(16)
    ]
