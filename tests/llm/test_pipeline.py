from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest

import corpus_pipeline
from airmerge.llm.corpus import (
    apply_with_checkpoints,
    checkpoint_to_parquet,
    staged_result,
)
from airmerge.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from airmerge.llm.queries import SOURCE_SCHEDULES
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_prose,
    with_clashing_columns,
)
from tests.support import write_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def test_each_stage_takes_effect_and_handles_edge_cases(spark, table, tmp_path):
    # Deliberately corrupt every tenth text by converting it to uppercase.
    texts = {
        n: generate_prose(n, 150) if n % 10 else generate_prose(n, 150).upper()
        for n in range(200)
    }
    texts |= {
        201: texts[1],
        202: f"{texts[2]}!\n{generate_prose(202, 80)}",
        203: f"{texts[3]} tane ri",
    }
    texts |= {
        204: None,
        205: "",
        206: generate_prose(206, 50_000),
        None: generate_prose(207, 100),
    }
    # A near-duplicate with a word appended to every other line; line dedup removes the rest.
    lines = [generate_prose(300 + n, 80) for n in range(8)]
    texts |= {
        208: "\n".join(lines),
        209: "\n".join(line + " tane" * (n % 2) for n, line in enumerate(lines)),
    }
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    write_rows(
        tmp_path / "labels.parquet",
        [(n, min(n % 10, 1), 0) for n in range(100)],
        LABEL_SCHEMA,
    )
    write_rows(tmp_path / "documents.parquet", rows, SCHEMA)
    docs = with_clashing_columns(
        table(SCHEMA, [*rows, rows[4]]), "kept", "size", "position"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert_clashing_columns_survive(docs.collect())
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())

    filtered, line_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in output) for output in stage_outputs[:4]
    )
    assert set(texts) - set(filtered) == {*range(0, 200, 10), 204, 205}
    assert filtered - line_deduped == {201: 1}
    assert (generate_prose(202, 80), len(generate_prose(202, 80))) in {
        (row.text, row.n_chars) for row in stage_outputs[1]
    }
    assert line_deduped - near_deduped == {203: 1, 4: 1, 209: 1}
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2
    assert (
        Counter(piece.doc_id for piece in stage_outputs[4] if piece.start == 0) == mixed
    )

    deduped_df = spark.read.parquet(str(tmp_path / "jaccard_join"))
    curriculum = plan_curriculum(
        deduped_df, assign_schedules_round_robin(deduped_df, SOURCE_SCHEDULES)
    ).collect()
    first_position = pd.Series(
        {row.doc_id: row.positions[0] for row in curriculum if row.doc_id and row.taken}
    )
    first_sequence = (
        pd.read_parquet(tmp_path / "packing").groupby("doc_id").sequence_id.min()
    )
    assert first_position.rank().corr(first_sequence.rank()) > 0.8


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, "no id"),
    (4, "said twice"),
    (4, "said twice"),
]


@pytest.mark.parametrize(
    "stages, counts",
    [
        (["line_dedup"], {None: 1, 4: 2}),
        (["jaccard_join"], {1: 1, 2: 1, 3: 1, None: 1, 4: 1}),
        (["packing"], {1: 1, 2: 1, 3: 1, None: 1, 4: 2}),
        (["source_mixing", "packing"], {None: 2, 4: 2}),
    ],
)
def test_downstream_stages_handle_edge_cases_and_in_memory_input(
    spark, table, tmp_path, stages, counts
):
    rows = [(n, text, None, None if n else "a", None) for n, text in EDGE_CASE_TEXTS]
    write_rows(
        tmp_path / "documents.parquet",
        [(n, "an unrelated text") for n in range(5)],
        SCHEMA,
    )
    docs = table(SCHEMA, rows)
    for name in stages:
        docs = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert Counter(row.doc_id for row in docs.collect()) == counts


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", [], SCHEMA)
    write_rows(tmp_path / "labels.parquet", [], LABEL_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_intermediate_checkpoints_are_deleted_after_result_is_saved(spark):
    input_df = checkpoint_to_parquet(spark.range(5))
    files = []

    @staged_result
    def double_ids(df):
        intermediate_df = checkpoint_to_parquet(df.selectExpr("2 * id AS id"))
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert double_ids(input_df).union(input_df).count() == 10
    assert files and not any(Path(urlparse(file).path).exists() for file in files)


def test_each_checkpoint_is_deleted_after_the_next_is_saved(spark):
    files, exists_by_step = [], []

    def step(df):
        files.extend(df.inputFiles()[:1])
        exists_by_step.append([Path(urlparse(file).path).exists() for file in files])
        return df

    assert apply_with_checkpoints(spark.range(5), [step] * 3).count() == 5
    assert exists_by_step == [[], [True], [False, True]]
