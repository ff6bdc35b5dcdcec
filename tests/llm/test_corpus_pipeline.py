"""End-to-end and per-stage tests for the corpus pipeline. All texts and secrets are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from cartlake.llm.packing import END_ID, ID_TYPE
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_docs_df,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture
def unlabelled(spark, tmp_path) -> str:
    table(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_packed_sequences_reflect_every_pipeline_stage(spark, tmp_path, word_tokenizer):
    clean_texts = {n: random_prose(n, 120) for n in range(60)}
    low_quality_texts = {
        n: random_prose(n, 120).replace(" ", "$$$ | ") for n in range(100, 130)
    }
    texts = (
        clean_texts
        | low_quality_texts
        | {200: clean_texts[0], 201: f"{clean_texts[1]} more", 202: "too short"}
    )
    texts[300] = f"{random_prose(300, 120)} password = hunter2hunter2"
    documents = [(n, text, "en", "web", len(text)) for n, text in texts.items()]
    labels = [
        (n, int(n in clean_texts), 0)
        for n in [*clean_texts, *low_quality_texts]
        if n % 10
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    table(spark, schema, documents).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")

    expected_texts = clean_texts | {300: f"{random_prose(300, 120)} [ASSIGN]"}
    encode = Tokenizer.from_file(word_tokenizer).encode
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"),
        [
            (n, np.array([*encode(text).ids, END_ID], ID_TYPE).tobytes())
            for n, text in expected_texts.items()
        ],
    )


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_rules", [1]),
        ("near_dedup", [1, 901, 904, 904, None]),
        ("secret_scans", [1, *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]),
        ("packing", [1, *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, unlabelled, name, survivors
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(1, random_prose(1, 100_000)), *EDGE_CASE_ROWS])
    )
    # Inject an invalid UTF-8 byte and a synthetic secret.
    corrupted_expr = "concat(CAST(X'FF' AS string), text, ' token=abcdefghijklm')"
    docs_df = docs_df.withColumn(
        "text", expr(f"if(doc_id = 1, {corrupted_expr}, text)")
    )
    docs_df = docs_df.selectExpr(
        "*", "CAST(NULL AS string) AS lang", "CAST(NULL AS bigint) AS n_chars"
    )
    result_df = stage(spark, docs_df, unlabelled)
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(result_df.select("doc_id"), [(doc_id,) for doc_id in survivors])
    assert collect_rows(stage(spark, docs_df.limit(0), unlabelled)) == []
