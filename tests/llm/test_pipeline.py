"""Pipeline tests on a corpus with a test case for each stage. All toxic terms and credentials are synthetic."""

import os

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table, generate_toxic_text
from zonesift.llm.tokens import DEFAULT_TOKENIZER

BENCHMARK_ITEM = " ".join(generate_words(-1000, 30))
CLEAN = [
    *((seed, " ".join(generate_words(seed, 200))) for seed in range(100)),
    *enumerate(EDGE_CASE_TEXTS, 100),
]
TOXIC = [(seed, generate_toxic_text(seed, 200)) for seed in range(200, 240)]
DUPLICATES = [
    (300, CLEAN[0][1]),
    (301, CLEAN[1][1] + " and more"),
    CLEAN[2],
    (None, "a row without an id"),
]
CONTAMINATED = [(400, " ".join([*generate_words(400, 100), BENCHMARK_ITEM]))]
WITH_SECRET = (500, "log in with password=made-up-for-tests now")
REDACTED = (500, "log in with password=[SECRET] now")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents_df = table(
        spark, [*CLEAN, *TOXIC, *DUPLICATES, *CONTAMINATED, WITH_SECRET]
    )
    documents_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, 0) for doc_id, _ in CLEAN[:80]] + [
        (doc_id, 1) for doc_id, _ in TOXIC[:30]
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    expected = {
        "toxicity": [*CLEAN, *DUPLICATES, *CONTAMINATED, WITH_SECRET],
        "near_duplicates": [*CLEAN, *CONTAMINATED, WITH_SECRET],
        "decontamination": [*CLEAN, WITH_SECRET],
        "secrets": [*CLEAN, REDACTED],
    }
    source_df = df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = stage(spark, df, folder).checkpoint()
        rows = df.collect()
        assert df.dtypes == source_df.dtypes
        assert sorted((row[:2] for row in rows), key=repr) == sorted(
            expected[name], key=repr
        )
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[2:])
def test_downstream_stages_handle_edge_cases_and_duplicate_ids_in_isolation(
    spark, folder, name, stage
):
    deeply_escaped = "Some harmless prose. " * 60_000 + "\\" * 64 + " %2525252541"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, deeply_escaped]),
        (3, "one"),
        (3, "another"),
        (None, "no id"),
    ]
    actual = stage(spark, table(spark, rows), folder).collect()
    if name == "packing":
        assert sorted(
            segment.doc_id for segment in actual if segment.start == 0
        ) == sorted(doc_id for doc_id, _ in rows[:-1])
    else:
        assert sorted((row[:2] for row in actual), key=repr) == sorted(rows, key=repr)


def test_packed_sequences_decode_to_cleaned_corpus(spark, folder, without_broadcast):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    ids_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, folder).collect()):
        ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == {doc_id: text or "" for doc_id, text in [*CLEAN, REDACTED]}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).collect() == []
