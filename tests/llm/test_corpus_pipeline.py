"""Test the corpus pipeline stages individually and end to end."""

import random

import pytest

import corpus_pipeline
from marketloom.llm.tables import read_table
from marketloom.llm.tokenization import Tokenizer, decode_documents
from marketloom.runtime import materialize
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(100)
TOXIC = range(100, 120)
COPIES = range(120, 130)
LEAK = 130


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    # The toxic term and the password are synthetic test data.
    rng = random.Random(18)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(rng, 150) for _ in CLEAN] + [
        generate_text(rng, 150) + " snarfle" * 5 for _ in TOXIC
    ]
    texts += [mutate_text(rng, texts[doc_id % 3], doc_id % 2) for doc_id in COPIES]
    texts += [
        "log in with password=hunter22 now",
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
    ]
    documents = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    rows = [
        (doc_id, text, rng.choice(["en", None]), rng.choice("aab"), len(text or ""))
        for doc_id, text in documents
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "row", "kept", "epoch", "toxic"
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, TOXIC.stop, 2)]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    input_df = docs_df = read_table(spark, corpus, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_df.dtypes
        outputs[name] = [(row.doc_id, row.text) for row in docs_df.collect()]

    input_ids = {row.doc_id for row in input_df.collect()}
    assert dict(outputs["toxicity"]).keys() == input_ids - {*TOXIC}
    assert dict(outputs["near_duplicates"]).keys() == input_ids - {*TOXIC, *COPIES}
    assert len(outputs["near_duplicates"]) == len(dict(outputs["near_duplicates"]))
    redacted = {LEAK: "log in with [REDACTED] now"}
    assert dict(outputs["secrets"]) == dict(outputs["near_duplicates"]) | redacted
    assert set(outputs["mixing"]) < set(outputs["secrets"])

    encoded_df = corpus_pipeline.tokenize(spark, docs_df, corpus).filter("lossless")
    decoded_rows = decode_documents(encoded_df, Tokenizer.from_file()).collect()
    assert sorted(row.text for row in decoded_rows) == sorted(
        text for _, text in outputs["mixing"]
    )


def test_all_stages_handle_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), corpus).collect() == []


def test_pipeline_tokenizes_supplied_documents(spark, supplied):
    result = corpus_pipeline.run(spark, supplied("sf0.001")).collect()
    assert len(result) > 100
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in result
    )
