"""Tests for ordinal regression parameter recovery and toxicity grading on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.llm.ordinal import SparseMatrix, fit_ordinal
from marketloom.llm.tables import read_table
from marketloom.llm.toxicity import drop_toxic, grade_toxicity, train_toxicity_model
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# These insults are made up for the tests.
INSULTS = ("snarfle", "grubnik", "zlotch")
INSULTS_PER_GRADE = (0, 4, 16, 40)


def generate_graded_text(rng: random.Random, grade: int, suffix: str = "") -> str:
    insults = [
        word + suffix for word in rng.choices(INSULTS, k=INSULTS_PER_GRADE[grade])
    ]
    return " ".join([generate_text(rng, 200), *insults])


@pytest.fixture(scope="module", params=["grades", "yes or no"])
def model(spark, request):
    rng = random.Random(14)
    grades = [0] * 240 + [1, 2, 3] * 30
    docs_df = make_documents(
        spark,
        [
            (doc_id, generate_graded_text(rng, grade))
            for doc_id, grade in enumerate(grades)
        ],
    )
    labels = [
        (doc_id, x if request.param == "grades" else min(x, 1))
        for doc_id, x in enumerate(grades)
    ]
    edge_case_labels = [(0, None), (None, 1), (-1, 1), (329, 0), labels[5]]
    return train_toxicity_model(
        docs_df,
        spark.createDataFrame(labels + edge_case_labels, "doc_id long, toxic int"),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(15)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.5]
    features = rng.normal(size=(4000, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        SparseMatrix(features.shape, *features.nonzero(), features.ravel()),
        levels,
        4,
        0,
        0,
    )
    assert fitted.weights == pytest.approx(weights, abs=0.12)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.12)


def test_predicts_grades_for_unseen_texts(spark, model):
    rng = random.Random(16)
    docs_df = make_documents(
        spark,
        [(grade, generate_graded_text(rng, grade)) for grade in [0, 1, 2, 3] * 25],
    )
    predictions = grade_toxicity(docs_df, model).collect()
    assert all(row.toxic == (row.doc_id > 0) for row in predictions)
    assert np.mean([row.grade == row.doc_id for row in predictions]) > 0.95
    assert np.mean([abs(row.severity - row.doc_id) for row in predictions]) < 0.1


def test_keeps_edge_case_rows_and_detects_toxicity_in_any_form_or_position(
    spark, model
):
    rng = random.Random(17)
    clean_texts = [*EDGE_CASE_TEXTS, "ba den", "ba den", generate_text(rng, 200_000)]
    toxic_texts = [
        generate_graded_text(rng, 3, "ing!").upper(),
        clean_texts[-1] + " snarfle grubnik" * 4000,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, x) for x in clean_texts + toxic_texts]),
        "toxic",
        "grade",
    )
    assert_rows_equal(
        drop_toxic(docs_df, model),
        [(None, text, "toxic", "grade") for text in clean_texts],
    )


def test_predicts_held_out_labels_for_supplied_documents(spark, supplied):
    docs_df, labels_df = (
        read_table(spark, supplied("sf0.1"), x) for x in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = train_toxicity_model(docs_df, labels_df.filter(~is_held_out))
    predictions_df = grade_toxicity(docs_df.filter(is_held_out), model)
    eval_df = predictions_df.join(
        labels_df.select("doc_id", F.col("toxic").alias("truth")), "doc_id"
    )
    positive_rates = dict(
        eval_df.groupBy("truth").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_model_without_training_data_predicts_non_toxic(spark):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity_model(make_documents(spark, []), labels_df)
    assert_rows_equal(
        grade_toxicity(make_documents(spark, [(1, "x")]), model),
        [(1, "x", 0.0, 0, 0.0, False)],
    )
    assert grade_toxicity(make_documents(spark, []), model).collect() == []
