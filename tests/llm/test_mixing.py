"""Test token budgets against hand-computed allocations, and samples against their budgets."""

import random
from collections import Counter

import pytest

from marketloom.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    sample_mixture,
    mix_documents,
    mixed_documents,
)
from tests.comparing import assert_rows_equal, rows
from tests.llm.building import with_conflicting_columns

LEVELS = (
    MixtureLevel("domain", {"web": 3, "code": 1}),
    MixtureLevel("lang"),
    MixtureLevel("source"),
)
LEAVES = [
    ("web", "en", "a"),
    ("web", "en", "b"),
    ("web", "fr", "c"),
    ("code", None, "d"),
]


def make_sized_documents(spark, documents):
    schema = "doc_id long, domain string, lang string, source string, size long"
    return spark.createDataFrame(documents, schema).coalesce(2)


def make_document_per_leaf(spark, sizes):
    return make_sized_documents(
        spark, [(1, *leaf, size) for leaf, size in zip(LEAVES, sizes, strict=True)]
    )


@pytest.mark.parametrize(
    ("sizes", "budgets"),
    [
        pytest.param([900, 900, 900, 900], [150, 150, 300, 200], id="no shortage"),
        pytest.param(
            [50, 900, 900, 900], [50, 250, 300, 200], id="a sibling makes it up"
        ),
        pytest.param(
            [50, 100, 900, 900], [50, 100, 450, 200], id="then the parent's sibling"
        ),
        pytest.param(
            [50, 100, 400, 900], [50, 100, 400, 250], id="and last another domain"
        ),
        pytest.param([50, 100, 400, 10], [50, 100, 400, 10], id="all run dry"),
    ],
)
def test_unused_budget_is_reallocated_at_lowest_possible_level(spark, sizes, budgets):
    budgets_df = compute_leaf_budgets(
        make_document_per_leaf(spark, sizes), MixtureConfig(LEVELS, tokens=800), "size"
    )
    assert_rows_equal(
        budgets_df, zip(map(list, LEAVES), sizes, map(float, budgets), strict=True)
    )


def test_budgets_respect_path_size_and_zero_weights(spark):
    levels = (
        MixtureLevel("domain"),
        MixtureLevel("lang", {"fr": 5, ("web", "fr"): 1, None: 0}),
        MixtureLevel("source", size_power=0.5),
    )
    df = make_document_per_leaf(spark, [100, 900, 500, 500])
    budgets_df = compute_leaf_budgets(df, MixtureConfig(levels, share=0.2), "size")
    assert_rows_equal(
        budgets_df.select("tokens", "budget"), [(100, 50.0), (900, 150.0), (500, 200.0)]
    )


def test_leaf_samples_are_prefixes_of_seeded_epoch_order(spark, as_on_a_cluster):
    rng = random.Random(9)
    documents = [
        (doc_id, *rng.choices(LEAVES, [30, 1, 5, 5])[0], rng.randint(1, 20))
        for doc_id in range(900)
    ]
    df = make_sized_documents(spark, documents)
    config = MixtureConfig(LEVELS, tokens=6000, max_epochs=2.5)
    sampled_rows = rows(sample_mixture(df, config, "size"))
    for path, _, budget in compute_leaf_budgets(df, config, "size").collect():
        leaf_rows = [row for row in sampled_rows if list(row[1:4]) == path]
        sample_counts = Counter(row[0] for row in leaf_rows).values()
        assert abs(sum(row[4] for row in leaf_rows) - budget) < 20
        assert max(sample_counts) - min(sample_counts) <= 1 and max(sample_counts) <= 3

    smaller_config = MixtureConfig(LEVELS, tokens=5000, max_epochs=2.5)
    assert set(rows(sample_mixture(df.repartition(5), smaller_config, "size"))) < set(
        sampled_rows
    )
    reseeded_config = MixtureConfig(LEVELS, tokens=5000, max_epochs=2.5, seed=1)
    assert not set(rows(sample_mixture(df, reseeded_config, "size"))) < set(
        sampled_rows
    )


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    nonempty_docs = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", None),
        (2, "word " * 200_000, "t"),
    ]
    documents = [*nonempty_docs, (3, None, "s"), (4, " ", "u")]
    conflicting_cols = ("row", "path", "tokens", "epoch", "n_tokens")
    df = spark.createDataFrame(documents, "doc_id long, text string, source string")
    config = MixtureConfig(
        [MixtureLevel("domain"), MixtureLevel("source")], share=5, max_epochs=2
    )
    sampled_df = mix_documents(with_conflicting_columns(df, *conflicting_cols), config)
    assert_rows_equal(
        sampled_df, [(*row, *conflicting_cols) for row in nonempty_docs * 2]
    )


def test_supplied_documents_meet_default_token_budget(spark, supplied):
    data_dir = supplied("sf0.01")
    texts = rows(spark.read.parquet(f"{data_dir}/documents.parquet").select("text"))
    sampled_tokens = sum(
        row.n_tokens for row in mixed_documents(spark, data_dir).collect()
    )
    assert sampled_tokens == pytest.approx(
        0.9 * sum(len(text.split()) for (text,) in texts), rel=0.05
    )


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(
        make_sized_documents(spark, []), MixtureConfig(LEVELS, tokens=10), "size"
    ).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
