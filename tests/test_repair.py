"""Tests for repairing related datasets, checked against a row-by-row reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom import plans
from marketloom.plans import repair
from marketloom.quality.integrity import FOREIGN_KEYS
from marketloom.runtime import materialize
from marketloom.sources.extract import Extract
from tests.building import DATASETS
from tests.comparing import assert_rows_equal, run_query

DEPENDENCY_ORDER = (
    "customers",
    "sellers",
    "products",
    "orders",
    "order_items",
    "payments",
    "reviews",
)


def expected_outcomes(dataset, records, valid_ids):
    def get_key(row):
        return tuple(row[list(dataset.types).index(column)] for column in dataset.key)

    def get_dedup_priority(row):
        return -row.count(None), [(value is not None, value) for value in row]

    best_by_key = {get_key(row): row for row in sorted(records, key=get_dedup_priority)}
    foreign_keys = [
        (column, parent) for child, column, parent in FOREIGN_KEYS if child == dataset
    ]
    for row, occurrences in Counter(records).items():
        values = dict(zip(dataset.types, row, strict=True))
        fks_valid = all(
            values[column] in {None, *valid_ids[parent]}
            for column, parent in foreign_keys
        )
        outcome = (
            "superseded"
            if row != best_by_key[get_key(row)]
            else "kept" if fks_valid else "orphan"
        )
        for row_outcome in [outcome] + ["copy"] * (occurrences - 1):
            yield *row, "null_key" if None in get_key(row) else row_outcome


def test_every_row_is_stored_once_with_its_outcome(
    spark, awkward, empty, tmp_path, monkeypatch
):
    monkeypatch.setattr(repair, "COPIES_PER_TASK", 2)
    totals = plans.repair_warehouse(spark, awkward, str(tmp_path)).collect()
    valid_ids, counts = {}, Counter()
    for dataset in map(DATASETS.get, DEPENDENCY_ORDER):
        expected = list(
            expected_outcomes(
                dataset, run_query(awkward, f"FROM {dataset.name}"), valid_ids
            )
        )
        valid_rows = [row[:-1] for row in expected if row[-1] == "kept"]
        valid_ids[dataset] = {row[0] for row in valid_rows}
        counts.update(
            (dataset.name, row[-1], column)
            for row in expected
            for column in dataset.types
        )
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{dataset.name}.parquet"), valid_rows
        )
        quarantine_df = spark.read.parquet(
            f"{tmp_path}/quarantine/{dataset.name}.parquet"
        )
        assert_rows_equal(quarantine_df, [row for row in expected if row[-1] != "kept"])
    assert {row[:3]: row.row_count for row in totals} == counts
    assert len({row.outcome for row in totals}) == 5

    assert plans.repair_warehouse(spark, empty, str(tmp_path)).isEmpty()


def test_deduplication_keeps_most_complete_row_and_extra_columns(spark):
    data = [
        ("a", "z", None),
        ("a", "x", 1),
        ("a", "y", 1),
        ("a", "y", 1),
        *[(None, "x", 1)] * 2,
    ]
    result_df = repair.classify_rows(
        spark.createDataFrame(data, ["key", "row", "count"]), ["key"], {}
    )
    outcomes = ["superseded", "superseded", "kept", "copy", "null_key", "null_key"]
    assert_rows_equal(
        result_df,
        [(*row, outcome) for row, outcome in zip(data, outcomes, strict=True)],
    )


def test_full_row_comparison_is_limited_to_invalid_rows(
    spark, as_on_a_cluster, monkeypatch
):
    intermediates = []
    monkeypatch.setattr(
        repair,
        "materialize",
        lambda df: intermediates.append(materialize(df)) or intermediates[-1],
    )
    valid_df = spark.range(5000).select(
        "id", (F.col("id") % 50).alias("owner"), F.lit("b")
    )
    invalid_df = spark.createDataFrame(
        [(1, 1, "b"), (2, 2, "a"), (None, 3, "b"), (5000, 50, "b")]
    )
    owners_df = spark.range(50).toDF("owner")
    input_df = valid_df.union(invalid_df).toDF("id", "owner", "note")
    result_df = repair.classify_rows(input_df, ["id"], {"owner": owners_df})
    counts = {"kept": 5000, "copy": 1, "superseded": 1, "null_key": 1, "orphan": 1}
    assert_rows_equal(result_df.groupBy(repair.OUTCOME_COLUMN).count(), counts.items())
    assert max(df.count() for df in intermediates) < 10


def test_valid_rows_are_kept_on_hash_collision_with_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(repair, "MARK_WORDS", 1)
    expected = [
        *[(n, n, "b", "kept" if n < 270 else "orphan") for n in range(300)],
        *[(n, None, "b", "kept") for n in range(300, 330)],
        *[(n, n, "b", "copy") for n in range(0, 300, 20)],
        *[(n, -1, "b", "superseded") for n in range(1, 300, 20)],
        *[(n, 0, "b", "superseded") for n in range(290, 300)],
    ]
    df = spark.createDataFrame(
        [row[:-1] for row in expected], "word int, bit int, bits string"
    )
    result_df = repair.classify_rows(
        df, ["word"], {"bit": spark.range(270).toDF("bit")}
    )
    assert_rows_equal(result_df, expected)


def test_csv_is_repaired_like_parquet(spark, extract, tmp_path):
    folder = extract(customers=[("c1",)])
    lines = [
        ",".join(DATASETS["orders"].types),
        *["o1,c1,,,,,,"] * 2,
        "o2,c2,,,,,,",
        ",c1,,,,,,",
    ]
    with open(f"{folder}/orders.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    source = Extract(spark, folder, {"shop_orders": "orders.csv"})
    totals_df = plans.repair_warehouse(spark, source, str(tmp_path)).filter(
        "column_name = 'order_id'"
    )
    counts = {"kept": 1, "copy": 1, "orphan": 1, "null_key": 1}
    assert_rows_equal(totals_df.select("outcome", "row_count"), counts.items())


def test_repair_rejects_overwriting_input(spark, empty):
    with pytest.raises(ValueError, match="overwrite the input"):
        plans.repair_warehouse(spark, empty, f"file://{empty}/")
