"""Test sketch-based set reconciliation against exact paragraph set differences."""

import random

from marketloom.llm.fingerprints import (
    CELLS_PER_HASH,
    HASHES,
    compare_versions,
    fingerprint,
    fingerprint_documents,
    paragraph_digests,
    build_sketch,
    fingerprint_difference,
)
from tests.comparing import assert_rows_equal
from tests.llm.building import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def make_text_versions(spark, pairs):
    return spark.createDataFrame(pairs, "old_text string, text string").coalesce(2)


def make_text(paragraph_ids) -> str:
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def split_paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(7)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    for size in range(1, 120):
        pairs.append(
            tuple(make_text(rng.choices(range(2 * size), k=size)) for _ in range(2))
        )
    pairs.append((make_text(range(12_000)), make_text(range(3_000, 15_000))))
    diff_df = compare_versions(make_text_versions(spark, pairs)).select(
        "*",
        paragraph_digests("old_text").alias("old"),
        paragraph_digests("text").alias("new"),
    )
    for row in diff_df.collect():
        old, new = split_paragraphs(row.old_text), split_paragraphs(row.text)
        assert row.changes.removed == sorted({*row.old} - {*row.new})
        assert row.changes.added == sorted({*row.new} - {*row.old})
        assert row.changes.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    pairs = [
        (make_text(range(2000)), make_text(range(shift, 2000 + shift)))
        for shift in (3, 200)
    ]
    diff_col = fingerprint_difference(
        *[fingerprint(build_sketch(name)) for name in ("old_text", "text")]
    )
    small_diff, large_diff = (
        compare_versions(make_text_versions(spark, pairs))
        .select("changes", diff_col)
        .collect()
    )
    assert (
        small_diff.changes.cells == HASHES * CELLS_PER_HASH
        and small_diff[1] == small_diff.changes
    )
    assert large_diff.changes.cells > 400 and large_diff[1] is None


def test_equal_paragraph_sets_have_equal_fingerprints(spark):
    texts = ["a\nb", "a\nb", " b\r\n\na\na", "a\nc", None, "", " \n"]
    df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "fingerprint", "cells"
    )
    result_df = fingerprint_documents(df)
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert result_df.columns == df.columns
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        4,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(compare_versions(make_text_versions(spark, [])), [])
