"""Test near-duplicate clustering against brute-force pairwise shingle comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm import hamming_join, minhash, near_duplicates
from marketloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_groups,
    near_duplicate_groups,
)
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)


def make_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(nodes: dict, has_edge) -> dict:
    roots = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if roots[left] != roots[right] and has_edge(nodes[left], nodes[right]):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_clusters(
    texts: dict, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def is_similar(left, right):
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right), 1
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    shingles = {
        doc_id: make_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingles, is_similar).items()
    ]


def test_clusters_match_brute_force_on_supplied_documents(spark, supplied):
    data_dir = supplied("sf0.01")
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(
        dict(zip(columns["doc_id"], columns["text"], strict=True)), 3, 85
    )
    assert sum(not is_representative for *_, is_representative in expected) > 20
    assert_rows_equal(duplicate_groups(spark, data_dir), expected)


def test_large_clusters_transitive_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming_join, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(hamming_join, "CROWDED_BUCKET", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    monkeypatch.setattr("marketloom.llm.tables.BROADCAST_BYTES", -1)
    rng = random.Random(2)
    repeated_text = generate_text(rng, 200)
    borderline_text = generate_text(rng, 90)
    long_text = generate_text(rng, 60_000)
    chain = []
    for _ in range(30):
        chain.append(
            mutate_text(rng, chain[-1], 2) if chain else generate_text(rng, 120)
        )
    texts = [
        *[repeated_text] * 40,
        *[mutate_text(rng, repeated_text, 1) for _ in range(60)],
        *[mutate_text(rng, borderline_text, rng.randint(1, 3)) for _ in range(60)],
        *chain,
        *EDGE_CASE_TEXTS * 2,
        *(
            long_text,
            mutate_text(rng, long_text, 900),
            "Two Words",
            "two\twords",
            "two words more",
            "É",
            "é",
        ),
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    groups_df = near_duplicate_groups(make_documents(spark, texts_by_id.items()))
    assert_rows_equal(groups_df, brute_force_clusters(texts_by_id, 5, 80))


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    # The first two have exactly 80% Jaccard similarity; the third is just below the threshold.
    documents = [(1, "a b c d e"), (2, "a b c d"), (3, "a b c"), (4, None), (5, None)]
    documents += [(6, "twice"), (6, "twice"), (None, "a b c"), (None, "a b c")]
    conflicting_cols = ("kept", "row", "node", "count", "a.b")
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, documents), *conflicting_cols),
        SimilarityConfig(1, 80),
    )
    assert deduped_df.columns == ["doc_id", "text", *conflicting_cols]
    assert_rows_equal(
        deduped_df, [(*documents[i], *conflicting_cols) for i in (0, 2, 3, 4, 5, 7, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_hamming_join_matches_at_max_distance_for_any_mismatch_positions(spark):
    layout = hamming_join.SignatureLayout(chunks=4, chunk_bytes=5, spare_chunks=0)
    rng, signatures = random.Random(3), []
    for distance in [layout.max_distance, layout.max_distance + 1] * 150:
        original = rng.randbytes(layout.length)
        flip_positions = rng.sample(range(layout.length), distance)
        signatures += [
            original,
            bytes(b ^ (i in flip_positions) for i, b in enumerate(original)),
        ]
    df = spark.createDataFrame(enumerate(signatures), "node long, signature binary")
    expected = [(node + 1, node) for node in range(0, len(signatures), 4)]
    assert_rows_equal(hamming_join.hamming_clusters(df, layout), expected)


def test_hamming_join_skips_skewed_chunk_without_missing_pairs(spark, monkeypatch):
    layout = hamming_join.SignatureLayout(chunks=4, chunk_bytes=5, spare_chunks=1)
    rng, signatures, group_sizes, original_link = (
        random.Random(3),
        [],
        [],
        hamming_join.link_within_groups,
    )
    for _ in range(100):
        original = b"quote" + rng.randbytes(15)
        flip_positions = (5, 6, 10, 11, 15)
        signatures += [
            original,
            bytes(b ^ (i in flip_positions) for i, b in enumerate(original)),
        ]

    def record_sizes_and_link(members_df, *args):
        group_sizes.extend(
            size for _, size in members_df.groupBy("group").count().collect()
        )
        return original_link(members_df, *args)

    monkeypatch.setattr(hamming_join, "link_within_groups", record_sizes_and_link)
    df = spark.createDataFrame(enumerate(signatures), "node long, signature binary")
    expected = [(node + 1, node) for node in range(0, len(signatures), 2)]
    assert_rows_equal(hamming_join.hamming_clusters(df, layout), expected)
    assert set(group_sizes) == {2}


def test_minhash_collision_rate_matches_jaccard_similarity():
    rng, z_scores = random.Random(4), []
    for _ in range(300):
        text = generate_text(rng, rng.choice([40, 400]))
        pair = [text, mutate_text(rng, text, len(text) // 150)]
        left, right = (make_shingles(doc, 3) for doc in pair)
        match_prob = 1 - len(left ^ right) / len(left | right) * 255 / 256
        left_sig, right_sig = minhash.compute_signatures(
            minhash.build_shingle_sets(pa.array(pair), 3), 200
        )
        z_scores.append(
            ((left_sig == right_sig).mean() - match_prob)
            / np.sqrt(match_prob * (1.001 - match_prob) / 200)
        )
    assert abs(np.mean(z_scores)) < 0.2 and np.std(z_scores) < 1.15


def test_layout_meets_target_false_negative_rate():
    for similarity in (0.6, 0.8, 0.85, 1.0):
        assert (
            hamming_join.plan_layout(similarity, 1e-5).miss_chance(similarity) <= 1e-5
        )
    with pytest.raises(ValueError, match="too low"):
        hamming_join.plan_layout(0.01, 1e-5)
