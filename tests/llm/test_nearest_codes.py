"""Test multi-index Hamming search against brute-force k-nearest neighbours."""

import random

import pyarrow.parquet as pq
import pytest

from marketloom.llm import nearest_codes as search
from tests.comparing import assert_rows_equal, rows
from tests.llm.building import with_conflicting_columns


def brute_force_knn(queries: dict, codes: dict, k: int) -> list[tuple]:
    expected = []
    for query_id, query_code in queries.items():
        candidates = sorted(
            ((query_code ^ code).bit_count(), code_id)
            for code_id, code in codes.items()
        )
        neighbours = [
            (code_id, distance)
            for distance, code_id in candidates
            if code_id != query_id
        ][:k]
        expected += [
            (query_id, rank, *neighbour) for rank, neighbour in enumerate(neighbours, 1)
        ]
    return expected


def table(spark, pairs):
    def to_int64_words(code):
        code_bytes = code.to_bytes(16, "little")
        return [
            int.from_bytes(code_bytes[offset : offset + 8], "little", signed=True)
            for offset in (0, 8)
        ]

    records = [
        (code_id, None if code is None else to_int64_words(code))
        for code_id, code in pairs
    ]
    return spark.createDataFrame(records, "id long, code array<long>")


def test_embedding_neighbours_match_brute_force(spark, supplied):
    data_dir = supplied("sf0.01")
    codes = {
        row["vec_id"]: sum(
            (value > 0) << bit for bit, value in enumerate(row["embedding"])
        )
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 20 == 0}
    assert_rows_equal(
        search.embedding_neighbours(spark, data_dir),
        brute_force_knn(queries, codes, 10),
    )


def test_search_is_exact_with_sharding_tiling_and_skewed_codes(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(search, "SHARD_BITS", 4)
    monkeypatch.setattr(search, "QUERIES_PER_TILE", 8)
    rng = random.Random(1)
    centroids = [rng.getrandbits(70) for _ in range(3)]
    codes = {code_id: centroids[0] for code_id in range(70)}
    for code_id in range(70, 200):
        codes[code_id] = rng.choice(centroids) ^ sum(
            1 << bit for bit in rng.sample(range(70), 7)
        )
    queries = {code_id: codes[code_id] for code_id in range(0, 200, 7)}
    neighbours_df = search.nearest_codes(
        table(spark, queries.items()), table(spark, codes.items()), 70, 5
    )
    assert_rows_equal(neighbours_df, brute_force_knn(queries, codes, 5))


def test_handles_nulls_duplicates_and_fewer_than_k_rows(spark):
    edge_cases = [
        (1, 0b00),
        (1, 0b00),
        (2, 0b01),
        (3, 0b10),
        (3, 0b00),
        (4, None),
        (None, 0b11),
    ]
    codes_df = with_conflicting_columns(
        table(spark, edge_cases), "distance", "rank", "found", "group"
    )
    assert_rows_equal(
        search.nearest_codes(
            codes_df.filter("id IN (1, 4)"), codes_df, 2, k=9, skip_own_id=False
        ),
        [(1, 1, 1, 0), (1, 2, 2, 1), (1, 3, 3, 1)],
    )


def test_empty_queries_or_codes_return_no_rows(spark):
    nonempty_df = table(spark, [(1, 5)])
    empty_df = table(spark, [])
    assert search.nearest_codes(nonempty_df, empty_df, 8).isEmpty()
    assert search.nearest_codes(empty_df, nonempty_df, 8).isEmpty()


def test_sign_code_sets_bits_only_for_positive_elements(spark):
    vectors = [([1.0, -1.0, 0.0, None, float("nan"), 2.0],), ([3.0],), ([],), (None,)]
    codes_df = spark.createDataFrame(vectors, "v array<float>").select(
        search.sign_code("v", 6)
    )
    assert rows(codes_df) == [([0b100001],), ([1],), ([0],), (None,)]


@pytest.mark.parametrize(
    ("bits", "n_rows"), [(1, 0), (64, 500), (64, 10**10), (257, 10**6)]
)
def test_segments_cover_every_bit_once(bits, n_rows):
    segments = search.plan_segments(bits, n_rows)
    assert [bit for segment in segments for part in segment for bit in part] == list(
        range(bits)
    )
