"""Test the BPE prefix encoder against the tokenizers library and naive pairwise merging."""

import os
import random
import struct
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm.byte_pairs import PrefixEncoder
from marketloom.llm.tokenization import (
    DEFAULT_VOCABULARY,
    Tokenizer,
    decode_documents,
    encode_documents,
    token_digests,
)
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t'ast1.é😀名\x85\xa0\x1c",
    "  ",
    "re",
    "ll",
    "'S",
    "<|endoftext|>",
    "<|end",
]


def vocabulary_file(filename: str = DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def ours():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(vocabulary_file())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_reference_tokenizer_and_round_trips(ours, library, texts):
    encoded = ours.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ours.decode(encoded).to_pylist() == texts


def test_decoding_random_ids_matches_reference_tokenizer(ours, library):
    rng = random.Random(10)
    sequences = [
        rng.choices(range(limit), k=8) for limit in (300, 52_000) for _ in range(200)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert ours.decode(pa.array(sequences)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = [bytes([byte]) for byte in range(256)] + tokens[2:]
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges
    )
    for length in range(60):
        symbols = rng.choices(tokens[:2], k=length)
        ids, _ = encoder.encode([b"".join(symbols)])
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]:
            _, i = min(candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        assert [vocabulary[token_id] for token_id in ids] == symbols


def test_digests_match_reference_tokenizer_on_supplied_documents(
    spark, supplied, library
):
    data_dir, expected = supplied("sf0.01"), []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_rows_equal(token_digests(spark, data_dir), expected)


def test_edge_case_documents_round_trip(spark, ours):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000,
        generate_text(random.Random(11), 200_000),
        "same",
        "same",
    ]
    df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "token_ids", "n_tokens"
    )
    decoded_df = decode_documents(encode_documents(df, ours).drop("text"), ours)
    assert_rows_equal(
        decoded_df.select("doc_id", "text"), [(None, text or "") for text in texts]
    )


def test_empty_input_returns_no_rows(spark, ours):
    assert encode_documents(make_documents(spark, []), ours).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
