"""Encode documents as byte-level BPE token ids and decode them back to text.

The ids match the tokenizers library without special token insertion, truncation or padding. Each
pass is a narrow transformation (no shuffle) and encodes each distinct piece once per slice.

Null texts and id lists are treated as empty. Texts are encoded in full, in linear time. Rows are
processed independently, and output columns overwrite existing columns of the same name. Empty
input produces no rows.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.batches import (
    offsets,
    concat_ranges,
    sizes,
    sliced_udf,
    make_struct_array,
)
from marketloom.llm.byte_pairs import PrefixEncoder
from marketloom.llm.pieces import split_pieces
from marketloom.llm.tables import read_table, text_or_empty
from marketloom.llm.words import Terms

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Vocabulary files map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_TO_BYTES = dict(enumerate(_OTHER_BYTES, 0x100))


class Tokenizer:
    """A byte-level BPE tokenizer built from parsed JSON in the tokenizers library format."""

    def __init__(self, config: dict):
        _require_plain_byte_level(config)
        model = config["model"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        base_vocab = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if token not in self._added
        }
        bytes_to_id = {
            _token_to_bytes(token): token_id for token, token_id in base_vocab.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = PrefixEncoder(
            bytes_to_id, [(_token_to_bytes(a), _token_to_bytes(b)) for a, b in pairs]
        )

        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in bytes_to_id.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        # All unknown ids map to an extra, empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(json.loads(vocab_path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added tokens found in the text map to their own ids."""
        split_texts = [self._added_pattern.split(text) for text in texts.to_pylist()]
        passages = pa.array(
            [passage for parts in split_texts for passage in parts[::2]], pa.string()
        )
        ids, id_offsets = self._encode_passages(passages)

        added_ids = [
            self._added.get(token, -1)
            for parts in split_texts
            for token in (*parts[1::2], None)
        ]
        has_added_token = np.array(added_ids, np.int32) >= 0
        ids = np.insert(
            ids,
            id_offsets[1:][has_added_token],
            np.compress(has_added_token, added_ids),
        )
        passage_offsets = offsets([len(parts) // 2 + 1 for parts in split_texts])
        return pa.ListArray.from_arrays(
            (id_offsets + offsets(has_added_token))[passage_offsets], ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets(sizes(id_lists)), token_bytes), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _encode_passages(self, passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each passage."""
        pieces = Terms.of(split_pieces(passages))
        sort_order = pc.sort_indices(pieces.distinct).to_numpy()
        ids, counts = self._encoder.encode(
            pieces.distinct.take(sort_order).to_numpy(False)
        )
        piece_indices = np.argsort(sort_order)[pieces.codes]
        lengths = np.array(counts, np.int64)[piece_indices]
        ordered_ids = np.array(ids, np.int32)[
            concat_ranges(offsets(counts)[piece_indices], lengths)
        ]
        return ordered_ids, offsets(lengths)[offsets(pieces.lengths)]


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode ``text``, adding the ``token_ids`` and ``n_tokens`` columns."""
    ids = _make_tokenizer_udf(documents, tokenizer, Tokenizer.encode, "array<int>")(
        text_or_empty()
    )
    return documents.withColumns(
        {"token_ids": ids, "n_tokens": F.size(ids).cast("long")}
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column."""
    decode_udf = _make_tokenizer_udf(encoded, tokenizer, Tokenizer.decode, "string")
    return encoded.withColumn(
        "text", decode_udf(F.col("token_ids").try_cast("array<int>"))
    )


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, adding ``token_ids``, ``ids_sha256`` and ``decoded``.

    The digest is computed over the ids as little-endian unsigned 32-bit integers, matching the
    storage format of training shards.
    """
    schema = "token_ids array<int>, ids_sha256 string, decoded string"
    result = _make_tokenizer_udf(documents, tokenizer, _round_trip_batch, schema)(
        text_or_empty()
    )
    return documents.withColumns(
        {n: result[n] for n in ("token_ids", "ids_sha256", "decoded")}
    )


def encode_verified(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode like ``encode_documents``, adding a ``lossless`` flag for an exact round trip."""
    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    result = _make_tokenizer_udf(
        documents, tokenizer, _encode_and_verify_batch, schema
    )(text_or_empty())
    return documents.withColumns(
        {n: result[n] for n in ("token_ids", "n_tokens", "lossless")}
    )


def token_digests(
    spark: SparkSession, corpus: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = read_table(spark, corpus, "documents")
    return round_trip(documents, Tokenizer.from_file(vocabulary)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _make_tokenizer_udf(
    df: DataFrame,
    tokenizer: Tokenizer,
    batch_func: Callable[[Tokenizer, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    # The broadcast size is fixed by the vocabulary. Workers reuse it and its pair cache across tasks.
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)
    return sliced_udf(
        df.sparkSession, lambda values: batch_func(broadcast.value, values), return_type
    )


def _round_trip_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    id_lists = tokenizer.encode(texts)
    ids = id_lists.flatten().to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(ids[start:end]).hexdigest()
        for start, end in pairwise(offsets(sizes(id_lists)))
    ]
    return make_struct_array(
        token_ids=id_lists,
        ids_sha256=pa.array(digests),
        decoded=tokenizer.decode(id_lists),
    )


def _encode_and_verify_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    id_lists = tokenizer.encode(texts)
    lossless = pc.equal(tokenizer.decode(id_lists), texts)
    return make_struct_array(
        token_ids=id_lists, n_tokens=sizes(id_lists).astype(np.int64), lossless=lossless
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_BYTES).encode("latin-1")


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported_settings = (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        any(model.get(option) for option in model_options),
        any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        ),
    )
    if any(unsupported_settings):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
