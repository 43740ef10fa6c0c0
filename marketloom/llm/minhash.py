"""Word shingling and b-bit MinHash signatures with eight bits per hash (Li and König, 2010)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from marketloom.llm.batches import offsets, concat_ranges, make_struct_array
from marketloom.llm.linking import Test
from marketloom.llm.words import split_words

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_SHINGLE_BATCH_SIZE = 1 << 14


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes, concatenated, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's ``width``-word shingles. Shorter texts have one; blank texts have none."""
    words = split_words(texts)
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so shingles do not cross text boundaries.
    starts = offsets(words.lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = word_hashes[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 32) * _MIX_1 + padded[
            offset : offset + len(hashes)
        ]

    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    sets = [
        _distinct(hashes[start : start + n])
        for start, n in zip(starts, counts, strict=False)
    ]
    return ShingleSets(
        np.concatenate(sets), np.array([len(shingles) for shingles in sets])
    )


def compute_signatures(sets: ShingleSets, length: int) -> np.ndarray:
    """Compute a MinHash signature of ``length`` bytes for each shingle set.

    Each byte is a hash of the set's minimum under one of ``length`` fixed permutations. Two sets
    agree on a byte with probability approximately equal to their Jaccard similarity.
    """
    min_hashes = np.full((length, len(sets.sizes)), np.iinfo(np.uint32).max, np.uint32)
    multipliers = _mix_bits(
        _GOLDEN_RATIO_64 * np.arange(1, length + 1, dtype=np.uint64)
    ) | np.uint32(1)
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    for start in range(0, len(set_ids), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        values = _mix_bits(sets.hashes[batch])
        set_starts = np.flatnonzero(np.diff(set_ids[batch], prepend=-1))
        minima = [
            np.minimum.reduceat(values * multiplier, set_starts)
            for multiplier in multipliers
        ]
        min_hashes[:, set_ids[batch][set_starts]] = np.minimum(
            min_hashes[:, set_ids[batch][set_starts]], minima
        )
    return _mix_bits(min_hashes.T.astype(np.uint64)).astype(np.uint8)


def sketch_texts(width: int, length: int, texts: pa.Array) -> pa.Array:
    """Return each text's shingle count, shingle set digest and signature as ``SKETCH_SCHEMA``."""
    sets = build_shingle_sets(texts, width)
    digests = [
        xxh3_128_digest(shingles)
        for shingles in np.split(sets.hashes, sets.sizes.cumsum()[:-1])
    ]
    signatures = [row.tobytes() for row in compute_signatures(sets, length)]
    return make_struct_array(
        n_shingles=sets.sizes, digest=pa.array(digests), signature=pa.array(signatures)
    )


def jaccard_test(width: int, percent: float, texts: pa.Array) -> Test:
    """Build a predicate for Jaccard similarity of at least ``percent``, using full shingle sets."""
    hashes, sizes = build_shingle_sets(texts, width)
    distinct_hashes, codes = np.unique(hashes, return_inverse=True)
    starts = offsets(sizes)
    in_probe = np.zeros(len(distinct_hashes), bool)

    def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_codes = codes[starts[probe] : starts[probe + 1]]
        in_probe[probe_codes] = True
        cumulative_matches = offsets(
            in_probe[codes[concat_ranges(starts[candidates], sizes[candidates])]]
        )
        in_probe[probe_codes] = False
        overlap = np.diff(cumulative_matches[offsets(sizes[candidates])])
        return (overlap > 0) & (
            100 * overlap >= percent * (sizes[probe] + sizes[candidates] - overlap)
        )

    return is_similar


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash each 64-bit value to 32 well-mixed bits."""
    values = (values ^ values >> 30) * _MIX_1
    return ((values ^ values >> 27) * _MIX_2 >> 32).astype(np.uint32)
