r"""Pre-tokenise texts into the pieces within which byte-level BPE applies merges.

The splits match the following pattern, but are vectorised over a batch of texts using the classes
of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from marketloom.llm.batches import concat_bytes, offsets, sizes

# Suffixes that form a single piece with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)


def split_pieces(texts: pa.Array) -> pa.ListArray:
    """Split each text into pieces, returned as bytes."""
    data = concat_bytes(texts)
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    text_offsets = offsets(sizes(texts))
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    piece_offsets = char_offsets[_piece_starts(code_points, is_text_start)]
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_offsets, text_offsets), pieces
    )


def _piece_starts(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a piece. Both masks include an end sentinel."""
    class_lookup = np.zeros(code_points.max(initial=127) + 1, np.uint8)
    lookup_points = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    class_lookup[lookup_points] = [_character_class(point) for point in lookup_points]
    classes = class_lookup[code_points]
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= classes[1:] != classes[:-1]

    # The last whitespace character before other text is its own piece or, if a space, a prefix.
    last_spaces = np.flatnonzero(
        (classes == _SPACE) & is_piece_start[1:] & ~is_text_start[1:]
    )
    is_piece_start[last_spaces] = True
    is_piece_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True
    return is_piece_start


@cache
def _character_class(point: int) -> int:
    """Classify a code point using the tokenizers library, as classes vary by Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + chr(point))) == 1:
            return char_class
    return _SPACE
