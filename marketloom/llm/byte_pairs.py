"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning its
concatenated bytes encode to the same two tokens (Berglund and van der Merwe, 2023). Of the tokens
that a prefix ends with, exactly one is therefore compatible with the last token of the preceding
bytes. Recording that token for every prefix takes linear time, and the encoding is recovered by
backtracking.
"""

from collections.abc import Iterable, Mapping, Sequence
from math import inf

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 19


class SuffixAutomaton:
    """Aho-Corasick automaton that tracks which tokens are suffixes of the input read so far.

    ``matches[state]`` holds the id and length of each matching token, longest first.
    """

    def __init__(self, tokens: Mapping[bytes, int]):
        prefixes = {token[:end] for token in tokens for end in range(len(token) + 1)}
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._edges: dict[int, int] = {}
        self._fallbacks = [0]
        self.matches: list[tuple[tuple[int, int], ...]] = [()]
        for prefix, state in list(states.items())[1:]:
            parent, byte = states[prefix[:-1]], prefix[-1]
            fallback = self.step(self._fallbacks[parent], byte) if parent else 0
            exact_match = ((tokens[prefix], len(prefix)),) if prefix in tokens else ()
            self._edges[parent << 8 | byte] = state
            self._fallbacks.append(fallback)
            self.matches.append(exact_match + self.matches[fallback])

    def step(self, state: int, byte: int) -> int:
        """Return the state after consuming ``byte``. The vocabulary must contain all 256 bytes."""
        while (next_state := self._edges.get(state << 8 | byte)) is None:
            state = self._fallbacks[state]
        return next_state


class PrefixEncoder:
    """BPE encoder equivalent to applying ``merges`` in rank order, leftmost first."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._tested: dict[int, bool] = {}
        reachable = {bytes([byte]): ids[bytes([byte])] for byte in range(256)}
        unresolved = set()
        for rank, (left, right) in enumerate(merges):
            if missing := {part for part in (left, right) if part not in reachable}:
                unresolved |= missing
            elif self.compatible(ids[left], ids[right]):
                reachable[left + right] = ids[left + right]
                self._ranks[ids[left], ids[right]] = rank
                self._origins[ids[left + right]] = rank, ids[left], ids[right]
        if not unresolved.isdisjoint(reachable):
            raise ValueError("A merge uses a token that only a later merge makes")
        self._automaton = SuffixAutomaton(reachable)
        self._lengths = {
            token: len(token_bytes) for token_bytes, token in reachable.items()
        }

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Their merges are undone in reverse order. Each pair exposed at the boundary must rank too
        late to be merged before one of its two tokens is consumed by another merge.
        """
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins.get(left, (-1, left, left))
            right_rank, right_prefix, _ = self._origins.get(right, (-1, right, right))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Ties are broken leftmost first, so the boundary pair takes precedence.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode(self, pieces: Iterable[bytes]) -> tuple[list[int], list[int]]:
        """Return the concatenated token ids of all pieces and the token count per piece.

        Each piece reuses the DP table for its common prefix with the previous piece, so sorted
        input is fastest.
        """
        step = self._automaton.step
        matches = self._automaton.matches
        pair_cache = self._tested
        ids, counts = [], []
        previous_piece = b""
        states = [0]
        last_tokens = [_NO_TOKEN]
        for piece in pieces:
            prefix_length = _common_prefix_length(previous_piece, piece)
            del states[prefix_length + 1 :], last_tokens[prefix_length + 1 :]
            previous_piece, state = piece, states[-1]
            for byte in piece[prefix_length:]:
                state = step(state, byte)
                for token, length in matches[state]:
                    is_compatible = pair_cache.get(
                        pair_key := last_tokens[-length] << 32 | token
                    )
                    if is_compatible is None:
                        if len(pair_cache) >= _PAIR_CACHE_SIZE:
                            pair_cache.clear()
                        is_compatible = pair_cache[pair_key] = self.compatible(
                            last_tokens[-length], token
                        )
                    if is_compatible:
                        break
                states.append(state)
                last_tokens.append(token)
            reversed_ids, end = [], len(piece)
            while end:
                reversed_ids.append(token := last_tokens[end])
                end -= self._lengths[token]
            ids += reversed(reversed_ids)
            counts.append(len(reversed_ids))
        return ids, counts


def _common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8
