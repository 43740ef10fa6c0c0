"""Batched forward-backward algorithm for hidden Markov models.

Sequences are processed together one time step at a time, with probabilities rescaled at every step
(Rabiner, 1989). Long sequences are split into segments, and the exact state distributions at the
boundaries are first computed from each segment's transfer matrix. Segments are then batched like
short sequences, so neither the number of steps nor memory use depends on the longest sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marketloom.llm.batches import offsets, concat_ranges, slice_by_weight

SEGMENT_LENGTH = 1024
LOCKSTEP_SYMBOLS = 1 << 19


class HmmParameters(NamedTuple):
    """HMM parameters: ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``.

    The arrays hold either model probabilities or the expected counts used to re-estimate them.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _Segments(NamedTuple):
    """Sequence segments and their forward and backward boundary conditions.

    ``opens`` marks the first segment of each sequence. ``entering`` is the state distribution just
    before a segment, or zero for a first segment. ``outlook`` is the scaled backward vector at the
    segment's last symbol.
    """

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    opens: np.ndarray
    entering: np.ndarray
    outlook: np.ndarray


def log_likelihoods(
    hmm: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the base-10 log-likelihood of each sequence, marginalised over all state paths."""
    totals = np.zeros(len(lengths))
    for segments, steps in _iter_segment_batches(hmm, symbols, lengths):
        log_probs = np.zeros(len(segments.start))
        for _, _, scale in _forward(hmm, segments, steps):
            log_probs[: len(scale)] += np.log10(scale)
        totals += np.bincount(segments.sequence, log_probs, len(lengths))
    return totals


def expected_counts(
    hmm: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> HmmParameters:
    """Compute the expected start, transition and emission counts over all sequences."""
    start_counts, transition_sums, emission_counts = (
        np.zeros(param.shape) for param in hmm
    )
    for segments, steps in _iter_segment_batches(hmm, symbols, lengths):
        alphas, emission_probs, _ = zip(*_forward(hmm, segments, steps), strict=True)
        beta = segments.outlook
        for step in reversed(range(len(steps))):
            active_beta = beta[: len(steps[step])]
            weighted_beta = active_beta * emission_probs[step]
            transition_sums += (alphas[step - 1] if step else segments.entering)[
                : len(active_beta)
            ].T @ weighted_beta
            # This forward vector is no longer needed, so overwrite it with the posterior.
            np.multiply(alphas[step], active_beta, out=alphas[step])
            np.matmul(weighted_beta, hmm.transition.T, out=active_beta)
        start_counts += alphas[0][segments.opens].sum(axis=0)
        observations = np.concatenate(steps)
        for state, posterior in enumerate(np.concatenate(alphas).T):
            emission_counts[:, state] += np.bincount(
                observations, posterior, len(emission_counts)
            )
    return HmmParameters(
        start_counts, transition_sums * hmm.transition, emission_counts
    )


def _forward(
    hmm: HmmParameters, segments: _Segments, steps: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the forward vectors, scaled emission probabilities and scale factors for each step."""
    prior = segments.entering @ hmm.transition + segments.opens[:, None] * hmm.start
    for observations in steps:
        prior = prior[: len(observations)]
        emission_probs = hmm.emission.take(observations, axis=0)
        scale = np.einsum("ij,ij->i", prior, emission_probs)
        emission_probs /= scale[:, None]
        alpha = prior * emission_probs
        prior = alpha @ hmm.transition
        yield alpha, emission_probs, scale


def _iter_segment_batches(
    hmm: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[_Segments, list[np.ndarray]]]:
    segments = _split_sequences(hmm, symbols, lengths)
    for indices, steps in _batch_by_time_step(symbols, segments.start, segments.length):
        yield _Segments(*(field[indices] for field in segments)), steps


def _batch_by_time_step(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield bounded batches of segment indices, longest first, with the active symbols per step."""
    order = np.argsort(-lengths, kind="stable")
    for batch_slice in slice_by_weight(lengths[order], LOCKSTEP_SYMBOLS):
        indices = order[batch_slice]
        batch_starts, active_counts = (
            starts[indices],
            len(indices) - np.bincount(lengths[indices]).cumsum()[:-1],
        )
        yield indices, [
            symbols[batch_starts[:n] + t].astype(np.intp)
            for t, n in enumerate(active_counts)
        ]


def _split_sequences(
    hmm: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> _Segments:
    segment_counts = -(-lengths // SEGMENT_LENGTH)
    sequence_ids = np.repeat(np.arange(len(lengths)), segment_counts)
    segment_offsets = SEGMENT_LENGTH * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    starts = offsets(lengths)[sequence_ids] + segment_offsets
    is_first = segment_offsets == 0
    segment_lengths = np.minimum(
        lengths[sequence_ids] - segment_offsets, SEGMENT_LENGTH
    )

    entry_alpha = np.zeros((len(starts), len(hmm.start)), hmm.start.dtype)
    exit_beta = np.ones_like(entry_alpha)
    split_indices = np.flatnonzero(segment_counts[sequence_ids] > 1)
    matrices = _transfer_matrices(
        hmm, symbols, starts[split_indices], segment_lengths[split_indices]
    )
    transfer = dict(zip(split_indices, matrices, strict=True))
    continuation_indices = np.flatnonzero(~is_first)
    for i in continuation_indices:
        prior = hmm.start if is_first[i - 1] else entry_alpha[i - 1] @ hmm.transition
        alpha = prior @ transfer[i - 1]
        entry_alpha[i] = alpha / alpha.sum()
    for i in continuation_indices[::-1]:
        beta = hmm.transition @ transfer[i] @ exit_beta[i]
        exit_beta[i - 1] = beta / (entry_alpha[i] @ beta)
    return _Segments(
        sequence_ids, starts, segment_lengths, is_first, entry_alpha, exit_beta
    )


def _transfer_matrices(
    hmm: HmmParameters, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute P(segment, last state | first state) for each segment, up to a scale factor."""
    n_states = len(hmm.start)
    matrices = np.tile(np.eye(n_states, dtype=hmm.start.dtype), (len(starts), 1, 1))
    for indices, steps in _batch_by_time_step(symbols, starts, lengths):
        products = matrices[indices]
        for step, observations in enumerate(steps):
            active = products[: len(observations)]
            emission_probs = (
                hmm.emission.take(observations, axis=0)
                / active.sum(axis=(1, 2))[:, None]
            )
            propagated = (
                active.reshape(-1, n_states) @ hmm.transition if step else active
            )
            np.multiply(
                propagated.reshape(active.shape), emission_probs[:, None, :], out=active
            )
        matrices[indices] = products
    return matrices
