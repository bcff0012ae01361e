"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from itertools import pairwise

import numpy as np

from yardcast.llm import ragged

SEGMENT_WORDS = 256
# Relative tolerance within which messages are considered equal up to rounding error.
_TOLERANCE = 1e-12


def forward_backward(
    scores: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    segment_words: int = SEGMENT_WORDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per word and the expected transition counts.

    ``scores`` has shape (labels, words). The words form consecutive chains of the given lengths.
    ``transitions[a, b]`` is the score of label b immediately following label a.
    ``segment_words`` controls how long chains are segmented and does not affect the result.
    """
    emissions = np.exp(scores - scores.max(axis=0))
    transition_weights = np.exp(transitions - transitions.max())
    forward = emissions * _pass_messages(
        emissions, lengths, transition_weights.T, segment_words
    )
    backward = _pass_messages(
        emissions[:, ::-1], lengths[::-1], transition_weights, segment_words
    )[:, ::-1]

    left = forward[:, :-1]
    right = emissions[:, 1:] * backward[:, 1:]
    is_same_chain = ragged.local_indices(lengths)[1:] > 0
    scale = is_same_chain / (left * (transition_weights @ right)).sum(axis=0)
    return _normalise(forward * backward), (left * scale) @ right.T * transition_weights


def chain_lengths(word_counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return the chain lengths after splitting each text into chains of up to ``max_length``."""
    num_chains = -(-word_counts // max_length)
    return np.minimum(
        np.repeat(word_counts, num_chains)
        - max_length * ragged.local_indices(num_chains),
        max_length,
    )


def _pass_messages(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transition_weights: np.ndarray,
    segment_words: int,
) -> np.ndarray:
    """Compute the message each word receives from all earlier words in its chain.

    The segments of all chains are swept together, each starting from the message its predecessor
    produced in the previous sweep. After n sweeps, the first n segments of a chain are exact. A
    word's influence decays geometrically, so all segments usually converge in the second sweep.
    """
    segment_lengths = chain_lengths(lengths, segment_words)
    # Sort by descending length so that the segments still active at any step form a prefix.
    starts = ragged.counts_to_offsets(segment_lengths)[
        np.argsort(-segment_lengths, kind="stable")
    ]
    active_counts = len(segment_lengths) - np.bincount(segment_lengths).cumsum()[:-1]
    step_order = starts[ragged.local_indices(active_counts)] + ragged.parent_indices(
        active_counts
    )
    inverse_order = np.empty_like(step_order)
    inverse_order[step_order] = np.arange(len(step_order))
    steps = [
        slice(*bounds)
        for bounds in pairwise(ragged.counts_to_offsets(active_counts).tolist())
    ]
    step_pairs = [
        (slice(a.start, a.start + b.stop - b.start), b) for a, b in pairwise(steps)
    ]
    split_points = np.setdiff1d(starts, ragged.counts_to_offsets(lengths))
    tails = inverse_order[split_points - 1]
    heads = inverse_order[split_points]

    step_emissions = emissions.take(step_order, axis=1)
    messages = np.ones(emissions.shape)

    def propagate(positions: slice | np.ndarray) -> np.ndarray:
        return _normalise(
            transition_weights @ (messages[:, positions] * step_emissions[:, positions])
        )

    for _ in range(0, lengths.max(), segment_words):
        for previous, current in step_pairs:
            messages[:, current] = propagate(previous)
        boundary_messages = propagate(tails)
        if np.allclose(boundary_messages, messages[:, heads], rtol=_TOLERANCE, atol=0):
            break
        messages[:, heads] = boundary_messages
    return messages.take(inverse_order, axis=1)


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
