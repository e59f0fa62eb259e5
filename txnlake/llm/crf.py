"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over a batch of sequences.

The sequences are concatenated. `scores[i, k]` is the sum of the feature weights for label k at position i, and
`is_start[i]` is true if a sequence starts at that position.
"""

import numpy as np

_LANE_LENGTH = 128
_CONVERGENCE_TOLERANCE = 1e-7


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Run the forward pass, returning unnormalised label weights at each position given the preceding positions.

    The chain is split into fixed-length lanes for vectorised processing. A lane is recomputed until its incoming
    message from the previous lane converges, so the result matches a sequential pass over the whole chain.
    """
    size, num_labels = potentials.shape
    padding = -size % _LANE_LENGTH
    potentials = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, _LANE_LENGTH, num_labels
    )
    is_start = np.pad(is_start, (0, padding)).reshape(-1, _LANE_LENGTH)
    messages = np.empty_like(potentials)
    incoming = np.full(
        (len(is_start) + 1, num_labels), 1 / num_labels, potentials.dtype
    )
    lanes = np.arange(len(is_start))
    while len(lanes):
        buffer = potentials[lanes].transpose(1, 2, 0).copy()
        reset_mask = is_start[lanes].T
        belief = incoming[lanes].T
        for position in range(_LANE_LENGTH):
            message = transition_potentials.T @ belief
            message[:, reset_mask[position]] = 1
            belief = message * buffer[position]
            belief /= belief.sum(axis=0)
            buffer[position] = message
        messages[lanes] = buffer.transpose(2, 0, 1)
        changed = (
            np.abs(incoming[lanes + 1] - belief.T).max(axis=1) > _CONVERGENCE_TOLERANCE
        )
        incoming[lanes + 1] = belief.T
        lanes = lanes[changed & (lanes + 1 < len(is_start))] + 1
    return messages.reshape(-1, num_labels)[:size]


def scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate the scores, shifting and clipping them at each position to avoid overflow and underflow."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def _forward_backward(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        potentials.dtype
    )
    is_end = np.roll(is_start, -1)
    return (
        transition_potentials,
        _forward_messages(potentials, is_start, transition_potentials),
        _forward_messages(potentials[::-1], is_end[::-1], transition_potentials.T)[
            ::-1
        ],
    )


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / np.einsum("ik->i", weights)[:, None]


def compute_marginals(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each label at each position, given its whole sequence."""
    _, forward, backward = _forward_backward(potentials, is_start, transitions)
    return _normalise_rows(forward * potentials * backward)


def compute_gradients(
    scores: np.ndarray,
    is_start: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-likelihood gradients for `labels` w.r.t. scores and transitions: observed minus expected counts."""
    potentials = scores_to_potentials(scores)
    transition_potentials, forward, backward = _forward_backward(
        potentials, is_start, transitions
    )
    observed = np.eye(len(transitions), dtype=scores.dtype)[labels]
    positions = np.flatnonzero(~is_start)
    left = (forward * potentials)[positions - 1]
    right = (potentials * backward)[positions]
    expected = transition_potentials * (
        (left / np.einsum("ik,ik->i", left @ transition_potentials, right)[:, None]).T
        @ right
    )
    return (
        observed - _normalise_rows(forward * potentials * backward),
        observed[positions - 1].T @ observed[positions] - expected,
    )
