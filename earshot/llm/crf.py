"""A batched linear-chain conditional random field (CRF) for begin/inside/outside (BIO) tagging.

All sequences share one flat token array; sequence ``s`` spans ``offsets[s]`` up to ``offsets[s + 1]``.
Each feature template maps every token to one weight index. Each sequence is implicitly padded with an
``OUTSIDE`` token at both ends.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from earshot.llm.arrays import lengths_to_offsets
from earshot.llm.optimizer import Adam

OUTSIDE, BEGIN, INSIDE = range(3)
IMPOSSIBLE_SCORE = -1e4


@dataclass(frozen=True)
class LinearChainCRF:
    """``weights[feature]`` scores BEGIN and INSIDE relative to OUTSIDE; ``transitions[a, b]`` scores tag b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each token's BEGIN and INSIDE emission scores, summed over its features."""
        return sum(self.weights.take(feature, axis=0) for feature in features)

    def decode(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag path for each sequence.

        A token whose emission scores are too low for any neighbouring tags to offset is OUTSIDE on every
        optimal path. Such tokens split the sequence into independent segments, so running Viterbi on just
        those segments is still exact.
        """
        # Retagging a token as OUTSIDE changes at most three transitions and may turn the next tag into BEGIN.
        allowed = self.transitions[self.transitions > IMPOSSIBLE_SCORE]
        retag_cost = np.maximum(np.roll(scores[:, 1] - scores[:, 0], -1), 0)
        candidates = np.flatnonzero(
            np.maximum(scores[:, 0], scores[:, 1]) + retag_cost + 3 * np.ptp(allowed)
            >= 0
        )
        is_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[candidates] = self.viterbi(
            scores[candidates], np.append(np.flatnonzero(is_start), len(candidates))
        )
        return tags

    def viterbi(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding, vectorized across all sequences at each timestep."""
        path_scores = np.pad(scores, ((0, 0), (1, 0)))
        timesteps = _timestep_indices(offsets)
        backpointers = np.zeros(path_scores.shape, np.int8)
        for step, indices in enumerate(timesteps):
            if step:
                candidate_scores = path_scores[indices - 1, :, None] + self.transitions
                backpointers[indices] = candidate_scores.argmax(axis=1)
                path_scores[indices] += candidate_scores.max(axis=1)
            else:
                path_scores[indices] += self.transitions[OUTSIDE]
        tags = (path_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for indices in reversed(timesteps[1:]):
            tags[indices - 1] = backpointers[indices, tags[indices]]
        return tags


def fit_crf(
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    iterations: int = 80,
    penalty: float = 0.05,
    transition_penalty: float = 200.0,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional likelihood of ``tags`` with L2 regularization.

    Transitions are regularized more strongly because small transition scores let ``decode`` prune most tokens.
    """
    feature_ids, feature_indices = np.unique(np.stack(features), return_inverse=True)
    weights = np.zeros((len(feature_ids), 2))
    transitions = np.zeros((3, 3))
    mask = np.zeros((3, 3))
    mask[OUTSIDE, INSIDE] = IMPOSSIBLE_SCORE
    optimizer = Adam([weights, transitions])
    for iteration in range(iterations):
        gradients = likelihood_gradients(
            LinearChainCRF(weights, transitions + mask), feature_indices, tags, offsets
        )
        l2_gradients = (penalty * weights, transition_penalty * transitions)
        optimizer.step(
            list(map(np.add, gradients, l2_gradients)),
            rate=0.5 * (1 - iteration / iterations),
        )
    full_weights = np.zeros((n_features, 2), np.float32)
    full_weights[feature_ids] = weights
    return LinearChainCRF(full_weights, (transitions + mask).astype(np.float32))


def likelihood_gradients(
    model: LinearChainCRF,
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative log-likelihood gradients (expected minus observed counts) using forward-backward."""
    scores = np.pad(model.scores(features), ((0, 0), (1, 0)))
    emissions = np.exp(np.clip(scores, -300, 300))
    transitions = np.exp(model.transitions)
    initial_probs = np.eye(3)[OUTSIDE]
    timesteps = _timestep_indices(offsets)

    # alpha is the previous tag's distribution given earlier tokens; beta is the backward message from later tokens.
    alpha = np.tile(initial_probs, (len(tags), 1))
    beta = np.tile(transitions[:, OUTSIDE], (len(tags), 1))
    for indices in timesteps[1:]:
        alpha[indices] = _normalize_rows(
            alpha[indices - 1] @ transitions * emissions[indices - 1]
        )
    for indices in reversed(timesteps[1:]):
        beta[indices - 1] = _normalize_rows(
            emissions[indices] * beta[indices] @ transitions.T
        )
    forward = alpha @ transitions
    backward = emissions * beta
    backward /= (forward * backward) @ np.ones((3, 1))

    prev_tags = np.roll(tags, 1)
    prev_tags[timesteps[0]] = OUTSIDE
    residuals = (forward * backward - np.eye(3)[tags]).T.copy()
    weight_grads = [
        sum(np.bincount(row, residuals[tag], len(model.weights)) for row in features)
        for tag in (BEGIN, INSIDE)
    ]
    transition_grads = transitions * (alpha.T @ backward) - np.bincount(
        3 * prev_tags + tags, minlength=9
    ).reshape(3, 3)
    transition_grads[:, OUTSIDE] += residuals[:, timesteps[0] - 1].sum(axis=1)
    return np.stack(weight_grads, axis=1), transition_grads


def _timestep_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, omitting sequences that have already ended."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - lengths_to_offsets(np.bincount(lengths))[1:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((3, 1)))
