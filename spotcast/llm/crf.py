"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

from spotcast.llm.fitting import minimise


@dataclass(frozen=True)
class ChainModel:
    """A CRF with emission ``weights[feature, label]`` and ``transitions[label, next]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence, using Viterbi decoding.

        Sequences are delimited by ``bounds`` and decoded as a batch, one position per step. Ties
        are broken in favour of the lower label.
        """
        lengths = np.diff(bounds)
        order = np.argsort(-lengths)
        starts = bounds[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        steps = [
            starts[:count] + position for position, count in enumerate(active_counts)
        ][1:]

        best_scores = features @ self.weights
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def refined(
        self, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> "ChainModel":
        """Fit a new model to equal-length labelled sequences, L2-regularised towards this one.

        ``features`` is indexed by (sequence, position, feature) and ``labels`` by
        (sequence, position).
        """
        prior = np.vstack([self.weights, self.transitions])
        split_indices = [len(self.weights)]
        flat_features = features.reshape(-1, len(self.weights))
        one_hot = np.eye(len(self.transitions))[labels]
        observed = np.vstack(
            [
                flat_features.T
                @ one_hot.reshape(len(flat_features), len(self.transitions)),
                np.einsum("cpa,cpb->ab", one_hot[:, :-1], one_hot[:, 1:]),
            ]
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = np.vsplit(params, split_indices)
            log_z, marginals, transition_counts = _forward_backward(
                features @ weights, transitions
            )
            expected = np.vstack(
                [
                    flat_features.T
                    @ marginals.reshape(len(flat_features), len(transition_counts)),
                    transition_counts,
                ]
            )
            l2_gradient = penalty * (params - prior)
            loss = (
                log_z
                - np.vdot(observed, params)
                + np.vdot(l2_gradient, params - prior) / 2
            )
            return loss, expected - observed + l2_gradient

        return ChainModel(*np.vsplit(minimise(objective, prior), split_indices))


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, label marginals and expected transition counts."""
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for position in range(1, emissions.shape[1]):
        incoming = forward[:, position - 1, :, None] + transitions
        forward[:, position] += np.logaddexp.reduce(incoming, axis=1)
        outgoing = (
            transitions + (emissions[:, -position] + backward[:, -position])[:, None]
        )
        backward[:, -position - 1] = np.logaddexp.reduce(outgoing, axis=2)
    log_z = np.logaddexp.reduce(forward[:, -1], axis=1)
    forward -= log_z[:, None, None]
    pair_log_probs = (
        forward[:, :-1, :, None] + transitions + (emissions + backward)[:, 1:, None]
    )
    return (
        log_z.sum(),
        np.exp(forward + backward),
        np.exp(pair_log_probs).sum(axis=(0, 1)),
    )
