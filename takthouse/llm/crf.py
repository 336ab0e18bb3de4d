"""A linear-chain conditional random field (CRF) with binary tags, vectorized over concatenated sequences."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from takthouse.llm.ragged import lengths_to_offsets

# Clip log-odds to this magnitude so that products of odds cannot overflow. Probabilities saturate well before it.
LOG_ODDS_LIMIT = 100.0


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores `transitions[a, b]` for each tag `b` following `a`, plus the feature weights for each tag 1."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        *,
        feature_count: int,
        penalty: float,
    ) -> "ChainCrf":
        """Fit by maximum likelihood with an L2 `penalty`. `features` has one row of feature indices per token.

        If no token has tag 1, the model never predicts it. Regularization alone would leave both tags equally likely.
        """
        if not tags.any():
            return cls(
                np.zeros(feature_count, np.float32), -LOG_ODDS_LIMIT, np.zeros((2, 2))
            )
        active_ids = np.flatnonzero(
            np.bincount(features.ravel(), minlength=feature_count)
        )
        dense_ids = np.zeros(feature_count, np.int32)
        dense_ids[active_ids] = np.arange(len(active_ids))
        columns = [dense_ids[column] for column in features.T]
        has_prev = _has_predecessor(lengths)
        transition_counts = np.bincount(
            (2 * np.roll(tags, 1) + tags)[has_prev], minlength=4
        )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights = parameters[:-5]
            bias = parameters[-5]
            transitions = parameters[-4:]
            emissions = bias + sum(weights[column] for column in columns)
            chain = _ForwardBackward(emissions, transitions.reshape(2, 2), has_prev)
            errors = chain.marginals() - tags
            weight_grad = sum(
                np.bincount(column, errors, len(active_ids)) for column in columns
            )
            gradient = np.concatenate(
                [
                    weight_grad,
                    [errors.sum()],
                    chain.expected_transitions() - transition_counts,
                ]
            )
            loss = (
                chain.log_partition()
                - emissions[tags].sum()
                - transitions @ transition_counts
            )
            return (
                loss + penalty / 2 * parameters @ parameters,
                gradient + penalty * parameters,
            )

        solution = minimize(loss_and_gradient, np.zeros(len(active_ids) + 5))
        weights = np.zeros(feature_count, np.float32)
        weights[active_ids] = solution[:-5]
        return cls(weights, float(solution[-5]), solution[-4:].reshape(2, 2))

    def marginals(
        self, features: Iterable[np.ndarray], lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability of tag 1 given its full sequence. Feature rows may be batched arbitrarily."""
        emissions = self.bias + np.concatenate(
            [self.weights[batch].sum(axis=1, dtype=np.float64) for batch in features]
        )
        return _ForwardBackward(
            emissions, self.transitions, _has_predecessor(lengths)
        ).marginals()


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimize a smooth convex loss using L-BFGS with backtracking line search."""
    loss, gradient = loss_and_gradient(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := loss_and_gradient(x + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta <= 1e-8 * (1 + abs(loss)):
            break
        history = [*history[-7:], (step, grad_delta)]
        x, (loss, gradient) = x + step, trial
    return x


class _ForwardBackward:
    """Forward-backward inference for binary tags, where each message is a single scalar: the odds of tag 1."""

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, has_prev: np.ndarray
    ):
        self.own = np.exp(np.clip(emissions, -LOG_ODDS_LIMIT, LOG_ODDS_LIMIT))
        self.moves = np.exp(np.clip(transitions, -LOG_ODDS_LIMIT, LOG_ODDS_LIMIT))
        self.follows = has_prev
        self.from_left = _pass_messages(self.own, self.moves, has_prev)
        self.from_right = _pass_messages(
            self.own[::-1], self.moves.T, np.roll(has_prev, -1)[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        odds = self.from_left * self.own * self.from_right
        return odds / (1 + odds)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected counts of the transitions 0-0, 0-1, 1-0 and 1-1."""
        left = np.roll(self.from_left * self.own, 1)[self.follows]
        right = (self.own * self.from_right)[self.follows]
        (t00, t01), (t10, t11) = self.moves
        inv_norm = 1 / (t00 + t01 * right + left * (t10 + t11 * right))
        return self.moves.ravel() * [
            inv_norm.sum(),
            inv_norm @ right,
            inv_norm @ left,
            inv_norm @ (left * right),
        ]

    def log_partition(self) -> float:
        """Return the log partition function, summed over all sequences."""
        forward = self.from_left * self.own
        has_next = np.roll(self.follows, -1)
        return np.log(
            np.where(
                has_next, self.moves[0, 0] + self.moves[1, 0] * forward, 1 + forward
            )
        ).sum()


def _has_predecessor(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that have a predecessor in their sequence."""
    has_prev = np.ones(lengths.sum() + 1, bool)
    has_prev[lengths_to_offsets(lengths)] = False
    return has_prev[:-1]


def _pass_messages(
    emission_odds: np.ndarray, potentials: np.ndarray, has_prev: np.ndarray
) -> np.ndarray:
    """Compute each token's incoming message from the tokens that precede it.

    All tokens are updated in parallel, and a token is recomputed whenever its predecessor's incoming message changes.
    This converges to the sequential result in a few iterations, because an unambiguous token stops the propagation.
    """

    def propagate(odds: np.ndarray) -> np.ndarray:
        return (potentials[0, 1] + potentials[1, 1] * odds) / (
            potentials[0, 0] + potentials[1, 0] * odds
        )

    messages = np.ones(len(emission_odds))
    stale = np.flatnonzero(has_prev)
    has_next = np.roll(has_prev, -1)
    while len(stale):
        updated = propagate(messages[stale - 1] * emission_odds[stale - 1])
        changed = np.abs(updated - messages[stale]) > 1e-12 * updated
        messages[stale] = updated
        stale = stale[changed & has_next[stale]] + 1
    return messages


def _inverse_hessian_times(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
