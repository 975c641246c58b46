"""Solvers that request one evaluation at a time, so multiple fits can share a pass over the data.

Each solver is a generator that yields weights, receives their loss and gradient through ``send()``,
and returns the final weights. The constants and stopping criteria match Spark ML's perceptron.
"""

from collections import deque
from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.linalg import norm

type Asking[Result] = Generator[np.ndarray, tuple[float, np.ndarray], Result]

_TOLERANCE = 1e-6
_N_CORRECTIONS = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def gradient_descent(
    weights: np.ndarray, max_iterations: int, step_size: float
) -> Asking[np.ndarray]:
    """Run gradient descent with a constant step size."""
    for iteration in range(max_iterations):
        _, gradient = yield weights
        weights = weights - step_size * gradient
        if iteration and step_size * norm(gradient) < _TOLERANCE * max(
            norm(weights), 1
        ):
            break
    return weights


def l_bfgs(weights: np.ndarray, max_iterations: int) -> Asking[np.ndarray]:
    """Run limited-memory BFGS.

    A failed line search resets the correction history, and two consecutive failures stop the fit.
    """
    loss, gradient = yield weights
    corrections = deque(maxlen=_N_CORRECTIONS)
    loss_history = deque([np.inf], _LOSS_HISTORY_SIZE)
    initial_loss = loss
    n_steps = 0
    last_search_failed = False
    while (
        n_steps < max_iterations
        and max(loss_history) - loss > _TOLERANCE * initial_loss
        and norm(gradient) > max(_TOLERANCE * loss, 1e-8)
    ):
        direction = _lbfgs_direction(gradient, corrections)
        start = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        trial = yield from _wolfe_line_search(
            weights, direction, start, 1 if n_steps else 1 / norm(direction)
        )
        if trial:
            corrections.append((trial.step * direction, trial.gradient - gradient))
            weights = weights + trial.step * direction
            loss = trial.loss
            gradient = trial.gradient
            loss_history.append(loss)
            n_steps += 1
        elif last_search_failed:
            break
        else:
            corrections.clear()
        last_search_failed = not trial
    return weights


def _lbfgs_direction(gradient: np.ndarray, corrections: Sequence[tuple]) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(corrections):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if corrections:
        step, grad_delta = corrections[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in corrections:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _wolfe_line_search(
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step_size: float,
) -> Asking[_LineSearchTrial | None]:
    """Find a step that satisfies the strong Wolfe conditions, or return None if the search fails.

    See Nocedal and Wright, algorithms 3.5 and 3.6.
    """
    low = start
    high = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left and start.slope < 0 and np.isfinite(step_size):
        loss, gradient = yield weights + step_size * direction
        trial = _LineSearchTrial(step_size, loss, gradient @ direction, gradient)
        was_unbracketed = high is None
        if not loss < min(low.loss, start.loss + 1e-4 * step_size * start.slope):
            high = trial
        elif abs(trial.slope) <= 0.9 * abs(start.slope):
            return trial
        elif trial.slope * (1 if was_unbracketed else high.step - low.step) >= 0:
            low, high = trial, low
        else:
            low = trial
        step_size = _cubic_minimum(low, high) if high else 1.5 * step_size
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS if was_unbracketed and high else trials_left - 1
        )
    return None


def _cubic_minimum(*endpoints: _LineSearchTrial) -> float:
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(fraction, 0.1, 0.9)
