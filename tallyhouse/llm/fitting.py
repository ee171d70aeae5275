"""Shared classifier utilities: bounded sampling of training data and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import select_texts

_LBFGS_HISTORY_SIZE = 10


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labels that have a matching document, by ``doc_id`` hash, and join them to its text."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id"), *labels.columns
    ).limit(max_rows)
    return select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find the minimizer of a smooth convex function with L-BFGS. ``objective`` returns its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while next_loss > loss + 1e-4 * (step @ gradient):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
            next_loss, next_gradient = objective(params + step)
        if step @ (gradient_delta := next_gradient - gradient) > 1e-12:
            history.append((step, gradient_delta))
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
