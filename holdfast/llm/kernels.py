"""Small NumPy and Arrow helpers for code that runs inside tasks, or on a bounded sample."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The texts of a batch as UTF-8, one at a time. Null is empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """The texts of a batch, one at a time. Null is empty, and bytes that are not UTF-8 are replaced."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities, without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def minimise_adam(
    gradient: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Descend by Adam (Kingma and Ba, 2015), at a rate that falls in a straight line to 0."""
    point = start.copy()
    mean = np.zeros_like(start)
    square = np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(point)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        direction = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        point -= rate * (1 - step / (steps + 1)) * direction
    return point
