"""64-bit hashes of many words at once, over arrays of characters or bytes."""

from __future__ import annotations

import numpy as np

STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {"up": np.ones(1, "uint64"), "down": np.ones(1, "uint64")}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums and orders of them look random."""
    x = x.astype("uint64")
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_values(n: int) -> np.ndarray:
    """A fixed random-looking value for each of ``n`` characters."""
    return mixed(np.arange(1, n + 1, dtype="uint64") * np.uint64(STEP))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of STEP and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", STEP), ("down", pow(STEP, -1, 1 << 64))):
            steps = np.full(2 * n, base, "uint64")
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every span, wherever the span lies."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, "uint64")
    np.cumsum(values * up[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]
