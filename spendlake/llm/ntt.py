"""Exact cyclic convolution of integer rows by a number-theoretic transform."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: 3 * 2**30 + 1, a prime: rows may have up to 2**30 places, and products fit 64 bits.
PRIME = np.uint64(3_221_225_473)
ROOT = 5


@lru_cache(maxsize=64)
def _turns(half: int, back: bool) -> np.ndarray:
    """The powers of the root of unity for steps of ``2 * half`` places."""
    base = pow(ROOT, (int(PRIME) - 1) // (2 * half), int(PRIME))
    if back:
        base = pow(base, -1, int(PRIME))
    return powers(base, half)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo the prime."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, int(PRIME)))
        out[done:2 * done] = out[:min(done, n - done)] * step % PRIME
        done *= 2
    return out


def _forward(rows: np.ndarray) -> np.ndarray:
    """Transform each row; its places come out in bit-reversed order."""
    rows, half = rows.copy(), rows.shape[1] // 2
    while half:
        low, high = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        difference = (low + PRIME - high) * _turns(half, False)
        low[:] = (low + high) % PRIME
        high[:] = difference % PRIME
        half //= 2
    return rows


def _backward(rows: np.ndarray) -> np.ndarray:
    """Undo :func:`_forward`."""
    n, half = rows.shape[1], 1
    while half < n:
        low, high = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        turned = high * _turns(half, True) % PRIME
        high[:] = (low + PRIME - turned) % PRIME
        low[:] = (low + turned) % PRIME
        half *= 2
    return rows * np.uint64(pow(n, -1, int(PRIME))) % PRIME


def convolve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cyclic convolution of each row of ``a`` with that of ``b``, modulo the prime.

    The number of columns is a power of two; values lie below the prime.
    """
    return _backward(_forward(a) * _forward(b) % PRIME)
