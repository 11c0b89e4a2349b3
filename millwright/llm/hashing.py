"""64-bit hashing of words and sliding windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

# The multipliers of the SplitMix64 generator.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash_each(strings: Sequence[bytes | str]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window in log(window_size) passes. The sub-windows being combined may overlap."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def window_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` 64-bit symbols."""
    return sliding_reduce(symbols, window_size, _combine_hashes)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _FIRST
    mixed += right
    mixed ^= mixed >> 29
    mixed *= _SECOND
    return mixed
