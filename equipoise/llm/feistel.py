"""A keyed permutation of an integer range that needs no lookup table or sort.

A balanced Feistel network permutes a domain rounded up to a power of four, and cycle-walking
restricts it to the range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). It is
suitable for shuffling but is not cryptographically secure.
"""

import hashlib

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``."""
    values = np.array(indices, np.int64).view(np.uint64)
    if np.any(values >= size):
        raise ValueError(f"only the numbers from 0 to {size - 1} can be permuted")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _apply_feistel_network(
            values[pending], half_bits, subkeys[:: -1 if inverse else 1]
        )
        pending = pending[values[pending] >= size]
    return values.view(np.int64)


def _apply_feistel_network(
    values: np.ndarray, half_bits: int, subkeys: np.ndarray
) -> np.ndarray:
    """Apply all rounds once. The output halves are swapped, so reversing the subkeys inverts it."""
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for subkey in subkeys:
        left, right = right, left ^ (_mix_bits(right + subkey) & mask)
    return right << half_bits | left


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31
