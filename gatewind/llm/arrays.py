"""Vectorized NumPy helpers for processing many short sequences, such as tokenized texts, without Python loops."""

import numpy as np

# Increment and multiplier constants for the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def random_bits(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across platforms and NumPy versions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GAMMA + np.uint64(seed))


def expand_run_lengths(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset within its run: lengths [2, 1] give [0, 0, 1] and [0, 1, 0]."""
    run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_indices,
        np.arange(len(run_indices))
        - (np.cumsum(run_lengths) - run_lengths)[run_indices],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_in_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_values``, and their positions in ``sorted_values``."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(
        np.searchsorted(sorted_values, values), len(sorted_values) - 1
    )
    match_indices = np.flatnonzero(sorted_values[positions] == values)
    return match_indices, positions[match_indices]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any half-open range ``[start, end)``."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit content hash for each slice of ``data``, reading it in 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_slice_indices = np.flatnonzero(lengths > 8)
    run_indices, chunk_indices = expand_run_lengths(
        (lengths[long_slice_indices] - 1) // 8
    )
    slice_indices = long_slice_indices[run_indices]
    offsets = 8 * (chunk_indices + 1)
    tail_chunks = (
        chunks[starts[slice_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, slice_indices, mix64(tail_chunks + offsets.astype(np.uint64) * _GAMMA)
    )
    return mix64(hashes)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, window_size: int, seed: int = 0
) -> np.ndarray:
    """Combine the ``window_size`` hashes from each start index into a 64-bit hash. ``seed`` selects the hash function."""
    weighted_sum = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(random_bits(window_size, seed) | np.uint64(1)):
        weighted_sum += hashes[offset:][starts] * multiplier
    return mix64(weighted_sum)
