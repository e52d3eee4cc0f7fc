"""Closed-syncmer document fingerprints for measuring text similarity and locating shared spans.

A *k-mer* is ``k`` consecutive characters. It is a *closed syncmer* if its first or last s-mer (substring of ``s``
characters) has the minimum hash of all its s-mers. Selection depends only on the k-mer, so edits elsewhere never
affect it. About 2 in ``k - s + 1`` k-mers are selected as anchors, including at least one of any ``k - s`` consecutive
k-mers, so two texts with a common substring of ``2k - s - 1`` characters share an anchor. Computing and comparing
fingerprints requires no shuffle.
"""

from base64 import b64decode, b64encode
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from gatewind.llm.arrays import hash_windows, mix64, is_run_start
from gatewind.llm.words import or_empty

# A fingerprint is a Base64-encoded array of these records: each anchor's delta-encoded position and its hash.
_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])

# Sentinel gap marking a whole-text hash, the fallback for texts too short to have any anchors.
_WHOLE_TEXT_MARKER = 255

_INNER_MULTIPLIER = np.uint32(0x9E3779B1)
_ANCHOR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMPARISONS_TYPE = pa.list_(
    pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {"left_start": pa.int64(), "right_start": pa.int64(), "length": pa.int64()}
    )
)


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths. Fingerprints are comparable only if computed with the same config."""

    k: int = 24
    s: int = 4

    def __post_init__(self) -> None:
        if not (self.s > 0 and 0 < self.k - self.s < _WHOLE_TEXT_MARKER):
            raise ValueError("s must be positive, and k from 1 to 254 more than s")

    def inner_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash of the s-mer starting at each position."""
        hashes = np.zeros(max(len(code_points) - self.s + 1, 0), np.uint32)
        for offset in range(self.s):
            hashes = (
                hashes + code_points[offset : offset + len(hashes)]
            ) * _INNER_MULTIPLIER
            hashes ^= hashes >> 15
        return hashes

    def anchors(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and 64-bit hashes of the closed syncmers."""
        smer_hashes = self.inner_hashes(code_points)
        width = self.k - self.s + 1
        minima, covered = smer_hashes, 1
        while covered < width:
            step = min(covered, width - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        positions = np.flatnonzero(
            np.minimum(smer_hashes[: len(minima)], smer_hashes[width - 1 :]) == minima
        )
        hashes = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, width - 1, self.s), width - 1]:
            hashes = hashes * _ANCHOR_MULTIPLIER + smer_hashes[offset:][positions]
        return positions, mix64(hashes)

    def fingerprint(self, text: str) -> str:
        """Encode a text's anchors. A text too short for any is hashed whole; empty text has an empty fingerprint."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        positions, hashes = self.anchors(code_points)
        if text and not len(positions):
            positions = np.array([_WHOLE_TEXT_MARKER])
            hashes = hash_windows(
                code_points.astype(np.uint64), np.array([0]), len(code_points)
            )
        records = np.empty(len(positions), _ANCHOR_DTYPE)
        records["gap"], records["hash"] = positions, hashes
        records["gap"][1:] = positions[1:] - positions[:-1]
        return b64encode(records.tobytes()).decode()

    def shared_spans(self, left: str, right: str) -> list[tuple[int, int, int]]:
        """Return (left start, right start, length) for each span covered by matching anchors at a constant offset."""
        left = _decode_fingerprint(left)
        right = _decode_fingerprint(right)
        left_indices, right_indices = _match_hashes(left["hash"], right["hash"])
        has_position = left["gap"][left_indices] != _WHOLE_TEXT_MARKER
        starts = np.cumsum(left["gap"], dtype=np.int64)[left_indices[has_position]]
        offsets = (
            np.cumsum(right["gap"], dtype=np.int64)[right_indices[has_position]]
            - starts
        )
        order = np.lexsort((starts, offsets))
        starts, offsets = starts[order], offsets[order]
        is_span_start = is_run_start(offsets) | (np.diff(starts, prepend=0) > self.k)
        span_starts = starts[is_span_start]
        lengths = starts[np.roll(is_span_start, -1)] + self.k - starts[is_span_start]
        return sorted(
            zip(
                span_starts.tolist(),
                (span_starts + offsets[is_span_start]).tolist(),
                lengths.tolist(),
            )
        )


def fingerprint(
    text: Column | str, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Compute a deterministic string fingerprint of the full text. Null is treated as empty."""

    @arrow_udf("string")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (syncmers.fingerprint(text.as_py()) for text in texts),
            pa.string(),
            size=len(texts),
        )

    return fingerprint_texts(or_empty(text))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Compute the multiset Jaccard similarity of two fingerprints. Null is treated as empty; two empty ones score 1."""

    @arrow_udf("double")
    def compare_fingerprints(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_jaccard(a.as_py(), b.as_py()) for a, b in zip(left_batch, right_batch)],
            pa.float64(),
        )

    return compare_fingerprints(or_empty(left), or_empty(right))


def compare_texts(
    text: Column | str, *others: Column | str, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Compute ``fingerprint`` and ``likeness`` in a single UDF, using one Python worker per task instead of two.

    Returns an array of (fingerprint, similarity to ``text``), first for ``text`` itself and then for each of ``others``.
    Fingerprints are cached, so a text repeated from the previous row (as when comparing neighbours) is not rehashed.
    """

    @arrow_udf(from_arrow_type(_COMPARISONS_TYPE))
    def fingerprint_and_compare(*columns: pa.Array) -> pa.Array:
        cached_fingerprint = lru_cache(2 * len(columns))(syncmers.fingerprint)
        fingerprints = (
            [cached_fingerprint(text.as_py()) for text in texts]
            for texts in zip(*columns)
        )
        comparisons = (
            [(other, _jaccard(row[0], other)) for other in row] for row in fingerprints
        )
        return pa.array(comparisons, _COMPARISONS_TYPE, size=len(columns[0]))

    return fingerprint_and_compare(*map(or_empty, (text, *others)))


def shared_spans(
    left: Column | str, right: Column | str, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Return the matching spans of two fingerprints as an array of (left_start, right_start, length) in code points."""

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def align_fingerprints(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                syncmers.shared_spans(a.as_py(), b.as_py())
                for a, b in zip(left_batch, right_batch)
            ],
            _SPANS_TYPE,
        )

    return align_fingerprints(or_empty(left), or_empty(right))


def _decode_fingerprint(encoded: str) -> np.ndarray:
    return np.frombuffer(b64decode(encoded), _ANCHOR_DTYPE)


def _append_occurrence_index(sorted_hashes: np.ndarray) -> np.ndarray:
    """Make sorted hashes unique by packing each one's occurrence index into the low 32 bits."""
    return sorted_hashes.astype(np.uint64) << 32 | (
        np.arange(len(sorted_hashes)) - sorted_hashes.searchsorted(sorted_hashes)
    ).astype(np.uint64)


def _match_hashes(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of equal hashes, pairing the n-th occurrence on the left only with the n-th on the right."""
    left_order = left.argsort(kind="stable")
    right_order = right.argsort(kind="stable")
    keys = _append_occurrence_index(left[left_order]), _append_occurrence_index(
        right[right_order]
    )
    _, left_indices, right_indices = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    return left_order[left_indices], right_order[right_indices]


def _jaccard(left: str, right: str) -> float:
    if left == right:
        return 1.0
    keys = [
        _append_occurrence_index(np.sort(_decode_fingerprint(encoded)["hash"]))
        for encoded in (left, right)
    ]
    intersection_size = len(np.intersect1d(*keys, assume_unique=True))
    return intersection_size / (len(keys[0]) + len(keys[1]) - intersection_size)
