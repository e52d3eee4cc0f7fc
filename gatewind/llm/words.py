"""Text tokenization, as column expressions and as vectorized operations on chunks of texts inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from gatewind.llm.arrays import expand_run_lengths, hash_slices, is_run_start

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's per-word arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_IS_LETTER = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(or_empty(text), lit(WORD_PATTERN)).cast("long")


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into consecutive chunks, each exceeding ``max_bytes`` by at most one text."""
    return chunk_by_size(pc.binary_length(texts), max_bytes)


def chunk_by_size(lengths: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return the same slices as ``chunk_texts``, given only the byte length of each text."""
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64)
    chunk_starts = np.flatnonzero(
        is_run_start((np.cumsum(sizes) - sizes) // max_bytes)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(sizes)])


@dataclass(frozen=True)
class Words:
    """A tokenized chunk of texts, with words indexed consecutively across the chunk.

    ``data`` holds the UTF-8 texts, each followed by a space. Text ``i`` starts at byte ``text_starts[i]`` and contains
    words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive). ``starts`` and ``ends`` are the byte offsets of the words.
    """

    data: bytes
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing."""
        return cls._split(texts, _IS_NOT_SPACE)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words, for matching that ignores case and punctuation."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
            ),
            _IS_ALPHANUMERIC,
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of ASCII letters and non-ASCII characters, lowercasing only A to Z."""
        return cls._split(pc.ascii_lower(texts), _IS_LETTER)

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        data = b" ".join([*encoded, b""])
        offsets = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_byte_table), bool), prepend=False)
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return cls(
            data,
            text_starts,
            np.searchsorted(offsets[::2], text_starts),
            offsets[::2],
            offsets[1::2],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        words_and_separators = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the starting word position in that text for each n-gram of ``length`` words."""
        return expand_run_lengths(np.maximum(self.counts - length + 1, 0))
