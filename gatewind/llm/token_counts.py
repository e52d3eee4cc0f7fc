"""Token counting for byte-level BPE tokenizers, without materializing the tokens.

Text is pre-tokenized into pieces with the tokenizer's pattern. Each piece starts as a linked list of one symbol per
byte, and the lowest-ranked adjacent pair is popped from a heap and merged until no merges apply. The token count is
the number of bytes minus the number of merges. Counts are cached per piece, since most pieces are common words.
Counting is a single pass with no shuffle.
"""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gatewind.llm.tasks import broadcast
from gatewind.llm.words import or_empty

# Matches, in order: contractions; letters, numbers or other symbols with an optional leading space; whitespace.
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Bytes that represent themselves in a vocabulary file. The rest are mapped to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MAX_BMP_CHAR = chr(0xFFFF)
_PIECE_CACHE_SIZE = 1_000_000
_MAX_CACHED_PIECE_LENGTH = 32


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def count_tokens(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a byte-level BPE ``tokenizer.json`` (0 for null).

    No special tokens are added, and any that appear in the text count as one token each. Only the driver reads the file.
    """
    counter = broadcast(documents_df.sparkSession, load_counter(tokenizer_file))

    @arrow_udf("long")
    def count_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [counter.value.count(text.as_py()) for text in texts], pa.int64()
        )

    return documents_df.withColumn("n_tokens", count_texts(or_empty("text")))


def count_bpe_tokens(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Return the number of symbols left after applying all BPE merges. Ties go to the leftmost pair."""
    num_bytes = len(piece)
    # The trailing None is the sentinel for both ends of the list, and removed symbols become None. Neither can merge.
    symbols = [*(piece[i : i + 1] for i in range(num_bytes)), None]
    next_indices = list(range(1, num_bytes + 2))
    prev_indices = list(range(-1, num_bytes))
    num_merges = 0
    heap = [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] + symbols[right]
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        symbols[left], symbols[right], next_indices[left], prev_indices[next_index] = (
            merged,
            None,
            next_index,
            left,
        )
        num_merges += 1
        if (rank := ranks.get((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := ranks.get((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return num_bytes - num_merges


class _PieceLengthCache(dict):
    """A bounded cache of token counts per piece, populated on demand and cleared when full."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> int:
        num_tokens = count_bpe_tokens(piece.encode(), self.ranks)
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = num_tokens
        return num_tokens


@dataclass(frozen=True)
class TokenCounter:
    """Counts the tokens in individual texts.

    Regex character classes within the Basic Multilingual Plane (BMP) use a bitmap, so BMP-only texts get a faster pattern.
    """

    lengths: _PieceLengthCache
    special_tokens: re.Pattern
    basic_pieces: re.Pattern
    all_pieces: re.Pattern

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        pretokenize = (self.basic_pieces if is_bmp else self.all_pieces).findall
        parts = self.special_tokens.split(text)
        return (
            sum(sum(map(self.lengths.__getitem__, pretokenize(part))) for part in parts)
            + len(parts)
            - 1
        )


def load_counter(path: str) -> TokenCounter:
    """Read a ``tokenizer.json``. Any kind but plain byte-level BPE is refused rather than miscounted."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        model.get(name) for name in ("dropout", "end_of_word_suffix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        spec["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    if (model.get("type", "BPE"), pretokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ) or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    byte_pairs = (
        tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair)
        for pair in pairs
    )
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return TokenCounter(
        _PieceLengthCache({pair: rank for rank, pair in enumerate(byte_pairs)}),
        re.compile("|".join(map(re.escape, special_tokens)) or "(?!)"),
        _compile_pretokenizer_pattern(_MAX_BMP_CHAR),
        _compile_pretokenizer_pattern(chr(sys.maxunicode)),
    )


def _compile_pretokenizer_pattern(max_char: str) -> re.Pattern:
    """Compile the pre-tokenizer pattern for texts with no character above ``max_char``."""
    classes = {
        name: "".join(
            f"{re.escape(low)}-{re.escape(min(high, max_char))}"
            for low, high in ranges
            if low <= max_char
        )
        for name, ranges in _build_character_classes().items()
    }
    return re.compile(_PRETOKENIZER_PATTERN.format(**classes))


@cache
def _build_character_classes() -> dict[str, list[tuple[str, str]]]:
    """Return the letter, number and whitespace character ranges used by the tokenizers library.

    Python's own tables follow different Unicode versions and would split recently added characters differently.
    """
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    classes = {}
    for name, pattern in {"L": r"\P{L}+", "N": r"\P{N}+", "S": r"\S+"}.items():
        delimited = tokenizers.normalizers.Replace(
            tokenizers.Regex(pattern), "\0"
        ).normalize_str(characters)
        classes[name] = [(run[0], run[-1]) for run in delimited.split("\0") if run]
    return classes
