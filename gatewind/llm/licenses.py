"""Detect license notices using conditional compression.

The words around license keywords (``cues``) form candidate blocks. Each block is compressed once without a dictionary
and once with each template as a raw Zstandard dictionary; the bytes saved measure its similarity to that template. The
top-ranked templates are then aligned with the block word by word, because compression cannot detect that a single
"not", "NC" or version number changes the license. Qualifying text around the best match also counts as a difference.
Scanning takes a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer
from pyspark.sql.pandas.types import from_arrow_type

from gatewind.llm.license_context import (
    SYNONYMS,
    TokenizedText,
    may_be_missing,
    tokenize_and_normalize,
)
from gatewind.llm.license_templates import TEMPLATES, LicenseTemplate

# Keyword substrings. Every template must contain at least one.
LICENSE_KEYWORD_PATTERN = (
    "licen[cs]|copyright|reserved|permission|redistribut|unencumbered"
)

_MIN_SAVED_SHARE = 0.25
_MIN_MATCH_RATIO = 0.7
_MIN_NUMBERED_WORDS = 30

# Number of harmless word differences allowed regardless of template length, e.g. for "under the terms of the".
_ALWAYS_TOLERATED = 3

# On its own, this phrase only refers back to a license and does not identify one.
_GENERIC_LICENSE_WORDS = ["licensed", "under", "the", "license"]

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "confirmed": pa.bool_(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int32(),
            "missing_words": pa.string(),
            "added_words": pa.string(),
        }
    )
)


class LicenseNotice(NamedTuple):
    """A text span that resembles a license template, with the words that differ between them."""

    license: str
    confirmed: bool
    start: int
    end: int
    saved_bytes: int
    missing_words: str
    added_words: str


def license_notices(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    tolerance: float = 0.2,
) -> Column:
    """Return all notices in the full text as an ordered array of ``LicenseNotice`` structs, empty for null text."""
    prefilter_pattern = LicenseScanner(templates, cues, tolerance).any_cue

    @arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cues, tolerance)
        for texts in batches:
            has_keyword = pc.match_substring_regex(
                texts, prefilter_pattern, ignore_case=True
            ).to_pylist()
            results = (
                scanner.scan(text.as_py()) if is_candidate else []
                for text, is_candidate in zip(texts, has_keyword)
            )
            yield pa.array(
                [[notice._asdict() for notice in notices] for notices in results],
                _NOTICES_TYPE,
            )

    return scan_texts(text)


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per notice: doc_id plus the ``LicenseNotice`` fields. Documents with none get one row of nulls."""
    notices_df = documents.select(
        "doc_id", license_notices("text", templates).alias("notices")
    )
    return notices_df.select("doc_id", inline_outer("notices"))


def _build_compressor(dictionary: bytes = b"") -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=4096, min_match=4
    )
    raw_dict = (
        zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        if dictionary
        else None
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class LicenseScanner:
    """Finds the license notices in a single text.

    Case, punctuation and line breaks inside a notice are ignored. A notice is *confirmed* if all of its differences
    from the template are harmless, including those in the rest of its sentence and in adjacent conditions, and the
    number inside the notice is at most ``_ALWAYS_TOLERATED`` or ``tolerance`` times the template length, whichever is
    larger. A span that contains most of a template's words but fails this check is reported as unconfirmed for manual
    review. Ties between templates are broken by bytes saved, then by template order. When notices of equal length
    overlap, the earlier one is kept.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        cues: str = LICENSE_KEYWORD_PATTERN,
        tolerance: float = 0.2,
    ):
        self._cue = re.compile(cues)
        self._tolerance = tolerance
        self._licenses = [template.license for template in templates]
        self._wordings = [
            tokenize_and_normalize(template.text) for template in templates
        ]
        self._plain, self._primed = _build_compressor(), [
            _build_compressor(_encode_words(words)) for words in self._wordings
        ]
        self._own_savings = [
            self._savings(words)[template_idx]
            for template_idx, words in enumerate(self._wordings)
        ]
        self._reach = int(max(map(self._cue_distance, templates)) * (1 + tolerance)) + 1
        self._stride = int(max(map(len, self._wordings)) * (1 + tolerance)) + 1

    @property
    def any_cue(self) -> str:
        """A prefilter regex of the keywords and their synonyms. It matches every text that contains a notice."""
        synonyms = [
            word for word, canonical in SYNONYMS.items() if self._cue.search(canonical)
        ]
        return "|".join([self._cue.pattern, *synonyms])

    def _cue_places(self, words: Sequence[str]) -> list[int]:
        return [
            position for position, word in enumerate(words) if self._cue.search(word)
        ]

    def _cue_distance(self, template: LicenseTemplate) -> int:
        """Return the maximum distance, in words, from any template word to its nearest keyword."""
        words = tokenize_and_normalize(template.text)
        if not (keyword_positions := self._cue_places(words)):
            raise ValueError(
                f"a template of {template.license} has none of the cues {self._cue.pattern}"
            )
        return max(
            min(abs(position - keyword_pos) for keyword_pos in keyword_positions)
            for position in range(len(words))
        )

    def _savings(self, block: Sequence[str]) -> list[int]:
        baseline_size = len(self._plain.compress(data := _encode_words(block)))
        return [
            baseline_size - len(compressor.compress(data))
            for compressor in self._primed
        ]

    def rank(self, block: Sequence[str]) -> list[tuple[int, int]]:
        """Return (saved bytes, template index), best first, for templates reaching enough of their self-match savings."""
        savings = sorted(enumerate(self._savings(block)), key=lambda entry: -entry[1])
        return [
            (saved_bytes, idx)
            for idx, saved_bytes in savings
            if saved_bytes >= _MIN_SAVED_SHARE * self._own_savings[idx]
        ]

    def scan(self, text: str) -> list[LicenseNotice]:
        """Return the non-overlapping notices in a text, with ``start`` and ``end`` as character offsets."""
        tokenized = TokenizedText(text)
        candidates = [
            notice
            for block in self._blocks(tokenized.words)
            for notice in self._scan_block(tokenized, *block)
        ]
        notice_mask = bytearray(len(tokenized.words))
        notices = []
        for notice in sorted(
            candidates, key=lambda n: (not n.confirmed, n.start - n.end, n.start)
        ):
            if not any(notice_mask[notice.start : notice.end]):
                notice_mask[notice.start : notice.end] = [1] * (
                    notice.end - notice.start
                )
                notices.append(notice)
        return sorted(
            (
                _resolve_notice_context(notice, tokenized, notice_mask)
                for notice in notices
            ),
            key=lambda notice: notice.start,
        )

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield word ranges around keywords. Long ranges are split with overlap so each notice fits in one block."""
        spans = []
        for position in self._cue_places(words):
            if not spans or position - self._reach > spans[-1][1]:
                spans.append([max(position - self._reach, 0), 0])
            spans[-1][1] = min(position + self._reach + 1, len(words))
        for span_start, span_end in spans:
            for start in range(
                span_start, max(span_end - self._stride, span_start + 1), self._stride
            ):
                yield start, min(start + 2 * self._stride, span_end)

    def _scan_block(
        self, text: TokenizedText, first: int, end: int
    ) -> Iterator[LicenseNotice]:
        """Yield the best notice in a block, with word offsets, then recursively scan the text on either side."""
        if not self._cue_places(block := text.words[first:end]):
            return
        alignments = [
            self._align(text, first, end, template_idx, saved_bytes)
            for saved_bytes, template_idx in self.rank(block)
        ]
        if alignments := [alignment for alignment in alignments if alignment]:
            _, notice = max(
                alignments, key=lambda alignment: (alignment[1].confirmed, alignment[0])
            )
            yield notice
            yield from self._scan_block(text, first, notice.start)
            yield from self._scan_block(text, notice.end, end)

    def _align(
        self, text: TokenizedText, first: int, end: int, number: int, saved_bytes: int
    ) -> tuple[int, LicenseNotice] | None:
        """Align template ``number`` with a block. Return (matches - differences, notice), or None if too few match."""
        template_words = self._wordings[number]
        matches = [
            (template_pos, first + block_pos)
            for template_pos, block_pos in _find_densest_match(
                template_words, text.words[first:end]
            )
        ]
        if len(matches) < _MIN_MATCH_RATIO * len(template_words):
            return None
        (template_positions, text_positions), start, stop = (
            map(set, zip(*matches)),
            matches[0][1],
            matches[-1][1] + 1,
        )
        if text.words[start:stop] == _GENERIC_LICENSE_WORDS:
            return None
        missing = [
            word
            for position, word in enumerate(template_words)
            if position not in template_positions
        ]
        added = {
            position: text.words[position]
            for position in range(start, stop)
            if position not in text_positions
        }
        # Allow clause numbering if the template is long and has no version number.
        allow_numbering = len(template_words) >= _MIN_NUMBERED_WORDS and not any(
            map(str.isdigit, template_words)
        )
        is_harmless = (
            text.is_harmless(position, True) or allow_numbering and word.isdigit()
            for position, word in added.items()
        )
        num_differences = len(missing) + len(added)
        within_tolerance = num_differences <= max(
            self._tolerance * len(template_words), _ALWAYS_TOLERATED
        )
        confirmed = (
            within_tolerance and all(map(may_be_missing, missing)) and all(is_harmless)
        )
        diff_fields = " ".join(missing), " ".join(added.values())
        return len(matches) - num_differences, LicenseNotice(
            self._licenses[number], confirmed, start, stop, saved_bytes, *diff_fields
        )


def _resolve_notice_context(
    notice: LicenseNotice, text: TokenizedText, notice_mask: Sequence[int]
) -> LicenseNotice:
    """Add surrounding qualifiers to a notice's differences, recheck ``confirmed`` and convert to character offsets."""
    before = text.qualifiers(notice.start, -1, notice_mask)
    after = text.qualifiers(notice.end - 1, 1, notice_mask)
    added = [
        *(text.words[i] for i in before),
        *notice.added_words.split(),
        *(text.words[i] for i in after),
    ]
    return notice._replace(
        confirmed=notice.confirmed
        and all(text.is_harmless(position, False) for position in before + after),
        start=text.spans[notice.start][0],
        end=text.spans[notice.end - 1][1],
        added_words=" ".join(added),
    )


def _find_densest_match(
    template_words: Sequence[str], block: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (template, block) positions of matching words, excluding outliers far from the main match."""
    best_chain = []
    chain = []
    score = 0.0
    best_score = 0.0
    for template_pos, block_pos, size in SequenceMatcher(
        None, template_words, block, autojunk=False
    ).get_matching_blocks():
        score -= (block_pos - chain[-1][1] - 1) / 2 if chain else 0
        if score <= 0:
            chain, score = [], 0.0
        chain = [
            *chain,
            *((template_pos + offset, block_pos + offset) for offset in range(size)),
        ]
        score = score + size
        if score > best_score:
            best_chain, best_score = chain, score
    return best_chain
