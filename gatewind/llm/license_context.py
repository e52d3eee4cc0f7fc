"""Check whether the text surrounding a license notice could change the license.

An exact template match is not sufficient: it may be followed by "for non-commercial use only" or by an extra clause.
The rest of the notice's sentence and any adjacent sentences that impose conditions therefore count as differences.
Only words that are known to be harmless may differ.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cached_property

_WORD = re.compile(r"[^\W_]+")

# Maps words that are equivalent in a notice to their canonical form.
SYNONYMS = {"licence": "license", "v": "version"} | dict.fromkeys(
    ["available", "distributed", "licenced", "published", "released"], "licensed"
)

# Optional words vary between copies of a license. Context words also name the licensed work or refer to the full text.
_OPTIONAL_WORDS = frozenset(
    "a an and copyright furnished hereby holder of or supplied terms the this".split()
)
_NEUTRAL_CONTEXT_WORDS = _OPTIONAL_WORDS | frozenset(
    """are article at code content data dataset details document documentation file files for image information is it
    later library license more open package page photo program project repository see site software source text these
    work""".split()
)

# A sentence imposes a condition if it contains both a restriction word and a license topic word.
_RESTRICTION_WORDS = frozenset(
    """additional applies apply cannot except excluded excluding forbidden limited may must neither never no non nor not
    only prohibited required requires restricted revoked shall solely unless""".split()
)
_LICENSE_TOPIC_WORDS = frozenset(
    """academic advertising clause code commercial commercially conditions copied copies derivative derivatives
    distribute educational evaluation files images license licensed military modified modify noncommercial permission
    personal purposes redistribute redistribution redistributions resale research restrictions sell software sold terms
    training use used work""".split()
)

# A warranty or liability disclaimer is not a condition unless it also contains one of _NON_DISCLAIMER_WORDS.
_DISCLAIMER_WORDS = frozenset(["liable", "warranties", "warranty"])
_NON_DISCLAIMER_WORDS = frozenset(
    "commercial commercially forbidden must noncommercial only prohibited used".split()
)

_SENTENCE_END = re.compile(r"[.!?]\S*\s|\n\W*\n")

# Spans that vary by licensor: URLs, copyright lines, and the copyright holder's name within a clause.
_FREE_TEXT = re.compile(
    r"https?://\S+|(?i:copyright|\(c\)|©)(?:[ ,&()©-]+(?:c\b|[\dA-Z]\w*))+|(?is:(?<=name of)\s.{1,80}?(?=nor\s+the))"
)


def tokenize_and_normalize(text: str) -> list[str]:
    """Split text into lowercase words and replace synonyms with their canonical form."""
    return [SYNONYMS.get(word, word) for word in map(str.lower, _WORD.findall(text))]


class TokenizedText:
    """A tokenized text with helpers for checking the context of a notice. Positions are word indices."""

    def __init__(self, text: str):
        self._text = text
        self.words = tokenize_and_normalize(text)

    @cached_property
    def spans(self) -> list[tuple[int, int]]:
        """The (start, end) character offsets of each word."""
        return [match.span() for match in _WORD.finditer(self._text)]

    @cached_property
    def _free_places(self) -> set[int]:
        word_ranges = (
            [bisect_left(self.spans, (offset,)) for offset in match.span()]
            for match in _FREE_TEXT.finditer(self._text)
        )
        return {
            position for start, end in word_ranges for position in range(start, end)
        }

    def is_harmless(self, position: int, is_inside_notice: bool) -> bool:
        """Return whether a non-template word, inside or next to the notice, leaves the license unchanged."""
        word = self.words[position]
        if word == "0":
            return position > 0 and self.words[position - 1].isdigit()
        if word in (_OPTIONAL_WORDS if is_inside_notice else _NEUTRAL_CONTEXT_WORDS):
            return True
        return (
            word not in _RESTRICTION_WORDS
            and word not in _NON_DISCLAIMER_WORDS
            and position in self._free_places
        )

    def qualifiers(
        self, boundary: int, step: int, notice_mask: Sequence[int]
    ) -> list[int]:
        """Return the sorted positions of qualifying words before or after a notice, stopping at any other notice.

        These cover the rest of its sentence and adjacent conditions, skipping disclaimers and list numbers.
        """
        sentences = self._sentences(boundary, step, notice_mask)
        positions = next(sentences)
        for sentence in sentences:
            words = {self.words[position] for position in sentence}
            if (
                words & _DISCLAIMER_WORDS
                and not words & _NON_DISCLAIMER_WORDS
                or all(map(str.isdigit, words))
            ):
                continue
            if not (words & _RESTRICTION_WORDS and words & _LICENSE_TOPIC_WORDS):
                break
            positions += sentence
        return sorted(positions)

    def _sentences(
        self, boundary: int, step: int, notice_mask: Sequence[int]
    ) -> Iterator[list[int]]:
        """Yield word positions by sentence, moving outward from ``boundary``, starting with the rest of its sentence."""
        sentence, position = [], boundary + step
        while 0 <= position < len(self.words) and not notice_mask[position]:
            if self._begins_sentence(max(position, position - step)):
                yield sentence
                sentence = []
            sentence.append(position)
            position += step
        yield sentence

    def _begins_sentence(self, position: int) -> bool:
        """Detect a sentence start. A capitalized new line also counts, except after a negation or in all-caps text."""
        (prev_start, prev_end), (start, end) = self.spans[position - 1 : position + 1]
        prev_word = self._text[prev_start:prev_end]
        gap = self._text[prev_end:start]
        word = self._text[start:end]
        is_all_caps = word.isupper() and (prev_word.isupper() or gap.startswith(","))
        is_new_line = (
            "\n" in gap
            and word[0].isupper()
            and not is_all_caps
            and prev_word.lower() not in ("never", "not")
        )
        return is_new_line or bool(_SENTENCE_END.search(gap))


def may_be_missing(word: str) -> bool:
    """Return whether a notice can omit this word and still match its template."""
    return word in _OPTIONAL_WORDS or word == "0"
