"""Extract the main text of web pages by scoring their DOM trees.

1. Drop the boilerplate that ``html_clutter`` detects: menus, headers, footers, sidebars, notices, ads, forms and
   comments.
2. Score each remaining paragraph by its length and comma count, and propagate the score to its ancestors: in full to
   the parent, half to the grandparent, and less further up. Thread posts and teasers, detected by their structure,
   are down-weighted.
3. Discount each container's score by its link density.
4. Keep the highest-scoring container, plus any siblings that score close to it or look like prose. An article keeps
   its headline, its lead and all its sections, however short.

Pages are processed independently, so extraction is a single pass with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from gatewind.llm.html_blocks import HEADINGS, Page, parse_html
from gatewind.llm.html_clutter import CONTENT_TAGS, find_boilerplate, has_content_hint

# These elements are paragraphs or groups of paragraphs, so they are never candidate containers.
_PROSE_TAGS = frozenset(
    [
        *HEADINGS,
        *"blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split(),
    ]
)

# Ad placeholder labels in English, French, German and Spanish.
_ADVERT_LABELS = frozenset(
    "advertisement sponsored publicité anzeige werbung publicidad".split()
)

_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Limits for detecting a post: maximum length of its opening byline (author or date), and maximum number of blocks.
_BYLINE_CHARS, _POST_BLOCKS = 50, 5


@dataclass(frozen=True)
class ScoringConfig:
    """Weights and thresholds for content scoring.

    A paragraph scores one point, plus one per comma, plus one per ``chars_per_point`` characters up to
    ``max_length_points``. The score is prorated if the paragraph is shorter than ``full_chars`` or contains links, and
    multiplied by ``post_share`` inside a thread post. A container's score is multiplied by ``content_factor`` if it
    has a content hint or holds both a headline and paragraphs. A sibling counts as close to the best container if it
    reaches both ``sibling_share`` of the best score and ``min_sibling_score``. Text whose link density exceeds
    ``max_link_density`` is treated as navigation.
    """

    chars_per_point: int = 100
    max_length_points: int = 3
    full_chars: int = 25
    post_share: float = 0.05
    content_factor: float = 2.0
    sibling_share: float = 0.2
    min_sibling_score: float = 10.0
    max_link_density: float = 0.5


def extract_main_text(
    pages: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Add or replace the ``text`` column with the main text of the full page in ``html``.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks are joined in
    document order with a blank line. A null, empty or boilerplate-only page yields an empty string. Ties between
    containers go to the first one. All rows are preserved, including duplicates, and empty input gives empty output.
    """
    return pages.withColumn("text", main_text("html", config))


def main_text(html: Column | str, config: ScoringConfig = ScoringConfig()) -> Column:
    """Return the column expression that ``extract_main_text`` uses to compute the text."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            "\n\n".join(extract_main_blocks(page.as_py() or "", config))
            for page in pages
        )
        return pa.array(texts, pa.string(), size=len(pages))

    return extract(html)


def extract_main_blocks(
    html: str, config: ScoringConfig = ScoringConfig()
) -> list[str]:
    """Return the main text of a single page as a list of blocks."""
    tree = ScoredTree(parse_html(html.removeprefix("\ufeff")), config)
    is_kept = tree.kept_elements()
    return [block.text for block in tree.blocks if is_kept[block.element]]


class _Block(NamedTuple):
    text: str
    element: int
    link_chars: int


class ScoredTree:
    """A page's non-boilerplate ``blocks`` and the content ``scores`` of its elements."""

    def __init__(self, page: Page, config: ScoringConfig = ScoringConfig()):
        self._page = page
        self._elements = page.elements
        self._scoring = config
        self.blocks = list(_blocks(page, find_boilerplate(page)))
        self._sizes = page.summed((block.element, 1) for block in self.blocks)
        self._chars = page.summed(
            (block.element, len(block.text)) for block in self.blocks
        )
        self._link_chars = page.summed(
            (block.element, block.link_chars) for block in self.blocks
        )
        self._openings = self._find_openings()
        self._containers = [0] * len(self._elements)
        for idx, element in enumerate(self._elements):
            self._containers[idx] = (
                self._containers[element.parent] if element.tag in _PROSE_TAGS else idx
            )
        self.scores = self._score()

    def _score(self) -> list[float]:
        scores = [0.0] * len(self._elements)
        is_in_post = self._find_posts()
        for block in self.blocks:
            points = self._points(block) * (
                self._scoring.post_share if is_in_post[block.element] else 1
            )
            for weight, container in zip(
                _ANCESTOR_WEIGHTS, self._containers_around(block.element)
            ):
                scores[container] += weight * points
        h1_containers, p_containers = (
            {
                self._containers[block.element]
                for block in self.blocks
                if self._elements[block.element].tag == tag
            }
            for tag in ("h1", "p")
        )
        for idx, element in enumerate(self._elements):
            if scores[idx]:
                is_content = (
                    idx
                    and idx in h1_containers
                    and idx in p_containers
                    or has_content_hint(element)
                )
                scores[idx] *= (self._scoring.content_factor if is_content else 1) * (
                    1 - self._link_density(idx)
                )
        return scores

    def kept_elements(self) -> list[bool]:
        """Return a mask of the elements in the best container or a retained sibling, excluding link lists."""
        best_idx = max(range(len(self.scores)), key=self.scores.__getitem__)
        is_kept = [False] * len(self._elements)
        if not self.scores[best_idx]:
            return is_kept
        main_idx, is_semantic = self._whole_article(best_idx)
        intro_range = self._introduction(main_idx)
        for idx, element in enumerate(self._elements):
            if idx == main_idx:
                is_kept[idx] = True
            elif main_idx and idx and element.parent == self._elements[main_idx].parent:
                is_kept[idx] = self._sizes[idx] > 0 and (
                    self._openings[idx] in intro_range
                    and not self._is_link_list(idx)
                    or self._belongs_beside(
                        idx, main_idx, self.scores[best_idx], is_semantic
                    )
                )
            else:
                is_kept[idx] = is_kept[element.parent] and not self._is_link_list(idx)
        return is_kept

    def _points(self, block: _Block) -> float:
        num_chars = len(block.text)
        num_commas = sum(map(block.text.count, _COMMAS))
        length_points = min(
            num_chars // self._scoring.chars_per_point, self._scoring.max_length_points
        )
        return (
            (1 + num_commas + length_points)
            * (num_chars - block.link_chars)
            / max(num_chars, self._scoring.full_chars)
        )

    def _link_density(self, idx: int) -> float:
        return self._link_chars[idx] / (self._chars[idx] or 1)

    def _find_openings(self) -> dict[int, int]:
        """Map each element that contains text to the index of its first block."""
        first_blocks = {}
        for block_idx, block in enumerate(self.blocks):
            idx = block.element
            while idx not in first_blocks:
                first_blocks[idx], idx = block_idx, self._elements[idx].parent
        return first_blocks

    def _heading(self, idx: int) -> str | None:
        """Return the tag of the element's first block if it is a heading, otherwise None."""
        tag = self._elements[self.blocks[self._openings[idx]].element].tag
        return tag if tag in HEADINGS else None

    def _kind(self, idx: int) -> tuple[str, str | None]:
        return self._elements[idx].tag, self._elements[idx].attributes.get("class")

    def _containers_around(self, idx: int) -> Iterator[int]:
        while idx := self._containers[idx]:
            yield idx
            idx = self._elements[idx].parent
        yield 0

    def _find_posts(self) -> list[bool]:
        """Return a mask of the elements in posts: small, similar siblings that start with a byline or a link."""
        signatures = {}
        for idx, element in enumerate(self._elements):
            if (
                element.tag in ("article", "div")
                and 1 < self._sizes[idx] <= _POST_BLOCKS
            ):
                first_block = self.blocks[self._openings[idx]]
                is_byline = (
                    len(first_block.text) <= _BYLINE_CHARS
                    and self._heading(idx) not in HEADINGS[:3]
                )
                if is_byline or first_block.link_chars == len(first_block.text):
                    signatures[idx] = element.parent, self._kind(idx)
        signature_counts = Counter(signatures.values())
        is_in_post = [False] * len(self._elements)
        for idx, element in enumerate(self._elements):
            is_in_post[idx] = (
                is_in_post[element.parent] or signature_counts[signatures.get(idx)] > 1
            )
        return is_in_post

    def _whole_article(self, best_idx: int) -> tuple[int, bool]:
        """Expand the best container to its enclosing article.

        Return the element's index and whether a semantic tag marks it as an article or the page's main content.
        """
        containers = self._containers_around(best_idx)
        main_idx = next(
            (idx for idx in containers if self._elements[idx].tag == "article"),
            best_idx,
        )
        is_semantic = self._elements[main_idx].tag in CONTENT_TAGS
        while main_idx and self._completes(
            parent := self._elements[main_idx].parent, main_idx, is_semantic
        ):
            main_idx = parent
            is_semantic = is_semantic or self._elements[parent].tag in CONTENT_TAGS
        return main_idx, is_semantic

    def _completes(self, parent: int, child: int, is_semantic: bool) -> bool:
        """Check whether the parent adds no text, adds only the child's missing heading, or is its enclosing section."""
        if not (extra_blocks := self._sizes[parent] - self._sizes[child]):
            return True
        if not parent or not (parent_heading := self._heading(parent)):
            return False
        if not (child_heading := self._heading(child)):
            return extra_blocks == 1
        return (
            not is_semantic
            and parent_heading < child_heading
            and self._are_sections(parent, child)
        )

    def _are_sections(self, idx: int, other_idx: int) -> bool:
        (tag, css_class), (other_tag, other_class) = self._kind(idx), self._kind(
            other_idx
        )
        return tag == other_tag and (
            tag == "section" or css_class is not None and css_class == other_class
        )

    def _introduction(self, main_idx: int) -> range:
        """Return the block range from headline to body, if the parent has a content hint and starts with the h1."""
        parent = self._elements[main_idx].parent
        has_intro = self._heading(parent) == "h1" != self._heading(
            main_idx
        ) and has_content_hint(self._elements[parent])
        return (
            range(self._openings[parent], self._openings[main_idx])
            if has_intro
            else range(0)
        )

    def _belongs_beside(
        self, idx: int, main_idx: int, best_score: float, is_semantic: bool
    ) -> bool:
        """Check whether to keep a sibling of the main container.

        A semantically tagged container accepts only its headline and similar articles. Other containers also accept
        sections and prose.
        """
        element = self._elements[idx]
        main_element = self._elements[main_idx]
        if self._link_density(idx) > self._scoring.max_link_density / 2:
            return False
        if element.tag in (*HEADINGS, "header", "hgroup"):
            return idx < main_idx or not is_semantic
        threshold = max(
            self._scoring.sibling_share * best_score, self._scoring.min_sibling_score
        )
        meets_threshold = self.scores[idx] >= threshold
        is_same_kind = self._kind(idx) == self._kind(main_idx)
        if is_semantic:
            return main_element.tag == "article" and is_same_kind and meets_threshold
        if (
            meets_threshold
            or element.tag in _PROSE_TAGS
            or is_same_kind
            and "class" in main_element.attributes
        ):
            return True
        same_heading_level = (heading := self._heading(idx)) not in (
            None,
            "h1",
        ) and heading == self._heading(main_idx)
        return same_heading_level and self._are_sections(idx, main_idx)

    def _is_link_list(self, idx: int) -> bool:
        """Check whether an element is a link list. A single h1, h2 or sentence with unlinked text does not count."""
        is_group = self._elements[idx].tag in ("div", "ol", "section", "table", "ul")
        if not is_group or self._link_density(idx) <= self._scoring.max_link_density:
            return False
        first_block = self.blocks[self._openings[idx]]
        is_sentence = (
            first_block.text.endswith(".")
            and first_block.link_chars < len(first_block.text) - 1
        )
        return (
            self._sizes[idx] > 1
            or not is_sentence
            and self._heading(idx) not in HEADINGS[:2]
        )


def _blocks(page: Page, is_boilerplate: list[bool]) -> Iterator[_Block]:
    for block, texts in groupby(page.texts, attrgetter("block")):
        content_texts, element = [
            text for text in texts if not is_boilerplate[text.element]
        ], page.blocks[block]
        block_text = " ".join("".join(text.content for text in content_texts).split())
        if block_text and not (
            page.elements[element].tag == "div" and block_text.lower() in _ADVERT_LABELS
        ):
            non_link_text = " ".join(
                "".join(
                    text.content for text in content_texts if not text.is_link
                ).split()
            )
            yield _Block(block_text, element, len(block_text) - len(non_link_text))
