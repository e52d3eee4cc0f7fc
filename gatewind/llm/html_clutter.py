"""Detect boilerplate in web pages: menus, headers, footers, sidebars, notices, adverts, forms and comments.

An element is boilerplate if its tag, role or attribute keywords indicate so, if it falls under a comment heading such
as "3 replies", if it is a reply nested in another article, or if it is hidden. Keywords that only describe a topic,
the layout around the article or syntax highlighting are ignored, as is a form that wraps the whole page.
"""

import re
from collections.abc import Collection
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from gatewind.llm.html_blocks import HEADINGS, Element, Page

# Tags, ARIA roles and attribute keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)

# Boilerplate keywords that may also name a layout wrapper, and generic words that accompany keywords in widget titles.
_LAYOUT_WORDS = frozenset(
    "footer header menu nav navbar navigation sidebar toolbar topbar".split()
)
_WIDGET_TITLE_WORDS = frozenset(
    """a add and article articles content join latest leave links main media our page policy post posts reader readers
    recent settings site stories the this to us user your""".split()
)

# Words used in comment section headings, in English, French, German and Spanish.
_COMMENT_SECTION_WORDS = frozenset(
    "comment comments replies reply responses commentaires kommentare comentarios".split()
)

# Tags and keywords that mark a content container, and prefixes of classes that only describe a state or topic.
CONTENT_TAGS = ("article", "main")
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())

# Common CSS classes that hide an element, and responsive classes that show it again on wide screens.
_HIDDEN_CLASSES = frozenset(
    "d-none headerlink hidden screen-reader-text skip-link sr-only visually-hidden".split()
)
_RESPONSIVE_DISPLAY_CLASS = re.compile(
    r"\b(?:sm|md|lg|xl)[:-](?:block|flex|grid|inline|table)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TITLE_WORD = re.compile(r"\d++\.[\d.]*+|[^\W_]+")

# Longer headings are assumed to be neither slugified into an id nor used as a widget title.
_MAX_TITLE_WORDS = 20

# Minimum characters of prose in an article, and minimum fraction of the page's text in a page-wrapping form.
_ARTICLE_CHARS, _PAGE_SHARE = 100, 0.9


class _Heading(NamedTuple):
    """A heading's lower-cased words and tag. Tags sort by heading level, h1 first."""

    words: tuple[str, ...] = ()
    tag: str = ""


def find_boilerplate(page: Page) -> list[bool]:
    """Return a flag per element indicating whether it is boilerplate or nested inside boilerplate."""
    return _BoilerplateClassifier(page).verdicts()


def has_content_hint(element: Element) -> bool:
    """Return whether an element's tag, role or attribute keywords mark it as content, such as an article or post."""
    has_content_tag_or_role = (
        element.tag in CONTENT_TAGS or element.attributes.get("role") in CONTENT_TAGS
    )
    return has_content_tag_or_role or not _CONTENT_WORDS.isdisjoint(
        _extract_attribute_words(element)
    )


class _BoilerplateClassifier:
    """Classify a page's elements using subtree statistics: the amount of non-link text and counts of selected tags."""

    def __init__(self, page: Page):
        self._page = page
        self._elements = page.elements
        self._titles = _titles(page)
        non_link_texts = [
            text
            for text in page.texts
            if not text.is_link and not text.content.isspace()
        ]
        self._chars = page.summed(
            (text.element, len(text.content.strip())) for text in non_link_texts
        )
        block_elements = [
            page.blocks[block] for block in {text.block for text in non_link_texts}
        ]
        self._paragraphs = page.summed(
            (index, self._elements[index].tag not in HEADINGS)
            for index in block_elements
        )
        self._cores, self._articles, self._forms = map(
            self._counted, [("h1", "main"), ("article",), ("form",)]
        )
        self._words = [
            _extract_attribute_words(element, title.words)
            for element, title in zip(self._elements, self._titles)
        ]
        self._columns = self._columns_beside_content()

    def _counted(self, tags: Collection[str]) -> list[int]:
        return self._page.summed(
            (index, 1)
            for index, element in enumerate(self._elements)
            if element.tag in tags
        )

    def _columns_beside_content(self) -> dict[int, set[str]]:
        """Map each element with an unambiguous content child to the layout keywords of its other children."""
        element_words = [
            (element, words)
            for element, words in zip(self._elements, self._words)
            if words
        ]
        layout_words_by_parent = {
            element.parent: set()
            for element, words in element_words
            if words <= _CONTENT_WORDS
        }
        for element, words in element_words:
            if element.parent in layout_words_by_parent and words <= _LAYOUT_WORDS:
                layout_words_by_parent[element.parent] |= words
        return layout_words_by_parent

    def verdicts(self) -> list[bool]:
        """Classify elements in document order, tracking the latest headline and the amount of prose since it."""
        is_boilerplate, is_in_code, is_in_content, is_in_article = (
            [False] * len(self._elements) for _ in range(4)
        )
        open_threads: dict[int, str] = {}
        headline, prose_chars = (), 0
        for index, element in enumerate(self._elements[1:], start=1):
            parent = element.parent
            title = self._titles[index]
            is_in_code[index] = is_in_code[parent] or element.tag in ("code", "pre")
            is_in_content[index] = is_in_content[parent] or element.tag in CONTENT_TAGS
            is_in_article[index] = is_in_article[parent] or element.tag == "article"
            # A comment thread without its own container extends to the next heading of the same or a higher level.
            if parent in open_threads and (
                title.tag and title.tag <= open_threads[parent] or self._cores[index]
            ):
                del open_threads[parent]
            if is_boilerplate[parent] or parent in open_threads:
                is_boilerplate[index] = True
            elif self._announces_thread(index, headline):
                is_boilerplate[index] = True
                if (
                    prose_chars >= _ARTICLE_CHARS
                    and self._chars[index]
                    and not self._paragraphs[index]
                ):
                    open_threads[parent] = title.tag
            elif self._is_marked(
                index, is_in_code[index], is_in_content[index]
            ) or _is_hidden(element):
                is_boilerplate[index] = True
            elif element.tag == "article":
                is_boilerplate[index] = (
                    is_in_article[parent]
                    and prose_chars >= _ARTICLE_CHARS
                    and title.tag not in HEADINGS[:3]
                )
            elif element.tag == "h1":
                headline, prose_chars = title.words, 0
            elif element.tag == "p":
                prose_chars += self._chars[index]
        return is_boilerplate

    def _announces_thread(self, index: int, headline: tuple[str, ...]) -> bool:
        """Return whether an element starts a comment thread.

        A regular section can also be titled "Comments", so a thread must show a post count or contain posts or a form.
        A title that starts with a count and ends with the page headline, as in "2 thoughts on My day", also qualifies.
        """
        if not (title := self._titles[index].words) or self._cores[index]:
            return False
        if (
            headline
            and title[3:] == headline
            and title[0].isdigit()
            and title[1] in (*_COMMENT_SECTION_WORDS, "thoughts")
        ):
            return True
        has_count = len(title) > 1 and (title[0].isdigit() or title[-1].isdigit())
        has_posts_or_form = self._articles[index] + self._forms[index] > 0
        return (
            not _COMMENT_SECTION_WORDS.isdisjoint(title)
            and not _is_topical_title(title)
            and (has_count or has_posts_or_form)
        )

    def _is_marked(self, index: int, is_in_code: bool, is_in_content: bool) -> bool:
        """Return whether an element has boilerplate markers, exempting wrappers of the headline and most of the text."""
        element = self._elements[index]
        words = self._words[index]
        char_count = self._chars[index]
        has_most_text = self._paragraphs[index] > 1 and 2 * char_count > self._chars[0]
        contains_only_article = (
            has_most_text and self._articles[index] == self._articles[0] == 1
        )
        if has_most_text and self._cores[index]:
            return False
        if (
            element.tag == "form"
            and not contains_only_article
            and not self._wraps_page(index)
        ):
            return True
        if (
            is_in_code
            and element.tag == "span"
            or self._cores[index]
            and element.tag in CONTENT_TAGS
        ):
            words = set()
        elif has_most_text:
            words = words - (
                _LAYOUT_WORDS
                if contains_only_article
                else self._columns.get(index, set())
            )
        return _looks_like_boilerplate(element, words, is_in_content)

    def _wraps_page(self, index: int) -> bool:
        """Return whether an element contains nearly all of the page's text, and enough for an article.

        The minimum length is higher if the element contains no ``h1`` or ``main``.
        """
        min_chars = max(
            _ARTICLE_CHARS * (1 if self._cores[index] else 3),
            _PAGE_SHARE * self._chars[0],
        )
        return self._chars[index] >= min_chars and self._cores[index] == self._cores[0]


def _titles(page: Page) -> list[_Heading]:
    """Return the title of each heading and of each element that starts with one. Long headings keep only their tag."""
    titles = [_Heading()] * len(page.elements)
    visited = set()
    for block, texts in groupby(
        (text for text in page.texts if not text.content.isspace()), attrgetter("block")
    ):
        index, title = page.blocks[block], _Heading()
        if (tag := page.elements[index].tag) in HEADINGS:
            words = tuple(
                _TITLE_WORD.findall(" ".join(text.content for text in texts).lower())
            )
            title = _Heading(words if len(words) <= _MAX_TITLE_WORDS else (), tag)
        while index not in visited:
            visited.add(index)
            titles[index], index = title, page.elements[index].parent
    return titles


def _is_topical_title(title: Collection[str]) -> bool:
    """Return whether a title names a topic ("Related work") rather than a generic widget ("Related posts")."""
    return not all(
        map(
            str.isdigit,
            set(title)
            - _BOILERPLATE_WORDS
            - _WIDGET_TITLE_WORDS
            - _COMMENT_SECTION_WORDS,
        )
    )


def _extract_attribute_words(element: Element, title: tuple[str, ...] = ()) -> set[str]:
    """Extract keywords from the class, id and itemprop attributes, and from a non-topical aria-label.

    An id that is a slug of the element's topical title is only a link target, so it is ignored.
    """
    if not (attributes := element.attributes):
        return set()
    element_id = attributes.get("id", "")
    label_words = _TITLE_WORD.findall(attributes.get("aria-label", "").lower())
    is_link_target = (
        title
        and tuple(_TITLE_WORD.findall(element_id.lower())) == title
        and _is_topical_title(title)
    )
    names = f"{attributes.get('class', '')} {attributes.get('itemprop', '')} {'' if is_link_target else element_id}".split()
    tokenized_names = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    ]
    if label_words and element.tag != "a" and not _is_topical_title(label_words):
        tokenized_names.append(label_words)
    return {
        word
        for words in tokenized_names
        if words and words[0] not in _MODIFIER_WORDS
        for word in words
    }


def _looks_like_boilerplate(
    element: Element, words: set[str], is_in_content: bool
) -> bool:
    """Check the tag, attributes and keywords for boilerplate markers. Page headers count, but article headers do not."""
    attributes = element.attributes
    is_header = element.tag == "header" or "header" in words
    if is_header and not is_in_content and _CONTENT_WORDS.isdisjoint(words - {"main"}):
        return True
    if (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "data-ad-slot" in attributes
    ):
        return True
    return attributes.get("aria-hidden") == "true" or not _BOILERPLATE_WORDS.isdisjoint(
        words
    )


def _is_hidden(element: Element) -> bool:
    if not (attributes := element.attributes):
        return False
    classes = attributes.get("class", "")
    is_hidden_by_class = not _HIDDEN_CLASSES.isdisjoint(
        classes.split()
    ) and not _RESPONSIVE_DISPLAY_CLASS.search(classes)
    return (
        is_hidden_by_class
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
