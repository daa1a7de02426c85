"""Parse a web page into a flat list of text blocks with numeric features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, dropwhile
from operator import attrgetter
from typing import NamedTuple

# Block tags delimit text blocks, void tags have no end tag, and skipped tags contribute no text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Any other end tag, such as a misplaced </b>, leaves nested block elements open.
_BLOCK_ENDING_TAGS = _BLOCK_TAGS | _SKIPPED_TAGS | {"a"}
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Opening one of these tags implicitly closes an open element from the same group.
_SIBLING_TAGS = {
    tag: group for group in ({"li"}, {"dd", "dt"}, {"td", "th"}) for tag in group
}

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses search
    share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar
    widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python's int() rejects thousands of digits, and eight already exceed the maximum code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NO_MARK, _CONTENT_MARK, _ARTICLE_MARK = 0, 1, 2
_LEAD_WORDS, _LEAD_WEIGHT = 15, 3


class BlockFeatures(NamedTuple):
    """Classifier features for a text block.

    Link density is the fraction of a block's characters inside links. ``heading`` is 2 for a title
    and 1 for other headings. ``in_furniture`` is 1 inside a boilerplate element. ``marked`` is 2
    inside the page's article element, 1 inside a container marked as content, -1 outside on a page
    that has either, and 0 on a page with neither. ``in_body`` is 1 inside the container whose own
    paragraphs have the most words, -1 outside it, and 0 if that container spans the whole page.
    """

    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    heading: float
    in_furniture: float
    marked: float
    in_body: float


def text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return the visible text and features of each block on a page.

    Character references are decoded and whitespace is collapsed.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    blocks = parser.blocks
    boilerplate_flags = _flag_boilerplate(blocks)
    word_counts = [
        0 if skip else block.plain_words
        for block, skip in zip(blocks, boilerplate_flags)
    ]
    marker_scores = _score_content_markers(blocks, word_counts)
    content_word_counts = [
        n_words if score >= 0 else 0
        for n_words, score in zip(word_counts, marker_scores)
    ]
    body_indices = _find_body_blocks(blocks, content_word_counts, by_style=False)
    if len(body_indices) == len(blocks):
        body_indices = _find_body_blocks(blocks, content_word_counts, by_style=True)
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            block.text,
            BlockFeatures(
                *padded_stats[i + 1],
                *padded_stats[i],
                *padded_stats[i + 2],
                heading=(block.element.tag in _HEADING_TAGS) + block.is_title,
                in_furniture=float(boilerplate_flags[i]),
                marked=marker_scores[i],
                in_body=(
                    0
                    if len(body_indices) == len(blocks)
                    else 1 if i in body_indices else -1
                ),
            ),
        )
        for i, block in enumerate(blocks)
    ]


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and its inherited state, spanning block indices ``[first, end)``."""

    tag: str
    first: int = 0
    end: int = 0
    classes: str | None = None
    container: _Element | None = field(default=None, repr=False)
    furniture: _Element | None = field(default=None, repr=False)
    mark: int = _NO_MARK
    is_link: bool = False
    is_unshown: bool = False

    @property
    def block(self) -> _Element:
        return self if self.tag in _BLOCK_TAGS else self.container


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element
    furniture: _Element | None

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def is_title(self) -> bool:
        return self.element.tag == "h1"

    def holder(self, by_style: bool) -> _Element:
        """Return the nearest container with multiple blocks or, if ``by_style``, a class or id."""
        element = self.element
        while element.container:
            is_candidate = (
                element.end - element.first > 1 or by_style and element.classes
            )
            if element.tag in _CONTAINER_TAGS and is_candidate:
                break
            element = element.container
        return element


class _BlockParser(HTMLParser):
    """HTML parser that flattens markup into text blocks and tolerates unbalanced tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self._open = [_Element("html")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].block.tag in {"p", *_SIBLING_TAGS.get(tag, ())}:
                self.handle_endtag(self._open[-1].block.tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self._end_block()
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and (
            tag in _BLOCK_ENDING_TAGS or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed = self._open.pop()
            closed.end = len(self.blocks) + (tag not in _BLOCK_TAGS)
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unshown:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        tokens = {
            token.lower() for token in _NAME_TOKEN_PATTERN.findall(attribute_text)
        }
        element = _Element(
            tag, len(self.blocks), container=parent.block, mark=parent.mark
        )
        element.classes = attributes.get("class") or attributes.get("id")
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        element.is_unshown = (
            parent.is_unshown
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        # A header inside an article contains its title; any other header is page boilerplate.
        is_header = tag == "header" or "header" in tokens
        is_boilerplate = (
            parent.mark == _NO_MARK if is_header else tag in _BOILERPLATE_TAGS
        )
        is_boilerplate |= bool(tokens & _BOILERPLATE_KEYWORDS)
        element.furniture = element if is_boilerplate else parent.furniture
        if tag == "article":
            element.mark = _ARTICLE_MARK
        elif tag == "main" or tokens & _CONTENT_KEYWORDS:
            element.mark = max(parent.mark, _CONTENT_MARK)
        return element

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not (words := "".join(text for text, _ in fragments).split()):
            return
        non_blank = [
            (length, element)
            for text, element in fragments
            if (length := len(text.strip()))
        ]
        link_chars = sum(length for length, element in non_blank if element.is_link)
        # An inline boilerplate span does not make the surrounding sentence boilerplate.
        boilerplate_elements = {element.furniture for _, element in non_blank}
        block = non_blank[0][1].block
        self.blocks.append(
            _Block(
                " ".join(words),
                len(words),
                link_chars / sum(length for length, _ in non_blank),
                block,
                (
                    block.furniture
                    if block.furniture in boilerplate_elements
                    else non_blank[0][1].furniture
                ),
            )
        )


def _flag_boilerplate(blocks: list[_Block]) -> list[bool]:
    """Flag the blocks that are inside a boilerplate element.

    An element containing the page's title and article is treated as a layout wrapper rather than
    boilerplate, regardless of its tag or attributes.
    """
    cum_words = [0, *accumulate(block.plain_words for block in blocks)]
    cum_titles = [0, *accumulate(block.is_title for block in blocks)]
    cum_article_titles = [
        0,
        *accumulate(b.is_title and b.element.mark == _ARTICLE_MARK for b in blocks),
    ]

    def is_wrapper(element: _Element) -> bool:
        start = element.first
        end = min(element.end, len(blocks))
        has_most_words = (
            end - start > 2 and 2 * (cum_words[end] - cum_words[start]) > cum_words[-1]
        )
        return (
            cum_article_titles[end] > cum_article_titles[start]
            or has_most_words
            and cum_titles[end] > cum_titles[start]
        )

    return [
        block.furniture is not None and not is_wrapper(block.furniture)
        for block in blocks
    ]


def _score_content_markers(blocks: list[_Block], word_counts: list[float]) -> list[int]:
    """Compute the ``marked`` feature for each block.

    Teasers have content markers too, so a marker only counts if it covers the title or more than
    20% of the text.
    """
    for mark in (_ARTICLE_MARK, _CONTENT_MARK):
        marked_blocks = [
            (block, n)
            for block, n in zip(blocks, word_counts)
            if n and block.element.mark >= mark
        ]
        if any(block.is_title for block, _ in marked_blocks) or 5 * sum(
            n for _, n in marked_blocks
        ) > sum(word_counts):
            return [mark if block.element.mark >= mark else -1 for block in blocks]
    return [_NO_MARK] * len(blocks)


def _find_body_blocks(
    blocks: list[_Block], word_counts: list[float], by_style: bool
) -> set[int]:
    """Return the block indices of the top-scoring container and its siblings with the same style.

    Containers are scored by the word count of their own blocks.
    """
    scores: Counter[_Element] = Counter()
    for block, n_words in zip(blocks, word_counts):
        scores[block.holder(by_style)] += n_words
    if not any(scores.values()):
        return set()
    # Comments can be longer than the article, so boost the container of the lead after the title.
    from_title = dropwhile(
        lambda pair: not (pair[0].is_title and pair[1]), zip(blocks, word_counts)
    )
    if lead := next(
        (b for b, n in from_title if n >= _LEAD_WORDS and not b.is_title), None
    ):
        scores[lead.holder(by_style)] *= _LEAD_WEIGHT
    best = max(scores, key=scores.get)
    style_key = attrgetter("container", "tag", "classes")
    is_styled = best.classes or best.tag == "section"
    body_containers = (
        [container for container in scores if style_key(container) == style_key(best)]
        if is_styled
        else [best]
    )
    return {
        i
        for container in body_containers
        for i in range(container.first, container.end)
    }
