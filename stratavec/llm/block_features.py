"""Features for classifying the blocks of a page as main content or boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from stratavec.llm.furniture import (
    ARTICLE_NAMES,
    HEADER_NAMES,
    HEADING_TAGS,
    find_boilerplate,
    is_article_element,
    get_name_tokens,
    subtree_sums,
    with_descendants,
)
from stratavec.llm.html_blocks import Block, Element

# Tags of elements that are part of an article rather than a container for one.
CONTENT_PART_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre tbody thead tr ul".split()
)

_FINE_PRINT_PATTERN = re.compile(
    r"©|all rights reserved|privacy policy|terms of (?:use|service)|\bcookies\b|\bsubscribe\b"
)
_MAX_FINE_PRINT_LENGTH = 300
_COPYRIGHT_PATTERN = re.compile(r"©|(?:copyright|\(c\)) *(?:©|\(c\)|\d{4})", re.I)
_REFERENCES_HEADING_PATTERN = re.compile(
    r"references|sources|bibliography|works cited", re.I
)
# Minimum number of non-link characters for a block to count as a paragraph of prose.
_MIN_PARAGRAPH_LENGTH = 40


class BlockFeatures(NamedTuple):
    """The feature vector of one block, with values from 0 to 1. Also used to hold a classifier's weights."""

    constant: float
    furniture_share: float
    doubtful_name: float
    link_share: float
    cited_link_share: float
    in_marked_article: float
    outside_marked_article: float
    in_densest_container: float
    is_headline: float
    length: float
    ends_sentence: float
    small_print: float
    is_rights_line: float


def extract_block_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[BlockFeatures]:
    """Compute the features of each block returned by `split_blocks`."""
    name_tokens = {element: get_name_tokens(element) for element in elements}
    prose_lengths = [
        sum(length for element, length in block.runs if not element.in_link)
        for block in blocks
    ]
    article_elements = with_descendants(elements, is_article_element)
    boilerplate, maybe_boilerplate = find_boilerplate(
        elements, blocks, prose_lengths, name_tokens, article_elements
    )
    candidates = [
        (block, length)
        for block, length in zip(blocks, prose_lengths)
        if block.holder not in boilerplate
    ]
    article_blocks = [
        (block, length)
        for block, length in candidates
        if block.holder in article_elements
    ]
    # Teasers also use article markup, so trust it only if it covers a headline or over a quarter of the prose.
    has_coverage = (
        sum(length for _, length in article_blocks)
        > sum(length for _, length in candidates) / 4
    )
    if has_article := has_coverage or any(
        block.holder.tag == "h1" for block, _ in article_blocks
    ):
        candidates = article_blocks
    headline = _find_headline(candidates)
    container, section_elements = _find_densest_container(
        elements, candidates, headline, name_tokens
    )
    if has_article and not headline:
        headline = _find_preceding_headline(article_blocks[0][0], blocks)
    main_elements = with_descendants(
        elements,
        lambda element: _is_same_or_similar_sibling(element, container, name_tokens),
    )
    if container.tag == "article":
        article_elements = main_elements
    citations = _find_citation_elements(
        [
            (block, length)
            for block, length in candidates
            if block.holder in main_elements
        ]
    )

    features = []
    for (text, block_element, runs), prose_length in zip(blocks, prose_lengths):
        total_length = sum(length for _, length in runs)
        features.append(
            BlockFeatures(
                constant=1,
                furniture_share=sum(
                    length for element, length in runs if element in boilerplate
                )
                / total_length,
                doubtful_name=block_element in maybe_boilerplate,
                link_share=1 - prose_length / total_length,
                cited_link_share=(1 - prose_length / total_length)
                * (block_element in citations),
                in_marked_article=block_element in article_elements,
                outside_marked_article=has_article
                and block_element not in article_elements,
                in_densest_container=block_element in main_elements
                or (block_element in section_elements) / 2,
                is_headline=block_element is headline,
                length=min(math.log2(1 + len(text) / 20) / 4, 1),
                ends_sentence=text[-1] in ".!?。！？",
                small_print=len(text) < _MAX_FINE_PRINT_LENGTH
                and bool(_FINE_PRINT_PATTERN.search(text.lower())),
                is_rights_line=len(text) < _MAX_FINE_PRINT_LENGTH
                and bool(_COPYRIGHT_PATTERN.match(text)),
            )
        )
    return features


def _find_citation_elements(
    article_blocks: Sequence[tuple[Block, int]],
) -> set[Element]:
    """Return the block elements whose links are citations: those between paragraphs or under a references heading."""
    paragraphs = [
        index
        for index, (_, length) in enumerate(article_blocks)
        if length >= _MIN_PARAGRAPH_LENGTH
    ]
    paragraphs = [
        index
        for index in paragraphs
        if article_blocks[index][0].holder.tag not in HEADING_TAGS
    ] or [0]
    citations, in_references = set(), False
    for index, ((text, block_element, _), _) in enumerate(article_blocks):
        if block_element.tag in HEADING_TAGS:
            in_references = bool(_REFERENCES_HEADING_PATTERN.fullmatch(text))
        if in_references or paragraphs[0] < index < paragraphs[-1]:
            citations.add(block_element)
    return citations


def _find_headline(candidates: Sequence[tuple[Block, int]]) -> Element | None:
    """Return the h1 with the most prose before the next h1, or None if there is no h1."""
    length_by_heading: Counter[Element] = Counter()
    heading = None
    for block, length in candidates:
        heading = block.holder if block.holder.tag == "h1" else heading
        if heading:
            length_by_heading[heading] += length
    return max(length_by_heading, key=length_by_heading.get, default=None)


def _find_preceding_headline(
    first_block: Block, blocks: Sequence[Block]
) -> Element | None:
    """Return the h1 immediately before an article's `first_block`, unless that block is itself a heading."""
    previous = blocks[max(blocks.index(first_block) - 1, 0)].holder
    return (
        previous
        if previous.tag == "h1" and first_block.holder.tag not in HEADING_TAGS
        else None
    )


def _find_densest_container(
    elements: Sequence[Element],
    candidates: Sequence[tuple[Block, int]],
    headline: Element | None,
    name_tokens: dict[Element, set[str]],
) -> tuple[Element, set[Element]]:
    """Return the container that directly holds the most prose, or its enclosing article.

    Also return the elements of sibling containers under the same headline, which may be additional sections.
    """
    scores: Counter[Element] = Counter()
    block_counts = subtree_sums(elements, ((block, 1) for block, _ in candidates))
    # `ancestors` maps each element to its nearest ancestor that is not just a wrapper.
    containers, ancestors = {}, {None: None}
    for element in elements:
        ancestors[element] = (
            element.parent
            if block_counts[element.parent] > block_counts[element]
            else ancestors[element.parent]
        )
        inherits_container = (
            element.tag in CONTENT_PART_TAGS or element.holder is not element
        )
        containers[element] = (
            containers[element.parent] if inherits_container else element
        )
    for block, length in candidates:
        container = containers[block.holder]
        scores[container] += length
        if container.parent:
            # A container that holds text directly is scored as a paragraph of its parent container.
            scores[containers[container.parent]] += (
                length + 1 if container is block.holder else length / 2
            )
    if not scores:
        return elements[0], set()

    headline_container = containers[headline] if headline else None
    if (
        headline_container
        and headline_container.parent
        and not name_tokens[headline_container].isdisjoint(HEADER_NAMES)
    ):
        headline_container = containers[headline_container.parent]

    def get_boosted_score(element: Element) -> float:
        near_headline = headline_container is not None and headline_container in (
            element,
            ancestors[element],
        )
        return (
            scores[element]
            * (5 if near_headline else 1)
            * (1 if name_tokens[element].isdisjoint(ARTICLE_NAMES) else 2)
        )

    best = enclosing = max(scores, key=get_boosted_score)
    while enclosing and enclosing.tag != "article":
        enclosing = enclosing.parent
    # A headline directly under the body applies to the whole page, so it cannot identify sibling sections.
    if (
        enclosing
        or headline_container is not ancestors[best]
        or headline_container in (None, elements[0])
    ):
        return enclosing or best, set()
    return best, {
        element
        for element in elements
        if headline_container in (containers[element], ancestors[containers[element]])
    }


def _is_same_or_similar_sibling(
    element: Element, container: Element, name_tokens: dict[Element, set[str]]
) -> bool:
    """Return whether `element` is `container` or a sibling with the same non-generic name tokens."""
    is_similar = (
        element.parent is container.parent
        and name_tokens[element] == name_tokens[container]
    )
    return (
        element is container
        or is_similar
        and name_tokens[container] not in ({"div"}, {"td"})
    )
