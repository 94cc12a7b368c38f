"""Detect boilerplate elements in a page from their tags, attributes and captions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from stratavec.llm.html_blocks import Block, Element

# Element name tokens that indicate boilerplate. Those that indicate the article are in ARTICLE_NAMES.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer "
    "discussion disqus foot footer form gdpr legal login masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo rail recommended related replies reply respond responses search share "
    "sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser toc toolbar topbar topnav "
    "widget".split()
)
# Boilerplate tokens that are just as likely to come from a section title in the article.
AMBIGUOUS_NAMES = frozenset(
    "advertising alert complementary consent dialog discussion foot form head legal rail recommended related respond "
    "responses search sharing side social".split()
)
# Ambiguous tokens that count as a section title even on their own.
SECTION_TITLES = frozenset(["discussion"])
HEADER_NAMES = frozenset("head header".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FORM_PART_TAGS = frozenset("fieldset label".split())
LISTING_TAGS = frozenset("code pre".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Boilerplate tokens that are unambiguous even inside a compound name such as "sitefooter".
_COMPOUND_NAME_PATTERN = re.compile(
    r"ads(?=by)|advert|breadcrumb|comment(?!a(?:ry|tor))|footer|newsletter|share(?=b)|sidebar"
)
# Modifier classes such as "has-sidebar", "tag-social" and "comments-open" describe context or topic, not role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|tag|category)-\S+|comments-(?:open|closed))"
)
# Matches the full text of a caption that introduces comments, teasers or an ad.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:(?:\d+|readers?'?|user) )?comments?(?: \(\d+\))?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like|share this(?: \w+)?"
    r"|advertisement|sponsored(?: content| links)?",
    re.I,
)
# A form or header with more characters of prose than this may be a page wrapper.
_WRAPPER_LENGTH = 300
# A section's fraction of body prose, as opposed to links and nested containers, must exceed this threshold.
_SECTION_DENSITY = 0.75


class Boilerplate(NamedTuple):
    """Boilerplate elements by confidence: `certain`, or `doubtful` when an element's name is the only evidence."""

    certain: set[Element]
    doubtful: set[Element]


def get_name_tokens(element: Element) -> set[str]:
    """Return the element's tag and the lowercase tokens of its identifying attributes."""
    if not element.attributes:
        return {element.tag}
    attr_names = ["class", "role", "itemprop"]
    # Skip heading ids, which are usually generated from the text, and long aria-labels, which describe content.
    if element.tag not in HEADING_TAGS:
        attr_names.append("id")
    if (
        element.holder is element
        and element.attributes.get("aria-label", "").count(" ") < 2
    ):
        attr_names.append("aria-label")
    attr_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(element.attributes.get(attr, "") for attr in attr_names)
    )
    return {
        element.tag,
        *_tokenize_name(attr_text),
        *_COMPOUND_NAME_PATTERN.findall(attr_text),
    }


def is_article_element(element: Element) -> bool:
    attrs = element.attributes
    return (
        element.tag in ("article", "main")
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
    )


def with_descendants(
    elements: Sequence[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    matches: set[Element] = set()
    for element in elements:
        if element.parent in matches or predicate(element):
            matches.add(element)
    return matches


def subtree_sums(
    elements: Sequence[Element], block_values: Iterable[tuple[Block, int]]
) -> Counter[Element | None]:
    """Sum the block values in each element's subtree. The page total is also stored under the key None."""
    sums: Counter[Element | None] = Counter()
    for block, value in block_values:
        sums[block.holder] += value
    for element in reversed(elements):
        sums[element.parent] += sums[element]
    return sums


def find_boilerplate(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    prose_lengths: Sequence[int],
    name_tokens: dict[Element, set[str]],
    article_elements: set[Element],
) -> Boilerplate:
    """Find the elements inside menus, ads, comments and other boilerplate.

    Page wrappers are excluded regardless of their names, as is the article's own header. Names inside code listings
    are ignored because they describe syntax. Containers that look like article sections are only marked `doubtful`.
    """
    prose_totals = subtree_sums(elements, zip(blocks, prose_lengths))
    titles = [element for element in elements if element.tag == "h1"] or [
        element
        for element in elements
        if element.tag == "h2" and name_tokens[element.parent] & ARTICLE_NAMES
    ]
    title_ancestors = _with_ancestors(titles)
    main_ancestors = _with_ancestors(
        element for element in elements if element.tag == "main"
    )
    protected = (
        title_ancestors
        | main_ancestors
        | {element for element in elements if name_tokens[element] & ARTICLE_NAMES}
    )
    inferred = _find_captioned_boilerplate(
        blocks, prose_totals, protected
    ) | _find_comment_articles(elements, title_ancestors)
    code_elements = with_descendants(
        elements, lambda element: element.tag in LISTING_TAGS
    )
    article_containers = article_elements | {title.parent for title in titles} - {
        elements[0]
    }
    sections = (
        _find_article_sections(
            elements, blocks, prose_lengths, name_tokens, article_containers
        )
        - inferred
    )

    def is_boilerplate(element: Element) -> bool:
        tokens = name_tokens[element]
        if element in code_elements or element in sections:
            return False
        if element in inferred or element.tag in FORM_PART_TAGS:
            return True
        if tokens.isdisjoint(BOILERPLATE_NAMES):
            if (
                tokens.isdisjoint(HEADER_NAMES)
                or element in article_elements
                or tokens & ARTICLE_NAMES
            ):
                return False
            if element in title_ancestors and name_tokens[
                element.parent
            ] & ARTICLE_NAMES - {"content", "main"}:
                return False
        prose_ratio = prose_totals[element] / max(prose_totals[None], 1)
        is_page_form = (
            element.tag == "form"
            and prose_ratio > 0.9
            and prose_totals[element] > _WRAPPER_LENGTH
        )
        is_wrapper = (
            element in title_ancestors
            and prose_ratio > 0.5
            and (prose_totals[element] > _WRAPPER_LENGTH or tokens & BOILERPLATE_NAMES)
        )
        return not (element in main_ancestors or is_wrapper or is_page_form)

    return Boilerplate(
        with_descendants(elements, is_boilerplate),
        with_descendants(elements, sections.__contains__),
    )


def _tokenize_name(name: str) -> set[str]:
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}


def _find_article_sections(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    prose_lengths: Sequence[int],
    name_tokens: dict[Element, set[str]],
    article_containers: set[Element],
) -> set[Element]:
    """Find elements in `article_containers` that have a boilerplate name but the heading and prose of a section.

    The name must look like a title slug: either an id whose boilerplate tokens are all ambiguous, or a multi-word id
    or class whose tokens all appear in the heading.
    """
    keywords = BOILERPLATE_NAMES | HEADER_NAMES
    in_article = with_descendants(elements, article_containers.__contains__)
    candidates = [
        node
        for node in elements
        if node.tag in ("div", "section")
        and node.parent in in_article
        and name_tokens[node] & keywords
    ]
    if not candidates:
        return set()
    first_blocks = {None: None}
    body_lengths = Counter()
    for block, length in zip(blocks, prose_lengths):
        body_lengths[block.holder] += length
        element = block.holder
        while element not in first_blocks:
            first_blocks[element], element = block, element.parent
    with_heading = {
        element
        for element, block in first_blocks.items()
        if block and block.holder.tag in HEADING_TAGS
    }
    container_counts = Counter(
        element.parent
        for element in first_blocks
        if element and element.tag in ("article", "div")
    )
    for element in reversed(elements):
        # Exclude repeated sibling containers without a heading, which are typically comments or teasers.
        if (
            element in with_heading
            or element.tag not in ("article", "div")
            or container_counts[element.parent] == 1
        ):
            body_lengths[element.parent] += body_lengths[element] * (
                element in with_heading or name_tokens[element].isdisjoint(keywords)
            )
    total_lengths = subtree_sums(
        elements, ((block, sum(length for _, length in block.runs)) for block in blocks)
    )

    def has_title_slug(node: Element) -> bool:
        matched = name_tokens[node] & keywords
        attrs = node.attributes
        id_tokens = _tokenize_name(attrs.get("id", "")) - _tokenize_name(
            attrs.get("class", "")
        )
        is_anchor = matched <= id_tokens & AMBIGUOUS_NAMES and (
            matched < id_tokens or matched <= SECTION_TITLES
        )
        heading_tokens = (
            _tokenize_name(first_blocks[node].text) if node in with_heading else set()
        )
        slugs = map(
            _tokenize_name, f"{attrs.get('id', '')} {attrs.get('class', '')}".split()
        )
        return (
            is_anchor
            and (node in with_heading or node.tag == "section")
            or any(matched < slug <= heading_tokens for slug in slugs)
        )

    return {
        node
        for node in candidates
        if body_lengths[node] > _SECTION_DENSITY * total_lengths[node]
        and has_title_slug(node)
    }


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_captioned_boilerplate(
    blocks: Sequence[Block],
    prose_totals: Counter[Element | None],
    protected: set[Element],
) -> set[Element]:
    """Find boilerplate captions and their containers. Only a heading can flag one with most of the page's prose."""
    boilerplate, visited = set(), set()
    for text, block_element, _ in blocks:
        new_containers, element = [], block_element
        while element.parent and element not in visited:
            new_containers.append(element)
            element = element.parent
        visited.update(new_containers)
        if _BOILERPLATE_CAPTION_PATTERN.fullmatch(text.rstrip(":")):
            for node in new_containers:
                if (
                    node in protected
                    or block_element.tag not in HEADING_TAGS
                    and prose_totals[node] > prose_totals[None] / 2
                ):
                    break
                boilerplate.add(node)
                if prose_totals[node] > len(text):
                    break
    return boilerplate


def _find_comment_articles(
    elements: Sequence[Element], title_ancestors: set[Element]
) -> set[Element]:
    """Find articles nested in a titled article with its own paragraphs, the HTML convention for user comments."""
    nearest_article: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    main_articles = title_ancestors & {
        nearest_article[element] for element in elements if element.tag == "p"
    }
    return {
        element
        for element in elements
        if element.tag == "article" and nearest_article[element.parent] in main_articles
    } - title_ancestors
