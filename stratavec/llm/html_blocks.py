"""Parse possibly malformed HTML into blocks of visible text, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML tags grouped by parsing behavior. Any unlisted tag starts a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb ruby s samp small "
    "span strike strong sub sup time tt u var audio button canvas object rp rt select svg template video".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object rp rt select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
ROOT_TAGS = frozenset("body head html".split())
# Open elements that each start tag implicitly closes, innermost first, in addition to an open <p>.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Truncate numeric character references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Element:
    """A DOM node. `holder` is the element itself or, if it is inline, its nearest block-level ancestor."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.holder = parent.holder if tag in INLINE_TAGS else self
        self.in_link = bool(parent) and (
            parent.in_link or tag == "a" and "href" in attributes
        )
        self.unseen = bool(parent) and (
            parent.unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        )


class Block(NamedTuple):
    """Contiguous text in one block-level element. `runs` holds (innermost element, length) for each text fragment."""

    text: str
    holder: Element
    runs: list[tuple[Element, int]]


def split_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements, parents before children, and the non-empty text blocks in document order.

    Character references are decoded. Whitespace and line breaks within a block are collapsed to a single space.
    """
    current = Element("body", {}, None)
    elements, blocks, fragments = [current], [], []
    open_by_tag: dict[str, list[Element]] = defaultdict(list)

    def flush_block() -> None:
        if fragments and (
            text := " ".join("".join(fragment for _, fragment in fragments).split())
        ):
            blocks.append(
                Block(
                    text,
                    fragments[0][0].holder,
                    [
                        (element, len(fragment.strip()))
                        for element, fragment in fragments
                    ],
                )
            )
        fragments.clear()

    def close_element(element: Element) -> None:
        nonlocal current
        while current.depth >= element.depth:
            open_by_tag[current.tag].pop()
            current = current.parent

    for text, is_end_tag, tag, raw_attrs in _tokenize_html(html):
        if text and not current.unseen:
            fragments.append(
                (
                    current,
                    unescape(
                        _OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text)
                        if "&#" in text
                        else text
                    ),
                )
            )
        if tag == "br":
            fragments.append((current, " "))
        elif tag == "hr":
            flush_block()
        elif tag and tag not in VOID_TAGS and tag not in ROOT_TAGS:
            is_inline = tag in INLINE_TAGS
            if not is_inline and (
                not current.unseen
                or is_end_tag
                and open_by_tag[tag]
                and not open_by_tag[tag][-1].unseen
            ):
                flush_block()
            if is_end_tag or tag == "a":
                # A misnested formatting end tag must not close block elements that were opened inside it.
                crosses_block = (
                    is_inline
                    and open_by_tag[tag]
                    and open_by_tag[tag][-1].holder is not current.holder
                )
                if open_by_tag[tag] and (not crosses_block or tag in NON_TEXT_TAGS):
                    close_element(open_by_tag[tag][-1])
            elif not is_inline:
                for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, "").split()):
                    if (
                        current.holder.tag == implied_tag
                        and current.unseen == current.holder.unseen
                    ):
                        close_element(current.holder)
            if not is_end_tag and not _is_self_closing(raw_attrs):
                current = Element(tag, _parse_attributes(raw_attrs), current)
                elements.append(current)
                open_by_tag[tag].append(current)
    flush_block()
    return elements, blocks


def tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, raw attributes). Comments and raw-text tags get an empty name."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        text = html[position : match.start()]
        tag = (match[2] or "").lower()
        position = match.end()
        if tag in RAW_TEXT_TAGS:
            if not match[1] and not _is_self_closing(match[3]):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, bool(match[1]), tag, match[3]
    yield html[position:], False, "", ""


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether the tag ends in a slash that is not part of an unquoted attribute value."""
    return raw_attrs[-2:] in ("/", " /", '"/', "'/")


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if raw_attrs
        else {}
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"]
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )
