"""Cut a file into the passages that may state its licence, and note where each of them stands."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    concat,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from stratavec.llm.license_terms import (
    CITATION_PATTERN,
    LEGAL_WORDS_PATTERN,
    KeywordPrefilter,
)

# Where a passage stands, from the most to the least binding.
TITLE, HEADER, BODY = range(3)

# Leave out what cannot match by its terms. This saves most of the work and changes no result.
ENABLE_PREFILTER = True
MAX_TITLE_LENGTH = 200
# A run of lines bridges this many short lines. The length of a run is limited by the matcher's stack.
GAP_LINES, SHORT_LINE, RUN_LINES = 4, 120, 50

VERSION_PATTERN = r"\d(?:\.\d+)?"

_SPDX_TAG = "SPDX-License-Identifier:"
# The first identifier on each side of an AND. Complying with these is enough for any SPDX expression.
_REQUIRED_LICENSE_PATTERN = (
    r"(?:^| AND )[ (]*+(\w[\w.-]*?)(?:-only|-or-later|\.|-{2,})?(?![\w.-])"
)
# Put before each key term. It is no part of any word.
_KEYWORD_MARKER = "\x01"
_REST_OF_SENTENCE_PATTERN = (
    rf"(?:(?<![.!?]\s{{0,2}})\n.{{0,{SHORT_LINE}}}$){{0,{2 * GAP_LINES}}}"
)
_SENTENCE_END_PATTERN = r"(?<=[.!?;])(?<!\bv\.)\s+"
_COMMENT_PATTERN = r'/\*.*?\*/|<!--.*?-->|""".*?"""|(?:#(?!include|define|if|pragma)|//|\*|--|;|%|<\?)[^\n]*+'
_FIRST_PARAGRAPH_PATTERN = r"[^\p{L}\d]*+.*?(?=\n[^\p{L}\d\n]*+\n|\z)"
_HEADER_PATTERN = (
    rf"(?s)\A(?:(?:[\s\uFEFF]*+(?:{_COMMENT_PATTERN}))++|{_FIRST_PARAGRAPH_PATTERN})"
)
# The opening words of a licence file, if they end in a version.
_TITLE_PATTERN = rf"(?is)\A\s*+.{{0,{MAX_TITLE_LENGTH}}}?(?<![\w.])v?(?>{VERSION_PATTERN})(?![\w-])(?: (?:international|universal|unported))?"
_NEGATION_PATTERN = r"(?i)\b(?:not|no longer) (?:available|distributed|licen[cs]ed|released) under\b.*?(?=[;\r\n]|\.\s| but |$)"


def find_passages(text: Column, declares: Column, gate: KeywordPrefilter) -> Column:
    """An array of (zone, tagged, text), or null for a text that cannot match. `declares` is true for a licence file.

    A `tagged` passage is one licence that an SPDX tag requires. A licence file has a title and no header.
    """

    def placed(zone: int, texts: Column, tagged: bool = False) -> Column:
        fields = lit(zone).alias("zone"), lit(tagged).alias("tagged")
        return transform(
            array_distinct(texts), lambda part: struct(*fields, part.alias("text"))
        )

    def within(zone: int, part: Column, wholes: Column) -> Column:
        runs = concat(
            wholes,
            regexp_extract_all(part, lit(_line_run_pattern(LEGAL_WORDS_PATTERN)), 0),
        )
        keyed = F.filter(runs, lambda run: _prefilter_condition(gate.has_key(run)))
        scored = concat(
            keyed,
            _evaluate_once(
                gate.marked(part, _KEYWORD_MARKER),
                lambda marked: _extract_marked_passages(marked, declares),
            ),
        )
        return concat(
            placed(zone, scored),
            placed(zone, _extract_required_spdx_ids(part), tagged=True),
        )

    def of_file(affirmed: Column) -> Column:
        title = placed(TITLE, array(regexp_extract(affirmed, _TITLE_PATTERN, 0)))
        header = regexp_extract(affirmed, _HEADER_PATTERN, 0)
        # A notice that begins in the header belongs to it, however far it runs on.
        opening = when(
            header.rlike(f"(?i){LEGAL_WORDS_PATTERN}"),
            regexp_extract(affirmed, _line_run_pattern(LEGAL_WORDS_PATTERN), 0),
        )
        head = when(declares, title).otherwise(
            within(HEADER, header, array_compact(array(header, opening)))
        )
        return concat(
            head, within(BODY, affirmed, array_repeat(affirmed, declares.cast("int")))
        )

    hopeful = (
        declares | text.contains(_SPDX_TAG) | _prefilter_condition(gate.admits(text))
    )
    return when(
        hopeful,
        _evaluate_once(regexp_replace(text, _NEGATION_PATTERN, "denied"), of_file),
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`. As a lambda's argument, the value is computed once and not again for each mention."""
    return transform(array(value), use)[0]


def _prefilter_condition(may_match: Column) -> Column:
    return may_match if ENABLE_PREFILTER else lit(True)


def _extract_marked_passages(marked: Column, declares: Column) -> Column:
    """The runs of lines with marks, and the sentences that have a mark or a citation, both whole and line by line."""
    sentences = split(marked, _SENTENCE_END_PATTERN)
    hopeful = F.filter(
        sentences,
        lambda part: _prefilter_condition(
            declares | part.contains(_KEYWORD_MARKER) | part.rlike(CITATION_PATTERN)
        ),
    )
    lines = flatten(transform(hopeful, lambda sentence: split(sentence, "\n")))
    parts = concat(
        regexp_extract_all(marked, lit(_line_run_pattern(_KEYWORD_MARKER)), 0),
        hopeful,
        lines,
    )
    return transform(parts, lambda part: replace(part, lit(_KEYWORD_MARKER)))


def _line_run_pattern(sign: str) -> str:
    """A pattern for nearby lines that match `sign`, up to the end of their last sentence."""
    line = f".*(?:{sign}).*"
    gap = rf"(?:.{{0,{SHORT_LINE}}}\n){{0,{GAP_LINES}}}?"
    return (
        rf"(?imd)^{line}(?:\n{gap}{line}){{0,{RUN_LINES}}}{_REST_OF_SENTENCE_PATTERN}"
    )


def _extract_required_spdx_ids(text: Column) -> Column:
    expressions = regexp_extract_all(text, lit(rf"""(?<!["']){_SPDX_TAG}(.*)"""), 1)
    return flatten(
        transform(
            expressions,
            lambda line: regexp_extract_all(line, lit(_REQUIRED_LICENSE_PATTERN), 1),
        )
    )
