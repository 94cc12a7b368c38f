"""Term extraction for comparing licence texts, and regular expressions that find those terms without tokenizing."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Keywords that identify a line as legal text.
LEGAL_WORDS_PATTERN = r"licen[cs]|copyright|all rights|permission|redistribut|warrant|liabil|terms of|public domain"
CITATION_PATTERN = rf"(?i)\bunder\b|{LEGAL_WORDS_PATTERN}"
# Boilerplate words around a licence name, as in "this work is released under the terms of the ...".
STOP_WORDS = (
    "a an and are available code content distributed file identifier is it legal of program project published released "
    "software source spdx terms the this under v version work"
).split()

_LICENSE_WORD_PATTERN = "licen[cs]e[ds]?"
_WORD_END_PATTERN = r"(?:(?![\p{L}\d])|(?=v\d))"
# A number may directly follow a "v". Consuming the preceding character is much faster than using a lookbehind.
_BEFORE_WORD_PATTERN = f"[^{ascii_lowercase.replace('v', '')}]"
_BRANCHES_PER_LOOKAHEAD = 5


def count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Return (keys, term, tf) rows for the unigrams and bigrams of each `text`, after removing stop words.

    `tf` is the log-scaled term frequency. "v3", "3.0" and "version 3" are all normalised to "3".
    """
    normalized = regexp_replace(lower("text"), rf"{_LICENSE_WORD_PATTERN}\b", "license")
    normalized = regexp_replace(normalized, r"v(?=\d)|(?<=\d)\.0\b", " ")
    words = regexp_extract_all(normalized, lit(r"\d+(?:\.\d+)?|[\p{L}\d]+"), 0)
    tokenized = texts.select(
        *keys, F.filter(words, lambda word: ~word.isin(STOP_WORDS)).alias("words")
    )
    bigrams_expr = (
        "transform(words, (word, place) -> word || ' ' || get(words, place + 1))"
    )
    terms = tokenized.selectExpr(
        *keys, f"explode(words || array_compact({bigrams_expr})) AS term"
    )
    return terms.groupBy(*keys, "term").agg(expr("1 + ln(count(*)) AS tf"))


class KeywordPrefilter(NamedTuple):
    """Regex patterns for the key terms that a text needs in order to match a template.

    `telling` matches distinctive terms, which are sufficient on their own. `any_key` also matches single words that
    only count when the text contains a citation.
    """

    telling: str
    any_key: str

    @classmethod
    def for_templates(
        cls, vectors: DataFrame, min_similarity: float
    ) -> KeywordPrefilter:
        """Build a prefilter from unit vectors given as (template, term, idf, component, telling) rows.

        If a text has none of a template's key terms, their cosine similarity is at most the norm of the template's
        remaining components. Key terms are therefore selected until that residual norm is below `min_similarity`,
        starting with those least likely to appear in other text: bigrams and long, rare terms.
        """
        rows = sorted(
            vectors.collect(),
            key=lambda row: (not row.telling, -row.idf * (len(row.term) + 1), row.term),
        )
        key_terms = []
        residual_sq_norms = defaultdict(lambda: 1.0)
        for row in rows:
            if residual_sq_norms[row.template] >= max(min_similarity, 0) ** 2:
                key_terms.append(row)
                residual_sq_norms[row.template] -= row.component**2
        return cls(
            _build_terms_pattern(row.term for row in key_terms if row.telling),
            _build_terms_pattern(row.term for row in key_terms),
        )

    def admits(self, text: Column) -> Column:
        """Return false only if no part of `text` can match. Most texts are rejected after a single regex scan."""
        return self.has_key(text) & (
            text.rlike(CITATION_PATTERN)
            | _prepend_space(text).rlike(_BEFORE_WORD_PATTERN + self.telling)
        )

    def has_key(self, text: Column) -> Column:
        return _prepend_space(text).rlike(_BEFORE_WORD_PATTERN + self.any_key)

    def marked(self, text: Column, marker: str) -> Column:
        """Insert `marker` before each distinctive term, so that substrings do not need to be searched again."""
        return regexp_replace(
            _prepend_space(text),
            f"{_BEFORE_WORD_PATTERN}(?={self.telling})",
            f"$0{marker}",
        )


def _prepend_space(text: Column) -> Column:
    return concat(lit(" "), text)


def _build_terms_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches wherever `count_terms` would find one of `terms`."""
    stop_word_pattern = _build_trie_pattern(
        [[*word, _WORD_END_PATTERN] for word in STOP_WORDS]
    ).replace(_WORD_END_PATTERN, "")
    separator_pattern = rf"(?:[^\p{{L}}\d]++|{stop_word_pattern}{_WORD_END_PATTERN}|v(?=\d)|(?<=\d\.)0\b)*+"
    atom_sequences = [
        [
            atom
            for word in term.split()
            for atom in (separator_pattern, *_word_to_regex_atoms(word))
        ][1:]
        for term in sorted(terms)
    ]
    return f"(?i){_build_trie_pattern(atom_sequences)}" if atom_sequences else "(?!)"


def _word_to_regex_atoms(word: str) -> list[str]:
    stem = word.removesuffix("license")
    letters = (
        re.escape(letter) if letter.isascii() else f"(?u:{letter})" for letter in stem
    )
    return [
        *letters,
        *[_LICENSE_WORD_PATTERN] * (stem != word),
        *[_WORD_END_PATTERN] * word[0].isalpha(),
    ]


def _build_trie_pattern(atom_sequences: Sequence[Sequence[str]]) -> str:
    """Build a regex alternation of `atom_sequences` with common prefixes factored out.

    The regex engine tries branches one by one, so large alternations are split into groups that a single-character
    lookahead can skip.
    """
    if not all(atom_sequences):
        return ""
    tails_by_head = defaultdict(list)
    for head, *tail in atom_sequences:
        tails_by_head[head].append(tail)
    branches = [
        head + _build_trie_pattern(tails) for head, tails in tails_by_head.items()
    ]
    alnum_branches = [branch for branch in branches if branch[0].isalnum()]
    if len(alnum_branches) > 2 * _BRANCHES_PER_LOOKAHEAD:
        groups = (
            alnum_branches[start:][:_BRANCHES_PER_LOOKAHEAD]
            for start in range(0, len(alnum_branches), _BRANCHES_PER_LOOKAHEAD)
        )
        branches = [branch for branch in branches if branch not in alnum_branches]
        branches += [
            f"(?=[{''.join(branch[0] for branch in group)}]){_join_alternatives(group)}"
            for group in groups
        ]
    return _join_alternatives(branches)


def _join_alternatives(branches: Sequence[str]) -> str:
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
