"""Language identification, with span-level labels for mixed-language text.

Each word's script determines its candidate languages, which are scored by character n-grams. Viterbi decoding with a
language switch penalty then converts the word scores into spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from stratavec.functions.arrays import to_numpy
from stratavec.llm.learning import sample_per_label
from stratavec.llm.records import (
    broadcast_with_code,
    nest_rows,
    text_or_empty,
    unnest_rows,
    limit_arrow_batch_size,
)
from stratavec.llm.scripts import NUM_SCRIPT_IDS, build_script_table, lookup_scripts
from stratavec.llm.viterbi import decode_spans
from stratavec.llm.words import (
    HASH_BASE,
    WordSpans,
    expand_counts,
    find_words,
    lowercase_code_points,
    iter_batch_slices,
    to_bytes,
)
from stratavec.operators.sizing import MAX_BROADCAST_BYTES
from stratavec.options import DEFAULT_SEED, require_positive_ints

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# A language is a candidate for the scripts that make up at least this share of its letters.
MIN_SCRIPT_SHARE = 0.02
# Cap on one word's log odds against a candidate language, so that a name or a URL does not start a new span.
MAX_WORD_EVIDENCE = 5.0
# Interpolation weight of the all-language background distribution in each language's n-gram distribution.
SMOOTHING_ALPHA = 0.01

# Limit on the size of a chunk that a task scores at once: text bytes times number of languages.
_MAX_CHUNK_CELLS = 4 << 20
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


class LanguageModel(NamedTuple):
    """A character n-gram model for language identification.

    Array columns follow `languages`, most frequent first. Rows are n-gram buckets in `gram_scores` and script IDs in
    `candidates`.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    gram_scores: np.ndarray
    candidates: np.ndarray


class _Vocabulary(NamedTuple):
    """The distinct words in a batch of texts. `uses[i]` is the vocabulary index of the batch's i-th word."""

    uses: np.ndarray
    scripts: np.ndarray
    lengths: np.ndarray
    grams: list[np.ndarray]


def fit_language_model(
    documents: DataFrame,
    texts_per_language: int = 3000,
    buckets: int = 2**17,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit a model on (text, lang) rows, sampling at most `texts_per_language` distinct full texts per language.

    Rows with a null `lang` are ignored, and null texts are treated as empty. If no row is labelled, the model's only
    language is "und". The model stores `buckets` scores per language; a ValueError is raised if it would be too large
    to broadcast.
    """
    require_positive_ints(texts_per_language=texts_per_language, buckets=buckets)
    limit_arrow_batch_size(documents.sparkSession)
    examples = documents.select(
        col("lang").cast("string").alias("label"), text_or_empty().alias("text")
    ).dropna()
    max_languages = MAX_BROADCAST_BYTES // (4 * buckets)
    label_counts = dict(
        examples.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"a model with {buckets} buckets holds at most {max_languages} languages; use fewer buckets"
        )
    label_counts = label_counts or {UNDETERMINED: 1}
    feature_counts = _count_features(
        sample_per_label(examples, label_counts, texts_per_language, seed),
        tuple(label_counts),
        buckets,
    )

    ngram_counts = feature_counts[:buckets]
    letter_counts = feature_counts[buckets:]
    ngram_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    background = (ngram_probs.mean(axis=1, keepdims=True) + 1 / buckets) / 2
    gram_scores = (
        np.log((1 - SMOOTHING_ALPHA) * ngram_probs / background + SMOOTHING_ALPHA)
        / MAX_NGRAM_LENGTH
    )
    candidates = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(axis=0)
    log_priors = np.log(
        np.array(list(label_counts.values())) / sum(label_counts.values())
    )
    return LanguageModel(
        tuple(label_counts), log_priors, gram_scores.astype(np.float32), candidates
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns computed from each row's full `text`, without a shuffle.

    `spans` lists (start, end, lang) as code point offsets, from a span's first letter to just past its last. Each
    language switch costs `switch_penalty` in log odds. `lang_pred` is the language with the largest expected share
    of the letters, with ties going to the more frequent language, and `score` is that share. Letters in a script
    that no language uses do not count towards any language.

    A text that is null or has no letters gets "und", 0 and no spans. Duplicate rows get identical results, and
    existing columns with the output names are overwritten. Even a very long text is decoded in full by a single
    task. Empty input produces empty output.
    """
    if switch_penalty <= 0:
        raise ValueError(f"switch_penalty must be positive, got {switch_penalty!r}")
    limit_arrow_batch_size(documents.sparkSession)
    model_broadcast = broadcast_with_code(
        documents.sparkSession, (model, build_script_table())
    )
    max_chunk_bytes = _MAX_CHUNK_CELLS // max(len(model.languages), 4)

    @arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        chunks = (
            to_bytes(texts[row_slice])
            for row_slice in iter_batch_slices(max_chunk_bytes, texts)
        )
        return pa.concat_arrays(
            [
                _predict_languages(chunk, *model_broadcast.value, switch_penalty)
                for chunk in chunks
            ]
        )

    predictions = nest_rows(documents, found=identify(text_or_empty()))
    return unnest_rows(
        predictions.select("row", "found.*"), "lang_pred", "score", "spans"
    )


def _count_features(
    examples: DataFrame, languages: Sequence[str], buckets: int
) -> np.ndarray:
    """Return a matrix with one column per language: n-gram counts by bucket, then letter counts by script."""
    script_table = build_script_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                totals = np.zeros(buckets + NUM_SCRIPT_IDS)
                for row_slice in iter_batch_slices(_MAX_CHUNK_CELLS // 4, texts):
                    _, _, vocabulary = _tokenize_texts(
                        to_bytes(texts[row_slice]), script_table, buckets
                    )
                    word_counts = np.bincount(vocabulary.uses)
                    lengths = vocabulary.lengths
                    totals[buckets:] += np.bincount(
                        vocabulary.scripts, word_counts * lengths, NUM_SCRIPT_IDS
                    )
                    for bucket_ids in vocabulary.grams:
                        totals[:buckets] += np.bincount(
                            bucket_ids, np.repeat(word_counts, lengths + 1), buckets
                        )
                feature_ids = np.flatnonzero(totals)
                columns = [
                    feature_ids,
                    np.full(len(feature_ids), languages.index(label)),
                    totals[feature_ids],
                ]
                yield pa.record_batch(columns, ["feature", "language", "uses"])

    partial_counts = examples.select("label", "text").mapInArrow(
        count_partition, "feature bigint, language bigint, uses double"
    )
    total_counts = (
        partial_counts.groupBy("feature", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((buckets + NUM_SCRIPT_IDS, len(languages)))
    counts[to_numpy(total_counts["feature"]), to_numpy(total_counts["language"])] = (
        to_numpy(total_counts["uses"])
    )
    return counts


def _tokenize_texts(
    texts: Sequence[bytes], script_table: np.ndarray, buckets: int
) -> tuple[WordSpans, np.ndarray, _Vocabulary]:
    """Split texts into single-script words and hash their character n-grams into buckets.

    One n-gram of each length ends at every letter and at every end-of-word boundary.
    """
    code_points, text_starts = lowercase_code_points(texts)
    scripts = lookup_scripts(code_points, script_table)
    words = find_words(code_points, scripts, text_starts)
    encoded = pc.dictionary_encode(pa.array(words.hashes))
    vocab_ids = to_numpy(encoded.indices)
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[vocab_ids] = np.arange(len(vocab_ids))
    starts = words.starts[representatives]
    lengths = (words.ends - words.starts)[representatives]

    word_indices, offsets = expand_counts(lengths + 1)
    letters = (
        code_points[starts[word_indices] + offsets] * (offsets < lengths[word_indices])
    ).astype(np.uint64)
    hashes = np.ones(len(letters), np.uint64)
    ngram_buckets = []
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(letters, lag) * (offsets >= lag)) * HASH_BASE
        ngram_buckets.append(((hashes >> 32) * buckets >> 32).view(np.int64))
    return (
        words,
        text_starts,
        _Vocabulary(vocab_ids, scripts[starts], lengths, ngram_buckets),
    )


def _score_words(vocabulary: _Vocabulary, model: LanguageModel) -> np.ndarray:
    """Return log odds per word and language, relative to the word's best candidate, or all 0 if it has none."""
    word_offsets = np.cumsum(vocabulary.lengths + 1) - vocabulary.lengths - 1
    scores = np.add.reduceat(
        sum(
            model.gram_scores.take(bucket_ids, axis=0)
            for bucket_ids in vocabulary.grams
        ),
        word_offsets,
    )
    is_candidate = model.candidates[vocabulary.scripts]
    is_unknown_script = ~is_candidate.any(axis=1)
    scores[is_unknown_script], is_candidate[is_unknown_script] = 0, True
    scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
    return np.where(is_candidate, np.maximum(scores, -MAX_WORD_EVIDENCE), -np.inf).take(
        vocabulary.uses, axis=0
    )


def _predict_languages(
    texts: Sequence[bytes],
    model: LanguageModel,
    script_table: np.ndarray,
    switch_penalty: float,
) -> pa.Array:
    words, text_starts, vocabulary = _tokenize_texts(
        texts, script_table, len(model.gram_scores)
    )
    letter_counts = np.bincount(words.owners, words.ends - words.starts, len(texts))
    expected_letters = np.zeros((len(texts), len(model.languages)))
    first_words = last_words = labels = np.empty(0, np.int64)
    if letter_counts.any():
        scores = _score_words(vocabulary, model)
        is_text_start = np.diff(words.owners, prepend=-1) > 0
        scores[is_text_start] += model.log_priors
        first_words, labels = decode_spans(scores, is_text_start, switch_penalty)
        last_words = np.append(first_words[1:], len(scores)) - 1
        span_logits = np.add.reduceat(scores, first_words, dtype=np.float64)
        span_probs = np.exp(
            span_logits - np.logaddexp.reduce(span_logits, axis=1, keepdims=True)
        )
        known_letters = (
            vocabulary.lengths * model.candidates.any(axis=1)[vocabulary.scripts]
        )[vocabulary.uses]
        np.add.at(
            expected_letters,
            words.owners[first_words],
            span_probs * np.add.reduceat(known_letters, first_words)[:, None],
        )

    language_codes = pa.array([*model.languages, UNDETERMINED])
    text_indices = words.owners[first_words]
    bounds = [
        words.starts[first_words] - text_starts[text_indices],
        words.ends[last_words] - text_starts[text_indices],
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, language_codes.take(labels)], ["start", "end", "lang"]
    )
    results = [
        language_codes.take(
            np.where(
                letter_counts > 0, expected_letters.argmax(axis=1), len(model.languages)
            )
        ),
        np.minimum(expected_letters.max(axis=1) / np.maximum(letter_counts, 1), 1),
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32),
            spans,
        ),
    ]
    return pa.StructArray.from_arrays(results, ["lang_pred", "score", "spans"])
