"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on high-quality texts and the other on low-quality texts. The size difference per byte of
text is passed to a logistic regression, which is fitted on texts held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, octet_length

from stratavec.functions.arrays import to_numpy
from stratavec.llm.learning import fit_logistic_regression, sigmoid, sample_per_label
from stratavec.llm.records import (
    nest_rows,
    text_or_empty,
    unnest_rows,
    limit_arrow_batch_size,
)
from stratavec.llm.words import iter_batch_slices, to_bytes
from stratavec.options import DEFAULT_SEED, require_positive_ints

# Maximum size of a compression chunk. In longer chunks, back-references to the text itself outweigh the dictionary.
CHUNK_BYTES = 2048
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 4
# Texts whose raw or compressed size is about this small or smaller carry little signal.
SHORT_TEXT_BYTES = 64

_PORTION_BYTES = 1 << 20
_NUM_FEATURES = 4


class QualityModel(NamedTuple):
    """The two dictionaries, and the weights that map `_extract_features` output to the log odds of high quality."""

    bad: bytes
    good: bytes
    weights: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2000,
    bytes_per_label: int = 8 << 20,
    dictionary_bytes: int = 256 << 10,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train on the (doc_id, text) rows labelled 0 or 1 in `labels` (doc_id, quality); other labels are ignored.

    The model is fitted on a deduplicated random sample of whole texts: at most `texts_per_label` per label, stopping
    once `bytes_per_label` is reached. Scores are calibrated to the class prior, the fraction of positives among all
    labelled texts. If either class is missing, every text scores that prior, or 0.5 if there are no labels at all.
    """
    require_positive_ints(
        texts_per_label=texts_per_label,
        bytes_per_label=bytes_per_label,
        dictionary_bytes=dictionary_bytes,
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    valid_labels = (
        labels.selectExpr("doc_id", "int(quality) AS label")
        .filter("label IN (0, 1)")
        .join(texts, "doc_id", "semi")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    prior_log_odds = np.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    if len(label_counts) < 2:
        return QualityModel(
            b"", b"", np.append(prior_log_odds, np.zeros(_NUM_FEATURES - 1))
        )

    sampled = texts.join(
        broadcast(sample_per_label(valid_labels, label_counts, texts_per_label, seed)),
        "doc_id",
    )
    deduplicated = sampled.groupBy("label", "text").agg(F.min("draw").alias("draw"))
    running_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    train_df = deduplicated.withColumn(
        "earlier", running_bytes - octet_length("text")
    ).filter(col("earlier") < bytes_per_label)
    examples = train_df.toArrow().sort_by(
        [("label", "ascending"), ("earlier", "ascending"), ("draw", "ascending")]
    )
    return _fit_model(
        to_bytes(examples["text"]),
        to_numpy(examples["label"]),
        prior_log_odds,
        dictionary_bytes,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that `text` is high quality, and `predicted`: 1 if the score is at least 0.5, else 0.

    No shuffle is required. Null text is scored as empty text, which behaves like very short text. Identical texts get
    identical scores, and existing `score` and `predicted` columns are overwritten. Long texts are compressed in chunks
    without truncation. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressor(model.bad), _build_compressor(model.good)
        for texts in batches:
            features = [
                _extract_features(to_bytes(texts[rows]), compressors)
                for rows in iter_batch_slices(_PORTION_BYTES, texts)
            ]
            yield pa.array(
                sigmoid((np.concatenate(features) * model.weights).sum(axis=1))
            )

    scored = nest_rows(documents, score=score(text_or_empty()))
    return unnest_rows(
        scored.withColumn("predicted", expr("int(score >= 0.5)")), "score", "predicted"
    )


def _fit_model(
    texts: Sequence[bytes],
    labels: np.ndarray,
    prior_log_odds: float,
    dictionary_bytes: int,
) -> QualityModel:
    def train_dictionaries(train_mask: np.ndarray) -> list[bytes]:
        rows_by_label = (
            np.flatnonzero(train_mask & (labels == label)) for label in (0, 1)
        )
        return [
            _build_dictionary([texts[row] for row in rows], dictionary_bytes)
            for rows in rows_by_label
        ]

    features = np.empty((len(texts), _NUM_FEATURES))
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    for fold in np.unique(folds):
        compressors = [
            _build_compressor(dictionary)
            for dictionary in train_dictionaries(folds != fold)
        ]
        features[folds == fold] = _extract_features(
            texts[fold::CALIBRATION_FOLDS], compressors
        )

    # Platt's smoothed targets keep the weights finite when the sample is perfectly separable.
    num_bad, num_good = np.bincount(labels)
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    weights = fit_logistic_regression(
        features, targets, np.zeros(_NUM_FEATURES), pull=1e-4
    )
    weights[0] += prior_log_odds - np.log((num_good + 1) / (num_bad + 1))
    return QualityModel(*train_dictionaries(folds >= 0), weights)


def _extract_features(
    texts: Sequence[bytes], compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return per-text features: intercept, normalised size difference, inverse raw size and inverse compressed size.

    The size difference is near 0 for short or repetitive texts regardless of quality. The last two features let the
    calibration model those cases separately.
    """
    sizes = [
        [
            sum(len(compressor.compress(chunk)) for chunk in _split_chunks(text))
            for text in texts
        ]
        for compressor in compressors
    ]
    bad_size, good_size = np.array(sizes)
    raw = np.array([len(text) for text in texts]) + SHORT_TEXT_BYTES
    compressed = bad_size + good_size + SHORT_TEXT_BYTES
    return np.column_stack(
        [
            np.ones(len(texts)),
            (bad_size - good_size) / raw,
            SHORT_TEXT_BYTES / raw,
            SHORT_TEXT_BYTES / compressed,
        ]
    )


def _split_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * index // num_chunks : len(text) * (index + 1) // num_chunks]
        for index in range(num_chunks)
    ]


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw texts if there are too few to train on."""
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[-size:]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, compression_dict, write_dict_id=False
    )
