"""Extract the main text of web pages by computing a minimum cut over their text blocks.

A linear classifier scores each block as content or boilerplate. Its log odds set the capacity of the block's edge
to the source or the sink. Edges between blocks that are adjacent or close in the DOM tree penalize labelling them
differently, so the minimum cut is the lowest-cost labelling of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, xxhash64

from stratavec.functions.arrays import to_matrix, to_numpy
from stratavec.llm.block_features import BlockFeatures, extract_block_features
from stratavec.llm.html_blocks import Block, split_blocks, tree_distance
from stratavec.llm.learning import fit_logistic_regression
from stratavec.llm.min_cut import find_min_cut_source_side
from stratavec.llm.records import (
    nest_rows,
    text_or_empty,
    unnest_rows,
    limit_arrow_batch_size,
)
from stratavec.llm.words import iter_batch_slices, to_bytes
from stratavec.options import DEFAULT_SEED, require_positive_ints

# Hand-tuned feature weights for the log odds that a block is content. `fit_block_weights` refines them.
DEFAULT_WEIGHTS = BlockFeatures(
    constant=-2.5,
    furniture_share=-11.0,
    doubtful_name=-1.0,
    link_share=-4.5,
    cited_link_share=1.4,
    in_marked_article=0.25,
    outside_marked_article=-3.0,
    in_densest_container=5.0,
    is_headline=6.0,
    length=2.0,
    ends_sentence=0.5,
    small_print=-2.0,
    is_rights_line=-7.0,
)
# Penalties, in log odds, for assigning different labels to adjacent blocks and to sibling blocks.
ADJACENCY_COST = 0.3
SIBLING_COST = 0.7

_CAPACITY_SCALE = 1000
_PORTION_BYTES = 1 << 20
_BLOCKS_TYPE = pa.list_(
    pa.struct([("text", pa.string()), ("odds", pa.float64()), ("content", pa.bool_())])
)


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 1.0
) -> DataFrame:
    """Extract the main text from the `html` column, adding `text` and `blocks` columns without a shuffle.

    `text` is the content blocks joined by spaces. `blocks` lists (text, odds, content) for every visible block, where
    `odds` is the classifier's log odds and `content` is the min-cut label. `smoothness` scales the edges between
    blocks; at 0 only the classifier is used. Ties are labelled as boilerplate.

    Null and empty pages, and pages without content, get the text "". Each page is processed in full by a single task,
    regardless of its length. Duplicate rows get identical results, and empty input produces empty output. Existing
    `text` and `blocks` columns are overwritten.
    """
    if smoothness < 0:
        raise ValueError(f"smoothness must not be negative, got {smoothness!r}")
    limit_arrow_batch_size(pages.sparkSession)

    @arrow_udf("array<struct<text: string, odds: double, content: boolean>>")
    def classify_pages(column: pa.Array) -> pa.Array:
        chunks = (
            to_bytes(column[rows]) for rows in iter_batch_slices(_PORTION_BYTES, column)
        )
        results = (
            [
                classify_blocks(html.decode(errors="replace"), weights, smoothness)
                for html in chunk
            ]
            for chunk in chunks
        )
        return pa.concat_arrays([pa.array(result, _BLOCKS_TYPE) for result in results])

    labelled_df = nest_rows(pages, blocks=classify_pages(text_or_empty("html")))
    main_text = expr("array_join(filter(blocks, block -> block.content).text, ' ')")
    return unnest_rows(labelled_df.withColumn("text", main_text), "text", "blocks")


def classify_blocks(
    html: str, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 1.0
) -> list[tuple[str, float, bool]]:
    """Return (text, log odds, is content) for each block of a single page."""
    elements, blocks = split_blocks(html)
    log_odds = [
        sum(map(mul, features, weights))
        for features in extract_block_features(elements, blocks)
    ]
    edges = (
        (left, right, round(cost * smoothness * _CAPACITY_SCALE))
        for left, right, cost in _smoothness_edges(blocks)
    )
    is_content = find_min_cut_source_side(
        [round(value * _CAPACITY_SCALE) for value in log_odds], edges
    )
    return list(zip((block.text for block in blocks), log_odds, is_content))


def fit_block_weights(
    examples: DataFrame, max_blocks: int = 200_000, seed: int = DEFAULT_SEED
) -> BlockFeatures:
    """Train the block classifier on (html, text) rows, where `text` is the page's ground-truth main text.

    Training uses a random sample of at most `max_blocks` blocks and starts from the default weights. Weights for
    which the examples provide no signal keep their defaults. Rows with a null in either column are ignored.
    """
    require_positive_ints(max_blocks=max_blocks)
    limit_arrow_batch_size(examples.sparkSession)
    schema = pa.schema(
        [
            ("text", pa.string()),
            ("features", pa.list_(pa.float64())),
            ("content", pa.bool_()),
        ]
    )

    def featurize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                elements, blocks = split_blocks(page["html"])
                ground_truth, texts = f" {' '.join(page['text'].split())} ", [
                    block.text for block in blocks
                ]
                features = [
                    list(map(float, values))
                    for values in extract_block_features(elements, blocks)
                ]
                yield pa.record_batch(
                    [texts, features, [f" {text} " in ground_truth for text in texts]],
                    schema,
                )

    pages = examples.select("html", "text").dropna()
    features_df = pages.mapInArrow(
        featurize_pages, "text string, features array<double>, content boolean"
    )
    sample = (
        features_df.orderBy(xxhash64(lit(seed), "text", "features"))
        .drop("text")
        .limit(max_blocks)
        .toArrow()
    )
    if not sample.num_rows:
        return DEFAULT_WEIGHTS
    weights = fit_logistic_regression(
        to_matrix(sample["features"]),
        to_numpy(sample["content"]),
        np.array(DEFAULT_WEIGHTS),
        1.0,
    )
    return BlockFeatures(*weights.tolist())


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges from each block to the previous block (weighted by tree proximity) and to its previous sibling."""
    last_child = {}
    for index, block in enumerate(blocks):
        if index:
            distance = max(tree_distance(blocks[index - 1].holder, block.holder), 2)
            yield index - 1, index, ADJACENCY_COST + SIBLING_COST * 2 / distance
        sibling = last_child.get(block.holder.parent, index - 1)
        if sibling < index - 1:
            yield sibling, index, SIBLING_COST
        last_child[block.holder.parent] = index
