"""Link prediction and vertex classification with Spark ML models trained on embeddings."""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, expr

from stratavec.functions.vectors import dot, vector_sum
from stratavec.operators.embeddings import normalize_vectors
from stratavec.operators.joins import lookup_join, join_endpoints
from stratavec.operators.ranking import add_row_numbers
from stratavec.operators.similarity import similar_vertices
from stratavec.operators.sizing import repartition_across_tasks
from stratavec.options import require_choice, require_positive_ints
from stratavec.workspace import materialize, row_count


def predict_links(
    examples: DataFrame, unit_vectors: DataFrame, max_iterations: int = 200
) -> DataFrame:
    """Return (pair_id, src, dst, probability) for held-out and unlabelled pairs whose endpoints have valid vectors.

    Trains a logistic regression on the remaining (pair_id, src, dst, linked, holdout) `examples`, using the cosine
    similarity and element-wise product of the two unit vectors as features. The probability is null unless the
    training set contains both classes. Training runs to convergence, and warns if it reaches `max_iterations` first.
    """
    masked_examples = examples.selectExpr(
        "pair_id", "src", "dst", "IF(holdout, NULL, double(linked)) AS label"
    )
    features = array_append(
        expr("zip_with(src_unit, dst_unit, (x, y) -> x * y)"),
        dot("src_unit", "dst_unit"),
    )
    pairs = join_endpoints(
        repartition_across_tasks(masked_examples, "pair_id"), unit_vectors, "inner"
    ).select(*masked_examples.columns, features.alias("features"))
    pairs = materialize(pairs).withColumn("features", array_to_vector("features"))

    inference_df = pairs.filter("label IS NULL")
    if not pairs.selectExpr("max(label) > min(label)").first()[0]:
        return inference_df.selectExpr(
            "pair_id", "src", "dst", "double(NULL) AS probability"
        )
    model = _fit_logistic(pairs.filter("label IS NOT NULL"), max_iterations)
    scored = model.transform(inference_df)
    return scored.select(
        "pair_id", "src", "dst", vector_to_array("probability")[1].alias("probability")
    )


def classify_vertices(
    examples: DataFrame,
    unit_vectors: DataFrame,
    dim: int,
    model: str = "softmax",
    max_iterations: int = 200,
) -> DataFrame:
    """Return (vertex, category, predicted) for held-out and uncategorised vertices that have valid vectors.

    The model is trained on the remaining (vertex, category, holdout) `examples`; if there are none, it predicts null.
    A "softmax" regression runs to convergence, and warns if it reaches `max_iterations` first. Every task gets a full
    copy of it, so for many thousands of categories use "nearest_mean", which keeps the centroids in a DataFrame.
    """
    require_choice("model", model, ("softmax", "nearest_mean"))
    dataset = materialize(
        repartition_across_tasks(
            examples.select("vertex", "category", "holdout").join(
                unit_vectors, "vertex"
            ),
            "vertex",
        )
    )
    train_df = dataset.filter("NOT holdout AND category IS NOT NULL")
    inference_df = dataset.filter("holdout OR category IS NULL")
    categories = materialize(train_df.select("category").distinct())
    if row_count(categories) < 2:
        return inference_df.select(
            "vertex",
            "category",
            categories.agg(F.max("category")).scalar().alias("predicted"),
        )

    label_index = add_row_numbers(categories, ["category"], "label")
    train_df = lookup_join(train_df, label_index, ["category"], "inner")
    if model == "softmax":
        predictions = _predict_softmax(train_df, inference_df, max_iterations)
    else:
        predictions = _predict_nearest_centroid(train_df, inference_df, dim)
    decoded = lookup_join(
        predictions,
        label_index.withColumnRenamed("category", "predicted"),
        ["label"],
        "inner",
    )
    return decoded.select("vertex", "category", "predicted")


def _fit_logistic(train_df: DataFrame, max_iterations: int) -> LogisticRegressionModel:
    require_positive_ints(max_iterations=max_iterations)
    model = LogisticRegression(maxIter=max_iterations, regParam=0.01, tol=1e-4).fit(
        train_df
    )
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the regression had not converged after {max_iterations} iterations",
            stacklevel=3,
        )
    return model


def _predict_softmax(
    train_df: DataFrame, inference_df: DataFrame, max_iterations: int
) -> DataFrame:
    features = array_to_vector("unit")
    model = _fit_logistic(train_df.withColumn("features", features), max_iterations)
    predictions = model.transform(inference_df.withColumn("features", features))
    return predictions.selectExpr("vertex", "category", "bigint(prediction) AS label")


def _predict_nearest_centroid(
    train_df: DataFrame, inference_df: DataFrame, dim: int
) -> DataFrame:
    # Give the centroids negative ids and renumber the query vertices so that their ids cannot collide.
    centroids = train_df.groupBy(expr("-1 - label AS vertex")).agg(
        vector_sum("unit", dim).alias("vector")
    )
    queries = add_row_numbers(inference_df, ["vertex"], "seeker")
    nearest = similar_vertices(
        queries.selectExpr("seeker AS vertex", "unit"),
        normalize_vectors(centroids, dim),
        count=1,
    )
    matched = queries.join(
        nearest.selectExpr("vertex AS seeker", "neighbor"), "seeker", "left"
    )
    return matched.selectExpr(
        "vertex", "category", "coalesce(-1 - neighbor, 0) AS label"
    )
