"""Predict missing product categories.

The model is a naive Bayes classifier over a product's words and attributes. It is a table of counts,
trained with one aggregation and applied with one join, so neither the vocabulary nor the set of
categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import is_known_member
from starloom.functions.text import comparable
from starloom.mining.holdout import is_held_out
from starloom.operators.balance import skew_aware_join
from starloom.schema import DIM_PRODUCT
from starloom.sources.tables import open_tables

_TEXT_COLUMNS = ("product_name", "product_description")
_CATEGORICAL_COLUMNS = (
    "pet_category",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
)
_NUMERIC_COLUMNS = ("product_price", "product_weight")

# Smoothing pseudo-count per token, distributed across categories in proportion to their size.
PRIOR_STRENGTH = 10


def _tokens() -> Column:
    """Extract a product's distinct words, categorical values and log2 buckets, each prefixed with its column name."""
    features = {
        name: F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
        for name in _TEXT_COLUMNS
    }
    features |= {name: F.array(comparable(name)) for name in _CATEGORICAL_COLUMNS}
    features |= {
        name: F.array(F.rint(F.log2(name)).cast("string")) for name in _NUMERIC_COLUMNS
    }

    def prefix_tokens(name: str) -> Column:
        return F.transform(
            features[name], lambda value: F.concat(F.lit(f"{name}:"), value)
        )

    return F.array_distinct(
        F.array_compact(
            F.flatten(F.array_compact(F.array(*map(prefix_tokens, features))))
        )
    )


def predict_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Fit on the `known_category` labels in `training` and return `product_id` and `predicted_category` for `products`.

    The candidates are the categories that share a token with the product, plus the majority class, which no other
    category can outscore without a matching token. Predictions are null only if the training set is empty.
    """
    training = training.withColumnRenamed("known_category", "category")
    class_counts = training.groupBy("category").agg(F.count("*").alias("size"))
    total, majority_class = class_counts.agg(
        F.sum("size"), F.max_by("category", F.struct("size", "category"))
    ).first()
    if majority_class is None:
        return products.select(
            "product_id", F.lit(None).cast("string").alias("predicted_category")
        )

    priors = class_counts.select("category", (F.col("size") / total).alias("prior"))
    token_counts = (
        training.select("category", F.explode(_tokens()).alias("token"))
        .groupBy("token", "category")
        .count()
    )
    evidence = F.log1p(F.col("count") / (PRIOR_STRENGTH * F.col("prior")))
    model = skew_aware_join(token_counts, priors, ["category"]).select(
        "token", "category", evidence.alias("evidence")
    )

    token_scores = skew_aware_join(
        products.select("product_id", F.explode(_tokens()).alias("token")),
        model,
        ["token"],
    ).drop("token")
    fallback = products.select(
        "product_id",
        F.lit(majority_class).alias("category"),
        F.lit(0.0).alias("evidence"),
    )
    scores = (
        token_scores.unionByName(fallback)
        .groupBy("product_id", "category")
        .agg(F.sum("evidence").alias("evidence"))
    )
    prediction = F.max_by(
        "category", F.struct(F.log("prior") + F.col("evidence"), "category")
    )
    return (
        skew_aware_join(scores, priors, ["category"])
        .groupBy("product_id")
        .agg(prediction.alias("predicted_category"))
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for all unlabelled products, and for the holdout set so the model can be evaluated."""
    products = (
        open_tables(spark, data_dir)
        .read(DIM_PRODUCT)
        .filter(is_known_member("product_id"))
    )
    products = products.withColumn("known_category", comparable("product_category"))
    is_training = F.isnotnull("known_category") & ~is_held_out("product_id")
    products_to_score = products.filter(~is_training)
    predictions = predict_categories(products.filter(is_training), products_to_score)
    return products_to_score.select("product_id", "known_category").join(
        predictions, "product_id"
    )
