"""Train the classifier for loose PII candidates.

Run `python -m starloom.llm.pii.training model.json` to retrain the default model.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from statistics import median_high

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.pii.candidates import (
    FEATURES,
    LOOSE_GENERATORS,
    features,
    find_candidate_spans,
)
from starloom.llm.pii.examples import generate_annotated_sentences
from starloom.llm.pii.model import SpanModel, Tree
from starloom.llm.tables import stage
from starloom.session import build_session
from starloom.workspace import new_folder

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

_THRESHOLD_STEPS = 100


def train_span_model(
    annotated_df: DataFrame,
    trees: int = 40,
    max_depth: int = 4,
    min_precision: float = 0.98,
) -> SpanModel:
    """Fit and calibrate gradient-boosted trees on candidates from texts with annotated `spans` (see ANNOTATED_SCHEMA).

    A candidate is positive if it exactly matches an annotated span. A third of the texts are held out from boosting
    and used to calibrate margins into probabilities (Platt scaling) and select thresholds. Each kind gets the threshold
    with the fewest errors among those that meet `min_precision`. A kind with no such threshold accepts no candidates.
    """
    span = F.col("span")
    candidates_df = annotated_df.select(
        "text",
        "spans",
        F.explode(find_candidate_spans(F.col("text"), LOOSE_GENERATORS)).alias("span"),
    ).select(
        span.kind.alias("kind"),
        features(span).alias("values"),
        F.array_contains("spans", F.struct("span.kind", "span.start", "span.end"))
        .cast("double")
        .alias("label"),
        (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held_out"),
    )
    candidates_df = stage(candidates_df.fillna({"label": 0}), "candidates").withColumn(
        "features", array_to_vector("values")
    )
    holdout_df = candidates_df.filter("held_out")

    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).fit(candidates_df.filter("NOT held_out"))
    margin = array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1)).alias(
        "features"
    )
    calibrator = LogisticRegression(regParam=1e-4).fit(
        gbt_model.transform(holdout_df).select("label", margin)
    )
    slope = round(float(calibrator.coefficients[0]), 4)
    intercept = round(calibrator.intercept, 4)
    model = SpanModel(
        _extract_trees(annotated_df.sparkSession, gbt_model), slope, intercept, {}
    )
    return replace(
        model, thresholds=_select_thresholds(holdout_df, model, min_precision)
    )


def _extract_trees(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> list[Tree]:
    """Extract the trees with leaves scaled by tree weight. PySpark exposes the nodes only through the saved model."""
    model_dir = new_folder(spark, "span-trees")
    gbt_model.save(model_dir)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_dir}/data").collect()
    }

    def build_subtree(tree_id: int, node_id: int, weight: float) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return round(weight * node.prediction, 3)
        left, right = (
            build_subtree(tree_id, child_id, weight)
            for child_id in (node.leftChild, node.rightChild)
        )
        feature, (threshold,) = (
            list(FEATURES)[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold,
        )
        return left if left == right else [feature, threshold, left, right]

    return [
        build_subtree(tree_id, 0, weight)
        for tree_id, weight in enumerate(gbt_model.treeWeights)
    ]


def _select_thresholds(
    candidates_df: DataFrame, model: SpanModel, min_precision: float
) -> dict[str, float]:
    probability = model.probabilities("array(values)")[0]
    steps = F.explode(
        F.sequence(F.lit(0), F.floor(probability * _THRESHOLD_STEPS).cast("int"))
    ).alias("step")
    accepted_by_step = candidates_df.select("kind", "label", steps).groupBy(
        "kind", "step"
    )
    metrics_df = accepted_by_step.agg(
        F.sum(2 * F.col("label") - 1).alias("gain"), F.avg("label").alias("precision")
    )
    eligible_df = metrics_df.filter(F.col("precision") >= min_precision)
    ties_df = eligible_df.groupBy("kind", "gain").agg(
        F.collect_list("step").alias("at")
    )
    best_steps = ties_df.groupBy("kind").agg(F.max_by("at", "gain")).collect()
    return {
        kind: median_high(steps) / _THRESHOLD_STEPS
        for kind, steps in sorted(best_steps)
    }


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Train the default model for personal data on made-up sentences."
    )
    parser.add_argument("output", help="the JSON file to write")
    output = parser.parse_args().output
    spark = build_session()
    train_span_model(
        spark.createDataFrame(
            generate_annotated_sentences(12_000, seed=0), ANNOTATED_SCHEMA
        )
    ).save(output)


if __name__ == "__main__":
    main()
