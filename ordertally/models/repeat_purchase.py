"""Predict the probability that each known customer orders in the next batch.

A logistic regression is trained on every historical batch except the first. The features describe
a customer's activity before that batch, and the label is whether the customer ordered in it.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    when,
)

from ordertally.functions.items import has_items
from ordertally.workspace import Scratch

# Exponential decay factor: the weight of a batch's documents relative to the next batch's.
DECAY = 0.6


def activity_by_batch(orders: DataFrame) -> DataFrame:
    """Count documents that have a customer and items, as ``(customer_id, batch_no, documents)``."""
    eligible_orders = orders.filter(col("customer_id").isNotNull() & has_items())
    return eligible_orders.groupBy("customer_id", "batch_no").agg(
        count("*").alias("documents")
    )


def backtest(orders: DataFrame, label_batches: int | None = None) -> DataFrame:
    """Score customers with the last batch held out, and add its outcome as ``ordered_again``."""
    activity = Scratch(orders.sparkSession, "activity").store(activity_by_batch(orders))
    holdout_batch = activity.agg(F.max("batch_no")).first()[0]
    scores = score_next_batch(
        activity.filter(col("batch_no") < lit(holdout_batch)), label_batches
    )
    holdout_activity = activity.filter(col("batch_no") == lit(holdout_batch))
    labels = holdout_activity.select("customer_id", lit(True).alias("ordered_again"))
    return scores.join(labels, "customer_id", "left").fillna({"ordered_again": False})


def score_next_batch(history: DataFrame, label_batches: int | None = None) -> DataFrame:
    """Return the model ``score`` and a baseline for each customer in `activity_by_batch` output.

    The baseline, ``plain_guess``, is the fraction of batches in which the customer was active. If
    the training set is empty or has only one class, the score is the Laplace-smoothed baseline.

    By default every eligible batch provides labels, giving one example per customer and batch.
    For a very long history, set ``label_batches`` to use only that many of the latest.
    """
    batches = sorted(
        row.batch_no for row in history.select("batch_no").distinct().collect()
    )
    first_target = 1 if label_batches is None else max(1, len(batches) - label_batches)
    scratch = Scratch(history.sparkSession, "examples")
    examples = scratch.store(_build_examples(history, batches, first_target))
    training_set = examples.filter(col("target") < len(batches))
    scoring_set = examples.filter(col("target") == len(batches))

    positive_rate = training_set.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        score = (col("active_batches") + 1) / (col("target") + 2)
    else:
        scoring_set = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(training_set)
            .transform(scoring_set)
        )
        # Round for determinism: further digits depend on task completion order.
        score = F.round(vector_to_array(col("probability"))[1], 6)
    baseline = col("active_batches") / col("target")
    return scoring_set.select(
        "customer_id",
        "active_batches",
        score.alias("score"),
        baseline.alias("plain_guess"),
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Return the mean squared error (Brier score) of the model and the baseline in one row."""
    label = col("ordered_again").cast("double")
    return predictions.agg(
        count("*").alias("customers"),
        avg((col("score") - label) ** 2).alias("model_error"),
        avg((col("plain_guess") - label) ** 2).alias("plain_guess_error"),
    )


def _build_examples(
    history: DataFrame, batches: list[int], first_target: int
) -> DataFrame:
    """Build one row per customer and ``target``, the zero-based index of the batch to predict."""
    targets = list(range(first_target, len(batches) + 1))
    batch_idx = col("place")
    target_idx = col("target")
    before_target = batch_idx < target_idx
    summary = (
        history.withColumn(
            "place", array_position(_bigint_array(batches), col("batch_no")) - 1
        )
        .withColumn("target", explode(_bigint_array(targets)))
        .groupBy("customer_id", "target")
        .agg(
            count_if(before_target).alias("active_batches"),
            F.sum(when(before_target, col("documents"))).alias("documents"),
            F.sum(
                when(
                    before_target, col("documents") * DECAY ** (target_idx - batch_idx)
                )
            ).alias("recent"),
            F.max(target_idx - batch_idx).alias("known_for"),
            F.min(when(before_target, target_idx - batch_idx)).alias("idle_for"),
            bool_or(batch_idx == target_idx).cast("double").alias("label"),
        )
        .filter(col("active_batches") > 0)
    )
    features = array(
        col("active_batches") / col("known_for"),
        log(col("documents") / col("known_for")),
        log1p("recent"),
        log("idle_for"),
        1 / col("known_for"),
    )
    feature_vector = array_to_vector(features).alias("features")
    return summary.select(
        "customer_id", "target", "active_batches", "label", feature_vector
    )


def _bigint_array(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")
