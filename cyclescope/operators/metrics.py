"""Evaluation of scored rows: accuracy, ROC points and the area under the curve.

Scores are ``(model, score, label)`` rows. All metrics are aggregations over
distinct scores; cumulative counts use range-split prefix sums, so the number
of test rows per model is not limited by what one task can hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclescope.operators.ordering import ordered_positions, prefix_sums


def accuracy(scored: DataFrame, models: DataFrame, predicted: str = "predicted",
             label: str = "label") -> DataFrame:
    """Per model: rows, rows whose prediction equals the label, and their share.

    A null prediction counts as wrong; a model without rows gets a null accuracy.
    """
    per = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(predicted) == F.col(label)).alias("correct"),
    )
    return models.join(per, "model", "left").select(
        "model",
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
        F.coalesce("correct", F.lit(0)).alias("correct"),
        F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).alias("accuracy"),
    )


def score_steps(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per model and distinct score: positives (tp) and negatives (fp) at that score."""
    return scored.where(F.col(score).isNotNull()).groupBy("model", score).agg(
        F.count_if(F.col(label) == 1).alias("tp"),
        F.count_if(F.col(label) == 0).alias("fp"),
    )


def class_totals(scored: DataFrame, models: DataFrame, label: str = "label") -> DataFrame:
    per = scored.groupBy("model").agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    return models.join(per, "model", "left").select(
        "model",
        F.coalesce("positives", F.lit(0)).alias("positives"),
        F.coalesce("negatives", F.lit(0)).alias("negatives"),
    )


def roc_points(
    scored: DataFrame, models: DataFrame, score: str = "score", label: str = "label"
) -> DataFrame:
    """ROC curve per model: ``(model, point, threshold, fpr, tpr)``.

    Tied scores form one point. An interior point whose (FP, TP) step in equals
    its step out is dropped; the first and last stay; the origin (threshold
    +Infinity) is point 0. With one class, a model gets point 0 with null rates.
    """
    steps = score_steps(scored, score, label)
    cum = prefix_sums(steps, [F.col(score).desc()], ["tp", "fp"], keys=["model"])
    nxt = cum.select(
        "model",
        (F.col("position") - 1).alias("position"),
        F.col("tp").alias("_next_tp"),
        F.col("fp").alias("_next_fp"),
    )
    linked = cum.join(nxt, ["model", "position"], "left")
    keep = (
        (F.col("position") == 0)
        | F.col("_next_tp").isNull()
        | (F.col("_next_tp") != F.col("tp"))
        | (F.col("_next_fp") != F.col("fp"))
    )
    kept = linked.where(keep).select("model", score, "cum_tp", "cum_fp")
    numbered = ordered_positions(kept, [F.col(score).desc()], keys=["model"], out="point", start=1)
    totals = class_totals(scored, models, label)
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    curve = numbered.join(totals, "model").where(both).select(
        "model",
        F.col("point").cast("int").alias("point"),
        F.col(score).alias("threshold"),
        (F.col("cum_fp") / F.col("negatives")).alias("fpr"),
        (F.col("cum_tp") / F.col("positives")).alias("tpr"),
    )
    origin = totals.select(
        "model",
        F.lit(0).alias("point"),
        F.lit(float("inf")).alias("threshold"),
        F.when(both, F.lit(0.0)).alias("fpr"),
        F.when(both, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(curve)


def _auc_from_steps(steps: DataFrame, order_col: str, totals: DataFrame, window: bool) -> DataFrame:
    # Area = sum over distinct scores of fp * (TP above + tp / 2) / (P * N):
    # the trapezoid rule, equal to the rank statistic with ties counted half.
    if window:
        w = Window.partitionBy("model").orderBy(F.col(order_col).desc()).rowsBetween(
            Window.unboundedPreceding, 0
        )
        cum = steps.withColumn("cum_tp", F.sum("tp").over(w))
    else:
        cum = prefix_sums(steps, [F.col(order_col).desc()], ["tp"], keys=["model"])
    area = cum.groupBy("model").agg(
        F.sum(F.col("fp") * (F.col("cum_tp") - F.col("tp") / F.lit(2.0))).alias("_area")
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return totals.join(area, "model", "left").select(
        "model",
        F.when(both, F.col("_area") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def roc_auc(scored: DataFrame, models: DataFrame, score: str = "score",
            label: str = "label") -> DataFrame:
    """Exact trapezoid area under each model's ROC curve; null with one class."""
    steps = score_steps(scored, score, label)
    return _auc_from_steps(steps, score, class_totals(scored, models, label), window=False)


def roc_auc_binned(
    scored: DataFrame,
    models: DataFrame,
    bins: int = 1000,
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Approximate AUC from scores grouped into at most ``bins`` bins per model.

    The bins' edges are approximate quantiles, so every bin holds about the same
    number of rows however the scores cluster, and rows in one bin count as tied.
    The running sum over the bins is small and needs no sorting of the scores.
    ``bins`` in the result is how many have rows: fewer than asked for if scores repeat.
    """
    valid = scored.where(F.col(score).isNotNull())
    shares = [i / bins for i in range(1, bins)]
    edges = valid.groupBy("model").agg(
        F.array_distinct(F.percentile_approx(score, shares, 10 * bins)).alias("_edges"))
    binned = valid.join(edges, "model").withColumn(
        "_bin", F.size(F.filter("_edges", lambda edge: edge < F.col(score))))
    steps = binned.groupBy("model", "_bin").agg(
        F.count_if(F.col(label) == 1).alias("tp"),
        F.count_if(F.col(label) == 0).alias("fp"),
    )
    auc = _auc_from_steps(steps, "_bin", class_totals(scored, models, label), window=True)
    used = steps.groupBy("model").agg(F.count(F.lit(1)).cast("int").alias("bins"))
    return auc.join(used, "model", "left").withColumn("bins", F.coalesce("bins", F.lit(0)))


def model_names(spark, names: Sequence[str]) -> DataFrame:
    """The evaluated model names as a DataFrame, so models without rows still report."""
    return spark.createDataFrame([(n,) for n in names], "model string")
