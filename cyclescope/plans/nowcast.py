"""Recession probability of the newest quarters, before their growth figures are published.

Index prices, yields, sentiment and oil are known within days, growth only months
later. The study's penalised models turn the former into a probability for the time between.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.operators.models import LogitFit, probability
from cyclescope.plans.panel import merged_panel
from cyclescope.plans.study import MODELS, build_study


def open_quarters(panel: DataFrame) -> DataFrame:
    """Rows of ``panel`` later than their area's last quarter with a growth figure.

    A gap with a later figure isn't open. Without any figure, all quarters of an area are.
    """
    published = F.max(F.when(F.col("gdp_pct_change_quarterly").isNotNull(), F.col("quarter"))).over(
        Window.partitionBy("area_id"))
    return panel.withColumn("published", published).where(
        F.col("published").isNull() | (F.col("quarter") > F.col("published"))).drop("published")


def nowcast_rows(panel: DataFrame, fits: Mapping[str, LogitFit]) -> DataFrame:
    """One row per model and open quarter of ``panel``: model, area_id, quarter, probability.

    ``probability`` is null if the model has no fit or one of its own predictors is null.
    """
    scores = [
        F.struct(F.lit(name).alias("model"),
                 probability(fits[name].coef if fits[name].converged else None, features).alias("probability"))
        for name, features in MODELS.items()
    ]
    scored = open_quarters(panel).select("area_id", "quarter", F.explode(F.array(*scores)).alias("score"))
    return scored.select("score.model", "area_id", "quarter", "score.probability")


def recession_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recession probability, by each penalised model, of every quarter whose growth isn't published yet."""
    return nowcast_rows(merged_panel(spark, data_dir, every_year=True), build_study(spark, data_dir).ridge_fits)
