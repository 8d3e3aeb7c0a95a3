"""Churn score: likelihood that a member leaves, learned from churn labels.

A logistic regression (Spark MLlib, trained on the executors) over the
member features.  Heavy-tailed money and count features enter through a
signed log transform so a few very large balances do not dominate, and all
predictors are standardised.  Members matching ``holdout`` never reach
training, so their labels cannot influence any score; they serve to measure
the model.  MemberID is never a predictor.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.operators.quality import validate_features

log = logging.getLogger(__name__)

PLAIN = ["tenure_years", "product_count"]
SIGNED_LOG = ["login_freq_90d", "avg_balance_trend", "nsf_count_6m", "debit_swipe_delta"]
FLAG = ["has_direct_deposit"]
PREDICTORS = [*PLAIN, *SIGNED_LOG, *FLAG]


def predictor_columns(features: DataFrame) -> DataFrame:
    """One row per MemberID with numeric predictors (a column that is null stays 0)."""
    def signed_log(c: str) -> Column:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        return F.signum(x) * F.log1p(F.abs(x))

    return features.dropDuplicates(["MemberID"]).select(
        "MemberID",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PLAIN],
        *[signed_log(c).alias(c) for c in SIGNED_LOG],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FLAG],
    )


def train_churn_model(features: DataFrame, outcomes: DataFrame, holdout: Column) -> PipelineModel:
    """Fit on labelled members outside ``holdout``."""
    labelled = predictor_columns(features).join(
        outcomes.select("MemberID", F.col("Churned").cast("double").alias("label")), on="MemberID", how="inner"
    )
    training = labelled.where(~holdout)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PREDICTORS, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    return pipeline.fit(training)


def score_members(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(MemberID, churn_score) with the score in [0, 1] for every distinct member."""
    scored = model.transform(predictor_columns(features))
    return scored.select("MemberID", vector_to_array("probability")[1].alias("churn_score"))


def churn_scores(features: DataFrame, outcomes: DataFrame, holdout: Column) -> DataFrame:
    """Train, score every member and confirm the scores pass the range check."""
    scores = score_members(train_churn_model(features, outcomes, holdout), features)
    report = validate_features(scores).where(F.col("check") == "churn_score_range").first()
    if report is None or report["status"] != "PASS":
        raise ValueError(f"churn scores outside [0, 1]: {report}")
    return scores


def holdout_report(scores: DataFrame, outcomes: DataFrame, holdout: Column, groups: int = 10) -> DataFrame:
    """How the churn score does on held-out members (never used in training).

    (segment, members, churned, mean_score, churn_rate, auc): one 'all' row
    with the area under the ROC curve, then one row per score group
    ('group_1' lowest scores .. 'group_N'), for calibration.  Group edges are
    approximate quantiles of the held-out scores; the AUC comes from Spark
    ML's distributed evaluator.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import Bucketizer

    held = (
        scores.join(outcomes.select("MemberID", F.col("Churned").cast("double").alias("label")), on="MemberID")
        .where(holdout)
        .select("churn_score", "label")
    )
    labels = held.agg(F.countDistinct("label").alias("labels")).first()["labels"]
    auc = None
    if labels == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="churn_score", labelCol="label", metricName="areaUnderROC"
        ).evaluate(held)
    probes = [i / groups for i in range(1, groups)]
    edges = held.agg(F.percentile_approx("churn_score", probes, 10_000).alias("edges")).first()["edges"] or []
    splits = [float("-inf"), *sorted(set(edges)), float("inf")]
    grouped = Bucketizer(splits=splits, inputCol="churn_score", outputCol="group").transform(held)

    def summary(df: DataFrame) -> list[Column]:
        return [
            F.count(F.lit(1)).alias("members"),
            F.sum("label").cast("long").alias("churned"),
            F.avg("churn_score").alias("mean_score"),
            F.avg("label").alias("churn_rate"),
        ]

    overall = held.agg(*summary(held)).select(F.lit("all").alias("segment"), "*", F.lit(auc).cast("double").alias("auc"))
    per_group = grouped.groupBy("group").agg(*summary(grouped)).select(
        F.concat(F.lit("group_"), (F.col("group") + 1).cast("int").cast("string")).alias("segment"),
        "members", "churned", "mean_score", "churn_rate", F.lit(None).cast("double").alias("auc"),
    )
    return overall.unionByName(per_group)
