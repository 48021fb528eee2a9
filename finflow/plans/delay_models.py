"""Completion-delay models: regression on finished projects, scoring of open ones, late-risk classifier.

Inputs are only what is known at approval: planned duration, sector, modality,
country, region, approved value and approval year.  Training and scoring run
as Spark ML pipelines, so both scale with the cluster.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.functions.numeric import nan_to_null, present
from finflow.operators.selection import FINISHED_STATUSES
from finflow.plans.common import table
from finflow.session import published_dir

CATEGORICAL = ("sector", "modality", "country", "region")
NUMERIC = ("planned_years", "log_value", "open_year")
TEST_FOLD = 5  # rows with activity_id mod 5 = 0 are held out


def approval_features(activities: DataFrame) -> DataFrame:
    """The model inputs, with missing numbers as NULL and a signed log of the approved value."""
    v = nan_to_null(F.col("value_usd"))
    return activities.select(
        "activity_id",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        nan_to_null(F.col("planned_years")).alias("planned_years"),
        (F.signum(v) * F.log1p(F.abs(v))).alias("log_value"),
        F.year("opened_at").cast("double").alias("open_year"),
        "status",
        nan_to_null(F.col("delay_years")).alias("delay_years"),
    )


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col("status").isin(list(FINISHED_STATUSES)) & F.col("delay_years").isNotNull())


def _stages(estimator):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imp = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    flags = [f"{c}_known" for c in NUMERIC]
    asm = VectorAssembler(inputCols=[f"{c}_imp" for c in NUMERIC] + flags + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    return [*idx, enc, imp, asm, estimator]


def _with_flags(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).isNotNull().cast("double").alias(f"{c}_known") for c in NUMERIC])


def delay_regressor(train: DataFrame, seed: int = 7) -> PipelineModel:
    gbt = GBTRegressor(labelCol="delay_years", featuresCol="features", lossType="absolute", maxDepth=4, maxIter=60, stepSize=0.1, seed=seed)
    return Pipeline(stages=_stages(gbt)).fit(_with_flags(train))


def train_delay_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the delay regressor on the training fold and report held-out predictions.

    Saves a metrics record (test and baseline mean absolute error) under
    ``model_dir``, and there too the model for predictions, fitted on all labelled rows.
    """
    rows = labelled(approval_features(table(spark, data_dir, "activities")))
    test_fold = F.col("activity_id") % TEST_FOLD == 0
    train, test = rows.where(~test_fold), rows.where(test_fold)
    model = delay_regressor(train)
    target = model_dir or published_dir(spark, data_dir, "models", "delay_regressor")
    delay_regressor(rows).write().overwrite().save(posixpath.join(target, "model"))
    scored = model.transform(_with_flags(test)).select("activity_id", "delay_years", F.col("prediction").alias("predicted_delay_years"))
    mean_label = train.agg(F.avg("delay_years")).scalar()
    metrics = scored.agg(
        F.avg(F.abs(F.col("predicted_delay_years") - F.col("delay_years"))).alias("test_mae"),
        F.avg(F.abs(mean_label - F.col("delay_years"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n_test"),
    )
    metrics.write.mode("overwrite").json(posixpath.join(target, "metrics"))
    return scored.orderBy("activity_id")


def predict_delay_open_projects(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict delay and expected actual duration of projects still in implementation.

    The model is the one that :func:`train_delay_model` saved under ``model_dir``, or
    without it one fitted here on every labelled project.  Predictions are clipped
    to the range of the labels.
    """
    feats = approval_features(table(spark, data_dir, "activities"))
    train = labelled(feats)
    model = PipelineModel.load(posixpath.join(model_dir, "model")) if model_dir else delay_regressor(train)
    lo = train.agg(F.min("delay_years")).scalar()
    hi = train.agg(F.max("delay_years")).scalar()
    open_rows = feats.where((F.col("status") == "Implementation") & F.col("planned_years").isNotNull())
    pred = F.least(F.greatest(F.col("prediction"), lo), hi)
    return model.transform(_with_flags(open_rows)).select(
        "activity_id",
        "planned_years",
        pred.alias("predicted_delay_years"),
        (F.col("planned_years") + pred).alias("predicted_actual_years"),
    ).orderBy("activity_id")


def delay_risk_classifier(spark: SparkSession, data_dir: str, late_years: float = 1.0) -> DataFrame:
    """Score held-out finished projects for the risk of finishing more than ``late_years`` late."""
    rows = labelled(approval_features(table(spark, data_dir, "activities"))).withColumn(
        "late", F.col("delay_years") > F.lit(late_years)
    ).withColumn("label", F.col("late").cast("double"))
    test_fold = F.col("activity_id") % TEST_FOLD == 0
    train, test = rows.where(~test_fold), rows.where(test_fold)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=3, maxIter=40, stepSize=0.1, seed=7)
    model = Pipeline(stages=_stages(gbt)).fit(_with_flags(train))
    scored = model.transform(_with_flags(test))
    return scored.select("activity_id", "late", vector_to_array("probability")[1].alias("risk")).orderBy("activity_id")


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``risk`` against ``late``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("late").cast("double")))
