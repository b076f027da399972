"""Propensity models: order cancellation and email unsubscribe.

Features are built with DataFrame operations, the models are Spark ML
logistic regressions trained across the cluster, and every row is scored.
Rows are split into training and held-out sets by a hash of their key, so the
split is stable across runs and the held-out quality is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.dates import age_years, as_date, valid_date
from eventmart.functions.times import utc_date
from eventmart.operators.campaigns import with_kind
from eventmart.operators.ordered import hour_bucket, with_running_totals
from eventmart.session import materialize


def holdout_split(key: Column, test_share: float = 0.2) -> Column:
    """'test' for a stable ``test_share`` of keys, 'train' for the rest."""
    bucket = F.pmod(F.xxhash64(key), F.lit(1000))
    return F.when(bucket < int(round(test_share * 1000)), F.lit("test")).otherwise(F.lit("train"))


def _fit_and_score(rows: DataFrame, features: list[str], label: str) -> tuple[DataFrame, float]:
    """Fit on the 'train' rows, score all rows; returns (scored, held-out AUC)."""
    imputed = [f"{c}_f" for c in features]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=features, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol=label, maxIter=30, regParam=0.01),
        ]
    )
    cast = rows.select(*[F.col(c) for c in rows.columns if c not in features], *[F.col(c).cast("double").alias(c) for c in features])
    # Fitting reads the features several times (means, scales, iterations):
    # compute them once into the shared storage.
    cast = materialize(cast, "model-features")
    model = pipeline.fit(cast.where(F.col("split") == "train"))
    scored = model.transform(cast).withColumn("probability", vector_to_array("probability")[1])
    test = scored.where(F.col("split") == "test")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label, metricName="areaUnderROC")
    auc = evaluator.evaluate(test) if not test.isEmpty() else float("nan")
    keep = [c for c in rows.columns] + ["probability"]
    return scored.select(*keep), auc


def cancellation_features(lifecycle: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per accepted order: customer age at acceptance, prior orders and
    cancellations of the customer, hour and weekday of acceptance, and the label."""
    orders = lifecycle.where(F.col("accepted_at").isNotNull()).select(
        "aggregate_id",
        "customer_id",
        "accepted_at",
        (F.col("status") == "cancelled").cast("int").alias("cancelled"),
        "cancelled_at",
    )
    birth = profiles.select("customer_id", valid_date("birthdate").alias("_birth"))
    # An order counts from its acceptance, a cancellation only from when it happened.
    known = orders.where(F.col("customer_id").isNotNull())
    accepted = known.select("*", F.col("accepted_at").alias("at"), F.lit(1).alias("order"), F.lit(0).alias("cancellation"))
    cancelled = known.where((F.col("cancelled") == 1) & F.col("cancelled_at").isNotNull()).select(
        "*", F.col("cancelled_at").alias("at"), F.lit(0).alias("order"), F.lit(1).alias("cancellation")
    )
    history = with_running_totals(
        accepted.unionByName(cancelled), "customer_id", hour_bucket("at"), ["at", "cancellation", "aggregate_id"], ["order", "cancellation"]
    )
    history = history.where(F.col("order") == 1).drop("at", "order", "cancellation")
    anonymous = orders.where(F.col("customer_id").isNull()).select(
        *orders.columns, F.lit(0).cast("long").alias("prior_order"), F.lit(0).cast("long").alias("prior_cancellation")
    )
    rows = history.unionByName(anonymous).join(birth, "customer_id", "left")
    return rows.select(
        "aggregate_id",
        "customer_id",
        "accepted_at",
        age_years("_birth", F.to_date("accepted_at")).alias("age_in_year"),
        F.col("prior_order").alias("prior_orders"),
        F.col("prior_cancellation").alias("prior_cancellations"),
        F.hour("accepted_at").alias("hour"),
        F.dayofweek("accepted_at").alias("weekday"),
        F.col("cancelled").cast("double").alias("cancelled"),
        holdout_split(F.col("aggregate_id")).alias("split"),
    )


CANCELLATION_FEATURES = ["age_in_year", "prior_orders", "prior_cancellations", "hour", "weekday"]


def cancellation_propensity(lifecycle: DataFrame, profiles: DataFrame) -> tuple[DataFrame, float]:
    """Scored orders (probability of cancellation) and the held-out AUC."""
    return _fit_and_score(cancellation_features(lifecycle, profiles), CANCELLATION_FEATURES, "cancelled")


UNSUBSCRIBE_FEATURES = ["sends", "opens", "clicks", "open_rate", "click_rate", "days_since_last"]


def unsubscribe_features(responses: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Per (client, brand, recipient) active at ``cutoff``: engagement before it
    and whether the recipient unsubscribed from the brand on or after it."""
    cut = as_date(cutoff)
    rows = with_kind(responses).where(F.col("response_ts").isNotNull()).withColumn("_day", utc_date("response_ts"))
    unsub = F.col("kind").isin("unsubscribe", "unsubscribed")
    before = F.col("_day") < cut
    per = rows.groupBy("client", "brand", "recipient_id").agg(
        F.countDistinct(F.when(before & (F.col("kind") == "sent"), F.col("response_id"))).alias("sends"),
        F.countDistinct(F.when(before & (F.col("kind") == "open"), F.col("response_id"))).alias("opens"),
        F.countDistinct(F.when(before & (F.col("kind") == "click"), F.col("response_id"))).alias("clicks"),
        F.max(F.when(before, F.col("_day"))).alias("_last"),
        F.bool_or(before & unsub).alias("_gone"),
        F.bool_or(~before & unsub).alias("_label"),
    )
    active = per.where(~F.col("_gone") & (F.col("sends") > 0))
    return active.select(
        "client",
        "brand",
        "recipient_id",
        "sends",
        "opens",
        "clicks",
        (F.col("opens") / F.col("sends")).alias("open_rate"),
        (F.col("clicks") / F.col("sends")).alias("click_rate"),
        F.datediff(cut, F.col("_last")).alias("days_since_last"),
        F.col("_label").cast("double").alias("unsubscribed"),
        holdout_split(F.concat_ws("|", "client", "brand", F.col("recipient_id").cast("string"))).alias("split"),
    )


def unsubscribe_propensity(responses: DataFrame, cutoff: dt.date | str) -> tuple[DataFrame, float]:
    """Scored active recipients (probability of unsubscribing) and the held-out AUC."""
    return _fit_and_score(unsubscribe_features(responses, cutoff), UNSUBSCRIBE_FEATURES, "unsubscribed")
