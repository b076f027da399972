"""Propensity jobs: learn from the history, score every order or recipient."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.jobs.common import flat_log, table
from eventmart.operators import models
from eventmart.operators.customers import latest_profile
from eventmart.operators.orders import order_lifecycle

# Responses before this day are the history; unsubscribes from it on are the outcome.
UNSUBSCRIBE_CUTOFF = dt.date(2024, 7, 1)


def cancellation_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every accepted order with its features and cancellation probability."""
    flat = flat_log(spark, source_dir)
    scored, auc = models.cancellation_propensity(order_lifecycle(flat), latest_profile(flat))
    return scored.withColumn("holdout_auc", F.lit(auc))


def unsubscribe_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recipient active at the cutoff with its unsubscribe probability."""
    scored, auc = models.unsubscribe_propensity(table(spark, source_dir, "campaign_responses"), UNSUBSCRIBE_CUTOFF)
    return scored.withColumn("holdout_auc", F.lit(auc))
