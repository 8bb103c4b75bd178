"""Forecast of next year's churn and spend, from features that end before the outcome begins.

Models learn at a cutoff one year before the latest order: features come from
orders up to the cutoff, outcomes from the year after it.  The same models then
forecast the year after the latest order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.functions.columns import whole_days
from tourbillon.operators import models
from tourbillon.plans.training_job import model_dir
from tourbillon.session import pin, prepare
from tourbillon.sources import tables

DAYS = 366
MAX_DEPTH = 6  # outcomes are uncertain, so deeper trees would learn chance


def features_at(timed: DataFrame, end: Column) -> DataFrame:
    """Recency, frequency and spend per customer from orders up to ``end``."""
    return timed.where(F.col("created_at") <= end).groupBy("customer_id").agg(
        whole_days(F.max("created_at"), end).alias("recency"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_chf").alias("monetary"))


def forecast_customers(spark: SparkSession, orders: DataFrame, out_root: str) -> DataFrame:
    """Save both models and their quality on held-out customers; return past and present forecasts."""
    prepare(spark)
    timed = orders.where(F.col("created_at").isNotNull())
    now = timed.agg(F.max("created_at")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(now) - DAYS * 86_400_000_000)
    later = timed.where(F.col("created_at") > cutoff).groupBy("customer_id").agg(
        F.coalesce(F.sum("total_chf"), F.lit(0)).alias("next_spend"))
    past = features_at(timed, cutoff).join(later, "customer_id", "left")
    past = models.train_test_split(past.select(
        F.lit("past").alias("as_of"), "customer_id", "recency", "frequency", "monetary",
        F.col("next_spend").isNull().cast("int").alias("churned"),
        F.coalesce("next_spend", F.lit(0)).cast("decimal(28,2)").alias("next_spend")))
    rows = pin(past.unionByName(features_at(timed, now).withColumns(
        {"as_of": F.lit("now"), "is_test": F.lit(False)}), allowMissingColumns=True))

    known = rows.where("as_of = 'past' AND NOT is_test").fillna(0, ["monetary"])
    churn = models.fit_churn(known, models.RFM_COLUMNS, max_depth=MAX_DEPTH)
    spend = models.fit_ltv(known.withColumnRenamed("next_spend", "ltv"), models.RFM_COLUMNS)
    churn.write().overwrite().save(model_dir(out_root, "next_year_churn"))
    spend.write().overwrite().save(model_dir(out_root, "next_year_spend"))

    scored = models.score_churn(churn, rows.fillna(0, ["monetary"]), models.RFM_COLUMNS)
    scored = models.score_ltv(spend, scored, models.RFM_COLUMNS).withColumnRenamed("predicted_ltv", "predicted_spend")
    tables.write_tables({"customer_forecast": scored}, out_root)
    scored = spark.read.parquet(tables.table_path(out_root, "customer_forecast"))
    test = scored.where("as_of = 'past' AND is_test")
    tables.write_tables({
        "next_year_churn_report": models.classification_report(test),
        "next_year_spend_metrics": models.regression_metrics(test, "next_spend", "predicted_spend"),
    }, out_root)
    return scored.select(
        "as_of", "customer_id", F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"), F.col("monetary").cast("decimal(28,2)").alias("monetary"),
        "churned", "next_spend", "is_test", "churn_probability", "predicted_spend")
