"""Forecast of the units of each product that will sell in every coming month.

A product's forecast is its own rate of sale times the season of the month,
which all products share.  The same rule is applied a year back, to orders
before that year only, and its error there is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourbillon.sources import tables

HORIZON = 12         # months forecast
RATE_MONTHS = 24     # latest months that give a product's rate of sale
SEASON_PRIOR = 1.0   # average months that each season is assumed to have had before the first
DEFAULT_STOCK = 10   # of products without a recorded stock


def _month_number(time: str) -> Column:
    """Months since year 0."""
    return (F.year(time) * 12 + F.month(time) - 1).cast("int")


def monthly_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units per product and month; orders without a time belong to no month."""
    dated = orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), _month_number("created_at").alias("number"))
    return items.join(dated, "order_id").groupBy("product_id", "number").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))


def expected_units(units: DataFrame, products: DataFrame, first: int, last: int) -> DataFrame:
    """Units expected of each product in the months after ``last``, from those of ``first`` to ``last``.

    A product that has not sold lately is expected to sell none.
    """
    spark = units.sparkSession
    months = spark.range(first, last + 1).select(F.col("id").cast("int").alias("number"))
    sold = units.where(F.col("number") <= last)
    totals = months.join(sold.groupBy("number").agg(F.sum("units").alias("units")), "number", "left").fillna(0, ["units"])
    mean = F.coalesce(totals.agg(F.avg("units")).scalar(), F.lit(0.0))
    # twelve rows at most
    seasons = totals.groupBy((F.col("number") % 12).alias("season")).agg(
        F.try_divide(F.sum("units") + SEASON_PRIOR * mean, (F.count(F.lit(1)) + SEASON_PRIOR) * mean).alias("factor"))
    recent = months.where(F.col("number") > last - RATE_MONTHS).withColumn("season", F.col("number") % 12)
    usual_months = recent.join(seasons, "season").agg(F.sum("factor")).scalar()
    rates = sold.where(F.col("number") > last - RATE_MONTHS).groupBy("product_id").agg(F.sum("units").alias("units"))
    rates = rates.select("product_id", F.try_divide(F.col("units").cast("double"), usual_months).alias("rate"))
    ahead = products.select(F.col("id").alias("product_id"), "stock", F.explode(
        F.sequence(F.lit(last + 1), F.lit(last + HORIZON))).alias("number")).withColumn("season", F.col("number") % 12)
    expected = F.greatest(F.coalesce(F.col("rate") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)), F.lit(0.0))
    return ahead.join(seasons, "season", "left").join(rates, "product_id", "left").select(
        "product_id", "stock", "number", expected.alias("expected_units"))


def demand_forecast(spark: SparkSession, orders: DataFrame, items: DataFrame, products: DataFrame,
                    out_root: str) -> DataFrame:
    """Write the forecasts and ``demand_forecast_error``; return the forecasts.

    ``past`` rows cover the twelve months up to that of the latest order and
    show what sold; ``now`` rows cover the next twelve and show the stock left
    at their end.  Without dated orders there are no rows.
    """
    number = _month_number("created_at")
    first, latest = orders.agg(F.min(number), F.max(number)).first()
    if latest is None:
        products, first, latest = products.limit(0), 0, 0
    units = monthly_units(orders, items)
    past = expected_units(units, products, first, latest - HORIZON).join(units, ["product_id", "number"], "left").select(
        F.lit("past").alias("as_of"), "product_id", "number", "expected_units",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"), F.lit(None).cast("double").alias("stock_left"))
    so_far = Window.partitionBy("product_id").orderBy("number")
    left = F.coalesce("stock", F.lit(DEFAULT_STOCK)) - F.sum("expected_units").over(so_far)
    now = expected_units(units, products, first, latest).select(
        F.lit("now").alias("as_of"), "product_id", "number", "expected_units",
        F.lit(None).cast("bigint").alias("actual_units"), F.greatest(left, F.lit(0.0)).alias("stock_left"))
    month = F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1)
    tables.write_tables({"demand_forecast": past.unionByName(now).select(
        "as_of", "product_id", month.alias("month"), "expected_units", "actual_units", "stock_left")}, out_root)
    written = spark.read.parquet(tables.table_path(out_root, "demand_forecast"))
    tables.write_tables({"demand_forecast_error": forecast_error(written)}, out_root)
    return written


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Error over the past year beside that of expecting the year's mean for every product and month."""
    miss = F.col("expected_units") - F.col("actual_units")
    return forecast.where("as_of = 'past'").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(miss).alias("mean_error"), F.avg(F.abs(miss)).alias("mean_absolute_error"),
        F.sqrt(F.avg(miss * miss)).alias("root_mean_squared_error"),
        F.stddev_pop("actual_units").alias("error_of_the_mean"))
