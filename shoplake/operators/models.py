"""Learned and forecast quantities: order-cancellation scoring and weekly demand.

Features are built with joins and aggregations; the classifier is Spark MLlib's
distributed logistic regression, and the demand forecast is a per-product weighted
weekly average, both of which run distributed over the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import ustrip, week_start
from shoplake.session import shared_dir
from shoplake.sources.tables import distinct_lines, read_table

# Feature columns of the cancellation model.
CANCEL_FEATURES = (
    "log_total",
    "foreign_card",
    "unknown_card",
    "unknown_customer",
    "log_lines",
    "log_units",
    "no_lines",
    "log_customer_orders",
)


def cancellation_features(
    purchase: DataFrame, card: DataFrame, customer: DataFrame, lines: DataFrame
) -> DataFrame:
    """One row per purchase: purchase_id, label (1.0 cancelled, 0.0 other, NULL when the
    status is NULL) and the numeric features; the status itself is never a feature."""
    status = F.lower(ustrip(F.col("status")))
    per_order = (
        distinct_lines(lines.select("purchase_item_id", "purchase_id", "quantity"))
        .groupBy("purchase_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"))
    )
    owners = card.select("card_id", F.col("customer_id").alias("_owner"), F.lit(1).alias("_card_known"))
    known_customers = customer.select("customer_id", F.lit(1).alias("_customer_known"))
    orders_per_customer = purchase.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_customer_orders"))
    j = (
        purchase.select("purchase_id", "customer_id", "card_id", "total_amount", status.alias("_status"))
        .join(per_order, "purchase_id", "left")
        .join(owners, "card_id", "left")
        .join(known_customers, "customer_id", "left")
        .join(orders_per_customer, "customer_id", "left")
    )
    return j.select(
        "purchase_id",
        F.when(F.col("_status").isNull(), F.lit(None)).otherwise((F.col("_status") == "cancelled").cast("double")).alias(
            "label"
        ),
        F.log1p(F.greatest(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_total"),
        F.when(F.col("_owner").isNotNull() & (F.col("_owner") != F.col("customer_id")), 1.0).otherwise(0.0).alias(
            "foreign_card"
        ),
        F.when(F.col("_card_known").isNull(), 1.0).otherwise(0.0).alias("unknown_card"),
        F.when(F.col("_customer_known").isNull(), 1.0).otherwise(0.0).alias("unknown_customer"),
        F.log1p(F.coalesce(F.col("_lines"), F.lit(0)).cast("double")).alias("log_lines"),
        F.log1p(F.greatest(F.coalesce(F.col("_units"), F.lit(0)), F.lit(0)).cast("double")).alias("log_units"),
        F.when(F.col("_lines").isNull(), 1.0).otherwise(0.0).alias("no_lines"),
        F.log1p(F.col("_customer_orders").cast("double")).alias("log_customer_orders"),
    )


def is_holdout(purchase_id) -> F.Column:
    """Purchases whose id is a multiple of 5 are scored, the rest train the model."""
    return F.pmod(purchase_id, F.lit(5)) == 0


def order_cancellation_model(purchase: DataFrame, card: DataFrame, customer: DataFrame, lines: DataFrame) -> DataFrame:
    """Train on labelled purchases outside the holdout and score the labelled holdout:
    purchase_id, cancel_score (probability of ending cancelled).  Logistic regression
    fits deterministically, so the same inputs always give the same scores."""
    feats = cancellation_features(purchase, card, customer, lines).filter(F.col("label").isNotNull())
    feats = feats.checkpoint()
    train = feats.filter(~is_holdout(F.col("purchase_id")))
    test = feats.filter(is_holdout(F.col("purchase_id")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CANCEL_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(test).select(
        "purchase_id", vector_to_array("probability")[1].cast("double").alias("cancel_score")
    )


def weekly_units(purchase: DataFrame, lines: DataFrame) -> DataFrame:
    """Units per product and week (Monday start) over distinct lines of dated purchases."""
    dated = purchase.filter(F.col("purchase_date").isNotNull()).select(
        "purchase_id", week_start("purchase_date").alias("week")
    )
    return (
        distinct_lines(lines.select("purchase_item_id", "purchase_id", "product_id", "quantity"))
        .join(dated, "purchase_id")
        .groupBy("product_id", "week")
        .agg(F.sum("quantity").alias("units"))
    )


def weekly_demand_forecast(
    purchase: DataFrame,
    lines: DataFrame,
    holdout_weeks: int = 4,
    half_life_weeks: float = 8.0,
    min_weekly_units: float = 50.0,
) -> DataFrame:
    """Forecast units for the last ``holdout_weeks`` full weeks with data from the weeks before them.

    A product's forecast is its weekly average over all seen weeks, where a week counts half as much as one
    ``half_life_weeks`` later.  Products qualify with at least ``min_weekly_units`` units per seen week on
    average.  The latest purchase time only tells whether the last week is full.
    """
    spark = purchase.sparkSession
    weekly = weekly_units(purchase, lines).checkpoint()
    latest = purchase.agg(F.max(F.to_date("purchase_date"))).first()[0]
    # The week calendar has one row per week with data: a small, bounded table.
    weeks = sorted(r["week"] for r in weekly.select("week").distinct().collect())
    weeks = [w for w in weeks if w + dt.timedelta(days=6) <= latest]
    seen, held = weeks[:-holdout_weeks], weeks[-holdout_weeks:]
    if not seen:
        return spark.createDataFrame([], "product_id bigint, week date, forecast_units double")
    weights = {w: 0.5 ** ((held[0] - w).days / 7 / half_life_weeks) for w in seen}
    weight = spark.createDataFrame([(w, x / sum(weights.values())) for w, x in weights.items()], "week date, _weight double")
    rates = (
        weekly.join(weight, "week")
        .groupBy("product_id")
        .agg(F.sum("units").alias("_units"), F.sum(F.col("units") * F.col("_weight")).alias("_rate"))
        .filter(F.col("_units") / F.lit(float(len(seen))) >= F.lit(min_weekly_units))
    )
    held_weeks = F.explode(F.array(*[F.lit(w) for w in held]))
    return rates.select("product_id", held_weeks.alias("week"), F.greatest("_rate", F.lit(0.0)).alias("forecast_units"))


def order_cancellation_model_job(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return order_cancellation_model(
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_card"),
        read_table(spark, root, "shop_customer"),
        read_table(spark, root, "shop_purchase_item"),
    )


def weekly_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return weekly_demand_forecast(read_table(spark, root, "shop_purchase"), read_table(spark, root, "shop_purchase_item"))
