"""Models over the trade tables: delivery-failure risk and weekly item demand.

Both train and score on Spark: features are built with DataFrame expressions, the
classifier is Spark ML's distributed logistic regression, and the forecast smooths the
weekly series of each item partition inside ``mapInPandas`` — a series is one row per
week (bounded by the calendar, not by data volume), built from a partial aggregate over
order lines.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as jf
from quayside.plans.model import conform, current_customers, order_line_totals
from quayside.session import cut_lineage
from quayside.sources import tables

# The per-series smoothing runs in Python workers; ship this module's functions by value
# so executors need numpy and pandas but not this package installed.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

# --------------------------------------------------------------------------- delivery failure

NUMERIC_FEATURES = ["delivery_method_id", "total_dry_items", "total_chiller_items", "is_credit_note_num",
                    "invoice_lag_days", "promised_days", "n_lines", "log_gross", "weekday", "month",
                    "has_buying_group"]
CATEGORICAL_FEATURES = ["customer_category"]
HOLDOUT_FRACTION = 0.2


def first_attempt_failed(invoices: DataFrame) -> DataFrame:
    """Per invoice: whether its first ``DeliveryAttempt`` event lacks a 'Delivered' status.

    NULL when the delivery data has no attempt (or is not valid JSON).
    """
    ev = invoices.select("invoice_id", F.posexplode(jf.variant_array(jf.parse("returned_delivery_data"), "$.Events"))
                         .alias("i", "e"))
    attempts = ev.select("invoice_id", "i", jf.variant_scalar(F.col("e"), "$.Event").alias("event"),
                         jf.variant_scalar(F.col("e"), "$.Status").alias("status")) \
        .filter(F.col("event") == "DeliveryAttempt")
    first = attempts.groupBy("invoice_id").agg(F.min_by("status", "i").alias("status"), F.count(F.lit(1)).alias("_n"))
    return first.select("invoice_id", F.when(F.col("status") == "Delivered", 0.0).otherwise(1.0).alias("label"))


def delivery_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct invoice with order, line and customer features and its label."""
    inv = tables.invoices(spark, folder)
    o = tables.orders(spark, folder).select("order_id", "order_date", "expected_delivery_date")
    totals = order_line_totals(spark, folder).select("order_id", "n_lines", "gross_x100")
    cust = current_customers(spark, folder).select("customer_id", "customer_category", "buying_group_name")
    feats = inv.select("invoice_id", "order_id", "customer_id", "invoice_date", "delivery_method_id", "total_dry_items",
                       "total_chiller_items", "is_credit_note") \
        .join(o, "order_id", "left").join(totals, "order_id", "left").join(cust, "customer_id", "left")
    feats = feats.select(
        "invoice_id",
        F.col("delivery_method_id").cast("double").alias("delivery_method_id"),
        F.col("total_dry_items").cast("double").alias("total_dry_items"),
        F.col("total_chiller_items").cast("double").alias("total_chiller_items"),
        F.col("is_credit_note").cast("double").alias("is_credit_note_num"),
        F.coalesce(F.datediff("invoice_date", "order_date"), F.lit(0)).cast("double").alias("invoice_lag_days"),
        F.coalesce(F.datediff("expected_delivery_date", "order_date"), F.lit(0)).cast("double").alias("promised_days"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
        F.log1p(F.greatest(F.coalesce(F.col("gross_x100").cast("double") / 100.0, F.lit(0.0)), F.lit(0.0)))
        .alias("log_gross"),
        F.dayofweek("invoice_date").cast("double").alias("weekday"),
        F.month("invoice_date").cast("double").alias("month"),
        F.col("buying_group_name").isNotNull().cast("double").alias("has_buying_group"),
        F.coalesce(F.col("customer_category"), F.lit("unknown")).alias("customer_category"))
    return feats.join(first_attempt_failed(tables.invoices(spark, folder)), "invoice_id", "left")


def _holdout(col: str):
    return (F.pmod(F.xxhash64(F.col(col), F.lit(7)), F.lit(1000)) < int(HOLDOUT_FRACTION * 1000))


def train_and_score(features: DataFrame, id_col: str = "invoice_id",
                    evaluate: bool = True) -> tuple[DataFrame, float | None]:
    """Fit on labelled rows outside the hash holdout; score every row; return (scores, holdout AUC).

    The AUC over the held-out labelled rows is computed only when ``evaluate`` is set.
    """
    featurize = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ] + [
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                      outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep"),
        VectorAssembler(inputCols=[c for c in NUMERIC_FEATURES if c in features.columns]
                        + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features", handleInvalid="keep"),
    ]
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01,
                            standardization=True)
    # Fitting makes many passes over the training rows; materialise the feature table
    # once so the passes do not re-run its joins and JSON parsing.
    marked = cut_lineage(features.withColumn("is_holdout", _holdout(id_col)))
    train = marked.filter(F.col("label").isNotNull() & ~F.col("is_holdout"))
    if train.select("label").distinct().count() < 2:
        # Nothing to learn from (no outcomes, or only one kind): every row keeps a NULL score.
        return marked.withColumn("failure_probability", F.lit(None).cast("double")), None
    model = Pipeline(stages=featurize + [lr]).fit(train)
    scored = model.transform(marked).withColumn("failure_probability", vector_to_array("probability")[1])
    test = scored.filter(F.col("label").isNotNull() & F.col("is_holdout"))
    auc = None
    if evaluate and test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(test)
    return scored, auc


def delivery_failure_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Risk that an invoice's first delivery attempt fails, for every distinct invoice.

    Columns: invoice_id, label (observed outcome, NULL without an attempt), is_holdout,
    failure_probability and predicted (probability >= 0.5).
    """
    scored, _ = train_and_score(delivery_features(spark, folder), evaluate=False)
    out = scored.withColumn("predicted", (F.col("failure_probability") >= 0.5).cast("int"))
    return conform(out, "invoice_id bigint, label double, is_holdout boolean, failure_probability double, predicted int")


# --------------------------------------------------------------------------- demand forecast

FORECAST_SCHEMA = "stock_item_id bigint, week_start date, horizon int, forecast_quantity double, alpha double"
SMOOTHING_GRID = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)


def weekly_item_quantity(spark: SparkSession, folder: str, until: str | None = None) -> DataFrame:
    """Ordered quantity per item and week (Monday start), zero-filled between first and last week.

    ``until`` (a date) keeps only orders before it, for back-testing.
    """
    lines = tables.order_lines(spark, folder).select("order_id", "stock_item_id", "quantity")
    o = tables.orders(spark, folder).select("order_id", "order_date")
    if until:
        o = o.filter(F.col("order_date") < F.lit(until).cast("date"))
    weekly = lines.join(o, "order_id").groupBy("stock_item_id", F.date_trunc("week", "order_date").cast("date")
                                               .alias("week_start")).agg(F.sum("quantity").alias("quantity"))
    last_week = weekly.agg(F.max("week_start")).first()[0]
    if last_week is None:
        return weekly.withColumn("quantity", F.col("quantity").cast("double"))
    span = weekly.groupBy("stock_item_id").agg(F.min("week_start").alias("first_week")) \
        .select("stock_item_id", F.explode(F.sequence("first_week", F.lit(last_week), F.expr("INTERVAL 7 DAYS")))
                .alias("week_start"))
    return span.join(weekly, ["stock_item_id", "week_start"], "left") \
        .withColumn("quantity", F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)))


def smooth_forecast(series: pd.DataFrame, horizon: int = 4) -> pd.DataFrame:
    """Simple exponential smoothing of one item's weekly series; flat forecast for ``horizon`` weeks.

    The smoothing factor is the grid value with the smallest one-step-ahead squared error.
    """
    series = series.sort_values("week_start")
    y = series["quantity"].astype(float).reset_index(drop=True)
    best_alpha, best_err, best_level = SMOOTHING_GRID[0], np.inf, float(y.iloc[0]) if len(y) else 0.0
    for a in SMOOTHING_GRID:
        # level[t] = a * y[t] + (1 - a) * level[t - 1], level[0] = y[0]; level[t - 1] forecasts y[t].
        level = y.ewm(alpha=a, adjust=False).mean().to_numpy()
        err = float(np.sum((y.to_numpy()[1:] - level[:-1]) ** 2))
        if err < best_err:
            best_alpha, best_err, best_level = a, err, float(level[-1])
    last = pd.Timestamp(series["week_start"].iloc[-1])
    weeks = [(last + pd.Timedelta(days=7 * h)).date() for h in range(1, horizon + 1)]
    return pd.DataFrame({
        "stock_item_id": series["stock_item_id"].iloc[0], "week_start": weeks,
        "horizon": list(range(1, horizon + 1)), "forecast_quantity": best_level, "alpha": best_alpha})


def smooth_forecast_many(frame: pd.DataFrame, horizon: int = 4) -> pd.DataFrame:
    """``smooth_forecast`` for many items at once, vectorised across items and factors.

    Every series ends at the same last week (the zero-filled calendar), so the series are
    right-aligned in one matrix; the recursion runs once over the weeks with each item's
    own start, for all smoothing factors together.
    """
    if frame.empty:
        return pd.DataFrame(columns=["stock_item_id", "week_start", "horizon", "forecast_quantity", "alpha"])
    frame = frame.sort_values(["stock_item_id", "week_start"])
    weeks = pd.to_datetime(frame["week_start"])
    last = weeks.max()
    lag = ((last - weeks).dt.days // 7).to_numpy()
    items, idx = np.unique(frame["stock_item_id"].to_numpy(), return_inverse=True)
    width = int(lag.max()) + 1
    y = np.zeros((len(items), width))
    col = width - 1 - lag
    y[idx, col] = frame["quantity"].to_numpy(dtype=float)
    start = np.full(len(items), width, dtype=int)
    np.minimum.at(start, idx, col)
    alphas = np.asarray(SMOOTHING_GRID)[None, :]
    level = np.zeros((len(items), alphas.shape[1]))
    err = np.zeros_like(level)
    for t in range(width):
        v = y[:, t][:, None]
        first = (start == t)[:, None]
        active = (start < t)[:, None]
        err += np.where(active, (v - level) ** 2, 0.0)
        level = np.where(first, v, np.where(active, alphas * v + (1 - alphas) * level, level))
    best = np.argmin(err, axis=1)              # first factor wins ties, as in the single-series loop
    rows = np.arange(len(items))
    out = pd.DataFrame({
        "stock_item_id": np.repeat(items, horizon),
        "week_start": np.tile([(last + pd.Timedelta(days=7 * h)).date() for h in range(1, horizon + 1)], len(items)),
        "horizon": np.tile(np.arange(1, horizon + 1), len(items)),
        "forecast_quantity": np.repeat(level[rows, best], horizon),
        "alpha": np.repeat(alphas[0, best], horizon),
    })
    return out


def forecast_weekly_demand(weekly: DataFrame, horizon: int = 4) -> DataFrame:
    """Per item, ``horizon`` weeks of forecast quantity from its weekly series.

    Series are hash-partitioned by item (a series is one row per week), and each
    partition is smoothed in one vectorised pass rather than one Python call per item.
    """
    def per_partition(batches):
        frames = [b for b in batches if not b.empty]
        if frames:
            yield smooth_forecast_many(pd.concat(frames, ignore_index=True), horizon)

    return weekly.repartition("stock_item_id").mapInPandas(per_partition, FORECAST_SCHEMA)


def weekly_item_demand_forecast(spark: SparkSession, folder: str, horizon: int = 4) -> DataFrame:
    """Next ``horizon`` weeks' ordered quantity per stock item from the full order history."""
    return forecast_weekly_demand(weekly_item_quantity(spark, folder), horizon)
