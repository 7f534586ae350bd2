"""Model jobs: held-out quality and agreement with a direct computation."""

import datetime as dt
import random

import numpy as np
import pandas as pd

from quayside.plans import learning


def test_classifier_learns_a_planted_signal(spark):
    # Made-up invoices: failures happen for late invoices on delivery method 3.
    random.seed(5)
    rows = []
    for i in range(3000):
        method = random.choice([1, 2, 3])
        lag = random.randint(0, 6)
        label = 1.0 if (method == 3 and lag >= 3) else 0.0
        rows.append((i, float(method), 1.0, 0.0, 0.0, float(lag), 3.0, 2.0, 5.0, 3.0, 6.0, 1.0, "Retail", label))
    cols = ["invoice_id"] + learning.NUMERIC_FEATURES + ["customer_category", "label"]
    df = spark.createDataFrame(rows, cols)
    scored, auc = learning.train_and_score(df)
    assert scored.count() == 3000
    assert auc is not None and auc > 0.8


def test_classifier_scores_every_invoice_once(spark, sf001):
    out = learning.delivery_failure_classifier(spark, sf001)
    rows = out.collect()
    n_invoices = spark.read.parquet(f"{sf001}/invoices.parquet").select("invoice_id").distinct().count()
    assert len(rows) == n_invoices == len({r.invoice_id for r in rows})
    assert all(0.0 <= r.failure_probability <= 1.0 for r in rows)


def test_smoothing_matches_direct_computation():
    y = [5.0, 7.0, 6.0, 8.0, 30.0, 7.0, 6.0]
    weeks = [dt.date(2016, 1, 4) + dt.timedelta(days=7 * i) for i in range(len(y))]
    out = learning.smooth_forecast(pd.DataFrame({"stock_item_id": 1, "week_start": weeks, "quantity": y}), horizon=2)
    best = None
    for a in learning.SMOOTHING_GRID:
        level, err = y[0], 0.0
        for v in y[1:]:
            err += (v - level) ** 2
            level = a * v + (1 - a) * level
        if best is None or err < best[0]:
            best = (err, a, level)
    assert list(out["horizon"]) == [1, 2]
    assert out["alpha"].iloc[0] == best[1]
    assert np.allclose(out["forecast_quantity"], best[2])
    assert list(out["week_start"]) == [weeks[-1] + dt.timedelta(days=7), weeks[-1] + dt.timedelta(days=14)]


def test_forecast_beats_last_value_on_held_out_weeks(spark, sf001):
    cutoff = "2016-10-03"
    weekly = learning.weekly_item_quantity(spark, sf001, until=cutoff)
    fc = learning.forecast_weekly_demand(weekly, horizon=4).toPandas()
    actual = learning.weekly_item_quantity(spark, sf001).toPandas()
    actual["week_start"] = pd.to_datetime(actual["week_start"]).dt.date
    hist = weekly.toPandas()
    last = hist.sort_values("week_start").groupby("stock_item_id")["quantity"].last()
    fc["week_start"] = pd.to_datetime(fc["week_start"]).dt.date
    joined = fc.merge(actual, on=["stock_item_id", "week_start"], how="inner")
    joined["naive"] = joined["stock_item_id"].map(last)
    assert len(joined) > 0
    mae_model = (joined["forecast_quantity"] - joined["quantity"]).abs().mean()
    mae_naive = (joined["naive"] - joined["quantity"]).abs().mean()
    assert mae_model <= mae_naive


def test_classifier_without_outcomes_scores_null(spark):
    cols = ["invoice_id"] + learning.NUMERIC_FEATURES + ["customer_category", "label"]
    rows = [(i, 1.0, 1.0, 0.0, 0.0, 1.0, 3.0, 2.0, 5.0, 3.0, 6.0, 1.0, "Retail", None) for i in range(5)]
    scored, auc = learning.train_and_score(spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'invoice_id' else 'string' if c == 'customer_category' else 'double'}" for c in cols)))
    assert auc is None and [r.failure_probability for r in scored.collect()] == [None] * 5


def test_vectorised_smoothing_equals_per_series():
    # Made-up series of different lengths that all end in the same week.
    rng = np.random.default_rng(4)
    end = dt.date(2016, 12, 26)
    frames = []
    for item, n in [(1, 30), (2, 5), (3, 1), (4, 52)]:
        weeks = [end - dt.timedelta(days=7 * (n - 1 - i)) for i in range(n)]
        frames.append(pd.DataFrame({"stock_item_id": item, "week_start": weeks, "quantity": rng.poisson(9, n).astype(float)}))
    many = learning.smooth_forecast_many(pd.concat(frames), horizon=3).sort_values(["stock_item_id", "horizon"])
    single = pd.concat([learning.smooth_forecast(f, horizon=3) for f in frames]).sort_values(["stock_item_id", "horizon"])
    assert list(many["stock_item_id"]) == list(single["stock_item_id"])
    assert list(many["week_start"]) == list(single["week_start"])
    assert np.allclose(many["forecast_quantity"].to_numpy(), single["forecast_quantity"].to_numpy())
    assert list(many["alpha"]) == list(single["alpha"])
