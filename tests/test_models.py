"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from eventlens.operators.learning import fit_linear, fit_logistic
from eventlens.plans.logins.classifier import (
    attacked_account_classifier,
    run_account_scoring,
    run_account_training,
)
from eventlens.plans.orders.risk import order_timeout_risk, score_timeout_risk
from eventlens.plans.orders.timeouts import read_orders
from eventlens.plans.shop.forecast import forecast_views, item_views_forecast
from eventlens.plans.shop.views import read_history
from eventlens.sinks import SnapshotTable
from eventlens.sources import read_table, stored_source
from tests.brute_force import area_under_roc
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    numbered,
    sorted_rows,
    write_feeds,
)


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_saved_account_model_scores_and_reports_held_out_auc(
    spark, large_dir, tmp_path
):
    logins = stored_source(large_dir, "login_events")
    model_dir = tmp_path / "model"
    run_account_training(
        spark, logins, stored_source(large_dir, "account_reviews"), str(model_dir)
    )
    run_account_scoring(
        spark, logins, str(tmp_path / "scores"), model_dir=str(model_dir)
    )
    scores = SnapshotTable(spark, str(tmp_path / "scores")).read()
    held_out = (
        read_table(spark, large_dir, "account_reviews").filter("held_out").dropna()
    )
    auc = area_under_roc(
        sorted_rows(scores.join(held_out, "user_id")["attack_score", "attacked"])
    )
    assert auc >= 0.9
    metrics = json.loads((model_dir / "quality.json").read_text())
    assert metrics["held_out_auc"] == pytest.approx(auc, abs=0.005)


def test_held_out_labels_do_not_affect_account_scores(spark, stored_dir, tmp_path):
    labels = sorted_rows(read_table(spark, stored_dir, "account_reviews"))
    feeds = {
        "login_events": sorted_rows(read_table(spark, stored_dir, "login_events")),
        "account_reviews": [
            (user, not label if held_out else label, held_out)
            for user, label, held_out in labels
        ],
    }
    flipped_label_scores = attacked_account_classifier(
        spark, write_feeds(tmp_path, feeds)
    )
    assert_same_rows(
        flipped_label_scores, attacked_account_classifier(spark, stored_dir)
    )


def test_single_class_training_gives_all_accounts_the_same_score(spark, tmp_path):
    logins = [
        (1, "a", "fail", None),
        (1, None, "fail", 5),
        (2, "", None, 5),
        (None, "a", "fail", 5),
    ]
    labels = [(1, True, False), (2, False, True), (3, False, False)]
    data_dir = write_feeds(
        tmp_path, {"login_events": numbered(logins), "account_reviews": labels}
    )
    first, second = sorted_rows(attacked_account_classifier(spark, data_dir))
    assert (first[:2], second[:2]) == ((1, 2), (2, 0))
    assert 0 <= first[2] == second[2] <= 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_previous_hour_baseline(spark, data_root, scale):
    rows = item_views_forecast(spark, str(data_root / scale)).collect()
    model_error = sum((row.predicted_views - row.actual_views) ** 2 for row in rows)
    baseline_error = sum((row.previous_views - row.actual_views) ** 2 for row in rows)
    assert model_error <= 0.85 * baseline_error


@pytest.mark.parametrize("folder", ["stored_dir", "odd_dir"])
def test_forecast_covers_all_active_items_in_last_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecast = item_views_forecast(spark, data_dir)
    assert_same_rows(
        forecast.drop("predicted_views"), run_reference_sql("forecast_hours", data_dir)
    )
    assert all(0 <= row.predicted_views < math.inf for row in forecast.collect())


def test_forecast_ignores_events_from_target_hour_onward(spark, stored_dir):
    events = read_history(spark, stored_dir)
    start_s = events.agg(F.max("epoch_s")).first()[0] // 3_600 * 3_600 - 23 * 3_600
    inflated_events = events.union(events.filter(F.col("epoch_s") >= start_s))
    is_first_hour = F.col("hour_end_s") == start_s + 3_600
    expected, actual = (
        forecast_views(df).filter(is_first_hour).drop("actual_views")
        for df in (events, inflated_events)
    )
    assert not expected.isEmpty()
    assert_same_rows(actual, expected)


def test_order_risk_separates_timeouts_from_payments(spark, large_dir):
    scored = order_timeout_risk(spark, large_dir)
    assert area_under_roc(sorted_rows(scored["risk", "timed_out"])) >= 0.66


@pytest.mark.parametrize("folder", ["stored_dir", "odd_dir"])
def test_order_risk_covers_orders_from_last_two_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = order_timeout_risk(spark, data_dir)
    assert_same_rows(
        scored.drop("risk"), run_reference_sql("recent_order_outcomes", data_dir)
    )
    assert all(0 <= row.risk <= 1 for row in scored.collect())


def test_order_risk_ignores_duplicates_and_future_payments(spark, stored_dir):
    events = read_orders(spark, stored_dir)
    cutoff_s = events.agg(F.max("epoch_s")).first()[0] - 100_000
    censored = events.filter(
        (F.col("epoch_s") < cutoff_s) | (F.col("event_type") != "pay")
    )
    expected, actual = (
        score_timeout_risk(df).filter(F.col("create_s") <= cutoff_s).drop("timed_out")
        for df in (events, censored.union(censored.withColumn("seq", -F.col("seq"))))
    )
    assert not expected.isEmpty()
    assert_same_rows(actual, expected)


def test_fits_handle_constant_duplicate_and_perfectly_separating_features(spark):
    rows = [(float(x), float(x), 1.0, 3.0 * x + 2, x > 4) for x in range(10)]
    features = ["x", "copy", "one"]
    train_df = spark.createDataFrame(rows, [*features, "y", "high"])
    linear = fit_linear(train_df, features, "y")
    logistic = fit_logistic(train_df, features, "high")
    baseline = fit_logistic(train_df, ["one"], "high")
    predictions = (model.prediction() for model in (linear, logistic, baseline))
    for y, high, fitted, probability, baseline_probability in train_df.select(
        "y", "high", *predictions
    ).collect():
        assert fitted == pytest.approx(y, abs=0.01)
        assert (probability > 0.5) == high
        assert baseline_probability == pytest.approx(0.5, abs=0.01)
