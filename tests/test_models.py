"""Test the models against NumPy reference implementations or on held-out dates."""

from datetime import date
from itertools import count
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from daybook import TableError
from daybook.jobs import models
from daybook.jobs import shared_sql as sql
from daybook.models import descent, units
from daybook.models.descent import DescentConfig, run_gradient_descent
from daybook.sources.local import create_literal_df
from tests.support import assert_rows_equal, get_query_plan, run_sql, session_settings

CUTOFF = date(2023, 3, 14)


def query_purchases(data_dir) -> pd.DataFrame:
    query = f"""SELECT *, ln(sales::DOUBLE / units) AS x, ln(units) AS y FROM {sql.VALID_LINES}
        WHERE sales > 0 AND units > 0"""
    return run_sql(data_dir, query).to_pandas()


def create_data_dir_with_feed(output_dir, source_dir, query) -> str:
    """Run `query` against `source_dir` and write the result as the feed in `output_dir`."""
    pq.write_table(
        run_sql(source_dir, query), output_dir / "store_transactions.parquet"
    )
    return str(output_dir)


def reference_gradient_descent(x, y, learning_rate, max_iter=100, tol=0.0001):
    intercept = slope = 0.0
    for n_steps in count(1):
        residuals = np.clip(y - intercept - slope * x, -1, 1)
        intercept_step = learning_rate * residuals.mean()
        slope_step = learning_rate * (residuals * x).mean()
        intercept = float(intercept + intercept_step)
        slope = float(slope + slope_step)
        converged = bool(max(abs(intercept_step), abs(slope_step)) < tol)
        if converged or n_steps == max_iter:
            return intercept, slope, n_steps, converged


def test_demand_curve_matches_reference_gradient_descent(spark, data_dir):
    purchases = query_purchases(data_dir)
    expected = []
    if len(purchases):
        x = (purchases.x - purchases.x.mean()) / purchases.x.std(ddof=0)
        expected = [(len(purchases), *reference_gradient_descent(x, purchases.y, 0.1))]
    assert_rows_equal(models.demand_curve_descent(spark, data_dir), expected)


def test_constant_price_gives_zero_slope(spark, odd_data, tmp_path):
    query = """SELECT * REPLACE (
        (line_id % 9 + 1)::TEXT AS units, ((line_id % 9 + 1) * 1.10)::TEXT AS sales)
        FROM store_transactions"""
    fit = models.demand_curve_descent(
        spark, create_data_dir_with_feed(tmp_path, odd_data, query)
    ).first()
    assert fit.slope == 0


def test_gradient_descent_fits_multiple_configs_in_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.standard_normal(500)
    x = (x - x.mean()) / x.std()
    y = 3 - 2 * x + rng.standard_cauchy(500)
    points_df = create_literal_df(
        spark, zip(x, y, [1] * 500), "x double, y double, weight bigint"
    )
    configs = [(0.1, 1000, 1e-6), (0.01, 100, 1e-4), (0.9, 20, 0.0), (0.1, 1, 1e-4)]
    measure_spy = Mock(wraps=descent._measure)
    monkeypatch.setattr(descent, "_measure", measure_spy)

    fits = run_gradient_descent(
        points_df, [DescentConfig(*config) for config in configs]
    )

    for fit, config in zip(fits, configs, strict=True):
        assert_rows_equal(
            [(*fit.line, fit.n_steps, fit.converged)],
            [reference_gradient_descent(x, y, *config)],
        )
    assert measure_spy.call_count <= 15 < fits[0].n_steps / 10


def test_parameter_sweep_selects_learning_rate_with_lowest_holdout_error(
    spark, data_dir
):
    purchases, trials = query_purchases(data_dir), []
    is_train = purchases.sale_day < CUTOFF
    x = (purchases.x - purchases.x[is_train].mean()) / purchases.x[is_train].std(ddof=0)
    for learning_rate in (0.01, 0.03, 0.1) if is_train.nunique() == 2 else ():
        intercept, slope, n_steps, _ = reference_gradient_descent(
            x[is_train], purchases.y[is_train], learning_rate
        )
        mae = float((purchases.y - intercept - slope * x)[~is_train].abs().mean())
        trials.append((learning_rate, intercept, slope, n_steps, mae))
    best_trial = min(trials, key=lambda trial: trial[-1], default=None)
    assert_rows_equal(
        models.parameter_sweep(spark, data_dir), [(*t, t is best_trial) for t in trials]
    )


def test_sku_store_effects_match_reference_backfitting(spark, data_dir):
    purchases = query_purchases(data_dir)
    y = purchases.y - purchases.y.mean()
    effects = {"sku": y * 0, "store": y * 0}
    for n_sweeps in range(1, 101):
        previous_effects = dict(effects)
        effects["sku"] = (y - effects["store"]).groupby(purchases.sku).transform("mean")
        effects["store"] = (
            (y - effects["sku"]).groupby(purchases.store).transform("mean")
        )
        if all(
            ((effects[kind] - previous_effects[kind]).abs() < 0.0001).all()
            for kind in effects
        ):
            break
    expected = [
        (kind, code, len(group_effects), float(np.exp(group_effects.iloc[0])), n_sweeps)
        for kind in effects
        for code, group_effects in effects[kind].groupby(purchases[kind])
    ]
    assert_rows_equal(models.sku_store_effects(spark, data_dir), expected)


def test_forecast_beats_naive_baseline_without_data_leakage(
    spark, sample_data, tmp_path
):
    query = f"""SELECT sku, date_trunc('week', sale_day)::DATE AS week,
        sum(units)::DOUBLE AS units
        FROM {sql.VALID_LINES} GROUP BY ALL"""
    weekly_units = {
        (r["sku"], r["week"]): r["units"]
        for r in run_sql(sample_data, query).to_pylist()
    }
    train_skus = {
        sku
        for sku, week in weekly_units
        if date(2022, 11, 28) <= week < date(2023, 3, 13)
    }
    forecast_weeks = [
        date(2023, 3, 13),
        date(2023, 3, 20),
        date(2023, 3, 27),
        date(2023, 4, 3),
    ]

    forecast = models.demand_forecast(spark, sample_data).collect()

    assert_rows_equal(
        [row[:2] for row in forecast],
        [(sku, week) for sku in train_skus for week in forecast_weeks],
    )
    assert all(
        0 <= row.forecast_units < np.inf and row.dt == CUTOFF for row in forecast
    )
    actual = np.array([weekly_units.get(row[:2], 0) for row in forecast])
    naive = np.array(
        [weekly_units.get((row.sku, date(2023, 3, 6)), 0) for row in forecast]
    )
    assert (
        abs([row.forecast_units for row in forecast] - actual).sum()
        < abs(naive - actual).sum()
    )
    history_dir = create_data_dir_with_feed(
        tmp_path, sample_data, "FROM store_transactions WHERE date < '20230313'"
    )
    assert_rows_equal(models.demand_forecast(spark, history_dir), forecast, rel=0)


def test_predictions_beat_mean_baseline_without_target_leakage(
    spark, sample_data, tmp_path
):
    purchases = query_purchases(sample_data)
    train = purchases[purchases.sale_day < CUTOFF]
    holdout = purchases[purchases.sale_day >= CUTOFF]
    scored_df = models.train_and_score_units(spark, sample_data)
    mae = scored_df.selectExpr("avg(abs(ln(predicted_units) - ln(units)))").first()[0]
    assert mae <= 0.8 * (holdout.y - train.y.mean()).abs().mean()

    doubled_holdout_query = f"""
        SELECT line_id, sku, store, (sales * factor)::TEXT AS sales,
            (units * factor)::TEXT AS units, strftime(sale_day, '%Y%m%d') AS date, received_at
        FROM (SELECT *, if(sale_day < DATE '{CUTOFF}', 1, 2) AS factor FROM {sql.VALID_LINES})"""
    rescored_df = models.train_and_score_units(
        spark, create_data_dir_with_feed(tmp_path, sample_data, doubled_holdout_query)
    )
    assert_rows_equal(rescored_df.drop("units"), scored_df.drop("units"))


def test_every_holdout_purchase_has_finite_prediction(spark, data_dir):
    purchases = query_purchases(data_dir)
    scored_rows = models.train_and_score_units(spark, data_dir).collect()
    assert sorted(row.line_id for row in scored_rows) == sorted(
        purchases.line_id[purchases.sale_day >= CUTOFF]
    )
    assert all(0 < row.predicted_units < np.inf for row in scored_rows)


def test_unseen_skus_and_stores_fall_back_to_global_intercept(spark):
    overall_term = "overall", None, 1.0, None, None, CUTOFF
    model_df = create_literal_df(spark, [overall_term], units.UNITS_MODEL.schema)
    schema = "sku string, store string, sale_day date, price double"
    lines_df = create_literal_df(spark, [("new", "new", CUTOFF, 2.0)], schema)
    assert units.predict(model_df, lines_df).first().predicted_units == pytest.approx(
        np.e
    )
    with pytest.raises(TableError, match="no saved model"):
        units.predict(model_df.limit(0), lines_df)


def test_scoring_uses_skew_join_when_model_is_too_large_to_broadcast(spark):
    sku_terms = [("sku", str(code), 0.0, -1.0, 0.0, CUTOFF) for code in range(50)]
    overall_term = "overall", None, 1.0, None, None, CUTOFF
    model_df = create_literal_df(
        spark, [overall_term, *sku_terms], units.UNITS_MODEL.schema
    )
    lines_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS sku",
        "'S101' AS store",
        f"DATE '{CUTOFF}' AS sale_day",
        "1 + rand(0) AS price",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, skew_join_conf):
        scored_df = units.predict(model_df, lines_df)
        assert scored_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_query_plan(scored_df)
