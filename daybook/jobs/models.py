"""Demand modelling jobs that run on the transaction feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.config import JobConfig
from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.models import units
from daybook.models.curve import fit_demand_curve, sweep_learning_rates
from daybook.models.effects import load_effects
from daybook.models.elasticity import ELASTICITY_TASK
from daybook.models.features import FEATURES_TASK
from daybook.models.forecast import load_backtest, load_forecast
from daybook.sources.tables import read_table

# The weeks that the feed covers.
_FIRST_MONDAY = date(2022, 11, 28)
_N_WEEKS = 20


def demand_features_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily features per SKU and store, and return the feature table."""
    return read_table(spark, FEATURES_TASK(spark, _load_config(spark, data_dir)).table)


DEMAND_FEATURES_SQL = f"""
    WITH days AS (
        SELECT sku, store, sale_day, sum(units)::BIGINT AS units
        FROM {sql.VALID_LINES} GROUP BY ALL)
    SELECT sku, store, sale_day, units, isodow(sale_day)::INT AS weekday,
        coalesce(sum(earlier) FILTER (age = 7), 0)::BIGINT AS units_lag_7,
        coalesce(sum(earlier) FILTER (age <= 7), 0)::BIGINT AS units_prev_7,
        coalesce(sum(earlier) FILTER (age <= 28), 0)::BIGINT AS units_prev_28,
        min(age)::INT AS days_since_last
    FROM (
        SELECT d.*, e.units AS earlier, d.sale_day - e.sale_day AS age
        FROM days d LEFT JOIN days e
            ON d.sku = e.sku AND d.store = e.store AND e.sale_day < d.sale_day)
    GROUP BY sku, store, sale_day, units
"""


def demand_curve_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the demand curve by robust regression with the configured hyperparameters."""
    return fit_demand_curve(spark, _load_config(spark, data_dir))


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the demand curve at three learning rates and select the best on a time-based holdout."""
    return sweep_learning_rates(
        spark, _load_config(spark, data_dir), rates=(0.01, 0.03, 0.1)
    )


def sku_store_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each SKU and store on units per line."""
    return read_table(spark, load_effects(spark, _load_config(spark, data_dir))).drop(
        "dt"
    )


def price_elasticity_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each SKU's price elasticity for the execution date and return the output table."""
    return read_table(
        spark, ELASTICITY_TASK(spark, _load_config(spark, data_dir)).table
    )


PRICE_ELASTICITIES_SQL = f"""
    SELECT sku, count(*) AS n_rows,
        CASE WHEN n_rows < 3 OR max(price) <= 1.001 * min(price) THEN NULL
            WHEN min(units) = max(units) THEN 0
            ELSE regr_slope(ln(units), ln(price)) END AS elasticity,
        avg(ln(units)) - elasticity * avg(ln(price)) AS intercept, DATE '2023-03-14' AS dt
    FROM (SELECT *, sales::DOUBLE / units AS price FROM {sql.VALID_LINES}
        WHERE sales > 0 AND units > 0)
    GROUP BY sku
"""


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of units per SKU from 15 weeks of history and return the output table."""
    config = _load_config(spark, data_dir).overridden(first_training_day=_FIRST_MONDAY)
    return read_table(spark, load_forecast(spark, config).table)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly exponential smoothing per SKU and store against a naive lag-1 baseline."""
    result = load_backtest(
        spark, _load_config(spark, data_dir), _FIRST_MONDAY, _N_WEEKS
    )
    return read_table(spark, result.table).drop("dt")


FORECAST_BACKTEST_SQL = f"""
    WITH RECURSIVE weeks AS (
        SELECT sku, store, (sale_day - DATE '2022-11-28') // 7 AS week, sum(units)::DOUBLE AS units
        FROM {sql.VALID_LINES} WHERE sale_day - DATE '2022-11-28' BETWEEN 0 AND 139 GROUP BY ALL),
    replay AS (
        SELECT sku, store, min(week) AS week, arg_min(units, week) AS actual, actual AS level,
            NULL::DOUBLE AS error, NULL::DOUBLE AS naive_error
        FROM weeks GROUP BY sku, store
        UNION ALL
        SELECT r.sku, r.store, r.week + 1, coalesce(units, 0) AS sold, level + 0.1 * (sold - level),
            abs(sold - level), abs(sold - actual)
        FROM replay r LEFT JOIN weeks w
            ON r.sku = w.sku AND r.store = w.store AND w.week = r.week + 1
        WHERE r.week < 19)
    SELECT sku, store, count(error)::INT AS n_forecasts, avg(error) AS mae,
        avg(naive_error) AS naive_mae, arg_max(level, week) AS next_forecast
    FROM replay GROUP BY ALL
"""


def train_and_score_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the units model, then score later transactions with the saved model."""
    config = _load_config(spark, data_dir)
    units.train(spark, config)
    return read_table(spark, units.score(spark, config).table).drop("log_error", "dt")


def _load_config(spark: SparkSession, data_dir: str) -> JobConfig:
    return Workspace(spark, data_dir).config()
