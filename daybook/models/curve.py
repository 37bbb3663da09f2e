"""Pooled demand curve for all products: regression of ln(units) on standardised ln(price).

The fit minimises the Huber loss to be robust to outliers such as bulk orders or mistyped prices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import JobConfig
from daybook.models.descent import DescentConfig, FitResult, run_gradient_descent
from daybook.models.features import read_purchases
from daybook.operators.filters import is_one_of
from daybook.sources.local import create_literal_df
from daybook.sources.scratch import ScratchDir
from daybook.tracking.log import Run, RunLog, record_run

_FIT_SCHEMA = (
    "n_rows bigint, intercept double, slope double, n_rounds int, converged boolean"
)


def fit_demand_curve(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Fit the curve with the configured `learning_rate`, `max_iter` and `tol`, and log the run.

    Returns the fit as a single row, or an empty DataFrame if the input has no purchases.
    """
    descent_config = _get_descent_config(config)
    with ScratchDir(spark) as scratch:
        points_df, n_rows, _ = _build_weighted_points(
            read_purchases(spark, config), F.lit(True), scratch
        )
        fits = run_gradient_descent(points_df, [descent_config]) if n_rows else []
    metrics = _get_fit_metrics(fits[0]) if fits else {}
    record_run(spark, config, "DemandCurveTask", {"n_rows": n_rows, **metrics})
    return create_literal_df(
        spark, [(n_rows, *f.line, f.n_steps, f.converged) for f in fits], _FIT_SCHEMA
    )


def sweep_learning_rates(
    spark: SparkSession, config: JobConfig, rates: Sequence[float] = (0.01, 0.03, 0.1)
) -> DataFrame:
    """Compare learning rates, training on sales before the execution date and testing on the rest.

    Logs one run per rate. Returns those runs from the run log, with the lowest `test_error` (mean
    absolute error) flagged as `best`. The result is empty if the training or test set is empty.
    """
    descent_configs = [
        replace(_get_descent_config(config), learning_rate=rate) for rate in rates
    ]
    is_training = F.expr(f"sale_day < DATE '{config.execution_date}'")
    fits, test_errors = [], []
    with ScratchDir(spark) as scratch:
        points_df, n_train, n_test = _build_weighted_points(
            read_purchases(spark, config), is_training, scratch
        )
        if n_train and n_test and descent_configs:
            fits = run_gradient_descent(points_df.filter("training"), descent_configs)
            test_errors = (
                points_df.filter("NOT training")
                .agg(*map(_mean_absolute_error, fits))
                .first()
            )
    run_log = RunLog(spark, config.run_log)
    run_ids = run_log.record_all(
        [
            Run.of(
                config.overridden(model_kwargs={"learning_rate": rate}),
                "SweepTask",
                {**_get_fit_metrics(fit), "test_error": error},
            )
            for rate, fit, error in zip(rates, fits, test_errors)
        ]
    )
    trials_df = (
        run_log.search(config.experiment)
        .filter(is_one_of("run_id", run_ids))
        .selectExpr(
            "double(params.learning_rate) AS learning_rate",
            "metrics.intercept",
            "metrics.slope",
            "int(metrics.n_rounds) AS n_rounds",
            "metrics.test_error",
        )
    )
    best_rate = trials_df.selectExpr(
        "min_by(learning_rate, (test_error, learning_rate))"
    ).scalar()
    return trials_df.withColumn("best", F.col("learning_rate") == best_rate)


def _get_descent_config(config: JobConfig) -> DescentConfig:
    learning_rate, max_iter, tol = map(
        config.parameter, ("learning_rate", "max_iter", "tol")
    )
    return DescentConfig(learning_rate, int(max_iter), tol)


def _build_weighted_points(
    purchases_df: DataFrame, is_training: Column, scratch: ScratchDir
) -> tuple[DataFrame, int, int]:
    """Return weighted points with `x` standardised on the training set, and train/test row counts.

    Line items with the same sales and units become one weighted point, so each pass scans less data.
    """
    # Divide in whole cents so that equal prices produce identical doubles.
    price_expr = "double(sales * 100) / (units * 100)"
    points_df = scratch.store(
        purchases_df.groupBy(is_training.alias("training"), "sales", "units")
        .agg(F.count("*").alias("weight"))
        .selectExpr("training", "weight", f"ln({price_expr}) AS x", "ln(units) AS y")
    )
    train_df = points_df.filter("training")
    mean_col = train_df.selectExpr("sum(weight * x) / sum(weight)").scalar()
    n_train, n_test, mean, stddev, has_variance = (
        points_df.withColumn("mean", mean_col)
        .selectExpr(
            "sum(weight) FILTER (WHERE training) AS n_train",
            "sum(weight) FILTER (WHERE NOT training)",
            "max(mean)",
            "sqrt(sum(weight * pow(x - mean, 2)) FILTER (WHERE training) / n_train)",
            "min(x) FILTER (WHERE training) < max(x) FILTER (WHERE training)",
        )
        .first()
    )
    standardised = (F.col("x") - mean) / stddev if has_variance else F.lit(0.0)
    return points_df.withColumn("x", standardised), n_train or 0, n_test or 0


def _mean_absolute_error(fit: FitResult) -> Column:
    residual = F.col("y") - fit.line.intercept - F.col("x") * fit.line.slope
    return F.sum(F.col("weight") * F.abs(residual)) / F.sum("weight")


def _get_fit_metrics(fit: FitResult) -> dict[str, float]:
    return {**fit.line._asdict(), "n_rounds": fit.n_steps, "converged": fit.converged}
