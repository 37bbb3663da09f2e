"""Weekly demand forecasting and backtesting.

Each series is a short array, so all calculations are column expressions over a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.config import JobConfig
from daybook.functions.dates import resolve_day
from daybook.functions.metrics import array_median
from daybook.models.features import build_weekly_series
from daybook.plans.load import Load, load_batch, read_source
from daybook.retail.feed import SERIES_KEYS, TRANSACTIONS
from daybook.sources.scratch import ScratchDir
from daybook.sources.tables import Layout

FORECASTS = Layout(
    "demand_forecasts",
    StructType()
    .add("sku", "string", nullable=False)
    .add("week_start", "date", nullable=False)
    .add("forecast_units", "double", nullable=False)
    .add("dt", "date", nullable=False),
    partition_by=("dt",),
)
BACKTESTS = Layout(
    "forecast_backtests",
    StructType()
    .add("sku", "string", nullable=False)
    .add("store", "string", nullable=False)
    .add("n_forecasts", "integer", nullable=False)
    .add("mae", "double")
    .add("naive_mae", "double")
    .add("next_forecast", "double", nullable=False)
    .add("dt", "date", nullable=False),
    partition_by=("dt",),
)

_SMOOTHING_RATES = (0.2, 0.3, 0.4)
_MEDIAN_WEEKS = 8


def load_forecast(
    spark: SparkSession, config: JobConfig, horizon_weeks: int = 4
) -> Load:
    """Forecast each SKU's units from the execution date's week onward, using prior complete weeks.

    The forecast averages an exponentially smoothed level, which tracks trends, and the median of
    recent weeks, which is robust to promotions. The smoothing rate is selected on a holdout of
    the most recent weeks. History starts at the `first_training_day` setting, or at each SKU's
    first sale if that is not set.
    """
    week_start = config.execution_date - timedelta(config.execution_date.weekday())
    start = config.get("first_training_day") and resolve_day(
        config.get("first_training_day")
    )
    feed_df = read_source(spark, config, TRANSACTIONS)
    week_starts_sql = ", ".join(
        f"DATE '{week_start + timedelta(weeks=n)}'" for n in range(horizon_weeks)
    )
    with ScratchDir(spark) as scratch:
        series_df = scratch.store(
            build_weekly_series(feed_df, ("sku",), start, week_start)
        )
        rate = _select_smoothing_rate(series_df, _SMOOTHING_RATES, horizon_weeks)
        forecast_df = series_df.withColumn(
            "forecast_units", _estimate_level(F.col("weeks"), rate)
        )
        forecast_df = forecast_df.withColumn(
            "week_start", F.expr(f"explode(array({week_starts_sql}))")
        )
        model_params = {"smoothing": rate, "median_weeks": _MEDIAN_WEEKS}
        config = config.overridden(model_kwargs=model_params)
        return load_batch(
            forecast_df,
            config,
            FORECASTS,
            name="ForecastTask",
            means=["forecast_units"],
        )


def backtest(feed_df: DataFrame, start: date, n_weeks: int, rate: float) -> DataFrame:
    """Compute the MAE of exponential smoothing and a naive last-week baseline per SKU and store.

    The level is initialised to the first week of the series. It is the forecast for each later
    week and is then updated by `rate` times the error. `next_forecast` is the final level.
    """
    backtest_col = F.expr(f"""aggregate(
            slice(weeks, 2, size(weeks)),
            (weeks[0] AS level, weeks[0] AS last, 0D AS error, 0D AS naive_error),
            (so_far, actual) -> (
                so_far.level + {rate!r}D * (actual - so_far.level) AS level,
                actual AS last,
                so_far.error + abs(actual - so_far.level) AS error,
                so_far.naive_error + abs(actual - so_far.last) AS naive_error))""")
    return (
        build_weekly_series(
            feed_df, SERIES_KEYS, start, start + timedelta(weeks=n_weeks)
        )
        .withColumns({"replay": backtest_col, "n_forecasts": F.size("weeks") - 1})
        .selectExpr(
            *SERIES_KEYS,
            "n_forecasts",
            "try_divide(replay.error, n_forecasts) AS mae",
            "try_divide(replay.naive_error, n_forecasts) AS naive_mae",
            "replay.level AS next_forecast",
        )
    )


def load_backtest(
    spark: SparkSession, config: JobConfig, start: date, n_weeks: int
) -> Load:
    """Backtest with the configured `learning_rate`, write the results and log both MAE metrics."""
    feed_df = read_source(spark, config, TRANSACTIONS)
    errors_df = backtest(feed_df, start, n_weeks, config.parameter("learning_rate"))
    return load_batch(
        errors_df, config, BACKTESTS, name="BacktestTask", means=["mae", "naive_mae"]
    )


def _estimate_level(weeks: Column, rate: Column | float) -> Column:
    smoothed = F.aggregate(
        weeks, F.get(weeks, 0), lambda level, units: level + (units - level) * rate
    )
    return F.greatest(
        (smoothed + array_median(_last_n_reversed(weeks, _MEDIAN_WEEKS))) / 2,
        F.lit(0.0),
    )


def _last_n_reversed(values: Column, n: int) -> Column:
    return F.slice(F.reverse(values), 1, n)


def _select_smoothing_rate(
    series_df: DataFrame, rates: Sequence[float], holdout_weeks: int
) -> float:
    """Return the rate with the lowest absolute error when the last `holdout_weeks` are held out."""
    trials_df = series_df.filter(F.size("weeks") > holdout_weeks).select(
        F.expr(f"slice(weeks, 1, size(weeks) - {holdout_weeks})").alias("known"),
        _last_n_reversed(F.col("weeks"), holdout_weeks).alias("held_out"),
        F.explode(F.lit(list(rates))).alias("rate"),
    )
    errors_df = (
        trials_df.withColumn("level", _estimate_level(F.col("known"), F.col("rate")))
        .withColumn("actual", F.explode("held_out"))
        .groupBy("rate")
        .agg(F.expr("sum(CAST(abs(actual - level) AS decimal(28, 6)))").alias("error"))
    )
    return min(
        ((row.error, row.rate) for row in errors_df.collect()), default=(0, rates[0])
    )[1]
