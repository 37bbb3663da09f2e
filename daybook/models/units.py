"""Model of units per line item, with separate training and scoring tasks.

    ln(units) = intercept + SKU effect + SKU elasticity * ln(price) + store effect + weekday effect

Terms are shrunk towards the pooled estimates, so SKUs or stores with few rows have little effect
and unseen ones have none. The model is stored as a table with one row per term, which scales with
the catalogue and can be read from any environment or at a later date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.config import JobConfig
from daybook.errors import TableError
from daybook.models.features import read_purchases
from daybook.plans.load import Load, load_batch, read_source
from daybook.sources.local import create_literal_df
from daybook.sources.scratch import ScratchDir
from daybook.sources.tables import Layout

UNITS_MODEL = Layout(
    "units_model",
    StructType()
    .add("term", "string", nullable=False)
    .add("code", "string")
    .add("effect", "double", nullable=False)
    .add("elasticity", "double")
    .add("mean_log_price", "double")
    .add("dt", "date", nullable=False),
    partition_by=("dt",),
)
SCORES = Layout(
    "unit_scores",
    StructType()
    .add("line_id", "long", nullable=False)
    .add("sku", "string", nullable=False)
    .add("store", "string", nullable=False)
    .add("sale_day", "date", nullable=False)
    .add("price", "double", nullable=False)
    .add("units", "long", nullable=False)
    .add("predicted_units", "double", nullable=False)
    .add("log_error", "double", nullable=False)
    .add("dt", "date", nullable=False),
    partition_by=("dt",),
)

# Shrinkage strength: the number of zero-effect pseudo-observations added to each term.
_PRIOR_ROWS = 2
# Sum of squared ln(price) deviations at which the SKU and pooled elasticities get equal weight.
_PRIOR_PRICE_SPREAD = 1.0
# Larger deviations from the SKU's mean ln(price) are likely data entry errors and are clipped.
_MAX_PRICE_DEVIATION = 2.0
# Upper bound for predictions: a line item's unit count is at least 1 and at most nine digits long.
_MAX_LOG_UNITS = math.log(1e9)

_PARAMETERS = {"prior_rows": _PRIOR_ROWS, "prior_price_spread": _PRIOR_PRICE_SPREAD}


def train(spark: SparkSession, config: JobConfig) -> Load:
    """Train the model on purchases before the execution date and save it in that date's partition."""
    train_df = read_purchases(spark, config, stop=config.execution_date)
    with ScratchDir(spark) as scratch:
        config = config.overridden(model_kwargs=_PARAMETERS)
        return load_batch(
            fit(train_df, scratch), config, UNITS_MODEL, name="TrainTask", means=[]
        )


def score(spark: SparkSession, config: JobConfig) -> Load:
    """Score purchases from the execution date onward with that date's model and log the mean error."""
    execution_date = config.execution_date
    model_df = read_source(spark, config, UNITS_MODEL).filter(
        f"dt = DATE '{execution_date}'"
    )
    scores_df = predict(model_df, read_purchases(spark, config, start=execution_date))
    scores_df = scores_df.withColumn(
        "log_error", F.expr("abs(ln(predicted_units) - ln(units))")
    )
    config = config.overridden(model_kwargs=_PARAMETERS)
    return load_batch(scores_df, config, SCORES, name="ScoreTask", means=["log_error"])


def fit(purchases_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Fit the model terms from moments per SKU, store and weekday, scanning the purchases once."""
    moment_exprs = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    moments_df = scratch.store(
        purchases_df.withColumns({"x": F.ln("price"), "y": F.ln("units")})
        .groupBy("sku", "store", F.expr("string(weekday(sale_day)) AS weekday"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in moment_exprs.items()))
    )
    pooled_stats = Observation()
    sku_moments_df = scratch.store(
        moments_df.groupBy("sku")
        .agg(*(F.sum(name).alias(name) for name in moment_exprs))
        .selectExpr(
            "sku",
            "n",
            "x",
            "y",
            "xx - x * x / n AS spread",
            "xy - x * y / n AS response",
        )
        .observe(
            pooled_stats,
            F.expr("coalesce(sum(y) / sum(n), 0) AS level"),
            F.expr(
                f"coalesce(sum(response) / (sum(spread) + {_PRIOR_PRICE_SPREAD}), 0) AS slope"
            ),
        )
    )
    intercept = pooled_stats.get["level"]
    prior_response = pooled_stats.get["slope"] * _PRIOR_PRICE_SPREAD
    sku_terms_df = sku_moments_df.selectExpr(
        "'sku' AS term",
        "sku AS code",
        f"(y - n * {intercept!r}D) / (n + {_PRIOR_ROWS}) AS effect",
        f"(response + {prior_response!r}D) / (spread + {_PRIOR_PRICE_SPREAD}) AS elasticity",
        "x / n AS mean_log_price",
    )
    fitted_expr = (
        f"n * ({intercept!r}D + effect) + elasticity * (x - n * mean_log_price)"
    )
    store_weekday_terms_df = (
        moments_df.join(sku_terms_df, F.col("sku") == F.col("code"))
        .selectExpr("n", f"y - ({fitted_expr}) AS rest", "store", "weekday")
        .unpivot(["n", "rest"], ["store", "weekday"], "term", "code")
        .groupBy("term", "code")
        .agg(F.expr(f"sum(rest) / (sum(n) + {_PRIOR_ROWS}) AS effect"))
    )
    intercept_df = create_literal_df(
        moments_df.sparkSession, [("overall", intercept)], "term string, effect double"
    )
    other_terms_df = store_weekday_terms_df.unionByName(
        intercept_df, allowMissingColumns=True
    )
    return sku_terms_df.unionByName(other_terms_df, allowMissingColumns=True)


def predict(model_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add `predicted_units`, using only each line item's `sku`, `store`, `sale_day` and `price`."""
    # Safe to collect: one intercept and at most seven weekday effects.
    effects_by_code = dict(
        model_df.filter("term IN ('overall', 'weekday')")
        .select("code", "effect")
        .collect()
    )
    if None not in effects_by_code:
        raise TableError("there is no saved model to score with")
    weekday_intercepts = F.lit(
        [
            effects_by_code[None] + effects_by_code.get(str(weekday), 0.0)
            for weekday in range(7)
        ]
    )
    sku_terms_df = model_df.filter("term = 'sku'").selectExpr(
        "code AS sku", "(effect, elasticity, mean_log_price) AS _sku"
    )
    store_terms_df = model_df.filter("term = 'store'").selectExpr(
        "code AS store", "effect AS _store"
    )
    deviation = F.ln("price") - F.col("_sku.mean_log_price")
    deviation = _clamp(deviation, -_MAX_PRICE_DEVIATION, _MAX_PRICE_DEVIATION)
    log_units = (
        F.get(weekday_intercepts, F.weekday("sale_day"))
        + F.zeroifnull(F.col("_sku.effect") + F.col("_sku.elasticity") * deviation)
        + F.zeroifnull("_store")
    )
    return (
        lines_df.join(sku_terms_df, "sku", "left")
        .join(store_terms_df, "store", "left")
        .withColumn("predicted_units", F.exp(_clamp(log_units, 0.0, _MAX_LOG_UNITS)))
        .select(*lines_df.columns, "predicted_units")
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), value))
