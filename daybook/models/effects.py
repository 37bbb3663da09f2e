"""SKU and store fixed effects on units per line item.

Centred ln(units) is modelled as a SKU effect plus a store effect. The effects are estimated by
backfitting: each set is updated in turn to the mean residual given the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.config import JobConfig
from daybook.errors import ConfigError
from daybook.models.features import read_purchases
from daybook.plans.load import write_batch
from daybook.retail.feed import SERIES_KEYS
from daybook.sources.scratch import ScratchDir
from daybook.sources.tables import Layout, Table
from daybook.tracking.log import record_run

EFFECTS = Layout(
    "sku_store_effects",
    StructType()
    .add("kind", "string", nullable=False)
    .add("code", "string", nullable=False)
    .add("n_rows", "long", nullable=False)
    .add("factor", "double", nullable=False)
    .add("n_rounds", "integer", nullable=False)
    .add("dt", "date", nullable=False),
    partition_by=("dt",),
)


def load_effects(spark: SparkSession, config: JobConfig) -> Table:
    """Fit the effects with the configured `max_iter` and `tol`, write them and log the run."""
    max_iter = int(config.parameter("max_iter"))
    tol = config.parameter("tol")
    table = config.table(EFFECTS)
    with ScratchDir(spark) as scratch:
        factors_df, n_iter = fit_fixed_effects(
            read_purchases(spark, config), max_iter, tol, scratch
        )
        write_batch(
            factors_df.withColumn("n_rounds", F.lit(n_iter)),
            table,
            config.execution_date,
        )
    record_run(spark, config, "EffectsTask", {"n_rounds": n_iter})
    return table


def fit_fixed_effects(
    purchases_df: DataFrame, max_iter: int, tol: float, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Return the multiplicative `factor` on units for each SKU and store, and the iteration count.

    Stops early once every effect changes by less than `tol`. Each iteration reads one
    pre-aggregated row per series and materialises its effects to keep the query plan from growing.
    """
    if max_iter < 1:
        raise ConfigError(f"max_iter must be at least 1, not {max_iter}")
    observation = Observation()
    totals_df = scratch.store(
        purchases_df.groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("n"), F.sum(F.ln("units")).alias("total"))
        .observe(observation, F.expr("coalesce(sum(total) / sum(n), 0) AS mean"))
    )
    totals_df = totals_df.withColumn(
        "total", F.col("total") - F.col("n") * observation.get["mean"]
    )

    sku_effects_df = store_effects_df = None
    for n_iter in range(1, max_iter + 1):
        sku_effects_df, sku_delta = _update_effects(
            totals_df, "sku", store_effects_df, n_iter == 1, scratch
        )
        store_effects_df, store_delta = _update_effects(
            totals_df, "store", sku_effects_df, n_iter == 1, scratch
        )
        if max(sku_delta, store_delta) < tol:
            break
    effects_df = sku_effects_df.selectExpr(
        "'sku' AS kind", "sku AS code", "n_rows", "effect"
    ).union(store_effects_df.selectExpr("'store'", "store", "n_rows", "effect"))
    return effects_df.withColumn("factor", F.exp("effect")).drop("effect"), n_iter


def _update_effects(
    totals_df: DataFrame,
    dimension: str,
    other_effects_df: DataFrame | None,
    is_first_iter: bool,
    scratch: ScratchDir,
) -> tuple[DataFrame, float]:
    """Refit and materialise one dimension's effects; return them and the maximum absolute change.

    Effects start at 0. After the first iteration, each changes by the negated weighted mean of
    the other dimension's changes, which avoids a join with the previous effects.
    """
    if other_effects_df is None:
        totals_df = totals_df.selectExpr("*", "0D AS effect", "0D AS move")
    else:
        totals_df = totals_df.join(other_effects_df, other_effects_df.columns[0])
    effect_expr = "sum(total - n * effect) / sum(n)"
    updated_df = totals_df.groupBy(dimension).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr(f"{effect_expr} AS effect"),
        F.expr(
            f"{effect_expr if is_first_iter else '-sum(n * move) / sum(n)'} AS move"
        ),
    )
    observation = Observation()
    materialised_df = scratch.store(
        updated_df.observe(observation, F.expr("max(abs(move)) AS furthest"))
    )
    return materialised_df, observation.get["furthest"] or 0.0
