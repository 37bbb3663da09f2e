"""Price elasticity of demand per SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.models.features import extract_purchases
from daybook.plans.load import Task
from daybook.retail.feed import TRANSACTIONS
from daybook.sources.tables import Layout

ELASTICITIES = Layout(
    "price_elasticities",
    StructType()
    .add("sku", "string", nullable=False)
    .add("n_rows", "long", nullable=False)
    .add("elasticity", "double")
    .add("intercept", "double")
    .add("dt", "date", nullable=False),
    partition_by=("dt",),
)


def estimate_elasticities(
    purchases_df: DataFrame, min_rows: int = 3, min_price_ratio: float = 1.001
) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(price) for each SKU.

    The moments are partially aggregated before the shuffle, so high-volume SKUs cause no skew.
    Coefficients are null for a SKU with fewer than `min_rows` rows, or whose maximum price does
    not exceed `min_price_ratio` times its minimum.
    """
    x, y = F.ln("price"), F.ln("units")
    # The tolerance stops floating-point error from pushing a borderline ratio over the threshold.
    ratio_threshold = min_price_ratio * (1 + 1e-14)
    moments_df = purchases_df.groupBy("sku").agg(
        F.count("*").alias("n_rows"),
        (F.max("price") > F.min("price") * ratio_threshold).alias("price_varies"),
        F.expr("min(units) < max(units)").alias("units_vary"),
        F.regr_slope(y, x).alias("slope"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
    )
    is_identifiable = F.col("price_varies") & (F.col("n_rows") >= min_rows)
    return moments_df.withColumn(
        "elasticity", F.when(is_identifiable, F.expr("if(units_vary, slope, 0)"))
    ).selectExpr(
        "sku", "n_rows", "elasticity", "mean_y - elasticity * mean_x AS intercept"
    )


ELASTICITY_TASK = Task(
    "ElasticityTask",
    TRANSACTIONS,
    ELASTICITIES,
    lambda df, _: estimate_elasticities(extract_purchases(df)),
    means=("elasticity",),
)
