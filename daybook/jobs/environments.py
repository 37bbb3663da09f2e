"""Environment setup jobs: database provisioning, allow-list filters and test input sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.workspace import Workspace
from daybook.plans.provision import ensure_databases_from_json
from daybook.retail.feed import SERIES_KEYS, copy_sample
from daybook.retail.quality import compute_allow_list_coverage
from daybook.sources.tables import read_table


def ensure_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the databases referenced by the job configs, using the exact configured names."""
    configs = Workspace(spark, data_dir).read("job_configs")
    return ensure_databases_from_json(configs, "config_id", "settings")


def allow_list_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows, SKUs and stores that match each config's allow-lists."""
    workspace = Workspace(spark, data_dir)
    return compute_allow_list_coverage(
        workspace.read("job_configs"), workspace.read("store_transactions")
    )


ALLOW_LIST_REACH_SQL = """
    SELECT config_id, count(line_id) AS n_rows, count(DISTINCT sku) AS n_skus,
        count(DISTINCT store) AS n_stores
    FROM job_configs LEFT JOIN store_transactions
        ON (sku_filter IS NULL OR list_contains(sku_filter, sku))
        AND (store_filter IS NULL OR list_contains(store_filter, store))
    GROUP BY config_id
"""


def sampled_test_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a 10% sample of prod series to the dev input table and count the rows per series."""
    workspace = Workspace(spark, data_dir)
    table = copy_sample(
        spark, workspace.config(), workspace.config_to_seed("dev"), fraction=0.1
    )
    return (
        read_table(spark, table).groupBy(*SERIES_KEYS).agg(F.count("*").alias("n_rows"))
    )
