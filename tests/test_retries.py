"""Tests that a load writes and counts each row exactly once when failed tasks are retried.

The shared test session never retries tasks, so the load runs in a subprocess.
"""

import json
import subprocess
import sys
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import JobConfig, load_batch, read_table


def inject_task_failure(df: DataFrame, fail_at: int) -> DataFrame:
    """Fail the first task that reads `bar == fail_at`, recording this in a JVM system property."""
    is_first_attempt = f"reflect('java.lang.System', 'setProperty', 'failed.{fail_at}', 'yes') = 'null'"
    bar_expr = f"if(bar = {fail_at} AND {is_first_attempt}, raise_error('lost'), bar)"
    return df.withColumn("bar", F.expr(bar_expr))


def run_load_with_failures(base_dir: str) -> dict:
    spark = (
        SparkSession.builder.master("local[4, 3]")
        .config("spark.sql.warehouse.dir", f"{base_dir}/warehouse")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "double(id) AS bar", "'a' AS foo"
    )
    batch_df = inject_task_failure(
        inject_task_failure(df, 9_000).repartition(4, "bar"), 39_000
    )
    result = load_batch(
        batch_df, JobConfig({"database": "d", "experiment": "e", "location": base_dir})
    )
    failure_exprs = [
        f"reflect('java.lang.System', 'getProperty', 'failed.{n}')"
        for n in (9000, 39000)
    ]
    counts_df = read_table(spark, result.table).selectExpr(
        "count(*)", "count(DISTINCT bar)"
    )
    return {
        "failed": spark.range(1).selectExpr(*failure_exprs).first(),
        "stored": counts_df.first(),
        "metrics": result.metrics,
    }


def test_task_retries_do_not_lose_or_duplicate_rows(tmp_path):
    result = subprocess.run(
        [sys.executable, "-m", __name__, str(tmp_path)],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert json.loads(result.stdout.splitlines()[-1]) == {
        "failed": ["yes", "yes"],
        "stored": [40_000, 40_000],
        "metrics": {"n_rows": 40_000, "avg_bar": 19_999.5},
    }


if __name__ == "__main__":
    print(json.dumps(run_load_with_failures(sys.argv[1])))
