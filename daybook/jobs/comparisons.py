"""Jobs that compare the output table against its rebuild and across date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.operators.compare import (
    Tolerance,
    compare_row_counts,
    exact_differences,
    validate_same_columns,
    tolerant_differences,
)
from daybook.operators.partitions import (
    diff_consecutive_loads,
    compare_fingerprints,
    build_partition_diff_filter,
    get_values_as_of,
)


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the rebuild's row counts are nonzero and match the history, per date and overall."""
    return compare_row_counts(
        *_read_history_and_rebuild(spark, data_dir).values(), by="dt"
    )


ROW_COUNT_CHECK_SQL = """
    SELECT coalesce(dt::VARCHAR, 'all') AS scope, count(*) FILTER (expected) AS n_expected,
        count(*) FILTER (NOT expected) AS n_actual, n_actual > 0 AS non_empty,
        n_expected = n_actual AS same_size
    FROM (SELECT dt, true AS expected FROM measure_history
        UNION ALL SELECT dt, false FROM measure_rebuild)
    GROUP BY ROLLUP (dt)
"""


def table_diff_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the history and the rebuild."""
    differences = exact_differences(
        *_read_history_and_rebuild(spark, data_dir).values()
    )
    return differences.select("dt", "foo", "bar", "n_expected", "n_actual")


EXACT_DIFFERENCES_SQL = """
    SELECT dt, foo, bar + 0.0 AS bar, count(*) FILTER (expected) AS n_expected,
        count(*) FILTER (NOT expected) AS n_actual
    FROM (SELECT *, true AS expected FROM measure_history
        UNION ALL SELECT *, false FROM measure_rebuild)
    GROUP BY ALL HAVING n_expected != n_actual
"""


def table_diff_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history and rebuild rows that are unmatched or differ by more than the tolerance."""
    history, rebuild = _read_history_and_rebuild(spark, data_dir).values()
    validate_same_columns(history, rebuild)
    partition_filter = build_partition_diff_filter(history, rebuild, by="dt")
    tolerance = Tolerance(rtol=1e-5, atol=0.0)
    differences = tolerant_differences(
        history.filter(partition_filter), rebuild.filter(partition_filter), tolerance
    )
    return differences.select(
        "dt", "foo", "pair_no", "kind", "expected_bar", "actual_bar"
    )


TOLERANT_DIFFERENCES_SQL = (
    f"FROM {sql.unmatched_pairs_sql('measure_history', 'measure_rebuild')}"
)


def partition_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each date partition of the history and rebuild, and report whether they match."""
    return compare_fingerprints(_read_history_and_rebuild(spark, data_dir), by="dt")


def partition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels added, removed or changed between consecutive loads of the history."""
    history = Workspace(spark, data_dir).read("measure_history")
    return diff_consecutive_loads(history, day="dt", label="foo", measure="bar")


PARTITION_CHANGES_SQL = """
    WITH steps AS (
        SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt
        FROM (SELECT DISTINCT dt FROM measure_history) QUALIFY previous_dt IS NOT NULL),
    labels AS (
        SELECT dt AS day, foo, count(*) AS n, list(bar ORDER BY bar) AS bars
        FROM measure_history GROUP BY ALL)
    SELECT dt, previous_dt, foo,
        CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed'
            ELSE 'changed' END AS kind,
        coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
    FROM (FROM steps JOIN labels ON day = previous_dt) b
    FULL JOIN (FROM steps JOIN labels ON day = dt) a USING (dt, previous_dt, foo)
    WHERE b.bars IS DISTINCT FROM a.bars
"""


def latest_values_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each batch label and date to the latest history value on or before that date."""
    workspace = Workspace(spark, data_dir)
    batch_rows = workspace.read("batch_rows")
    history = workspace.read("measure_history")
    return get_values_as_of(batch_rows, history, day="dt", label="foo", measure="bar")


LATEST_VALUES_AS_OF_SQL = """
    SELECT r.foo, as_of, h.dt AS found_dt, coalesce(n, 0) AS n_rows, bar
    FROM (SELECT DISTINCT foo, dt AS as_of FROM batch_rows
        WHERE foo IS NOT NULL AND dt IS NOT NULL) r
    ASOF LEFT JOIN (
        SELECT foo, dt, count(*) AS n, avg(bar) AS bar FROM measure_history GROUP BY ALL) h
        ON r.foo = h.foo AND as_of >= h.dt
"""


def _read_history_and_rebuild(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    workspace = Workspace(spark, data_dir)
    return {
        name: workspace.read_as_found(name)
        for name in ("measure_history", "measure_rebuild")
    }
