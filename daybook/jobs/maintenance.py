"""Table maintenance jobs: publishing, repair, archival, change history, rollback and deletion."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.concurrency import run_together
from daybook.config import JobConfig
from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.operators.conform import with_execution_date
from daybook.operators.partitions import summarize
from daybook.plans.history import LABEL_HISTORY, apply_snapshots
from daybook.plans.incremental import delete_by_keys
from daybook.plans.load import MEASURES
from daybook.plans.maintenance import publish, repair_partitions
from daybook.plans.versions import VersionedTable
from daybook.sources.sinks import append_rows, replace_table
from daybook.sources.tables import read_table
from daybook.streaming.feed import LANDED_LINES
from daybook.tasks import ARCHIVE, archive_output


def audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage `measure_rebuild`, publish partitions that pass the audit, and report on every date."""
    workspace = Workspace(spark, data_dir)
    staging = workspace.config("staging")
    prod = workspace.config("prod")
    seed_output = workspace.output_holding
    _, table = run_together(
        spark,
        [partial(seed_output, staging, "measure_rebuild"), partial(seed_output, prod)],
    )
    decisions = publish(spark, staging, prod, MEASURES)
    row_counts = (
        read_table(spark, table).groupBy("dt").agg(F.count("*").alias("n_after"))
    )
    return decisions.join(row_counts, "dt", "left").fillna(0, "n_after")


PUBLISH_DECISIONS_SQL = """
    WITH staged AS (
        SELECT dt, count(*) AS n, count(*) - count(bar) AS n_null,
            bool_or(NOT isfinite(bar)) AS not_finite
        FROM measure_rebuild GROUP BY dt)
    SELECT dt, coalesce(staged.n, 0) AS n_staged, coalesce(prod.n, 0) AS n_before,
        CASE WHEN n_staged = 0 THEN 'not_staged' WHEN not_finite THEN 'not_finite'
            WHEN n_null * 10 > n_staged THEN 'too_many_nulls'
            WHEN n_before > 0 AND abs(n_staged - n_before) * 5 > n_before THEN 'size_change'
            ELSE 'published' END AS decision,
        if(decision = 'published', n_staged, n_before) AS n_after
    FROM staged
    FULL JOIN (SELECT dt, count(*) AS n FROM measure_history GROUP BY dt) prod USING (dt)
"""


def repair_differing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history with `measure_rebuild` and report the action taken per partition."""
    workspace = Workspace(spark, data_dir)
    table = workspace.output_holding(workspace.config())
    actions = repair_partitions(table, workspace.read("measure_rebuild"))
    return actions.join(summarize(read_table(spark, table), ["dt"], "bar"), "dt")


_PARTITION_CONTENTS_SQL = f"""(
    SELECT dt, list((foo, bar) ORDER BY foo, bar) AS contents, count(*) AS n, {sql.MEAN_BAR} AS mean
    FROM {{}} GROUP BY dt)"""
REPAIR_ACTIONS_SQL = f"""
    SELECT dt,
        CASE WHEN r.n IS NULL THEN 'kept' WHEN h.n IS NULL THEN 'added'
            WHEN r.contents IS NOT DISTINCT FROM h.contents THEN 'unchanged'
            ELSE 'replaced' END AS action,
        coalesce(r.n, h.n) AS n_rows, coalesce(r.mean, h.mean) AS avg_bar
    FROM {_PARTITION_CONTENTS_SQL.format("measure_history")} h
    FULL JOIN {_PARTITION_CONTENTS_SQL.format("measure_rebuild")} r USING (dt)
"""


def archive_old_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive partitions past the retention period and summarise the live and archive tables."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    workspace.output_holding(config)
    archive_output(spark, config)
    return _summarize_live_and_archived(spark, config)


ARCHIVED_DATES_SQL = f"""
    SELECT if(dt < DATE '2023-03-14' - 90, 'archive', 'live') AS table_name, dt,
        count(*) AS n_rows, {sql.MEAN_BAR} AS avg_bar
    FROM measure_history GROUP BY ALL
"""


def archive_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old partitions, append the batch rows with their original dates, and archive again.

    Late-arriving rows are merged into existing archive partitions. Returns a summary of the live
    and archive tables.
    """
    workspace = Workspace(spark, data_dir)
    config = workspace.config(on_archive_conflict="merge")
    live_table = workspace.output_holding(config)
    archive_output(spark, config)
    append_rows(workspace.labelled_batch().filter("dt IS NOT NULL"), live_table)
    archive_output(spark, config)
    return _summarize_live_and_archived(spark, config)


ARCHIVED_DATES_WITH_LATE_ROWS_SQL = f"""
    SELECT if(dt < DATE '2023-03-14' - 90, 'archive', 'live') AS table_name, dt,
        count(*) AS n_rows, {sql.MEAN_BAR} AS avg_bar
    FROM (SELECT bar, dt FROM measure_history
        UNION ALL SELECT bar, dt FROM batch_rows WHERE foo IS NOT NULL AND dt IS NOT NULL)
    GROUP BY ALL
"""


def label_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from snapshots before the execution date, then apply the rest."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    snapshots = workspace.read("measure_history")
    table = config.table(LABEL_HISTORY)
    apply_snapshots(snapshots.filter(f"dt < DATE '{config.execution_date}'"), table)
    apply_snapshots(snapshots, table)
    return read_table(spark, table).drop("last_seen")


LABEL_PERIODS_SQL = """
    WITH days AS (
        SELECT dt, row_number() OVER (ORDER BY dt) AS number, lead(dt) OVER (ORDER BY dt) AS next
        FROM (SELECT DISTINCT dt FROM measure_history)),
    labelled AS (SELECT foo, dt, max(bar) + 0.0 AS bar FROM measure_history GROUP BY foo, dt)
    SELECT foo, bar, min(dt) AS valid_from, last(next ORDER BY dt) AS valid_to
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY foo, bar ORDER BY dt) AS stretch
        FROM labelled JOIN days USING (dt))
    GROUP BY foo, bar, stretch
"""


def rollback_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled batch, load and roll back `measure_rebuild`, and summarise each version."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    table = VersionedTable(spark, workspace.output_holding(config))
    last_good_version = table.load(
        with_execution_date(workspace.labelled_batch(), config.execution_date)
    )
    table.load(workspace.read("measure_rebuild"))
    versions = range(table.roll_back(last_good_version) + 1)
    snapshots = [
        table.read(version).withColumn("version", F.lit(version))
        for version in versions
    ]
    return summarize(
        reduce(DataFrame.union, snapshots), ["version", "dt"], "bar", label="foo"
    )


VERSION_SUMMARIES_SQL = f"""
    WITH good AS {sql.partition_overwrite_sql("measure_history", sql.DATED_BATCH)}
    SELECT version, dt, count(*) AS n_rows, count(DISTINCT foo) AS n_labels,
        {sql.MEAN_BAR} AS avg_bar
    FROM (
        SELECT 0 AS version, bar, foo, dt FROM measure_history
        UNION ALL SELECT unnest([1, 3]), * FROM good
        UNION ALL SELECT 2, * FROM {sql.partition_overwrite_sql("good", "measure_rebuild")})
    GROUP BY version, dt
"""


def erase_listed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed by arrival date, delete all records of voided lines, and return the table."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.read("store_transactions")
    table = workspace.config().table(LANDED_LINES)
    replace_table(feed.withColumn("dt", F.to_date("received_at")), table)
    delete_by_keys(feed.filter("units = '0'"), table, "line_id")
    return read_table(spark, table)


UNERASED_LINES_SQL = """
    SELECT *, received_at::DATE AS dt FROM store_transactions
    WHERE line_id NOT IN (SELECT line_id FROM store_transactions WHERE units = '0')
"""


def _summarize_live_and_archived(spark: SparkSession, config: JobConfig) -> DataFrame:
    live_df, archived_df = (
        read_table(spark, config.table(layout)).withColumn("table_name", F.lit(name))
        for name, layout in (("live", MEASURES), ("archive", ARCHIVE))
    )
    return summarize(live_df.union(archived_df), ["table_name", "dt"], "bar")
