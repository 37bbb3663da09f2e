"""DuckDB SQL fragments shared by several jobs' queries."""

from __future__ import annotations

AMOUNT = r"""CASE WHEN regexp_full_match(sales, '-?[0-9]{1,9}(\.[0-9]{1,2})?')
    THEN try_cast(sales AS DECIMAL(18, 2)) END"""
UNITS = "CASE WHEN regexp_full_match(units, '-?[0-9]{1,9}') THEN try_cast(units AS BIGINT) END"
MEAN_BAR = "coalesce(avg(bar), 1.0)"


def parse_date_sql(expr: str, pattern: str, date_format: str) -> str:
    """Build SQL that parses a string as a date in the given format, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime({expr}, '{date_format}')::DATE END"""


SALE_DAY = parse_date_sql("date", "[0-9]{8}", "%Y%m%d")

VALID_LINES = f"""(
    SELECT * FROM (
        SELECT line_id, sku, store, {AMOUNT} AS sales, {UNITS} AS units, {SALE_DAY} AS sale_day,
            received_at
        FROM store_transactions)
    WHERE sku != '' AND store != '' AND sales IS NOT NULL AND units IS NOT NULL
        AND sale_day IS NOT NULL)"""

TOTALS = "count(*) AS n_rows, sum(sales)::DECIMAL(28, 2) AS sales, sum(units)::BIGINT AS units"

DATED_BATCH = (
    "(SELECT bar, foo, DATE '2023-03-14' AS dt FROM batch_rows WHERE foo IS NOT NULL)"
)


def partition_overwrite_sql(table: str, batch: str) -> str:
    """Build SQL for the contents of a measures table after a batch overwrites its partitions.

    Only dates present in the batch are replaced.
    """
    return f"""(
        SELECT bar, foo, dt FROM {table} WHERE dt NOT IN (SELECT dt FROM {batch})
        UNION ALL SELECT bar, foo, dt FROM {batch})"""


def unmatched_pairs_sql(expected: str, actual: str) -> str:
    """Build SQL that finds missing, extra and changed rows between two measures tables.

    Values are compared with a relative tolerance of 1e-5.
    """
    row_number_template = """(SELECT dt, foo, bar + 0.0 AS bar, true AS present,
        row_number() OVER (PARTITION BY dt, foo ORDER BY bar NULLS FIRST) AS pair_no FROM {})"""
    return f"""(
        SELECT dt, foo, pair_no,
            CASE WHEN a.present IS NULL THEN 'missing' WHEN e.present IS NULL THEN 'extra'
                ELSE 'changed' END AS kind,
            e.bar AS expected_bar, a.bar AS actual_bar
        FROM {row_number_template.format(expected)} e
        FULL JOIN {row_number_template.format(actual)} a USING (dt, foo, pair_no)
        WHERE (e.present AND a.present AND (e.bar IS NOT DISTINCT FROM a.bar
            OR isfinite(e.bar) AND isfinite(a.bar)
                AND abs(e.bar - a.bar) <= 1e-5 * greatest(abs(e.bar), abs(a.bar)))) IS NOT TRUE)"""
