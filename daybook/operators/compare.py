"""Compare tables that are too large to collect and have no primary key or row order.

Tables are compared as multisets of rows, using the rules in `daybook.functions.equality`.
Duplicate rows are pre-aggregated before the first shuffle, so a heavily duplicated row costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.concurrency import run_together
from daybook.errors import SchemaError
from daybook.functions.equality import (
    canonicalize,
    contains_floats,
    is_approx_equal,
    multiset_digest,
    nullify_floats,
)
from daybook.functions.quoting import identifier
from daybook.operators.ordered import with_running_totals
from daybook.sources.local import create_literal_df

# Maximum number of row positions per key that are paired in one window partition.
_BLOCK_SIZE = 1 << 16
# Number of hash buckets for keys. Per-bucket digests narrow down where two tables can differ.
_N_BUCKETS = 256
_SIDES = ("expected", "actual")


@dataclass(frozen=True)
class Tolerance:
    """Two numbers match if they differ by at most `atol` plus `rtol` times the larger one.

    Columns containing floating-point values, at any nesting depth, are measures unless listed in
    `exact`. Rows that match on all other columns are sorted by their measures and paired by
    position. If noise in one measure could change that order, list more reliable ones in `pair_by`.
    """

    rtol: float = 1e-5
    atol: float = 0.0
    exact: Sequence[str] = ()
    pair_by: Sequence[str] = ()

    def measures(self, df: DataFrame) -> list[str]:
        """Return the measure column names, in the sort order used to pair rows."""
        if unknown := {*self.exact, *self.pair_by} - set(df.columns):
            raise SchemaError(f"the compared tables have no columns {sorted(unknown)}")
        names = dict.fromkeys([*self.pair_by, *df.columns])
        return [
            n
            for n in names
            if n not in self.exact and contains_floats(df.schema[n].dataType)
        ]


def validate_same_columns(expected: DataFrame, actual: DataFrame) -> None:
    """Raise `SchemaError` if column names, order or types differ. Nullability is ignored."""
    if expected.dtypes != actual.dtypes:
        raise SchemaError(
            f"expected the columns {expected.dtypes}, found {actual.dtypes}"
        )


def compare_row_counts(expected: DataFrame, actual: DataFrame, by: str) -> DataFrame:
    """Return both tables' row counts per value of `by`, plus a total row with scope `all`."""
    group_counts = _count_by_side(
        _union_sides(expected.select(by), actual.select(by)), [by]
    )
    total_counts = group_counts.agg(
        *(F.zeroifnull(F.sum(f"n_{s}")).alias(f"n_{s}") for s in _SIDES)
    )
    return (
        group_counts.select(
            F.col(by).cast("string").alias("scope"), "n_expected", "n_actual"
        )
        .unionByName(total_counts.withColumn("scope", F.lit("all")))
        .selectExpr(
            "*", "n_actual > 0 AS non_empty", "n_expected = n_actual AS same_size"
        )
    )


def exact_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the tables, with both counts.

    Map columns are returned as arrays of entries.
    """
    validate_same_columns(expected, actual)
    row_struct = _pack_columns(expected, expected.columns).alias("row")
    counts_df = _count_by_side(
        _union_sides(expected.select(row_struct), actual.select(row_struct)), ["row"]
    )
    return counts_df.filter("n_expected != n_actual").select(
        "row.*", "n_expected", "n_actual"
    )


def tolerant_differences(
    expected: DataFrame,
    actual: DataFrame,
    tolerance: Tolerance = Tolerance(),
    *,
    split: bool | None = None,
) -> DataFrame:
    """Return unmatched rows and row pairs whose measures are out of tolerance.

    The key consists of all columns that `Tolerance` does not treat as measures. Rows with the same
    key are paired by position (`pair_no`), sorted by the measures ascending with nulls first and
    NaN last. `kind` is `changed`, `missing` or `extra`, and each measure is returned as
    `expected_<name>` and `actual_<name>`. See `daybook.operators.ordered` for `split`.
    """
    diff_ranges = _differing_stretches(expected, actual, tolerance, split)
    measures = tolerance.measures(expected)
    return diff_ranges.select(
        *(
            F.col("key")[name].alias(name)
            for name in expected.columns
            if name not in measures
        ),
        F.explode(F.sequence(F.col("start") + 1, "stop")).alias("pair_no"),
        "kind",
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in measures
            for side in _SIDES
        ),
    )


def count_differences(
    expected: DataFrame, actual: DataFrame, tolerance: Tolerance = Tolerance()
) -> int:
    """Count the rows that `tolerant_differences` would return, without materializing them."""
    diff_ranges = _differing_stretches(expected, actual, tolerance, None)
    return diff_ranges.selectExpr("sum(stop - start)").first()[0] or 0


def check_table_equality(
    expected: DataFrame,
    candidates: Mapping[str, DataFrame],
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Compare each named candidate with the expected table, cheapest check first.

    The verdict is `schema_mismatch`, `row_count_mismatch`, `value_mismatch` or `equal`. One job
    computes row counts and digests for all tables without shuffling input rows. Only rows in
    buckets whose digests differ are then paired, so an identical candidate is never sorted.
    """
    expected_digests, *candidate_digests = _compute_bucket_digests(
        [expected, *candidates.values()], tolerance
    )
    verdicts, diff_jobs = {}, {}
    for (name, actual), actual_digests in zip(
        candidates.items(), candidate_digests, strict=True
    ):
        if actual.dtypes != expected.dtypes:
            verdicts[name] = "schema_mismatch"
        elif _n_rows(actual_digests) != _n_rows(expected_digests):
            verdicts[name] = "row_count_mismatch"
        else:
            verdicts[name] = "equal"
            if actual_digests != expected_digests:
                bucket_filter = _in_differing_buckets(
                    expected, expected_digests, actual_digests, tolerance
                )
                filtered_dfs = expected.filter(bucket_filter), actual.filter(
                    bucket_filter
                )
                diff_jobs[name] = partial(count_differences, *filtered_dfs, tolerance)
    diff_counts = run_together(expected.sparkSession, diff_jobs.values())
    verdicts |= {
        name: "value_mismatch" for name, count in zip(diff_jobs, diff_counts) if count
    }
    results = [
        (name, verdict, _n_rows(expected_digests), _n_rows(actual_digests))
        for (name, verdict), actual_digests in zip(verdicts.items(), candidate_digests)
    ]
    schema = "candidate string, verdict string, n_expected bigint, n_actual bigint"
    return create_literal_df(expected.sparkSession, results, schema)


def assert_tables_equal(
    expected: DataFrame,
    actual: DataFrame,
    rtol: float = 1e-5,
    atol: float = 0.0,
    *,
    exact: Sequence[str] = (),
    pair_by: Sequence[str] = (),
) -> None:
    """Raise `AssertionError` with a sample of the differences if the tables are not equal.

    See `Tolerance` for the remaining arguments.
    """
    if expected.dtypes != actual.dtypes:
        raise AssertionError(f"schema mismatch: {expected.dtypes} != {actual.dtypes}")
    tolerance = Tolerance(rtol, atol, exact, pair_by)
    expected_digests, actual_digests = _compute_bucket_digests(
        [expected, actual], tolerance
    )
    if _n_rows(expected_digests) != _n_rows(actual_digests):
        raise AssertionError(
            f"row count mismatch: {_n_rows(expected_digests)} != {_n_rows(actual_digests)}"
        )
    if expected_digests == actual_digests:
        return
    bucket_filter = _in_differing_buckets(
        expected, expected_digests, actual_digests, tolerance
    )
    diff_df = tolerant_differences(
        expected.filter(bucket_filter), actual.filter(bucket_filter), tolerance
    )
    if examples := diff_df.take(5):
        raise AssertionError(
            "value mismatch, for example:\n" + "\n".join(map(str, examples))
        )


def _compute_bucket_digests(
    dfs: Sequence[DataFrame], tolerance: Tolerance
) -> list[set[tuple]]:
    """Return a set of (bucket, row count, digest) tuples for each table.

    A table whose schema differs from the first table's is only counted.
    """
    bucket = _bucket_id(dfs[0], tolerance)
    digest = multiset_digest(dfs[0].schema)

    def summarize_buckets(index: int, df: DataFrame) -> DataFrame:
        same_schema = df.dtypes == dfs[0].dtypes
        grouped = df.groupBy((bucket if same_schema else F.lit(None)).alias("bucket"))
        return grouped.agg(
            F.count("*"), digest if same_schema else F.lit(None), F.lit(index)
        )

    rows = reduce(DataFrame.union, starmap(summarize_buckets, enumerate(dfs))).collect()
    return [{row[:-1] for row in rows if row[-1] == index} for index in range(len(dfs))]


def _n_rows(digests: set[tuple]) -> int:
    return sum(n_rows for _, n_rows, _ in digests)


def _in_differing_buckets(
    df: DataFrame, digests: set[tuple], other_digests: set[tuple], tolerance: Tolerance
) -> Column:
    bucket_ids_sql = ", ".join(
        {str(bucket) for bucket, _, _ in digests ^ other_digests}
    )
    return F.array_contains(
        F.expr(f"array({bucket_ids_sql})"), _bucket_id(df, tolerance)
    )


def _bucket_id(df: DataFrame, tolerance: Tolerance) -> Column:
    return F.pmod(F.xxhash64(_exact_match_key(df, tolerance)), _N_BUCKETS)


def _exact_match_key(df: DataFrame, tolerance: Tolerance) -> Column:
    """Build the exact-match key from the non-measure columns and the structure of the measures."""
    measures, key_fields = tolerance.measures(df), []
    for field in df.schema:
        value = F.col(identifier(field.name))
        value = (
            nullify_floats(value, field.dataType) if field.name in measures else value
        )
        key_fields.append(canonicalize(value, field.dataType).alias(field.name))
    return F.struct(*key_fields)


def _pack_columns(df: DataFrame, names: Sequence[str]) -> Column:
    """Pack columns into a struct that Spark can group by and write, even if `names` is empty."""
    fields = [
        canonicalize(F.col(identifier(n)), df.schema[n].dataType).alias(n)
        for n in names
    ]
    return F.struct(*(fields or [F.lit(0).alias("_none")]))


def _union_sides(expected: DataFrame, actual: DataFrame) -> DataFrame:
    return expected.selectExpr("*", "1 AS n_expected", "0 AS n_actual").union(
        actual.selectExpr("*", "0 AS n_expected", "1 AS n_actual")
    )


def _count_by_side(union_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return union_df.groupBy(*by).agg(
        *(F.sum(f"n_{side}").alias(f"n_{side}") for side in _SIDES)
    )


def _differing_stretches(
    expected: DataFrame, actual: DataFrame, tolerance: Tolerance, split: bool | None
) -> DataFrame:
    """Return the position ranges `[start, stop)` where the two sides differ for each key.

    On each side, the duplicates of a value occupy one range of positions. The ranges are split
    into blocks, and a sweep over each block pairs the values at the same positions.
    Duplicates are never expanded, and no window partition holds more than one block of a key.
    """
    validate_same_columns(expected, actual)
    measures = tolerance.measures(expected)
    key_value_cols = _exact_match_key(expected, tolerance).alias("key"), _pack_columns(
        expected, measures
    ).alias("value")
    union_df = _union_sides(
        expected.select(*key_value_cols), actual.select(*key_value_cols)
    )
    counts_df = with_running_totals(
        _count_by_side(union_df, ["key", "value"]),
        ["key"],
        ["value"],
        ["n_expected", "n_actual"],
        split=split,
        measured_on=union_df,
    )
    # Skip values at identical positions on both sides, since they only pair with themselves.
    misaligned_df = counts_df.filter(
        "n_expected != n_actual OR n_expected_before != n_actual_before"
    )
    tolerances = tolerance.rtol, tolerance.atol
    measure_matches = [
        is_approx_equal(
            *(F.col(side)[name] for side in _SIDES),
            expected.schema[name].dataType,
            *tolerances,
        )
        for name in measures
    ]
    kind = (
        F.when(F.isnull("actual"), "missing")
        .when(F.isnull("expected"), "extra")
        .when(~reduce(and_, measure_matches, F.lit(True)), "changed")
    )
    return (
        _align_ranges(_compute_position_ranges(misaligned_df))
        .withColumn("kind", kind)
        .dropna(subset="kind")
    )


def _compute_position_ranges(counts_df: DataFrame) -> DataFrame:
    """Compute the position range `[start, stop)` that each value occupies, per side and block."""
    side_ranges_sql = ", ".join(
        f"('{side}' AS side, n_{side}_before AS start, n_{side}_before + n_{side} AS stop)"
        for side in _SIDES
    )
    blocks_sql = f"sequence(start DIV {_BLOCK_SIZE}, (stop - 1) DIV {_BLOCK_SIZE})"
    return (
        counts_df.selectExpr("key", "value", f"inline(array({side_ranges_sql}))")
        .filter("start < stop")
        .selectExpr("*", f"explode({blocks_sql}) AS block")
        .selectExpr(
            "* EXCEPT (start, stop)",
            f"greatest(start, block * {_BLOCK_SIZE}) AS start",
            f"least(stop, (block + 1) * {_BLOCK_SIZE}) AS stop",
        )
    )


def _align_ranges(ranges_df: DataFrame) -> DataFrame:
    """Split the position ranges into intervals in which neither side's value changes or ends."""
    window = Window.partitionBy("key", "block").orderBy("start", "side")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest_ranges = {
        side: F.expr(f"last(if(side = '{side}', (value, stop), NULL), true)").over(
            running_window
        )
        for side in _SIDES
    }
    # Up to the next range's start, emit the overlap of both sides' latest ranges, followed by
    # the remainder of the one that ends later.
    stops = "zeroifnull(expected.stop), zeroifnull(actual.stop)"
    min_stop = f"least({stops})"
    max_stop = f"greatest({stops})"
    overlap = f"(start, least(next_start, {min_stop}) AS stop)"
    remainder = (
        f"(greatest(start, {min_stop}) AS start, least(next_start, {max_stop}) AS stop)"
    )
    active_values = [
        f"if({side}.stop > start, {side}.value, NULL) AS {side}" for side in _SIDES
    ]
    return (
        ranges_df.withColumns(
            {**latest_ranges, "next_start": F.lead("start").over(window)}
        )
        .selectExpr("key", *_SIDES, f"inline(array({overlap}, {remainder}))")
        .filter("start < stop")
        .selectExpr("key", "start", "stop", *active_values)
    )
