"""Test table comparison and partition fingerprinting."""

import math
from itertools import zip_longest
from random import Random

import pytest

from daybook import SchemaError, assert_tables_equal
from daybook.operators.compare import (
    Tolerance,
    count_differences,
    check_table_equality,
    exact_differences,
    tolerant_differences,
)
from daybook.operators.partitions import compute_fingerprints
from daybook.sources.local import create_literal_df
from tests.support import assert_rows_equal, march, measures


def reference_unmatched_pairs(expected, actual, rtol, atol):
    """Pair each key's rows in sorted order and yield the missing, extra and changed ones."""

    def sorted_values(rows, key):
        values = [value for row_key, value in rows if row_key == key]
        return sorted(
            values, key=lambda v: (v is not None, v != v, v if v and v == v else 0)
        )

    def is_close(a, b):
        if a is None or b is None or not (math.isfinite(a) and math.isfinite(b)):
            return repr(a) == repr(b)
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))

    for key in {key for key, _ in expected + actual}:
        pairs = zip_longest(
            sorted_values(expected, key), sorted_values(actual, key), fillvalue="absent"
        )
        for row_number, (a, b) in enumerate(pairs, start=1):
            if b == "absent":
                yield key, row_number, "missing", a, None
            elif a == "absent":
                yield key, row_number, "extra", None, b
            elif not is_close(a, b):
                yield key, row_number, "changed", a, b


@pytest.mark.parametrize(
    ("split", "rtol", "atol"),
    [(False, 1e-5, 0.0), (True, 1e-5, 0.0), (True, 0.0, 0.0), (False, 0.0, 1.0)],
)
def test_tolerant_differences_match_python_reference(spark, split, rtol, atol):
    rng = Random(1)
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.0,
        1.000001,
        1.0001,
        2.0,
        -7.5,
    ]
    keys = [None] * 20 + [0] * 40 + list(range(60))
    sampled_rows = [(rng.choice(keys), rng.choice(values)) for _ in range(600)]
    expected = sampled_rows[:300]
    actual = sampled_rows[300:]
    tables = [
        create_literal_df(spark, rows, "key int, value double")
        for rows in (expected, actual)
    ]
    pairs = list(reference_unmatched_pairs(expected, actual, rtol, atol))
    assert_rows_equal(
        tolerant_differences(*tables, Tolerance(rtol, atol), split=split), pairs
    )
    assert count_differences(*tables, Tolerance(rtol, atol)) == len(pairs)


def test_hot_key_duplicates_are_paired_across_blocks(spark):
    key = "'hot' AS key"
    expected = spark.range(200_000).selectExpr(key, "if(id < 131072, 1D, 2D) AS value")
    actual = spark.range(200_001).selectExpr(
        key, "if(id < 131071, 1.000001D, 2D) AS value"
    )
    assert_rows_equal(
        tolerant_differences(expected, actual),
        [("hot", 131_072, "changed", 1.0, 2.0), ("hot", 200_001, "extra", None, 2.0)],
    )


def test_exact_differences_count_duplicates(spark):
    rows = [(None, "a", march(1)), (math.nan, "a", march(1)), (1.0, "a", march(1))]
    expected = measures(spark, *rows, (-0.0, "a", march(1)), (-0.0, "a", march(1)))
    actual = measures(
        spark, (0.0, "a", march(1)), *reversed(rows), (1.0, "A", march(1))
    )
    differences = exact_differences(expected, actual).collect()
    assert_rows_equal(
        differences, [(0.0, "a", march(1), 2, 1), (1.0, "A", march(1), 0, 1)]
    )
    assert "-0.0" not in str(differences)


@pytest.mark.parametrize("compare", [exact_differences, tolerant_differences])
def test_mismatched_columns_raise_schema_error(spark, compare):
    with pytest.raises(SchemaError):
        compare(measures(spark), measures(spark).select("foo", "bar", "dt"))


@pytest.mark.parametrize(
    ("expected", "equal", "different"),
    [
        [
            f"array(map({entries})) AS v"
            for entries in ("1, 2, 3, 4", "3, 4, 1, 2", "1, 4, 3, 2")
        ],
        ("1D AS x, 2F AS `a.b`", "1.000001D AS x, 2F AS `a.b`", "1D AS x, 3F AS `a.b`"),
        ("1 AS key, 2D AS value", "1 AS key, 2D AS value", "2 AS key, 2D AS value"),
    ],
    ids=["no measures", "no keys", "clashing names"],
)
def test_assert_tables_equal_handles_edge_case_schemas(
    spark, expected, equal, different
):
    expected, equal, different = (
        spark.sql(f"SELECT {r}") for r in (expected, equal, different)
    )
    assert_tables_equal(expected, equal)
    assert exact_differences(expected, different).count() == 2
    for mismatch_type, actual in (
        ("value", different),
        ("row count", equal.union(equal)),
        ("schema", equal.selectExpr("*", "0")),
    ):
        with pytest.raises(AssertionError, match=f"{mismatch_type} mismatch"):
            assert_tables_equal(expected, actual)


def test_verdict_reports_first_failing_check(spark):
    df = measures(spark, (1.0, "a", march(1)), (1.0, "a", march(1)))
    candidates = {
        "schema_mismatch": df.limit(1).select("foo", "bar", "dt"),
        "row_count_mismatch": df.limit(0),
        "value_mismatch": df.selectExpr("bar * 1.001 AS bar", "foo", "dt"),
        "equal": df.selectExpr("bar * 1.0000001 AS bar", "foo", "dt"),
    }
    expected = [
        (name, name, 2, row_count) for name, row_count in zip(candidates, (1, 0, 2, 2))
    ]
    assert_rows_equal(check_table_equality(df, candidates), expected)


def test_fingerprints_match_only_for_equal_multisets(spark):
    row = (1.0, "a", None, None)
    equivalent = [
        [row, (0.0, None, None, None), (math.nan, None, None, {"a": [1], "b": None})],
        [(-math.nan, None, None, {"b": None, "a": [1]}), (-0.0, None, None, None), row],
    ]
    maps = [{}, {"": None}, {"": []}, {"": [1, None]}, {"": [None, 1]}]
    distinct = [
        [row],
        [row] * 3,
        [(math.nextafter(1.0, 2), "a", None, None)],
        [(1.0, None, "a", None)],
        [(1.0, "a", "", None)],
        *([(1.0, "a", None, m)] for m in maps),
    ]
    rows = [
        (part_id, *row)
        for part_id, rows in enumerate(equivalent + distinct)
        for row in rows
    ]
    schema = "part int, x double, a string, b string, m map<string, array<int>>"
    df = create_literal_df(spark, rows, schema)
    fingerprints = {
        row.part: row.fingerprint for row in compute_fingerprints(df, "part").collect()
    }
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints.values())) == 1 + len(distinct)


def test_row_pairing_is_configurable_for_multiple_measures(spark):
    expected = spark.sql("VALUES (1.0D, 10D), (1.0D, 20D) AS t(x, y)")
    actual = spark.sql("VALUES (1.0000001D, 10D), (1.0D, 20D) AS t(x, y)")
    assert_tables_equal(expected, actual, pair_by=["y"])
    assert_tables_equal(expected, actual, exact=["y"])
    with pytest.raises(AssertionError, match="value mismatch"):
        assert_tables_equal(expected, actual, exact=["x"])


def test_tolerance_applies_to_nested_values(spark):
    def create_nested_df(number="1.0D", label="'a'", extra=""):
        return spark.sql(
            f"SELECT array({number}, NULL{extra}) AS list, CAST(NULL AS array<double>) AS absent,"
            f" map('k', struct({number} AS x, {label} AS label)) AS entries"
        )

    candidates = {
        "noise": create_nested_df("1.0000001D"),
        "drift": create_nested_df("1.001D"),
        "relabelled": create_nested_df(label="'b'"),
        "longer": create_nested_df(extra=", NULL"),
    }
    results = check_table_equality(create_nested_df(), candidates).collect()
    assert [row.verdict for row in results] == ["equal", *["value_mismatch"] * 3]


def test_identical_tables_skip_row_pairing(spark, monkeypatch):
    monkeypatch.delattr("daybook.operators.compare._differing_stretches")
    df = spark.range(100).selectExpr("id % 7 AS label", "double(id) AS x")
    assert (
        check_table_equality(df, {"same": df.repartition(3)}).first().verdict == "equal"
    )
    assert_tables_equal(df, df.repartition(3))
