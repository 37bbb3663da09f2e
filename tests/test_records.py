"""Tests for JSON parsing, using Python's json module as the reference implementation."""

import json
import re
import string
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.types import StructType

from daybook import SchemaError
from daybook.functions import strict_json
from daybook.jobs.environments import ensure_namespaces
from daybook.jobs.schemas import typed_records
from daybook.operators.records import extract_json_strings, parse_json_records
from daybook.plans.load import MEASURES
from daybook.sources.local import create_literal_df
from tests.odd_tables import PAYLOADS
from tests.support import assert_rows_equal, run_sql


class JsonInteger(str):
    """A JSON integer preserved as its source text."""


def parse_json_strict(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text or "", parse_int=JsonInteger, parse_constant=reject_constant)


def parse_expected_record(payload):
    null_fields = None, None, None
    try:
        record = parse_json_strict(payload)
    except ValueError:
        return "malformed", *null_fields
    if isinstance(record, dict):
        record = [record[name] for name in ("bar", "foo", "dt") if name in record]
    if not isinstance(record, list) or len(record) != 3:
        return "bad_shape", *null_fields
    bar, foo, day = record
    if foo is None or day is None:
        return "null_value", *null_fields
    if (
        isinstance(bar, float | None)
        and isinstance(foo, str | bool)
        and type(day) is str
    ):
        try:
            if str(date.fromisoformat(day)) == day:
                text = json.dumps(foo) if isinstance(foo, bool) else str(foo)
                return "ok", bar, text, date.fromisoformat(day)
        except ValueError:
            pass
    return "bad_type", *null_fields


def test_records_are_parsed_or_rejected_with_reason(spark, data_dir):
    records = run_sql(data_dir, "FROM raw_records").to_pylist()
    expected = [
        (record["record_id"], *parse_expected_record(record["payload"]))
        for record in records
    ]
    assert_rows_equal(typed_records(spark, data_dir), expected, rel=0)


def test_corrupt_record_handling_matches_strict_parser(spark):
    # Mutate valid synthetic records by deleting, replacing or inserting one character.
    seeds = [
        payload
        for payload in PAYLOADS
        if parse_expected_record(payload)[0] == "ok" and len(payload) < 70
    ][:6]
    payloads = [
        seed[:position] + inserted + seed[position + n_removed :]
        for seed in seeds
        for position in range(len(seed) + 1)
        for inserted in ("", *'"\\,:[]{}0-e. \x0c')
        for n_removed in (0, 1)
    ]
    records_df = create_literal_df(spark, enumerate(payloads), "id int, payload string")
    expected = [
        (record_id, *parse_expected_record(payload))
        for record_id, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        parse_json_records(records_df, "payload", MEASURES.schema), expected, rel=0
    )
    malformed_flags_df = records_df.select(
        "id", strict_json.tokens(records_df.payload).isNull()
    )
    assert_rows_equal(
        malformed_flags_df, [(row[0], row[1] == "malformed") for row in expected]
    )


def test_deep_nesting_and_long_keys_are_not_malformed(spark):
    fields = '"bar": 1.5, "foo": "a\\"b", "dt": "2023-03-14"'
    nested_json = '[{"x":' * 1100 + "0" + "}]" * 1100
    long_key = f'"{"n" * 60_000}"'
    valid_row = ("ok", 1.5, 'a"b', date(2023, 3, 14))
    null_fields = (None, None, None)
    cases = {
        f'{{"other": {nested_json}, {fields}}}': valid_row,
        f'{{{long_key}: 1, {fields}, "other": {{{long_key}: {"9" * 5000}}}}}': valid_row,
        f'[{nested_json}, "a", "2023-03-14"]': ("bad_type", *null_fields),
        nested_json: ("bad_shape", *null_fields),
        f'{{"other": {nested_json.replace("0}]", "0]}")}, {fields}}}': (
            "malformed",
            *null_fields,
        ),
        f'{{"other": {nested_json}, {fields}}} 1': ("malformed", *null_fields),
    }
    records_df = create_literal_df(spark, enumerate(cases), "id int, payload string")
    expected = [(record_id, *row) for record_id, row in enumerate(cases.values())]
    assert_rows_equal(
        parse_json_records(records_df, "payload", MEASURES.schema), expected
    )


def test_extracts_strings_at_any_depth_and_ignores_overwritten_keys(spark):
    nested_json = '{"x":' * 1500 + '{"d\\u0061tabase": "deep"}' + "}" * 1500
    duplicate_keys_json = '{"a": {"b": {}, "b": {"database": "gone"}, "database": "gone"}, "c": {}, "a": 1}'
    documents = [
        f'{{"database": "top", "{"n" * 60_000}": {nested_json}, "list": [{nested_json}]}}',
        f'{{"r": {duplicate_keys_json}, "a": {{"database": "kept"}}, "database": {{"database": "}}"}}}}',
        nested_json[:-1],
    ]
    documents_df = create_literal_df(spark, enumerate(documents), "id int, text string")
    extracted_df = extract_json_strings(documents_df, "id", "text", "database")
    assert_rows_equal(extracted_df, [(0, "top"), (0, "deep"), (1, "kept"), (1, "}")])


def test_parses_records_with_custom_schema(spark):
    payloads = [
        "[7, true]",
        "[null, null]",
        "[7.0, true]",
        "[3000000000, true]",
        "[7, 1]",
    ]
    records_df = create_literal_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    assert_rows_equal(
        parse_json_records(
            records_df, "payload", StructType.fromDDL("n int, flag boolean")
        ),
        [("ok", 7, True), ("ok", None, None), *[("bad_type", None, None)] * 3],
    )
    with pytest.raises(SchemaError):
        parse_json_records(records_df, "payload", StructType.fromDDL("blob binary"))


def test_creates_databases_referenced_in_configs(spark, data_dir):
    def find_database_names(node):
        for key, value in node.items() if isinstance(node, dict) else ():
            yield from (
                [value]
                if key == "database" and type(value) is str
                else find_database_names(value)
            )

    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    config_ids_by_db = defaultdict(list)
    for config in run_sql(data_dir, "FROM job_configs").to_pylist():
        try:
            settings = parse_json_strict(config["settings"])
        except ValueError:
            continue
        for name in find_database_names(settings):
            config_ids_by_db[name.translate(lowercase_map)].append(config["config_id"])
    valid_names = {
        name for name in config_ids_by_db if re.fullmatch("[a-z0-9_]{1,128}", name)
    }
    expected = [
        (name, len(ids), len(set(ids)), name in valid_names)
        for name, ids in config_ids_by_db.items()
    ]

    spark.sql("CREATE DATABASE IF NOT EXISTS odd_a")
    spark.sql("CREATE VIEW IF NOT EXISTS odd_a.earlier AS SELECT 1 AS one")
    assert_rows_equal(ensure_namespaces(spark, data_dir), expected)
    assert all(spark.catalog.databaseExists(f"`{name}`") for name in valid_names)
    assert spark.catalog.tableExists("odd_a.earlier")
