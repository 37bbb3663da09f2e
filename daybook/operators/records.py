"""Typing JSON records under a declared schema."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from daybook.errors import SchemaError
from daybook.functions import strict_json
from daybook.functions.equality import FLOAT_TYPES
from daybook.functions.parsing import parse_iso_date
from daybook.functions.quoting import identifier

_INTEGER_PATTERN = "-?[0-9]+"
_FLOAT_PATTERN = "-?[0-9]+[.eE][-+.eE0-9]+"
_BOOLEAN_PATTERN = "true|false"


def parse_json_records(
    records: DataFrame, payload: str, schema: StructType
) -> DataFrame:
    """Replace a column of JSON texts by a `status` and the declared columns.

    A record is an array with one value per declared column, or an object that has all their
    names. Every input row gives one output row. Its status is the first that applies:

        malformed    the text is null or not strict JSON
        bad_shape    it is neither of the two forms
        null_value   a column declared as not null is null
        bad_type     a value is of the wrong kind, such as an integer for a double
        ok           the declared columns hold the values; otherwise they are null
    """
    kept = [identifier(name) for name in records.columns if name != payload]
    document = F.col("_document")
    marked = F.when(
        strict_json.is_array(document), strict_json.elements(document)
    ).when(
        strict_json.is_object(document), strict_json.get_members(document, schema.names)
    )
    given = [F.get("_marked", position) for position in range(len(schema))]
    typed = [
        _typed(value, field).alias(field.name) for value, field in zip(given, schema)
    ]

    forbidden = [
        value == strict_json.NULL for value, f in zip(given, schema) if not f.nullable
    ]
    mistyped = [
        (value != strict_json.NULL) & F.isnull(F.col("_typed")[field.name])
        for value, field in zip(given, schema)
    ]
    complete = F.array_size(F.array_compact("_marked")).eqNullSafe(len(schema))
    status = (
        F.when(document.isNull(), "malformed")
        .when(~complete, "bad_shape")
        .when(reduce(or_, forbidden, F.lit(False)), "null_value")
        .when(reduce(or_, mistyped), "bad_type")
        .otherwise("ok")
    )
    return (
        records.select(
            *kept, strict_json.parse(F.col(identifier(payload))).alias("_document")
        )
        .withColumn("_marked", marked)
        .withColumn("_typed", F.struct(*typed))
        .withColumn("status", status)
        .withColumn("_typed", F.when(F.col("status") == "ok", F.col("_typed")))
        .select(*kept, "status", "_typed.*")
    )


def _typed(value: Column, field: StructField) -> Column:
    """A marked JSON value as the declared type, or null if it is of another kind."""
    declared = field.dataType
    if isinstance(declared, StringType):
        as_written = strict_json.extract_unquoted_literal(
            value, f"{_INTEGER_PATTERN}|{_BOOLEAN_PATTERN}"
        )
        return F.coalesce(strict_json.string(value), as_written)
    if isinstance(declared, DateType):
        return parse_iso_date(strict_json.string(value))
    for kinds, form in (
        (FLOAT_TYPES, _FLOAT_PATTERN),
        (IntegralType, _INTEGER_PATTERN),
        (BooleanType, _BOOLEAN_PATTERN),
    ):
        if isinstance(declared, kinds):
            return strict_json.extract_unquoted_literal(value, form).try_cast(declared)
    raise SchemaError(
        f"column {field.name}: no JSON value is a {declared.simpleString()}"
    )


def extract_json_strings(
    documents: DataFrame, key: str, text: str, name: str
) -> DataFrame:
    """Every string that JSON objects hold under `name`, at any depth, as (`key`, `value`) rows.

    Arrays are not entered, malformed texts give nothing, and of a name that one object repeats
    only the last value counts. `key` must be unique. The tokens of a document are rows, and running
    sums over them stand in for recursion, so the plan is the same however deep they nest.
    """
    tokens = F.posexplode(strict_json.tokens(F.col(text)))
    members = documents.sparkSession.sql(
        """
        WITH placed AS (
            SELECT owner, place, token,
                count_if(token = '{{') OVER before - count_if(token = '}}') OVER so_far AS level,
                count_if(token = '[') OVER before - count_if(token = ']') OVER so_far AS n_arrays,
                if(lag(token) OVER in_order = ':', lag(token, 2) OVER in_order, NULL) AS name,
                lag(token, 3) OVER in_order = '{{' AS is_first
            FROM {tokens}
            WINDOW in_order AS (PARTITION BY owner ORDER BY place),
                so_far AS (PARTITION BY owner ORDER BY place ROWS UNBOUNDED PRECEDING),
                before AS (PARTITION BY owner ORDER BY place
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
        members_and_ends AS (
            SELECT *, count_if(is_first AND name IS NOT NULL)
                OVER (PARTITION BY owner, level ORDER BY place) AS object
            FROM placed WHERE n_arrays = 0 AND (name IS NOT NULL OR token = '}}')),
        judged AS (
            SELECT *, name IS NOT NULL
                AND place < max(place) OVER (PARTITION BY owner, level, object, name) AS replaced
            FROM members_and_ends),
        stepped AS (
            SELECT *, int(replaced AND token = '{{') - int(lag(replaced AND token = '{{', 1, false)
                OVER (PARTITION BY owner, level ORDER BY place)) AS step
            FROM judged)
        SELECT *, sum(step) OVER (PARTITION BY owner ORDER BY place) AS n_replaced_above
        FROM stepped
        """,
        tokens=documents.select(key, tokens)
        .toDF("owner", "place", "token")
        .transform(_decode_tokens),
    )
    return (
        members.filter(F.col("name") == f'"{strict_json.mark_string(name)}')
        .filter("NOT replaced AND n_replaced_above = 0")
        .select("owner", strict_json.string(F.substr("token", F.lit(2))))
        .toDF(key, "value")
        .dropna(subset="value")
    )


def _decode_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens with each scalar as its marked value, after a quote to tell it from punctuation."""
    token = F.col("token")
    decoded = F.concat(F.lit('"'), strict_json.decode(token))
    return tokens.withColumn(
        "token", F.when(token.startswith('"'), decoded).otherwise(token)
    )
