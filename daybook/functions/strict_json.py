"""Strict JSON parsing that preserves the type of each value.

`from_json` coerces `7`, `7.0` and `"7"` to the requested type, returns null for both missing and
null fields, and ignores any content after the first value. To distinguish these cases, `parse`
adds a type marker to every scalar before calling Spark's parser. A *marked value* is a string in
one of four forms:

    :abc        the string "abc", decoded
    7.0:        a number, `true`, `false` or `null`, exactly as written
    [...]       an array of marked values
    {...}       an object with marked keys and values
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.functions.binding import let

NULL = "null:"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_UNQUOTED_LITERAL_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null)"
)
# An unquoted literal used as an object key is left unquoted so that the parser rejects it.
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|{_UNQUOTED_LITERAL_PATTERN}(?!\s*+:)"
_BALANCED_QUOTES_PATTERN = rf'\A(?:[^"]++|{_STRING_PATTERN})*+\z'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Input of up to this many bytes cannot hit any of the limits of Spark's JSON parser.
_SAFE_LENGTH = 1000

_TOKEN_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"|[^ \t\n\r]'
# JSON grammar as a pushdown automaton: maps "<top of stack> <token>" to the replacement symbols.
# `v` is a value and `n` a key; `a` and `o` are an array and object body, `A` and `O` their tails.
_GRAMMAR = {
    **{"v scalar": "", "v [": "a", "v {": "o"},
    **{"a scalar": "A", "a [": "aA", "a {": "oA", "a ]": "", "A ,": "vA", "A ]": ""},
    **{
        "o scalar": ":vO",
        "o }": "",
        "O ,": "n:vO",
        "O }": "",
        "n scalar": "",
        ": :": "",
    },
}


def parse(text: Column) -> Column:
    """Parse JSON into a marked value, or return null unless it is exactly one valid value.

    Spark's parser fails on very deep nesting and very long keys. Such input is fully validated
    by `tokens` and returned with its nested containers emptied.
    """
    # The parser reaches the "end" sentinel only if nothing but whitespace follows the value.
    # Marked strings always contain a colon, so they cannot collide with the sentinel.
    wrapped = F.concat(F.lit("["), _marked(text), F.lit(',"end"]'))
    pair = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    parsed = let(pair, lambda p: F.when(F.get(p, 1) == "end", F.get(p, 0)))
    return F.coalesce(
        parsed,
        F.when(
            F.octet_length(text) > _SAFE_LENGTH, _strip_nested_content(tokens(text))
        ),
    )


def tokens(text: Column) -> Column:
    """Tokenize JSON into punctuation and quoted, marked scalars. Return null if it is invalid."""

    def consume_token(stack: Column, token: Column) -> Column:
        token_type = F.when(token.startswith('"') & (token != '"'), "scalar").otherwise(
            token
        )
        transition_key = F.concat(F.left(stack, F.lit(1)), F.lit(" "), token_type)
        return F.concat(
            F.try_element_at(grammar, transition_key), F.substr(stack, F.lit(2))
        )

    grammar = F.map_from_arrays(F.lit(list(_GRAMMAR)), F.lit(list(_GRAMMAR.values())))
    return let(
        F.regexp_extract_all(_marked(text), F.lit(_TOKEN_PATTERN), 0),
        lambda matches: F.when(
            F.aggregate(matches, F.lit("v"), consume_token) == "", matches
        ),
    )


def decode(token: Column) -> Column:
    """Decode a quoted token into a marked value."""
    return F.get(elements(F.concat(F.lit("["), token, F.lit("]"))), 0)


def is_array(value: Column) -> Column:
    """Return whether a marked value is an array."""
    return value.startswith("[")


def is_object(value: Column) -> Column:
    """Return whether a marked value is an object."""
    return value.startswith("{")


def elements(value: Column) -> Column:
    """Return the elements of a marked array as marked values."""
    return F.from_json(value, "array<string>")


def get_members(value: Column, keys: Sequence[str]) -> Column:
    """Look up `keys` in a marked object and return an array of their marked values.

    Keys must match exactly, and missing keys yield null. For duplicate keys, the last value is used.
    """
    schema = StructType([StructField(mark_string(key), StringType()) for key in keys])
    parsed = F.array(F.from_json(value, schema))
    return F.flatten(
        F.transform(parsed, lambda row: F.array(*(row[n] for n in schema.names)))
    )


def mark_string(text: str) -> str:
    """Return the marked form of a string or object key."""
    return f":{text}"


def string(value: Column) -> Column:
    """Extract the text of a marked string, or return null for any other value."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def extract_unquoted_literal(value: Column, pattern: str) -> Column:
    """Return the raw text of a marked number or boolean if it matches `pattern`, otherwise null."""
    return F.when(value.rlike(rf"\A(?:{pattern}):\z"), F.substring_index(value, ":", 1))


def _marked(text: Column) -> Column:
    return F.regexp_replace(
        F.when(text.rlike(_BALANCED_QUOTES_PATTERN), text), _SCALAR_PATTERN, '"$2:$1"'
    )


def _strip_nested_content(all_tokens: Column) -> Column:
    """Build a marked value from tokens, emptying nested containers and blanking oversized keys."""

    def blank_long_keys(token_array: Column) -> Column:
        def blank_if_long_key(token: Column, i: Column) -> Column:
            is_long_key = (F.octet_length(token) > _SAFE_LENGTH) & (
                F.get(token_array, i + 1) == ":"
            )
            return F.when(is_long_key, '""').otherwise(token)

        return F.transform(token_array, blank_if_long_key)

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        output_token = F.when(F.least(depth, acc.depth) <= 1, token).otherwise("")
        return F.struct(
            depth.alias("depth"), F.concat(acc.text, output_token).alias("text")
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return decode(
        F.aggregate(let(all_tokens, blank_long_keys), initial_state, consume_token).text
    )
