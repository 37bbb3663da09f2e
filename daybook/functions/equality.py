"""Equality semantics for values and multisets of rows.

Null equals null, NaN equals NaN, -0.0 equals 0.0, map entry order is ignored and strings are
compared exactly. Except for maps, these rules match Spark's grouping semantics.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from daybook.functions.metrics import is_finite
from daybook.functions.quoting import identifier

FLOAT_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType)

# Hashes are summed in lanes of this width, so a bigint can hold the sum of eight trillion rows
# without overflow. Summing full hashes would require decimals, at several times the cost.
_LANE_BITS = 21


def canonicalize(value: Column, data_type: DataType) -> Column:
    """Return a value's canonical form: -0.0 becomes 0.0 and maps become sorted entry arrays."""
    if isinstance(data_type, FLOAT_TYPES):
        return value + F.lit(0).cast(data_type)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: canonicalize(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(canonicalize(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, StructType):
        fields = [
            canonicalize(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def is_close(left: Column, right: Column, rtol: float, atol: float) -> Column:
    """Return whether two numbers are equal, or finite and within tolerance. Never returns null.

    The relative tolerance applies to the larger magnitude, so the comparison is symmetric.
    """
    tolerance = F.greatest(F.abs(left), F.abs(right)) * rtol + atol
    within_tolerance = (
        is_finite(left) & is_finite(right) & (F.abs(left - right) <= tolerance)
    )
    return left.eqNullSafe(right) | F.coalesce(within_tolerance, F.lit(False))


def is_approx_equal(
    left: Column, right: Column, data_type: DataType, rtol: float, atol: float
) -> Column:
    """Recursively compare two canonical values of the same shape, using `is_close` for floats."""
    if not contains_floats(data_type):
        return left.eqNullSafe(right)
    if isinstance(data_type, FLOAT_TYPES):
        return is_close(left, right, rtol, atol)
    if isinstance(data_type, StructType):
        field_matches = [
            is_approx_equal(left[f.name], right[f.name], f.dataType, rtol, atol)
            for f in data_type
        ]
        return reduce(and_, field_matches)
    if isinstance(data_type, MapType):
        return is_approx_equal(
            left["value"], right["value"], ArrayType(data_type.valueType), rtol, atol
        )
    element_matches = F.zip_with(
        left,
        right,
        lambda a, b: is_approx_equal(a, b, data_type.elementType, rtol, atol),
    )
    return ~F.array_contains(element_matches, False).eqNullSafe(True)


def contains_floats(data_type: DataType) -> bool:
    """Return whether a type contains floats or doubles at any depth, ignoring map keys."""
    if isinstance(data_type, ArrayType):
        return contains_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return contains_floats(data_type.valueType)
    if isinstance(data_type, StructType):
        return any(contains_floats(field.dataType) for field in data_type)
    return isinstance(data_type, FLOAT_TYPES)


def nullify_floats(value: Column, data_type: DataType) -> Column:
    """Replace all floats and doubles outside map keys with null, preserving the value's shape."""
    if not contains_floats(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: nullify_floats(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: nullify_floats(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            nullify_floats(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.lit(None).cast(data_type)


def multiset_digest(fields: Iterable[StructField]) -> Column:
    """Aggregate a group's rows into an order-independent digest of 64 hex digits.

    Two differently seeded 64-bit hashes of each row are summed exactly. Sums allow partial
    aggregation before the shuffle and, unlike XOR, do not cancel out pairs of duplicate rows.
    """
    hash_inputs = []
    for field in fields:
        value = canonicalize(F.col(identifier(field.name)), field.dataType)
        if isinstance(field.dataType, NESTED_TYPES):
            value = _with_null_flags_and_lengths(value, field.dataType)
        # xxhash64 skips nulls, so without a null flag (null, 'a') would collide with ('a', null).
        hash_inputs += [F.isnull(value), value]
    hashes = [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)]
    lane_sums = [
        F.sum(F.shiftright(F.shiftleft(row_hash, bit_offset), 64 - _LANE_BITS))
        for row_hash in hashes
        for bit_offset in range(0, 64 - _LANE_BITS, _LANE_BITS)
    ]
    return F.sha2(F.concat_ws(":", F.count("*"), *lane_sums), 256)


def _with_null_flags_and_lengths(value: Column, data_type: DataType) -> Column:
    """Add null flags and array lengths to a canonical value, as hashing would ignore both."""
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        data_type = ArrayType(entry_type)
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        fields = [
            F.size(value),
            F.transform(
                value, lambda item: _with_null_flags_and_lengths(item, element_type)
            ),
        ]
    elif isinstance(data_type, StructType):
        fields = [
            _with_null_flags_and_lengths(value[field.name], field.dataType)
            for field in data_type
        ]
    else:
        fields = [value]
    return F.struct(F.isnull(value), *fields)
