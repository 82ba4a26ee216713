"""Schema merging and type widening for columns whose types differ between tables.

Numeric types are widened, ``NullType`` is compatible with any type, and arrays, maps and structs are widened
recursively. No other conversions are made, since a cast such as string to number could change values or fail hours
into a job. Column names are matched case-insensitively, as in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

from spanloom.functions.basics import named
from spanloom.schemas import SchemaError

_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
_MAX_DIGITS = 38


def wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest common type, or None if incompatible. Widening to double rounds integers beyond 2^53."""
    match left, right:
        case (NullType(), other) | (other, NullType()):
            return other if isinstance(other, NullType) else wider_type(other, other)
        case ArrayType(), ArrayType():
            element_type = wider_type(left.elementType, right.elementType)
            return None if element_type is None else ArrayType(element_type)
        case MapType(), MapType():
            key_type = wider_type(left.keyType, right.keyType)
            value_type = wider_type(left.valueType, right.valueType)
            return (
                None
                if key_type is None or value_type is None
                else MapType(key_type, value_type)
            )
        case StructType(), StructType():
            merged, conflicts = _merge_fields(left, right)
            return None if conflicts else merged
        case NumericType(), NumericType() if left != right:
            return _wider_numeric_type(left, right)
    return left if left == right else None


def _wider_numeric_type(*dtypes: NumericType) -> NumericType:
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return max(dtypes, key=lambda dtype: _INTEGER_DIGITS[dtype.simpleString()])
    if all(isinstance(dtype, (IntegralType, DecimalType)) for dtype in dtypes):
        decimal_types = [
            (
                dtype
                if isinstance(dtype, DecimalType)
                else DecimalType(_INTEGER_DIGITS[dtype.simpleString()])
            )
            for dtype in dtypes
        ]
        integer_digits = max(dtype.precision - dtype.scale for dtype in decimal_types)
        scale = max(dtype.scale for dtype in decimal_types)
        if integer_digits + scale <= _MAX_DIGITS:
            return DecimalType(integer_digits + scale, scale)
    return DoubleType()


def _merge_fields(left: StructType, right: StructType) -> tuple[StructType, list[str]]:
    fields, conflicts = {}, []
    for field in [*left, *right]:
        existing = fields.get(field.name.lower(), field)
        if (dtype := wider_type(existing.dataType, field.dataType)) is None:
            conflicts.append(
                f"{existing.name} is {field.dataType.simpleString()}, not {existing.dataType.simpleString()}"
            )
        else:
            fields[field.name.lower()] = StructField(existing.name, dtype)
    return StructType(list(fields.values())), conflicts


def wider_schema(held: StructType, offered: StructType) -> StructType:
    """Merge two schemas, widening shared columns. Raises ``SchemaError`` listing conflicting columns and their types."""
    merged, conflicts = _merge_fields(held, offered)
    if conflicts:
        raise SchemaError("; ".join(conflicts))
    return merged


def align_columns_to_schema(
    source_schema: StructType, target_schema: StructType, parent: Column | None = None
) -> list[Column]:
    """Cast a table's columns, or the fields of the struct ``parent``, to ``target_schema``. Missing ones become null."""
    fields_by_name = {field.name.lower(): field for field in source_schema}
    columns = []
    for field in target_schema:
        source_field = fields_by_name.get(
            field.name.lower(), StructField(field.name, NullType())
        )
        value = (
            named(source_field.name) if parent is None else parent[source_field.name]
        )
        columns.append(
            _cast_to_wider_type(value, source_field.dataType, field.dataType).alias(
                field.name
            )
        )
    return columns


def _cast_to_wider_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, NullType):
        return lit(None).cast(target_type)
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, ArrayType):
        return transform(
            value,
            lambda element: _cast_to_wider_type(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, MapType):
        value = transform_keys(
            value,
            lambda key, _: _cast_to_wider_type(
                key, source_type.keyType, target_type.keyType
            ),
        )
        return transform_values(
            value,
            lambda _, map_value: _cast_to_wider_type(
                map_value, source_type.valueType, target_type.valueType
            ),
        )
    if isinstance(source_type, StructType):
        return when(
            value.isNotNull(),
            struct(*align_columns_to_schema(source_type, target_type, value)),
        )
    return value.cast(target_type)


def union_widened(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames after aligning both to their ``wider_schema``."""
    schema = wider_schema(first.schema, second.schema)
    return DataFrame.union(
        *(
            df.select(align_columns_to_schema(df.schema, schema))
            for df in (first, second)
        )
    )
