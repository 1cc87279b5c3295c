"""Missing-value handling, numeric conversion and equality keys for columns of any type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bround,
    col,
    lit,
    map_from_arrays,
    map_keys,
    nanvl,
    octet_length,
    sha2,
    struct,
    timestamp_micros,
    to_csv,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

STATISTIC_PLACES = 4

_TYPE_FAMILIES = (
    (IntegralType, "integer"),
    ((FloatType, DoubleType), "float"),
    (DecimalType, "decimal"),
    (BooleanType, "boolean"),
    ((StringType, CharType, VarcharType), "string"),
    (BinaryType, "bytes"),
    (DateType, "date"),
    ((TimestampType, TimestampNTZType), "timestamp"),
    (AnsiIntervalType, "interval"),
    (ArrayType, "array"),
    (StructType, "record"),
    (MapType, "map"),
    (VariantType, "json"),
)
_NESTED_TYPES = (ArrayType, StructType, MapType, VariantType)

# Spark's default formats truncate to milliseconds and use the session time zone.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_DIGEST_BYTES = 64
_LONG_TEXT_BYTES = 256


def column(name: str) -> Column:
    """Reference a top-level column, escaping any dots or backticks in its name."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` only once. Spark does not reuse subexpressions in branches and lambdas."""
    return transform(array(value), func)[0]


def type_family(data_type: DataType) -> str:
    """Return a type's width-independent family name, such as integer, decimal or record."""
    return next(
        (family for types, family in _TYPE_FAMILIES if isinstance(data_type, types)),
        data_type.typeName(),
    )


def is_numeric(data_type: DataType) -> bool:
    """Return whether numeric statistics apply to the type: integers, floats and decimals, but not booleans."""
    return isinstance(data_type, NumericType)


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would exceed any upper threshold."""
    return nanvl(value, lit(None))


def present(field: StructField) -> Column:
    """Return the column with missing values, including NaN, as null. Empty strings and arrays are not missing."""
    value = column(field.name)
    return nan_as_null(value) if type_family(field.dataType) == "float" else value


def as_number(field: StructField) -> Column:
    """Cast a numeric column to double, with missing values as null."""
    return present(field).cast("double")


def round_statistic(statistic: Column | str, scale: int = STATISTIC_PLACES) -> Column:
    """Round a statistic half-to-even for storage and rule evaluation, to four decimal places by default."""
    return bround(statistic, scale)


def key_type(data_type: DataType) -> str:
    """Return the cheapest key type (bigint, double or string) that preserves distinct values."""
    if isinstance(data_type, (IntegralType, TimestampType)):
        return "bigint"
    return "double" if isinstance(data_type, DoubleType) else "string"


def typed_key(field: StructField) -> Column:
    """Encode a column as ``key_type`` keys that are equal if and only if the values are. Missing values become null.

    This lets columns of different types share an aggregation.
    """
    value, data_type = present(field), field.dataType
    if isinstance(data_type, TimestampType):
        return unix_micros(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, _NESTED_TYPES):
        return to_json(normalise_value(value, data_type), TIMESTAMP_FORMAT_OPTIONS)
    return normalise_value(value, data_type).cast(key_type(data_type))


def value_key(field: StructField) -> Column:
    """Return ``typed_key`` as a string. Use ``format_value_key`` to format it for display."""
    return typed_key(field).cast("string")


def format_value_key(key: Column, dtype: Column) -> Column:
    """Format a ``value_key`` for display, given its column's type name."""
    timestamp_struct = struct(timestamp_micros(key.try_cast("long")))
    return when(
        dtype == "timestamp", to_csv(timestamp_struct, TIMESTAMP_FORMAT_OPTIONS)
    ).otherwise(key)


def hash_long_text(text: Column) -> Column:
    """Replace long strings with the SHA-256 digest of the full value, for grouping where only equality matters.

    Digest-length strings are hashed too, so a raw value cannot collide with another value's digest.
    """
    num_bytes = octet_length(text)
    return when(
        (num_bytes > _LONG_TEXT_BYTES) | (num_bytes == _DIGEST_BYTES), sha2(text, 256)
    ).otherwise(text)


def to_hashable(field: StructField) -> Column:
    """Prepare a column for hashing. Nested values are serialized because Spark's hash skips nulls inside them."""
    return (
        value_key(field)
        if isinstance(field.dataType, _NESTED_TYPES)
        else column(field.name)
    )


def to_groupable(field: StructField) -> Column:
    """Convert a column to a grouping key in which NaN equals NaN and is distinct from null."""
    if isinstance(field.dataType, (*_NESTED_TYPES, StringType, BinaryType)):
        return hash_long_text(value_key(field))
    return column(field.name)


def normalise_value(value: Column, data_type: DataType) -> Column:
    """Return a value's canonical form by recursively converting negative zero to zero and sorting maps by key."""
    if type_family(data_type) == "float":
        return value + lit(0).cast(data_type)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: normalise_value(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            normalise_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, MapType):
        keys = array_sort(map_keys(value))
        return map_from_arrays(
            keys,
            transform(
                keys, lambda key: normalise_value(value[key], data_type.valueType)
            ),
        )
    return value
