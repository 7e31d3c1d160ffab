"""Field splitting, type inference and parsing for whitespace-delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    from_csv,
    isnotnull,
    isnull,
    lit,
    nvl2,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructType

NULL_FIELD = "NULL"

# Spark's built-in parsing is too permissive: it accepts "+7", "1d", "NaN" and non-ASCII digits.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"

FIELD_KINDS = ("null", "integer", "decimal", "text")

_OVERFLOW = "_overflow"


def split_fields(line: Column | str) -> Column:
    """Split on runs of spaces, tabs and carriage returns. A blank line yields an empty array."""
    for separator in ("\t", "\r"):
        line = replace(line, lit(separator), lit(" "))
    return array_remove(split(line, " "), "")


def infer_field_kind(field: Column) -> Column:
    """Return the narrowest matching type in `FIELD_KINDS`. Integers beyond 64 bits are text."""
    is_integer = field.rlike(rf"\A{INTEGER_PATTERN}\z")
    is_decimal = field.rlike(rf"\A{DECIMAL_PATTERN}\z")
    return (
        when(field == NULL_FIELD, "null")
        .when(is_integer, nvl2(field.try_cast("long"), lit("integer"), lit("text")))
        .when(is_decimal & (F.abs(field.try_cast("double")) < float("inf")), "decimal")
        .otherwise("text")
    )


def parse_string(field: Column) -> Column:
    return when(field != NULL_FIELD, field)


def parse_numbers(fields: Column, schema: StructType) -> Column:
    """Parse an array of fields into a struct with the given numeric `schema`.

    Validate the result with `are_numbers_valid`. All fields share one regex match and one parser
    call, which is several times faster than a match and a cast per field. Integers are never
    converted to double, so IDs keep full precision.
    """
    if not schema.fields:
        return struct(lit(None).alias(_OVERFLOW))
    patterns = (
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else DECIMAL_PATTERN
        for field in schema
    )
    record_pattern = " ".join(f"(?:{NULL_FIELD}|{pattern})" for pattern in patterns)
    record = array_join(fields, " ", NULL_FIELD)
    options = {
        "sep": " ",
        "nullValue": NULL_FIELD,
        "columnNameOfCorruptRecord": _OVERFLOW,
    }
    parsed = from_csv(record, f"{schema.toDDL()}, {_OVERFLOW} string", options)
    return when(record.rlike(rf"\A{record_pattern}\z"), parsed)


def are_numbers_valid(parsed: Column, schema: StructType) -> Column:
    """True if every field passed to `parse_numbers` was well formed and within its type's range."""
    is_valid = isnotnull(parsed) & isnull(parsed[_OVERFLOW])
    for field in schema:
        if not isinstance(field.dataType, IntegralType):
            is_valid &= ~F.abs(parsed[field.name]).eqNullSafe(float("inf"))
    return is_valid
