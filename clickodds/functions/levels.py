"""Decoding of level codes: a two-digit attribute prefix followed by the level."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, when

from clickodds.schema import UNKNOWN

PREFIX_DIGITS = 2


def decode_level(code: Column) -> Column:
    """Strip the attribute prefix: 1003 becomes 3 and 12345 becomes 345.

    The `UNKNOWN` sentinel is preserved. Any other code with no digits after the prefix becomes null.
    """
    level = substr(code.cast("string"), lit(PREFIX_DIGITS + 1)).try_cast("int")
    return when(code == UNKNOWN, UNKNOWN).when(code >= 10**PREFIX_DIGITS, level)
