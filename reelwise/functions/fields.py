"""Field parsers for rating files and personal files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field formats: padding is any character up to U+0020, ids fit a bigint, numbers are unsigned.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))
ID_PATTERN = r"\A[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing padding from ``text``."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def parse_id(field: Column) -> Column:
    """Parse a trimmed field as a bigint id, returning null if it is invalid."""
    return F.when(field.rlike(ID_PATTERN), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a trimmed field as a double, returning null if it is invalid."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))
