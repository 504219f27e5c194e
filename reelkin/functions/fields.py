"""Field parsers for delimited text. Quoting is not supported; malformed fields parse to null."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import split, when

SEPARATOR = "::"


def split_fields(
    line: Column | str, num_fields: int, separator: str = SEPARATOR
) -> Column:
    """Split a line into an array of up to ``num_fields`` raw fields, plus any unsplit remainder."""
    return split(line, re.escape(separator), num_fields + 1)


def whole_number(field: Column, max_digits: int = 18) -> Column:
    """Parse a field of ASCII digits, optionally padded with spaces, as a bigint."""
    return when(
        field.rlike(rf"\A *[0-9]{{1,{max_digits}}} *\z"), field.try_cast("long")
    )


def decimal_number(field: Column) -> Column:
    """Parse a field such as ``4`` or ``3.5``, optionally padded with spaces, as a double."""
    return when(field.rlike(r"\A *[0-9]+(\.[0-9]+)? *\z"), field.try_cast("double"))
