"""Convert epoch seconds to UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, trunc

MAX_VALID_TIMESTAMP = 2**31 - 1
_SECONDS_PER_DAY = 86_400


def is_valid_timestamp(ts_col: str = "ts") -> Column:
    """Check that a timestamp is in range, rejecting sentinels (0, -1) and millisecond values."""
    return col(ts_col).between(1, MAX_VALID_TIMESTAMP)


def _to_utc_date(ts_col: str) -> Column:
    return date_from_unix_date(floor(col(ts_col) / _SECONDS_PER_DAY).try_cast("int"))


def month_start(ts_col: str = "ts") -> Column:
    return trunc(_to_utc_date(ts_col), "month")


def week_start(ts_col: str = "ts") -> Column:
    """Truncate the timestamp to the Monday of its week."""
    return trunc(_to_utc_date(ts_col), "week")
