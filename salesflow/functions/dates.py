"""Date helpers for zone-less day timestamps.

All inputs are ``timestamp_ntz`` values at midnight.  The helpers avoid any
conversion through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def month_end(c: str | Column) -> Column:
    """Last day of the calendar month, as a date."""
    return F.last_day(_col(c).cast("date"))


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, as double."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_diff("SECOND", epoch, _col(c)).cast("double")


def day_text(c: str | Column) -> Column:
    """The day of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), DAY_FORMAT)


def with_parsed_day(df: DataFrame, column: str, what: str = "day") -> DataFrame:
    """Turn ``yyyy-MM-dd`` text in ``column`` into a midnight ``timestamp_ntz``.

    Null stays null.  Present text that is not a valid day fails the job
    instead of loading a wrong or missing value.  The check is a filter, so it
    runs even if nobody reads the column.
    """
    text = F.col(column)
    parsed = F.try_to_date(text, DAY_FORMAT)
    valid = text.isNull() | F.coalesce(F.date_format(parsed, DAY_FORMAT) == text, F.lit(False))
    sound = F.when(~valid, F.raise_error(F.concat(F.lit(f"invalid {what} text: "), text))).otherwise(F.lit(True))
    return df.where(sound.cast("boolean")).withColumn(column, parsed.cast("timestamp_ntz"))
