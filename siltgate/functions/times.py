"""Wall-clock time arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    extract,
    lit,
    make_dt_interval,
    split,
    try_make_timestamp_ntz,
    upper,
    when,
)

_US_TIME = (
    r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
    r" (?:0?[1-9]|1[0-2]):[0-5]?[0-9]:[0-5]?[0-9] [AaPp][Mm]\z"
)


def parse_us_time(text: Column) -> Column:
    """A ``timestamp_ntz`` from text wholly like ``3/7/2019 4:05:09 PM``, else null."""
    parts = split(when(text.rlike(_US_TIME), text), "[/ :]")
    month, day, year, hour, minute, second = (
        parts[index].cast("int") for index in range(6)
    )
    pm_offset = when(upper(parts[6]) == "PM", 12).otherwise(0)
    return try_make_timestamp_ntz(
        year, month, day, hour % 12 + pm_offset, minute, second
    )


def start_of_hour(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour without ``date_trunc``'s time zone conversion."""
    return ts - make_dt_interval(mins=F.minute(ts), secs=extract(lit("SECOND"), ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (end - start).cast("decimal(20,6)").cast("double")
