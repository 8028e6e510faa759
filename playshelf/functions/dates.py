"""Release date parsing, and UTC calendar periods that do not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    trunc,
    try_to_date,
    unix_micros,
    when,
)

from playshelf.functions.text import matches

# The store's two release date formats, as (regex, date format): 'Mar 7, 2015' and 'Mar 2015'.
_RELEASE_DATE_FORMATS = (
    ("[A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4}", "MMM d, yyyy"),
    ("[A-Za-z]{3} (?!0000)[0-9]{4}", "MMM yyyy"),
)


def parse_release_date(text: Column) -> Column:
    """Parse a store release date. A missing day defaults to the first of the month; unrecognized text gives null."""
    normalized = regexp_replace(text, r"(?U)\s+", " ")
    return coalesce(
        *(
            when(matches(normalized, regex), try_to_date(normalized, fmt))
            for regex, fmt in _RELEASE_DATE_FORMATS
        )
    )


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of periods of length `duration` from the Unix epoch to `timestamp`, rounded down."""
    micros = unix_micros(timestamp)
    return call_function(
        "div",
        micros - pmod(micros, to_microseconds(duration)),
        lit(to_microseconds(duration)),
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    return trunc(utc_day(timestamp), "month")
