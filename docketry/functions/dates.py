"""Parse the date and time formats used by courts, spreadsheets and volunteers.

Ignoring surrounding spaces, the input must be a valid date in 1900-2099 formatted as ``yyyy-MM-dd``,
``M/d/yyyy`` or ``M/d/yy`` (20yy), optionally followed by one space and ``HH:mm:ss``, ``h:mm AM`` or
``h:mm PM``. Anything else returns null. Results do not depend on ANSI mode or the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    instr,
    lit,
    lpad,
    month,
    replace,
    substring,
    substring_index,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from docketry.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"(?:19|20)\d\d-\d\d-\d\d|\d\d?/\d\d?/(?:19|20)?\d\d"
_TIME_PATTERN = r"(?:0?[1-9]|1[0-2]):[0-5]\d [AP]M|(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATETIME_PATTERN = rf"^ *(?:{_DATE_PATTERN})(?: (?:{_TIME_PATTERN}))? *\z"


def readable_day(text: ColumnOrName) -> Column:
    """Parse a string as a date, returning null if it is invalid. Date columns pass through."""
    text = as_column(text).cast("string")
    date_part = substring_index(trim(text), " ", 1)
    year = lpad(substring_index(date_part, "/", -1), 4, "20")
    ymd = concat_ws(
        "-", year, replace(substring_index(date_part, "/", 2), lit("/"), lit("-"))
    )
    return when(
        text.rlike(_DATETIME_PATTERN),
        when(text.contains("/"), ymd).otherwise(date_part).try_cast("date"),
    )


def readable_time(text: ColumnOrName) -> Column:
    """Parse a string as a UTC timestamp, returning null if it is invalid. The time defaults to midnight."""
    text = as_column(text)
    # In valid input, the hour, minute and second are at fixed offsets from the first colon.
    colon_pos = instr(text, ":")
    hour, minute, second = (
        substring(text, colon_pos + offset, 2).try_cast("long") for offset in (-2, 1, 4)
    )
    seconds_since_midnight = (
        when(colon_pos == 0, 0)
        .when(
            text.contains("M"),
            (hour % 12 + text.contains("PM").cast("int") * 12) * 3600 + minute * 60,
        )
        .otherwise(hour * 3600 + minute * 60 + second)
    )
    return timestamp_seconds(
        unix_date(readable_day(text)).cast("long") * 86400 + seconds_since_midnight
    )


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM``. Null becomes ``0000-00``, which preserves nulls-first ordering."""
    return coalesce(as_column(date_col).cast("string").substr(1, 7), lit("0000-00"))


def calendar_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the date's calendar year, month and ISO week, keyed by their column names in the case table."""
    return {
        "hearing_year": F.year(date_col),
        "hearing_month": month(date_col),
        "hearing_week": weekofyear(date_col),
    }
