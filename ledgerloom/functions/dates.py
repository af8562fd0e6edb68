"""Day-grain date functions, independent of the session time zone and the current time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_format,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    trim,
    when,
    year,
)

from ledgerloom.model import DATE, LONG

# yyyy-MM-dd for years 0001 to 9999. Spark's cast alone would also accept "2024-03" or "2024-03-05 junk".
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column | str) -> Column:
    """Parse trimmed text as a yyyy-MM-dd date, returning null if it is invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast(DATE))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).cast(LONG)


def month_key(date_key_col: Column) -> Column:
    """Convert a yyyyMMdd date key to a yyyyMM month key."""
    return call_function("div", date_key_col, lit(100))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a given `month_index`."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))


def month_labels(date_col: Column | str) -> list[Column]:
    """Return the year, month number and month name columns used in reports."""
    return [
        year(date_col).alias("year_number"),
        month(date_col).alias("month_number"),
        date_format(date_col, "MMMM").alias("month_name"),
    ]


def completed_years(birth_date: Column | str, as_of: Column) -> Column:
    """Return the age in whole years at `as_of`. A 29 February birthday falls on 28 February in non-leap years."""
    years = year(as_of) - year(birth_date)
    return years - (add_months(birth_date, years * 12) > as_of).cast("int")
