"""String functions for raw text. Only U+0020 counts as a space; tabs and non-breaking spaces are preserved."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, translate, trim


def tidy(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def trim_columns_to_null(*col_names: str) -> list[Column]:
    """Trim each column and convert empty strings to null, preserving column names."""
    return [tidy(col_name).alias(col_name) for col_name in col_names]


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return tidy(text).isNull()


def or_empty(text: Column | str) -> Column:
    """Coalesce null to an empty string, for comparisons that treat the two as equal."""
    return coalesce(text, lit(""))


def shape_of(text: Column | str) -> Column:
    """Return the value's format mask: ASCII digits become 9, uppercase letters A and lowercase letters a."""
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return translate(text, characters, "9" * 10 + "A" * 26 + "a" * 26)
