"""Exact decimal arithmetic for money and ratios. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, nullif, trim, when
from pyspark.sql.types import DecimalType

from ledgerloom.model import MONEY

PERCENT = DecimalType(5, 2)

# Sign, digits and decimal point only. Spark's cast alone would also accept exponents and surrounding tabs.
_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)\z"


def parse_money(text: Column | str) -> Column:
    """Parse trimmed text as a plain decimal rounded to cents, returning null on invalid input or overflow."""
    trimmed = trim(text)
    return when(trimmed.rlike(_PLAIN_DECIMAL), trimmed.try_cast(MONEY))


def ratio(
    numerator: Column, denominator: Column, result_type: DecimalType = MONEY
) -> Column:
    """Divide two integer or money columns, rounding once to `result_type`. Return null if the denominator is 0.

    Spark rounds a high-precision decimal quotient to six places, so double rounding can overshoot by a cent.
    Multiplying back by the divisor detects those cases. The denominator must not be negative.
    """
    intermediate_type = DecimalType(38, 3)
    divisor = nullif(denominator.cast(intermediate_type), lit(0))
    scaled_numerator = F.abs(
        numerator.cast(intermediate_type)
    ) * 10**result_type.scale + divisor * Decimal("0.5")
    estimate = floor(scaled_numerator / divisor)
    units = estimate - (estimate * divisor > scaled_numerator).cast("int")
    unit = Decimal(1).scaleb(-result_type.scale)
    return (units * when(numerator < 0, -unit).otherwise(unit)).cast(result_type)


def percentage(part: Column, total: Column) -> Column:
    """Return the count `part` as a percentage of `total`, rounded to two decimal places."""
    return ratio(part * 100, total, PERCENT)


def transaction_count() -> Column:
    """Count transactions, including those with a null amount."""
    return count("*").alias("transactions")


def net_value() -> Column:
    """Sum signed amounts, so inflows and outflows offset each other."""
    return F.sum("amount").alias("net_value")


def gross_value() -> Column:
    """Sum absolute amounts to measure activity across both inflows and outflows."""
    return F.sum(F.abs("amount")).alias("gross_value")
