"""Exact money arithmetic.

Rates and amounts are carried as doubles in the tables, but products and
roundings are done in decimals so that ``round(rate * amount, 3)`` rounds the
exact product half away from zero.  A double converts to the decimal of its
shortest text form, which is the value as delivered for ordinary amounts.  Values
with more digits than the decimals hold are computed as doubles instead, so that
no amount or quote is lost.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Delivered amounts: up to 10 integer digits and 8 fraction digits.
AMOUNT_DECIMAL = DecimalType(18, 8)
# Delivered quotes carry 6 fraction digits.
RATE_DECIMAL = DecimalType(18, 6)
# A cross rate rounded to 3 places.
ROUNDED_RATE_DECIMAL = DecimalType(12, 3)
# The exact quotient of two quotes, to 20 places.
QUOTIENT_DECIMAL = DecimalType(30, 20)


def as_amount_decimal(amount: Column) -> Column:
    """An amount double as the exact decimal of its text form; NULL if it has more digits."""
    return _if_exact(amount, AMOUNT_DECIMAL)


def as_rate_decimal(rate: Column) -> Column:
    """A quote double as the exact decimal of its text form; NULL if it has more digits."""
    return _if_exact(rate, RATE_DECIMAL)


def _if_exact(value: Column, kind: DecimalType) -> Column:
    decimal = value.try_cast(kind)
    return F.when(decimal.cast("double") == value, decimal)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of two quotes as a decimal; NULL on a 0 divisor.

    A quotient of 10 billion or more is NULL here; callers fall back to doubles.
    """
    num = as_rate_decimal(numerator)
    den = as_rate_decimal(denominator)
    exact = F.when(den != 0, F.try_divide(num, den).try_cast(QUOTIENT_DECIMAL))
    return F.coalesce(exact, F.try_divide(numerator, denominator).try_cast(QUOTIENT_DECIMAL))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 3) -> Column:
    """``round(numerator / denominator, scale)`` half away from zero, as a double."""
    return F.coalesce(F.round(exact_ratio(numerator, denominator), scale).cast("double"),
                      F.round(F.try_divide(numerator, denominator), scale))


def signed_converted_amount(rate_decimal: Column, rate: Column, amount: Column,
                            transaction_type: Column, outflow: str = "out",
                            scale: int = 3) -> Column:
    """``round(rate * amount, scale)``, negated when the type is exactly ``outflow``.

    ``rate_decimal`` is ``rate`` as a decimal.  Only a NULL rate or amount gives NULL:
    where the decimals cannot hold the values, doubles are multiplied.  Only
    the exact outflow label negates: other spellings and NULL stay positive.
    """
    exact = F.round(rate_decimal * as_amount_decimal(amount), scale).cast("double")
    converted = F.coalesce(exact, F.round(rate * amount, scale))
    return F.when(transaction_type == F.lit(outflow), -converted).otherwise(converted)
