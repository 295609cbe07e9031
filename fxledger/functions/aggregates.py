"""Sums of money that do not depend on the order rows meet in.

A sum of doubles differs between runs and partitionings; a sum of decimals does not.
Amounts that the decimal cannot hold, from 1e27, are added up as doubles beside it, so
that none is left out.  A total therefore has two parts until its value is asked for.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Converted amounts have 3 places; a sum has room for 100 million of the largest.
MONEY_DECIMAL = DecimalType(30, 3)
# Amounts in their own currency have up to 8 places; larger ones than 1e22 are doubles.
OWN_CURRENCY_DECIMAL = DecimalType(30, 8)

_PARTS = ("exact", "beyond")


def money_total(amount: Column, kind: DecimalType = MONEY_DECIMAL) -> Column:
    """The total of ``amount`` in both parts, for further sums."""
    exact = amount.try_cast(kind)
    return F.struct(F.sum(exact).alias("exact"),
                    F.sum(F.when(exact.isNull(), amount)).alias("beyond"))


def sum_totals(total: Column, window: WindowSpec | None = None) -> Column:
    """The sum of totals, in a group or over a window."""
    sums = [F.sum(total[part]) for part in _PARTS]
    if window is not None:
        sums = [s.over(window) for s in sums]
    return F.struct(*[s.alias(part) for s, part in zip(sums, _PARTS)])


def total_value(total: Column) -> Column:
    """A total as a double; NULL when all its amounts were NULL."""
    exact, beyond = total["exact"].cast("double"), total["beyond"]
    return F.coalesce(exact + beyond, exact, beyond)


def money_sum(amount: Column, kind: DecimalType = MONEY_DECIMAL) -> Column:
    """The sum of ``amount`` as a double; NULL when all are NULL."""
    return total_value(money_total(amount, kind))
