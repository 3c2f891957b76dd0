"""Sets of days as bits: 64 consecutive days, a block, fit in one long.

Daily data fills most of a block, so a set is tens of times smaller than its dates, and sets are joined and compared by
bit operations.  Any date has its place, and sparse data only take more blocks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_of(date: Column) -> Column:
    """The number of the block that a date is in."""
    return F.shiftright(F.unix_date(date), 6)


def day_bit(date: Column) -> Column:
    """The set of one date within its block; add sets up with ``bit_or``."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.unix_date(date).bitwiseAND(F.lit(63)))


def dates_in(block: Column, days: Column) -> Column:
    """The dates of a set, as an array."""
    held = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(days, i) == 1)
    return F.transform(held, lambda i: F.date_from_unix_date(block * 64 + i))
