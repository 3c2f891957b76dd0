"""Parsing of raw lookup-request parameters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_text(c: Column) -> Column:
    """True for an optional sign followed by ASCII digits; empty text is not one."""
    return F.coalesce(c.rlike("^[+-]?[0-9]+\\z"), F.lit(False))


def integer_value(c: Column) -> Column:
    """The value of an integer text as bigint; null if not an integer or too wide."""
    return F.when(integer_text(c), c.try_cast("bigint"))


def is_positive_integer(c: Column) -> Column:
    """An integer text of at least 1, however many digits it has."""
    return integer_text(c) & ~c.startswith("-") & c.rlike("[1-9]")


def is_zero_integer(c: Column) -> Column:
    """An integer text whose value is zero, such as ``0``, ``-0`` or ``+000``."""
    return integer_text(c) & ~c.rlike("[1-9]")


def iso_date(c: Column) -> Column:
    """A date written exactly as ``YYYY-MM-DD`` that exists; else null."""
    return F.when(
        c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z") & (F.substring(c, 1, 4) != "0000"),
        F.try_to_date(c, "yyyy-MM-dd"),
    )


def present(c: Column) -> Column:
    """A parameter that was given and is not empty text."""
    return c.isNotNull() & (c != "")
