"""Typed values of a station line and the missing-value rules.

Dates and measures are parsed a batch of rows at a time with Arrow.  As column
expressions their many rare cases make one long generated method, which the
JVM may run uncompiled for a whole job.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from dailywx.functions.text import WHITE_SPACE
from dailywx.schemas import MISSING


@F.arrow_udf(DateType())
def parse_compact_date(text: pa.Array) -> pa.Array:
    """``yyyyMMdd`` as a date: eight ASCII digits, a real day, year 1 or later.

    Anything else, including padding, is null.
    """
    digits = pc.if_else(pc.and_(pc.equal(pc.binary_length(text), 8), pc.ascii_is_decimal(text)), text, "0")
    number = pc.fill_null(pc.cast(digits, pa.int64()), 0).to_numpy(zero_copy_only=False)
    y, m, d = number // 10_000, number // 100 % 100, number % 100
    real = (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1)
    month = (np.where(real, (y - 1970) * 12 + m - 1, 0)).astype("M8[M]")
    date = month.astype("M8[D]") + np.where(real, d - 1, 0)
    return pa.array(date, mask=~(real & (date.astype("M8[M]") == month)))


@F.arrow_udf(IntegerType())
def parse_int32(text: pa.Array) -> pa.Array:
    """A measure: trimmed, optional sign, ASCII digits, within 32 bits; else null.

    Measures repeat, so each different text of a batch is parsed once.
    """
    texts = text.dictionary_encode()
    found = pc.extract_regex(texts.dictionary, rf"\A[{WHITE_SPACE}]*(?P<sign>[+-]?)0*(?P<digits>[0-9]+)[{WHITE_SPACE}]*\z")
    digits = pc.struct_field(found, "digits")
    size = pc.cast(pc.if_else(pc.less_equal(pc.binary_length(digits), 10), digits, None), pa.int64())
    value = pc.if_else(pc.equal(pc.struct_field(found, "sign"), "-"), pc.negate(size), size)
    fits = pc.and_(pc.greater_equal(value, -(2**31)), pc.less(value, 2**31))
    return pc.cast(pc.if_else(fits, value, None), pa.int32()).take(texts.indices)


def missing_to_null(value: Column) -> Column:
    """Turn the missing-value marker into null."""
    return F.when(value != F.lit(MISSING), value)


def is_missing(value: Column) -> Column:
    """True when a stored measure is null or still holds the marker."""
    return value.isNull() | (value == F.lit(MISSING))


def scaled(value: Column, divisor: float) -> Column:
    """Divide after aggregating, in double precision."""
    return value / F.lit(float(divisor))
