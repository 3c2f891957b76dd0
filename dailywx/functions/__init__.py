"""Column expressions used by the operators: built-in Spark functions, and Arrow functions that parse fields."""

from dailywx.functions.text import split_fields, strip_space, trim_field
from dailywx.functions.values import (
    is_missing,
    missing_to_null,
    parse_compact_date,
    parse_int32,
    scaled,
)
from dailywx.functions.params import integer_text, integer_value, iso_date

__all__ = [
    "split_fields",
    "strip_space",
    "trim_field",
    "is_missing",
    "missing_to_null",
    "parse_compact_date",
    "parse_int32",
    "scaled",
    "integer_text",
    "integer_value",
    "iso_date",
]
