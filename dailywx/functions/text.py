"""Line stripping and field splitting for station files.

A station line is stripped of outer white space and then split on tabs, so
leading and trailing tabs vanish before the split.  "White space" is the full
Unicode set that a text line's ``strip()`` removes, not just ASCII blanks.
Stripping is a character-set trim, not a regular expression, so it stays a
cheap byte scan inside generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters removed from both ends of a line: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# 0x1C-0x1F, space, next line 0x85, no-break space 0xA0, ogham space mark
# 0x1680, the en/em/thin spaces 0x2000-0x200A, line separator 0x2028,
# paragraph separator 0x2029, narrow no-break space 0x202F, medium
# mathematical space 0x205F and ideographic space 0x3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def trim_field(c: Column) -> Column:
    """Trim one field the same way a whole line is stripped."""
    return strip_space(c)


def split_fields(stripped: Column) -> Column:
    """Split an already stripped line on tabs, keeping empty fields."""
    return F.split(stripped, "\t", -1)
