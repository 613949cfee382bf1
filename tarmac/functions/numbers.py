"""Lenient integer parsing of exported text fields.

Flight exports write numbers as text with stray spaces, signs, zero padding
and ``.00`` fractions. A lenient cast keeps their integer part and turns
anything else into NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing number in the export.
MISSING_NUMBER = "NA"
# Optional sign, then digits with an optional fraction; and a bare fraction, which has no whole part.
WHOLE_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"
FRACTION_PATTERN = r"^[+-]?[.][0-9]*$"


def lenient_int(col: Column | str) -> Column:
    """Read text as a 32-bit integer, truncating any fraction toward zero.

    Leading and trailing spaces are ignored. ``'12.7'`` gives 12, ``'-0.9'``
    gives 0, ``'.'`` gives 0 and ``'0730'`` gives 730. NULL, empty text,
    ``'NA'``, exponents, lone signs and values beyond the 32-bit range give
    NULL. Built from ``try_cast`` and two patterns, so it never raises under
    ANSI mode. Nearly all numbers are written plainly, and those are told by
    writing their value again: patterns, and casts that fail, take far longer.
    """
    raw = F.col(col) if isinstance(col, str) else col
    plain = raw.try_cast("int")
    text = F.trim(raw)
    whole = F.regexp_extract(text, WHOLE_PATTERN, 1).try_cast("int")
    odd = F.coalesce(whole, F.when(text.rlike(FRACTION_PATTERN), F.lit(0)))
    return F.when(raw == MISSING_NUMBER, F.lit(None).cast("int")).when(plain.cast("string") == raw, plain).otherwise(odd)
