"""Text predicates and conversions used by the checks and the star build."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer id is an optional minus sign followed by ASCII digits only.
_INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, is_text: bool = True) -> Column:
    """True when a value is null or, for text, empty after trimming spaces.

    Only the space character is trimmed, so a value made of tabs is present.
    The result is never null, so ``where(~is_missing(c))`` is the exact
    complement of ``where(is_missing(c))``.
    """
    c = _col(c)
    if not is_text:
        return c.isNull()
    return c.isNull() | (F.trim(c) == F.lit(""))


def integer_id(c) -> Column:
    """Convert id text to a 64-bit integer, or null when it is not one.

    Accepts an optional '-' and ASCII digits whose value fits in 64 bits;
    leading zeros are ignored ('0123' is 123). Surrounding spaces, a '+' sign,
    decimals and any other text do not convert. A plain cast would trim spaces
    and accept '+', so the text is checked first.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(T.LongType()))


def text_length(c) -> Column:
    """Length in Unicode characters (code points)."""
    return F.char_length(_col(c))
