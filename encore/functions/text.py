"""Text expressions: Unicode trimming, case folding, title case, number parsing.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, the characters Python's str.strip() removes: tab,
# newline, vertical tab, form feed, carriage return, the information
# separators U+001C to U+001F, space, next line U+0085, no-break space U+00A0,
# ogham space U+1680, the spaces U+2000 to U+200A, line and paragraph
# separators U+2028 and U+2029, narrow no-break space U+202F, medium
# mathematical space U+205F and ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim leading and trailing Unicode whitespace (tab, newline, no-break and
    ideographic space included).  A character-set trim, so no regular
    expression runs per row; plain ``trim`` only removes ASCII spaces."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or only whitespace."""
    s = strip(c)
    return s.isNull() | (s == F.lit(""))


def nonblank(c: str | Column) -> Column:
    """True when the value has a character other than whitespace; never NULL."""
    return ~is_blank(c)


def blank_to(c: str | Column, default: str | None) -> Column:
    """Stripped value, with NULL or blank replaced by ``default`` (NULL if None)."""
    s = strip(c)
    fallback = F.lit(default).cast("string")
    return F.when(s.isNull() | (s == F.lit("")), fallback).otherwise(s)


def fold_lower(c: str | Column, default: str | None = None) -> Column:
    """Stripped, lower-cased value; NULL or blank becomes ``default``."""
    return blank_to(F.lower(_col(c)), default)


def fold_upper(c: str | Column, default: str | None = None) -> Column:
    """Stripped, upper-cased value; NULL or blank becomes ``default``."""
    return blank_to(F.upper(_col(c)), default)


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter and
    lower-case the rest: 'hip-hop' gives 'Hip-Hop', 'USA' gives 'Usa', ' r&b '
    gives 'R&B'.  NULL or blank gives NULL.

    Spark's ``initcap`` only breaks words at spaces, so the text is split after
    every non-letter and each piece is capitalised on its own."""
    s = blank_to(c, None)
    pieces = F.split(s, r"(?<=\P{L})")
    capped = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def to_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse text as a decimal number after trimming; anything that is not a
    plain or exponent number (including '', 'abc', 'NaN') becomes NULL.  The
    value is rounded half-up to ``scale`` places."""
    s = strip(c)
    return F.when(s.rlike(_NUMBER), s.try_cast(f"decimal({precision},{scale})"))
