"""Cell-level cleaning: sanitising raw text and lenient number parsing.

Raw review and catalogue cells are text exactly as the source files hold them. These
expressions stay inside the JVM so that whole-stage code generation covers them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a cell: the characters Python's str.isspace() accepts,
# i.e. U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number, optionally signed, with an optional exponent ("4", "4.0", ".5", "3e+00").
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def sanitize(c: Column | str) -> Column:
    """Make a cell load-safe: tab, CR and LF each become a space; outer white space is stripped."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.translate(col, "\t\r\n", "   "), F.lit(WHITE_SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Sanitise a cell and turn an empty result into NULL."""
    return F.nullif(sanitize(c), F.lit(""))


def lenient_double(c: Column | str) -> Column:
    """Parse a decimal number as a double; anything else, including NaN and overflow, is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    d = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def lenient_int(c: Column | str) -> Column:
    """Parse a decimal number and truncate toward zero to int; junk or out-of-range is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double")).try_cast("int")


def lenient_long(c: Column | str) -> Column:
    """Parse a decimal number and truncate toward zero to bigint; junk or out-of-range is NULL.

    Whole numbers are read digit by digit, since a double can't tell ids above 2**53 apart.
    """
    col = F.col(c) if isinstance(c, str) else c
    exact = F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("bigint")).otherwise(
        col.try_cast("decimal(38,18)").try_cast("bigint")
    )
    return F.when(col.rlike(DECIMAL_PATTERN), exact)


def is_bad_number(c: Column | str) -> Column:
    """True when a non-NULL cell is not a finite decimal number."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & lenient_double(col).isNull()


def normalize_category(c: Column | str, default: str = "unknown") -> Column:
    """Lower-case a sanitised category and fill blanks with ``default``."""
    return F.coalesce(F.lower(blank_to_null(c)), F.lit(default))
