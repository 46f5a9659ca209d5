"""Native column expressions that turn raw page and feed texts into typed values.

Rules shared by every typed table:

* decimals and dates are stripped of leading and trailing ASCII white space
  and U+00A0 first, and an empty result is NULL;
* a decimal is an optional sign, digits and an optional fraction, rounded
  half-up to the column scale; anything else (``50年``, ``1e3``) or an
  out-of-range value is NULL;
* a date is a four-digit year with a one- or two-digit month and day,
  separated by ``-`` or ``/``, and must be a real calendar date;
* text keeps its exact value, except that text blank after stripping is NULL.

Everything stays inside whole-stage code generation; no Python runs here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters stripped from both ends before typing: ASCII white space and no-break space.
STRIP_CHARS = " \t\n\r\f\u000b\u00a0"

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """``c`` without leading and trailing white space or U+00A0."""
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


def stripped_or_null(c) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = stripped(c)
    return F.when(s != "", s)


def text_or_null(c) -> Column:
    """The exact text, NULL when it is blank after stripping."""
    c = _col(c)
    return F.when(stripped(c) != "", c)


def empty_to_null(c) -> Column:
    """The exact text, NULL only when it is the empty string."""
    c = _col(c)
    return F.when(c != "", c)


def to_decimal(c, precision: int, scale: int) -> Column:
    s = stripped(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(DecimalType(precision, scale)))


def to_date(c) -> Column:
    s = stripped(c)
    return F.when(
        s.rlike(DATE_PATTERN), F.try_to_date(F.translate(s, "/", "-"), "yyyy-M-d")
    )


def to_serial(c) -> Column:
    """A listing serial number: stripped, one trailing dot dropped, as an integer."""
    s = F.regexp_replace(stripped(c), r"\.$", "")
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def is_zero_number(c) -> Column:
    """True when the stripped text is a decimal number equal to zero."""
    return stripped(c).rlike(r"^[+-]?0+(\.0+)?$")
