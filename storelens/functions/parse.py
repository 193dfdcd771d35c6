"""Lenient parsing of the raw catalog's text columns.

Every raw column arrives as a nullable string. These helpers turn text into
typed values without ever raising under ANSI mode: text that does not parse
becomes NULL, so the cleaning step can drop the row afterwards. All of them
are built-in Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that read as a true or false flag, after trimming and lower-casing.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")

_INT_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digits(c: Column | str, to: str = "int") -> Column:
    """First run of ASCII digits as a number of type ``to``.

    NULL reads as 0, text without any digit as NULL, and a value outside the
    target type's range as NULL. ``$4.99`` gives 4 and ``1,000+`` gives 1.
    """
    digits = F.regexp_extract(_col(c), "[0-9]+", 0)
    return F.coalesce(digits, F.lit("0")).try_cast(to)


def lenient_int(c: Column | str, to: str = "int") -> Column:
    """Integer text with an optional fraction that is truncated toward zero.

    Surrounding white space is ignored; ``-12.7`` gives -12. Anything else,
    such as ``1e3``, ``3.5K`` or an overflow, gives NULL.
    """
    whole = F.regexp_extract(_col(c), _INT_TEXT, 1)
    return whole.try_cast(to)


def lenient_float(c: Column | str, to: str = "float") -> Column:
    """Decimal or exponent number text; ``NaN`` stays NaN, junk gives NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(_DECIMAL_TEXT), c.try_cast(to))
        .when(F.lower(F.trim(c)) == "nan", F.lit(float("nan")).cast(to))
    )


def round_to_int(c: Column | str, to: str = "int") -> Column:
    """Number text rounded half away from zero; junk or overflow gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.round(c.try_cast("double")).try_cast(to))


def lenient_date(c: Column | str) -> Column:
    """``yyyy``, ``yyyy-m[m]`` or ``yyyy-m[m]-d[d]``, optionally followed by a
    space or ``T`` and more; missing parts are 1 and impossible dates NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[0-9]{4}(-|\s*$)"), c.try_cast("date"))


def flag_is_true(c: Column | str) -> Column:
    """True when the flag text, trimmed and in any case, reads as true."""
    return F.lower(F.trim(_col(c))).isin(*TRUE_WORDS)


def flag_is_false(c: Column | str) -> Column:
    """True when the flag text, trimmed and in any case, reads as false."""
    return F.lower(F.trim(_col(c))).isin(*FALSE_WORDS)


def normalized_op(c: Column | str) -> Column:
    """Change-feed operation as ``I``, ``U`` or ``D``; NULL for unknown text."""
    t = F.upper(F.trim(_col(c)))
    return (
        F.when(t.isin("I", "INSERT"), F.lit("I"))
        .when(t.isin("U", "UPDATE"), F.lit("U"))
        .when(t.isin("D", "DELETE"), F.lit("D"))
    )


def micros(c: Column | str) -> Column:
    """Wall-clock timestamp as microseconds since the epoch (a sortable long).

    Computed on the zone-less value, so it does not depend on the session's
    time zone (the feed's timestamps are UTC without zone).
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c).cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, microseconds kept as a fraction."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def instant_of(c: Column | str) -> Column:
    """A zone-less UTC wall-clock timestamp as a TIMESTAMP instant.

    Event-time operators (watermarks, windows) need instants; going through
    epoch microseconds makes the result independent of the session zone.
    """
    return F.timestamp_micros(micros(c))


def wall_clock_of(c: Column | str) -> Column:
    """A TIMESTAMP instant as a zone-less UTC wall-clock timestamp."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)
