"""Parsing of the text columns of task exports.

Exports carry times in a few layouts and minutes as free text.  Values that
do not parse become NULL; the quarantine report lists them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the exports use for "no value"; compared trimmed and lower-cased.
MISSING_TOKENS = ("na", "null", "nan", "n/a", "-")

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# yyyy-MM-dd HH:mm:ss with T or a space between date and time and an optional fraction.
ISO_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}([.][0-9]{1,6})?)$"

# dd.MM.yyyy HH:mm
DOTTED_TIME_PATTERN = r"^([0-9]{2})[.]([0-9]{2})[.]([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_minutes(c) -> Column:
    """Minutes as a finite double; comma decimals, NaN, Infinity and junk give NULL."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_time(c) -> Column:
    """A naive timestamp from either accepted layout; impossible dates give NULL.

    The strict pattern decides the layout; the text is then rewritten to
    ``yyyy-MM-dd HH:mm:ss[.ffffff]`` and cast, which uses Spark's own
    timestamp reader instead of assembling the value field by field.  The
    cast rejects impossible dates and times (30 February, second 60).
    """
    text = F.trim(_col(c))
    iso = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 15))
    dotted = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                      F.substring(text, 1, 2), F.lit(" "), F.substring(text, 12, 5), F.lit(":00"))
    return (F.when(text.rlike(ISO_TIME_PATTERN), iso.try_cast("timestamp_ntz"))
            .when(text.rlike(DOTTED_TIME_PATTERN), dotted.try_cast("timestamp_ntz")))


def is_missing_text(c) -> Column:
    """NULL, blank, or one of the missing-value tokens."""
    text = F.trim(_col(c))
    return text.isNull() | (text == "") | F.lower(text).isin(*MISSING_TOKENS)


def is_blank(c) -> Column:
    """NULL or only spaces."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))
