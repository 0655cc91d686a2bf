"""Parsing and formatting expressions for text fields as landed.

All flight fields arrive as text. Patterns end in ``\\z`` (the very end of
the text), because ``$`` would also accept a trailing line break. These helpers turn them into typed columns
with built-in Spark expressions only, so they stay inside whole-stage code
generation and never raise under ANSI mode: anything that does not parse
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A strict calendar date written yyyy-MM-dd.
YMD_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A strict calendar date written dd/MM/yyyy.
DMY_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# What surrounds a code without being part of it.
WHITE_SPACE = " \t\n\v\f\r"
# Only digits.
DIGITS_TEXT = r"^[0-9]+\z"
# A scheduled time hhmm: one to four digits.
HHMM_TEXT = r"^[0-9]{1,4}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``1``, ``-7.00`` or ``.5``."""
    return _c(col).rlike(DECIMAL_TEXT)


def _truncated(col: Column, typ: str) -> Column:
    # Truncation toward zero is exact on the text: keep what precedes the
    # point ("-7.00" -> "-7", "+12.9" -> "+12"). An empty or sign-only
    # integer part (".5", "-.5") is zero; too many digits overflow to null.
    whole = F.substring_index(col, ".", 1)
    return F.when(
        is_decimal_text(col),
        F.when(whole.isin("", "+", "-"), F.lit(0).cast(typ)).otherwise(whole.try_cast(typ)),
    )


def decimal_int(col: Column | str) -> Column:
    """Integer that decimal text denotes, truncated toward zero; null otherwise.

    ``1.00`` -> 1, ``1`` -> 1, ``-7.00`` -> -7, ``n/a``/empty/null -> null.
    Values beyond 32 bits are null.
    """
    return _truncated(_c(col), "int")


def decimal_long(col: Column | str) -> Column:
    """As :func:`decimal_int`, as a 64-bit integer (passenger counts and sums)."""
    return _truncated(_c(col), "bigint")


def strict_date(col: Column | str) -> Column:
    """Date of ``yyyy-MM-dd`` text when it is a real calendar date, else null."""
    c = _c(col)
    # Once the pattern holds, the plain cast parses exactly yyyy-MM-dd (and is
    # null for days that do not exist), more cheaply than a formatter.
    return F.when(c.rlike(YMD_TEXT), c.try_cast("date"))


def strict_date_dmy(col: Column | str) -> Column:
    """Date of ``dd/MM/yyyy`` text when it is a real calendar date, else null."""
    c = _c(col)
    return F.when(c.rlike(DMY_TEXT), F.try_to_date(c, "dd/MM/yyyy"))


def digits_int(col: Column | str) -> Column:
    """Integer value of a text made only of digits; null if it has other characters."""
    c = _c(col)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("int"))


def valid_hhmm(col: Column | str) -> Column:
    """True when a scheduled time is one to four digits valued 0 to 2400."""
    c = _c(col)
    return F.coalesce(c.rlike(HHMM_TEXT) & (c.try_cast("int") <= 2400), F.lit(False))


def hhmm_value(col: Column | str) -> Column:
    """Integer value of a valid scheduled time (``930`` -> 930, ``2400`` -> 2400)."""
    c = _c(col)
    return F.when(valid_hhmm(c), c.try_cast("int"))


def pad_hhmm(col: Column | str) -> Column:
    """Four-digit zero-padded text of an integer ``hhmm`` (930 -> ``0930``)."""
    return F.lpad(_c(col).cast("string"), 4, "0")


def normalise_code(col: Column | str) -> Column:
    """Airport code without surrounding white space, upper-cased."""
    return F.upper(F.btrim(_c(col), F.lit(WHITE_SPACE)))


def split_on_delimiters(col: Column | str, delimiters: str) -> Column:
    """Tokens of a line split at any delimiter character, empty tokens dropped."""
    body = "".join(
        "\\t" if ch == "\t" else ("\\" + ch if ch in "\\]^-[&" else ch) for ch in delimiters
    )
    return F.regexp_extract_all(_c(col), F.lit(f"[^{body}]+"), 0)
