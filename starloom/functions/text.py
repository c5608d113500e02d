"""Cleaning of scraped text: dates, prices, ranks, counts and text arrays.

All of these are built-in expressions, so they stay inside whole-stage codegen;
``try_`` forms turn dirty input into null instead of failing an ANSI-mode job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns accepted for product dates: short month name, full month name,
# numeric month; the day may have one or two digits.
PRODUCT_DATE_PATTERNS = ("MMM d, yyyy", "MMMM d, yyyy", "M d, yyyy")
# Review dates: two-digit month, one- or two-digit day.
REVIEW_DATE_PATTERNS = ("MM d, yyyy",)

# An amount: digits with optional comma groups and optional cents.
AMOUNT_PATTERN = r"(\d+(?:,\d{3})*(?:\.\d+)?)"
# An integer with optional comma groups.
INTEGER_PATTERN = r"(\d+(?:,\d{3})*)"
# A decimal number with a point, as the as-written cleaning took it.
DECIMAL_POINT_PATTERN = r"(\d+\.\d+)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col, patterns=PRODUCT_DATE_PATTERNS) -> Column:
    """First pattern that parses the whole text, else null."""
    c = _c(col)
    return F.coalesce(*[F.try_to_date(c, p) for p in patterns])


def join_text_array(col) -> Column:
    """Array elements joined by one space, nulls skipped; ``""`` for a null array."""
    return F.coalesce(F.concat_ws(" ", _c(col)), F.lit(""))


def first_amount(col, type_="decimal(12,2)") -> Column:
    """First amount in the text, commas removed, cast to ``type_``; null if none."""
    hit = F.regexp_extract(_c(col), AMOUNT_PATTERN, 1)
    return F.when(hit != "", F.regexp_replace(hit, ",", "").try_cast(type_))


def first_integer(col, type_="int") -> Column:
    """First integer in the text, commas removed; null if none or out of range."""
    hit = F.regexp_extract(_c(col), INTEGER_PATTERN, 1)
    return F.when(hit != "", F.regexp_replace(hit, ",", "").try_cast(type_))


def first_decimal_literal(col, type_) -> Column:
    """First ``digits.digits`` match cast to ``type_`` (the as-written cleaning)."""
    hit = F.regexp_extract(_c(col), DECIMAL_POINT_PATTERN, 1)
    return F.when(hit != "", hit.try_cast(type_))


def digits_to_int(col) -> Column:
    """Count text with comma groups to int: ``1,234`` gives 1234; other text null."""
    stripped = F.regexp_replace(_c(col), ",", "")
    return F.when(stripped.rlike(r"^[0-9]+$"), stripped.try_cast("int"))


def to_number(col, type_) -> Column:
    """Cast that yields null, never an error, on text that is not a number."""
    return _c(col).try_cast(type_)


def to_integer_exact(col, type_="bigint") -> Column:
    """Numeric text, exponent form included (``1.61004E+12``), to an integer type."""
    return _c(col).try_cast("decimal(38,9)").try_cast(type_)


def number_text(col) -> Column:
    """Plain decimal text of a double in its shortest round-trip digits.

    Spark writes large and small doubles in exponent form (``1.559254001E12``);
    this moves the decimal point instead: ``1559254001000.0``, as most tools print it.
    """
    c = _c(col)
    text = c.cast("string")
    form = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, whole, rest = (F.regexp_extract(text, form, i) for i in (1, 2, 3))
    power = F.regexp_extract(text, form, 4).try_cast("int")
    digits = F.concat(whole, F.regexp_replace(rest, "0+$", ""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), "0")
    after = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(sign, F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(after == "", "0").otherwise(after))
    moved = F.when(power < 0, small).otherwise(large)
    moved = F.when(text.rlike(form), moved).when(text.rlike("^-?[0-9]+$"), F.concat(text, F.lit(".0"))).otherwise(text)
    # Most numbers need no regular expression: Spark writes them plainly, or they are whole and exact.
    size, number = F.abs(c), c.try_cast("bigint")
    exact = (F.typeof(c) == "double") & (size >= 1e7) & (size < 2.0**52) & (number == c)
    plain = (size >= 1e-3) & (size < 1e7)
    return F.when(plain, text).when(exact, F.concat(number.cast("string"), F.lit(".0"))).otherwise(moved)


def to_whole_number(col) -> Column:
    """Round half away from zero into ``decimal(18,0)``."""
    return _c(col).try_cast("decimal(18,0)")


def array_length_or_zero(col) -> Column:
    """Array length, 0 for a null array."""
    return F.coalesce(F.array_size(_c(col)), F.lit(0))


def strip_space(col) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")
