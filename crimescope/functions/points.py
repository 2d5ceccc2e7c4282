"""Coordinates in text: parsing points, extracting numbers, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Numbers as the legacy box code read them: signed decimals with a point, else unsigned digit runs.
NUMBER_PATTERN = r"[+-]?[0-9]*\.[0-9]+|[0-9]+"

MIN_LOCATION_LENGTH = 8


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_decimal(text: Column | str) -> Column:
    """Trimmed text -> double when it is a plain decimal number, else NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_point(text: Column | str) -> Column:
    """``"(lat, lon)"`` or ``"lat, lon"`` -> struct<lat double, lon double>.

    Parentheses are removed and the text splits at its first comma into two decimal numbers,
    each trimmed of spaces.  Text of fewer than eight characters (NULL, ``(0, 0)``) or anything
    else gives NULL.
    """
    parts = F.split(F.translate(_c(text), "()", ""), ",", 2)
    first, second = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    ok = (F.length(_c(text)) >= MIN_LOCATION_LENGTH) & first.rlike(DECIMAL_PATTERN) & second.rlike(DECIMAL_PATTERN)
    return F.when(ok, F.struct(first.cast("double").alias("lat"), second.cast("double").alias("lon")))


def extract_numbers(text: Column | str) -> Column:
    """All numbers written in a text, left to right; NULL text gives NULL."""
    return F.regexp_extract_all(_c(text), F.lit(NUMBER_PATTERN), 0)


def round_coordinate(x: Column | str, digits: int = 4) -> Column:
    """Rounds to ``digits`` decimals, a value whose shortest decimal form ends in a half going to even.

    Going through the decimal text of the double (its shortest round-trip form) makes 34.12345
    a true half, which rounding the binary value would not.
    """
    return F.bround(_c(x).cast("string").cast("decimal(38,18)"), digits).cast("double")
