"""Lenient number parsing for export text."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from shopstar.functions.text import clean_text

# A signed decimal number once the separators are normalised: optional minus, digits,
# optional point and digits.  Anything else (including '', 'inf', '1_0') is not an amount.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A decimal number with an optional exponent, as integers are accepted ('7', '7.0', '1e3').
_NUMBER_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain id or count; so many digits always fit a long.
_DIGITS = r"^[0-9]{1,18}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, thousands: str = ".", decimal: str = ",") -> Column:
    """Money text in local format (default ``1.234,56``) to a double; junk gives null.

    The text is whitespace-cleaned, every thousands separator is deleted and the decimal
    mark becomes a point; the result must be a plain signed decimal.  Every dot is a
    thousands separator under the default format, so ``12.50`` reads as 1250.  Texts that need
    neither cleaning nor separators removed, which most are, are read without these steps.
    """
    raw, text = _col(c), clean_text(c)
    plain = raw.cast("string").rlike(rf"^-?[0-9]+({re.escape(decimal)}[0-9]+)?\z")
    if decimal == ".":
        normalised = F.translate(text, thousands, "")
    else:
        normalised = F.translate(text, decimal + thousands, ".")
    read_at_once = F.replace(raw.cast("string"), F.lit(decimal), F.lit(".")).try_cast("double")
    return F.when(plain, read_at_once).when(normalised.rlike(_PLAIN_DECIMAL), normalised.try_cast("double"))


def parse_integer(c) -> Column:
    """Text to a long when it is a whole decimal number (exponents allowed); else null.

    Only texts that aren't digits alone go through decimals, which are slow.
    """
    text = _col(c)
    number = text.try_cast("decimal(38,18)")
    # A tiny fraction is rounded away by the decimal, but not by the double.
    whole = (number == F.floor(number)) & (text.try_cast("double") == number.cast("double"))
    return F.when(text.rlike(_DIGITS), text.try_cast("long")).when(
        text.rlike(_NUMBER_WITH_EXPONENT) & whole, number.try_cast("long")
    )


def as_long(df: DataFrame, name: str) -> Column:
    """A column as a long: text is parsed leniently, numbers are cast (typed or text input)."""
    field = df.schema[name]
    if isinstance(field.dataType, StringType):
        return parse_integer(F.col(name))
    if isinstance(field.dataType, NumericType):
        return F.col(name).try_cast("long")
    return parse_integer(F.col(name).cast("string"))


def as_amount(df: DataFrame, name: str) -> Column:
    """A money column as a double: text is parsed as local-format money, numbers pass through."""
    field = df.schema[name]
    if isinstance(field.dataType, NumericType):
        return F.col(name).cast("double")
    return parse_amount(F.col(name))
