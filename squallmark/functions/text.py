"""Strict parsers for strings from external systems. Invalid values become null."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from squallmark.functions.numbers import finite_or_null

# A plain cast is too permissive: it accepts "1d" as a number and "2025-6" as a date.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_AMOUNT_PATTERN = r"\A *-?[0-9]{1,12}(?:\.[0-9]{1,6})? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, allowing surrounding spaces."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_amount(text: Column) -> Column:
    """Parse a decimal of up to 12 integer and 6 fractional digits, allowing surrounding spaces."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(18,6)"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def plain_label(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
