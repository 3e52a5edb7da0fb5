"""Amount column expressions: plain-number checks and exact decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import AMOUNT_TYPE

# An optional sign, digits, and optionally a point followed by digits.
_PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def is_plain_number(cell: Column) -> Column:
    """True when the cell, trimmed of spaces, is a plain decimal number."""
    return F.trim(cell).rlike(_PLAIN_NUMBER)


def parse_amount(cell: Column) -> Column:
    """DECIMAL(18,2) of a plain-number cell, rounded half away from zero to
    cents; null for anything else, including null.  The decimal cast rounds
    half up on magnitude, which is half away from zero."""
    return F.when(is_plain_number(cell), F.trim(cell).try_cast(AMOUNT_TYPE))


def amount_text(amount: Column) -> Column:
    """Amount as text with exactly two decimals and a leading '-' when negative."""
    return amount.cast(AMOUNT_TYPE).cast("string")
