"""Date column expressions: statement labels, transaction dates, UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import MONTH_NAMES

# A statement label names a month: a full English month name in any case,
# one or more spaces, a four-digit year, and nothing else.
_LABEL = r"\A([A-Za-z]+) +([0-9]{4})\z"
_LOOSE_LABEL = r"(?U)\A\s*([A-Za-z]+)\s+([0-9]{4})\s*\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_month(label: Column) -> Column:
    """First day of the month a label such as 'November 2024' names; null when
    the label is null or does not name a month."""
    name = F.lower(F.regexp_extract(label, _LABEL, 1))
    year = F.regexp_extract(label, _LABEL, 2)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name)
    return F.when(
        (month_no > 0) & (year != "") & (year != "0000"),
        F.make_date(year.cast("int"), month_no.cast("int"), F.lit(1)),
    )


def month_name(number: Column) -> Column:
    """The English name of a month by its number; null for null."""
    name = F.element_at(F.array(*[F.lit(m.capitalize()) for m in MONTH_NAMES]), number)
    return F.when(number.isNotNull(), name)


def month_label(label: Column) -> Column:
    """A loosely written month label, such as ' nov  2024 ', in the form 'November 2024'; null
    when it names no month.  Names may be cut to three letters."""
    name = F.lower(F.regexp_extract(label, _LOOSE_LABEL, 1))
    text = F.lit(None)
    for month in MONTH_NAMES:
        text = F.when(name.isin(month, month[:3]), month.capitalize()).otherwise(text)
    return F.concat(text, F.lit(" "), F.regexp_extract(label, _LOOSE_LABEL, 2))


def parse_iso_date(c: Column) -> Column:
    """The date of a strict yyyy-MM-dd text that names a real calendar day, else null."""
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column, session_time_zone: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone))


def month_index(month: Column) -> Column:
    """Months since year 0, so calendar neighbours differ by exactly one."""
    return F.year(month) * 12 + F.month(month) - 1
