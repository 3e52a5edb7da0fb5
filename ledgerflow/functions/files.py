"""File-level column expressions: account type and name from a statement's path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import CHEQUING, CREDIT_CARD, DEBIT_SOURCE

_NAME_STOP = r"_[0-9]"
# The shortest prefix followed by '_' and an ASCII digit; (?s) lets the
# prefix hold any character.
_NAME = r"(?s)^(.*?)_[0-9]"


def relative_path(folder: Column, file_name: Column) -> Column:
    return F.concat_ws("/", folder, file_name)


def account_type(path: Column) -> Column:
    """'Chequing' when the path below the landing root mentions the debit folder,
    else 'Credit Card' (a case-sensitive substring test)."""
    return F.when(path.contains(DEBIT_SOURCE), F.lit(CHEQUING)).otherwise(F.lit(CREDIT_CARD))


def account_name(file_name: Column) -> Column:
    """Account name: the file name up to the first '_<digit>'; null without one."""
    return F.when(file_name.rlike(_NAME_STOP), F.regexp_extract(file_name, _NAME, 1))


def is_csv_name(file_name: Column) -> Column:
    """True when the name ends with exactly '.csv' (lower case)."""
    return F.coalesce(file_name.endswith(".csv"), F.lit(False))
