"""Fixed names, vocabularies and schemas shared by every job.

The ledger is the nine-column transaction table the ingest appends to and
the reports read.  Statement files are bank CSV exports whose cells are
bound to these names by position after the layout columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The two landing folders the ingest reads: chequing exports, then card exports.
DEBIT_SOURCE = "debit_accounts"
CREDIT_SOURCE = "credit_accounts"
SOURCES = (DEBIT_SOURCE, CREDIT_SOURCE)

CHEQUING = "Chequing"
CREDIT_CARD = "Credit Card"

# The 15 category labels the categoriser may answer with, in prompt order.
LABELS = (
    "Groceries",
    "Dining and Restaurants",
    "Transportation",
    "Shopping",
    "Travel",
    "Entertainment",
    "Utilities",
    "Health and Fitness",
    "Subscriptions and Memberships",
    "Education",
    "Insurance",
    "Investments and Savings",
    "Income or Salary",
    "Miscellaneous",
    "Personal and Household Expenses",
)
FALLBACK_LABEL = "Miscellaneous"
ERROR_PREFIX = "Error: "

# Ledger column order, as stored and as scanned.
LEDGER_COLUMNS = (
    "MonthYear",
    "Date",
    "Description",
    "SubDescription",
    "TransactionType",
    "Amount",
    "AccountType",
    "AccountName",
    "Category",
)
# The five statement columns left after the layout columns are dropped,
# bound by position in this order.
CANONICAL_COLUMNS = ("Date", "Description", "SubDescription", "TransactionType", "Amount")
# The eight columns of a normalised statement line (ledger minus Category).
NORMALIZED_COLUMNS = LEDGER_COLUMNS[:-1]

LABEL_COLUMN = "Filter"
CHEQUING_LAYOUT_COLUMN = "Balance"
CARD_LAYOUT_COLUMN = "Status"

AMOUNT_TYPE = T.DecimalType(18, 2)

# Cell texts read as missing values: the empty string plus the default
# missing-value tokens of the pandas CSV reader the statements were
# designed for.  Matched exactly; surrounding spaces make a value real.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# English month names, January first, for reading statement labels.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("MonthYear", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("SubDescription", T.StringType()),
        T.StructField("TransactionType", T.StringType()),
        T.StructField("Amount", AMOUNT_TYPE),
        T.StructField("AccountType", T.StringType()),
        T.StructField("AccountName", T.StringType()),
        T.StructField("Category", T.StringType()),
    ]
)

NORMALIZED_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [f for f in LEDGER_SCHEMA.fields if f.name != "Category"]
)

INGESTED_SCHEMA = T.StructType(NORMALIZED_SCHEMA.fields + [T.StructField("Category", T.StringType())])

# Problem names a statement file can be rejected with.
PROBLEMS = (
    "empty file",
    "no rows",
    "no label column",
    "column count",
    "no account name",
    "blank label",
    "long row",
    "bad amount",
)
