"""Refunds against purchases, compared with a plain pile, on the test tables and on rows made up here."""

import datetime
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from datasets import data_dir
from ledgerflow.operators.spending import spending_after_refunds, unmatched_refunds
from ledgerflow.sources import tables as T

SCHEMA = "txn_id bigint, AccountType string, AccountName string, TransactionType string, Description string, Date string, Amount decimal(18,2)"


def plain_refunds(rows):
    piles, back, lost = defaultdict(list), {}, {}
    usable = []
    for r in rows:
        if r.AccountType == "Credit Card" and r.TransactionType == "Debit":
            back[r.txn_id] = Decimal(0)
        try:
            date = datetime.date.fromisoformat(r.Date) if re.fullmatch(r"\d{4}-\d\d-\d\d", r.Date or "") else None
        except ValueError:
            date = None
        merchant = " ".join((r.Description or "").split()).lower()
        if r.AccountType == "Credit Card" and r.TransactionType in ("Debit", "Credit") and date and merchant and r.Amount is not None:
            usable.append((date, r.TransactionType == "Credit", r.txn_id, (r.AccountName, merchant), abs(r.Amount)))
    for _, refund, txn_id, key, size in sorted(usable):
        pile = piles[key]
        if not refund:
            pile.append([txn_id, size])
            continue
        while size and pile:
            part = min(size, pile[-1][1])
            back[pile[-1][0]] += part
            size -= part
            pile[-1][1] -= part
            if not pile[-1][1]:
                pile.pop()
        if size:
            lost[txn_id] = size
    return back, lost


def check(ledger):
    rows = ledger.collect()
    back, lost = plain_refunds(rows)
    amounts = {r.txn_id: r.Amount for r in rows}
    got = spending_after_refunds(ledger).collect()
    assert {r.txn_id: r.refunded for r in got} == back and len(got) == len(back)
    for r in got:
        spent = None if amounts[r.txn_id] is None else abs(amounts[r.txn_id])
        assert r.spent == spent and r.net == (None if spent is None else spent - r.refunded)
    assert {r.txn_id: r.unmatched for r in unmatched_refunds(ledger).collect()} == lost
    return back, lost


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_refunds_of_the_ledger(spark, tables):
    back, _ = check(T.ledger_rows(spark, os.path.join(data_dir(), tables)))
    assert any(back.values())


def test_refunds_over_months_and_odd_rows(spark):
    row = lambda i, kind, day, amount, shop="Shop", account="A": (i, "Credit Card", account, kind, shop, day, Decimal(amount) if amount else None)
    rows = [
        row(1, "Debit", "2024-01-30", "50"), row(2, "Debit", "2024-02-01", "-30", " shop "), row(3, "Credit", "2024-03-05", "40"),
        row(4, "Credit", "2024-03-06", "100"), row(5, "Debit", "2024-03-06", "7"), row(6, "Credit", "2024-05-01", "1"),
        row(7, "Debit", "2024-06-01", "9"), row(8, "Debit", "2024-02-30", "9"), row(9, "Credit", "2024-07-01", None),
        row(10, "Debit", "2024-01-01", "5", "other"), row(11, "Credit", "2024-01-02", "5", "other", "B"), row(12, "Debit", "2024-01-01", "5", "  "),
    ]
    back, lost = check(spark.createDataFrame(rows, SCHEMA))
    assert (back[1], back[2], back[5], back[7]) == (50, 30, 7, 0) and lost == {4: 53, 6: 1, 11: 5}
