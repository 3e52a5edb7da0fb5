"""Reading real folders and moving stored files out of them.  All statements are made up for the test."""

import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import set_aside
from ledgerflow.plans.ledger import Ledger
from ledgerflow.plans.set_aside import file_states, ingest_and_set_aside
from ledgerflow.sources.landing import read_landing

CARD = "Filter,Date,Description,Detail,Status,Type,Amount\nMay 2024,2024-05-01,{},,posted,Debit,{}\n"


def write(root, name, text):
    path = f"{root}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_every_cell_of_every_file_is_read(spark, root):
    gap = ["a"] + [""] * 60 + ["b"] * 20
    write(root, "debit_accounts/Wide_1.csv", "x,y\n" + ",".join(gap) + "\n")
    write(root, "debit_accounts/_5886_010525.csv", '﻿"h ""1""",h2\r\n\r\n"one\r\nline, two",back\\slash\r\nlast,')
    write(root, "credit_accounts/.hidden + 100%_1.csv", "only a header\n")
    write(root, "credit_accounts/empty_1.csv", "")
    write(root, "credit_accounts/Upper_1.CSV", "not,read\n")
    write(root, "credit_accounts/archive/old_1.csv", "not,listed\n")
    files, lines = read_landing(spark, root)
    headers = {r.file_name: r.header for r in files.collect()}
    assert headers == {"Wide_1.csv": ["x", "y"], "_5886_010525.csv": ['h "1"', "h2"], ".hidden + 100%_1.csv": ["only a header"], "empty_1.csv": None, "Upper_1.CSV": None}
    found = lines.join(files, "file_id").select("file_name", "line_no", "fields").collect()
    assert sorted(map(tuple, found)) == [("Wide_1.csv", 1, gap), ("_5886_010525.csv", 1, ["one\r\nline, two", "back\\slash"]), ("_5886_010525.csv", 2, ["last", ""])]


@pytest.mark.parametrize("part_bytes", [7, 300])
def test_large_files_are_read_in_parts(spark, root, part_bytes):
    draw = random.Random(part_bytes)
    cells = ["", "plain", 'a "b" c', '"', "x,y", "one\ntwo", "\r\n\r\n", ',"', '"",\n"', "é" * 9, "long " * 12]
    want = {}
    for i in range(3):
        rows = [[draw.choice(cells) for _ in range(draw.randint(2, 5))] for _ in range(25)]
        text = io.StringIO()
        csv.writer(text, lineterminator=draw.choice(["\n", "\r\n", "\n\n"])).writerows(rows)
        # An unquoted cell may hold quotes, which open nothing.
        write(root, f"debit_accounts/F_{i}.csv", "\ufeff" * (i % 2) + text.getvalue() + 'in 5" steps,"last')
        want[f"F_{i}.csv"] = [*rows, ['in 5" steps', "last"]]
    files, lines = read_landing(spark, root, part_bytes=part_bytes)
    got = {r.file_name: [r.header] for r in files.collect()}
    for r in lines.join(files.select("file_id", "file_name"), "file_id").orderBy("line_no").collect():
        assert r.line_no == len(got[r.file_name])
        got[r.file_name].append(r.fields)
    assert got == want


def test_a_missing_landing_folder_has_no_files(spark, root):
    files, lines = read_landing(spark, f"{root}/nowhere")
    assert files.count() == 0 and lines.count() == 0


def test_stored_files_move_away_and_nothing_is_stored_twice(spark, root, monkeypatch):
    landing, processed = f"{root}/landing", f"{root}/processed"
    ledger = Ledger.in_work_dir(spark)
    other = lambda rows: rows.withColumn("Category", F.lit("Miscellaneous"))
    run = lambda: ingest_and_set_aside(spark, landing, processed, other, ledger)
    amounts = lambda: sorted(float(r.Amount) for r in ledger.table().select("Amount").collect())
    write(landing, "credit_accounts/Card_1.csv", CARD.format("cafe", "1.00"))
    write(landing, "credit_accounts/Bad_1.csv", CARD.format("cafe", "N-A"))
    write(landing, "credit_accounts/notes.txt", "x")

    # Stopped after the rows were stored: the next run moves the file without reading it again.
    with monkeypatch.context() as stopping:
        real, calls = set_aside.finish_moves, []

        def finish(*args):
            calls.append(args)
            if len(calls) == 2:
                raise KeyboardInterrupt
            real(*args)

        stopping.setattr(set_aside, "finish_moves", finish)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert os.path.exists(f"{landing}/credit_accounts/Card_1.csv")
    second = run()
    assert amounts() == [1.0] and sorted(os.listdir(f"{landing}/credit_accounts")) == ["Bad_1.csv", "notes.txt"]

    # Stopped before the rows were stored: the file is read again.
    write(landing, "credit_accounts/Card_1.csv", CARD.format("another file of the same name", "2.00"))
    with monkeypatch.context() as stopping:
        stopping.setattr(Ledger, "append", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            run()
    third = run()
    run()
    assert amounts() == [1.0, 2.0]
    kept = [os.path.join(d, f) for d, _, names in os.walk(processed) for f in names if f == "Card_1.csv"]
    assert sorted(open(p, encoding="utf-8").read() for p in kept) == sorted(CARD.format(*x) for x in [("cafe", "1.00"), ("another file of the same name", "2.00")])

    listed, _ = read_landing(spark, landing)
    states = {r.file_name: (r.state, r.run, r.lines) for r in file_states(listed, ledger, [second, third]).collect()}
    assert states == {"Bad_1.csv": ("problem", None, 0), "notes.txt": ("skipped", None, 0)}
