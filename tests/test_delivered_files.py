"""Transaction files as whole texts: records and verdicts against Python's own CSV reader."""

import csv
import io

from pyspark.sql import functions as F

from tests.builders import CATEGORIES, txns
from walletshare import jobs
from walletshare.plans import cleaning, mart
from walletshare.schema import MART_COLUMNS, TXN_COLUMNS
from walletshare.sources import delivered
from walletshare.sources.tables import read_input

HEADER = ",".join(TXN_COLUMNS)


def plain(content):
    """Records and reason of a well-quoted text."""
    records = [[x or None for x in r] for r in csv.reader(io.StringIO(content, newline=""), strict=True) if r]
    if not records or records[0] != list(TXN_COLUMNS):
        return records, "header"
    return records, "field_count" if any(len(r) != 6 for r in records) else None


def test_delivered_files_equal_a_plain_reader(spark, tables_dir):
    files = read_input(spark, tables_dir, "txn_files")
    read = delivered.read_files(files, TXN_COLUMNS)
    expected = {r.file_name: plain(r.content) for r in files.collect()}
    assert {r.file_name: (r.records, r.reason) for r in read.collect()} == expected
    assert {r.file_name: r.reason for r in delivered.refused_files(read).collect()} == {f: why for f, (_, why) in expected.items() if why}
    rows = sorted((r for f, (records, why) in expected.items() if not why for r in records[1:]), key=str)
    assert sorted(map(list, delivered.taken_rows(read, TXN_COLUMNS).drop("file_name").collect()), key=str) == rows and rows


def test_quoting_line_ends_and_refusals(spark):
    row = 'T1," edge ","a ""b"", c","two\r\nlines",Fuel,""'
    fields = ["T1", " edge ", 'a "b", c', "two\r\nlines", "Fuel", None]
    # Made-up files, some of them broken on purpose.
    taken = {"lf": f"{HEADER}\n{row}\n", "crlf": f"{HEADER}\r\n\r\n{row}\r\n", "no end": f"\n{HEADER}\n{row}",
             "quoted header": ",".join(f'"{c}"' for c in TXN_COLUMNS) + f"\n{row}\n\n"}
    refused = {"inner quote": ("quoting", f'{HEADER}\nT1,a"b",c,d,e,f\n'), "text after quote": ("quoting", f'{HEADER}\nT1,"a"b,c,d,e,f\n'),
               "open quote": ("quoting", f'{HEADER}\nT1,"a,c,d,e,f\n'), "swapped": ("header", HEADER.replace("txn_id,customer_id", "customer_id,txn_id") + f"\n{row}"),
               "short": ("field_count", f"{HEADER}\n{row}\nT2,C1\n"), "empty field only": ("field_count", f'{HEADER}\n""\n'),
               "empty": ("header", ""), "null": ("header", None)}
    rows = list(taken.items()) + [(name, text) for name, (_, text) in refused.items()] + [("no rows", HEADER)]
    read = delivered.read_files(spark.createDataFrame(rows, "file_name string, content string"), TXN_COLUMNS)
    assert {r.file_name: r.reason for r in delivered.refused_files(read).collect()} == {name: why for name, (why, _) in refused.items()}
    assert {r.file_name: list(r)[:6] for r in delivered.taken_rows(read, TXN_COLUMNS).collect()} == {name: fields for name in taken}


def test_long_fields_and_files(spark):
    long = "x" * 300_000 + '""' * 50_000
    text = f'{HEADER}\n' + f'T1,C1,2025-01-05,"{long}",Fuel,1.00\n' + "T2,C1,2025-01-05,M1,Fuel,1.00\n" * 20_000
    read = delivered.read_files(spark.createDataFrame([("f", text)], "file_name string, content string"), TXN_COLUMNS)
    found = delivered.taken_rows(read, TXN_COLUMNS).agg(F.count(F.lit(1)), F.max(F.length("merchant_id"))).first()
    assert tuple(found) == (20_001, 350_000)


def test_files_to_mart_equals_the_mart_of_their_records(spark, tables_dir):
    files = read_input(spark, tables_dir, "txn_files").collect()
    good = [r for f in files for records, why in [plain(f.content)] if not why for r in records[1:]]
    accepted = cleaning.accepted_transactions(cleaning.classify_transactions(txns(spark, good), read_input(spark, tables_dir, "cardholders")), CATEGORIES)
    expected = mart.build_mart(accepted, read_input(spark, tables_dir, "cardholders")).select(*MART_COLUMNS)
    got = jobs.csv_feed_to_mart(spark, tables_dir).select(*MART_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())) and got.count() > 0
