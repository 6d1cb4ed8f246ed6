"""Staged-file parsing, contract checks and load-once against a plain-Python sequential load."""

import csv
import decimal
import os
from collections import Counter

import pytest

from walletshare.schema import MART_COLUMNS, SERVING_CONTRACT
from walletshare.sources import loading, staged
from walletshare.sources.tables import read_input

D = decimal.Decimal
TEXT_MAX = {r.name: r.max_chars for r in SERVING_CONTRACT.texts}
DECIMALS = {r.name: (r.precision, r.scale) for r in SERVING_CONTRACT.decimals}


def parse(line):
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
    assert len(fields) == 11
    return [None if f in ("", "NULL") else f for f in fields]


def problem(col, value):
    if value is None:
        return "null"
    if col in TEXT_MAX:
        return "too_long" if len(value) > TEXT_MAX[col] else None
    import re
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value):
        return "not_a_number"
    p, s = DECIMALS[col]
    q = D(value).quantize(D(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)
    return "out_of_range" if abs(q) >= D(10) ** (p - s) else None


def typed(fields):
    out = []
    for col, v in zip(MART_COLUMNS, fields):
        if col in DECIMALS:
            s = DECIMALS[col][1]
            v = D(v).quantize(D(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)
        out.append(v)
    return tuple(out)


def sequential_load(lines):
    copies = {}
    for r in lines:
        copies.setdefault((r.file_name, r.staged_at), []).append(r)
    ledger, table, history = set(), [], {}
    for key in sorted(copies, key=lambda k: (k[1], k[0])):
        data = [r.line for r in copies[key] if r.line_no > 1]
        parsed = [parse(x) for x in data]
        bag = (key[0], tuple(sorted(Counter(data).items())))
        bad = any(problem(c, v) for f in parsed for c, v in zip(MART_COLUMNS, f))
        if bad:
            history[key] = ("LOAD_FAILED", len(data), 0)
        elif bag in ledger:
            history[key] = ("SKIPPED", 0, 0)
        else:
            ledger.add(bag)
            table.extend(typed(f) for f in parsed)
            history[key] = ("LOADED", len(data), len(data))
    return table, history


def _norm(row):
    return tuple(x.normalize() if isinstance(x, D) else x for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
def test_load_matches_sequential_reference(spark, folder, tmp_path):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_input(spark, tables_dir, "staged_exports")
    rows = lines.collect()
    want_table, want_history = sequential_load(rows)
    store = loading.ServingStore(str(tmp_path / "serving"))
    loading.load_once(spark, lines, store)
    got = sorted(_norm(r) for r in loading.serving_table(spark, store).collect())
    assert got == sorted(_norm(r) for r in want_table)
    hist = {(r.file_name, r.staged_at): (r.status, r.rows_parsed, r.rows_loaded)
            for r in loading.load_history(spark, store).collect()}
    assert hist == want_history
    loading.load_once(spark, lines, store)
    assert loading.serving_table(spark, store).count() == len(want_table)


def test_contract_violations_match_reference(spark, tables_dir):
    lines = read_input(spark, tables_dir, "staged_exports")
    want = set()
    for r in lines.filter("line_no > 1").collect():
        for col, v in zip(MART_COLUMNS, parse(r.line)):
            p = problem(col, v)
            if p:
                want.add((r.file_name, r.staged_at, r.line_no, col, v, p))
    got = {tuple(r) for r in staged.serving_contract_violations(staged.parse_staged_exports(lines)).collect()}
    assert got == want


def test_parsing_quotes_nulls_and_spaces(spark):
    header = ",".join(MART_COLUMNS)
    # Made-up staged lines: a quoted city with a comma and doubled quotes, spaces kept, NULL and empty.
    data = [
        ("f.csv", 1, header),
        ("f.csv", 2, 'CUST1," Port, ""Old"" Town ",Gold,NULL,2025-01,Fuel,3,10.50,20.00,0.525000,1'),
        ("f.csv", 3, 'CUST2,"",Gold, 18-25 ,2025-01,Fuel,3,10.50,20.00,0.525000,1'),
    ]
    df = spark.createDataFrame([(f, None, n, l) for f, n, l in data], "file_name string, staged_at timestamp, line_no bigint, line string")
    out = {r.line_no: r for r in staged.parse_staged_exports(df).collect()}
    assert out[2].city == ' Port, "Old" Town ' and out[2].age_band is None
    assert out[3].city is None and out[3].age_band == " 18-25 "


def test_wrong_field_count_is_an_error(spark):
    df = spark.createDataFrame([("f.csv", None, 2, "a,b,c")], "file_name string, staged_at timestamp, line_no bigint, line string")
    with pytest.raises(Exception, match="fields"):
        staged.parse_staged_exports(df).collect()


def test_interrupted_load_is_invisible_then_completed(spark, tables_dir, tmp_path):
    lines = read_input(spark, tables_dir, "staged_exports")
    store = loading.ServingStore(str(tmp_path / "serving"))
    stopped = loading.start_load(spark, lines, store)
    loading.write_rows(spark, lines, store, stopped)
    assert loading.serving_table(spark, store).count() == 0
    loading.load_once(spark, lines, store)
    once = loading.ServingStore(str(tmp_path / "once"))
    loading.load_once(spark, lines, once)
    a = sorted(map(tuple, loading.serving_table(spark, store).collect()))
    b = sorted(map(tuple, loading.serving_table(spark, once).collect()))
    assert a == b and len(a) > 0


def test_first_load_that_stopped_while_writing_leaves_an_empty_table(spark, tables_dir, tmp_path):
    store = loading.ServingStore(str(tmp_path / "serving"))
    os.makedirs(f"{store.rows}/_temporary")
    assert loading.serving_table(spark, store).count() == 0
    checks = {r.check: (r.observed, r.expected, r.passed) for r in loading.serving_table_checks(spark, store, expected_rows=7).collect()}
    assert checks == {"row_count": (0, 7, False), "groups_not_n": (0, 0, True)}
    loading.load_once(spark, read_input(spark, tables_dir, "staged_exports"), store)
    checks = {r.check: r for r in loading.serving_table_checks(spark, store, n=5).collect()}
    assert checks["row_count"].passed and not checks["groups_not_n"].passed


def test_changed_file_loads_again_and_reordered_does_not(spark, tmp_path):
    header = ",".join(MART_COLUMNS)
    a = "CUST1,Springfield,Gold,26-35,2025-01,Fuel,3,10.50,20.00,0.525000,1"
    b = "CUST1,Springfield,Gold,26-35,2025-01,Dining,2,9.50,20.00,0.475000,0"
    b2 = "CUST1,Springfield,Gold,26-35,2025-01,Dining,2,9.50,20.00,0.475001,0"
    import datetime as dt

    t = [dt.datetime(2025, 7, d) for d in (1, 2, 3, 4)]
    # Made-up staged copies: original, reordered, changed, and changed with an overlong city.
    rows = [("f.csv", t[0], 1, header), ("f.csv", t[0], 2, a), ("f.csv", t[0], 3, b),
            ("f.csv", t[1], 1, header), ("f.csv", t[1], 2, b), ("f.csv", t[1], 3, a),
            ("f.csv", t[2], 1, header), ("f.csv", t[2], 2, a), ("f.csv", t[2], 3, b2),
            ("f.csv", t[3], 1, header), ("f.csv", t[3], 2, a.replace("Springfield", "S" * 40))]
    df = spark.createDataFrame(rows, "file_name string, staged_at timestamp, line_no bigint, line string")
    store = loading.ServingStore(str(tmp_path / "s"))
    loading.load_once(spark, df, store)
    hist = [r.status for r in loading.load_history(spark, store).orderBy("staged_at").collect()]
    assert hist == ["LOADED", "SKIPPED", "LOADED", "LOAD_FAILED"]
    assert loading.serving_table(spark, store).count() == 4
