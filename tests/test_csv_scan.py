"""CSV records match Python's own CSV reader, line by line."""

from __future__ import annotations

import csv
import os

import pytest

from testdata import data_root
from larder import queries
from larder.schema import INVENTORY_COLUMNS, canonical_name
from larder.sources.csv_text import MISSING_TOKENS, malformed_lines, parse_lines


def _expected(lines: list[tuple[str, int, str]]):
    by_file: dict[str, list[tuple[int, str]]] = {}
    for f, n, text in lines:
        by_file.setdefault(f, []).append((n, text))
    good, bad = [], 0
    for f, rows in by_file.items():
        rows.sort()
        header = [canonical_name(h) for h in next(csv.reader([rows[0][1].lstrip("\ufeff")]))]
        for n, text in rows[1:]:
            if not text.strip():
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header) or len(fields) != len(INVENTORY_COLUMNS):
                bad += 1
                continue
            values = dict(zip(header, [None if v in MISSING_TOKENS else v for v in fields]))
            good.append((f, n, *[values.get(c) for c in INVENTORY_COLUMNS]))
    return sorted(good, key=repr), bad


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_scan_matches_python_reader(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    lines = spark.read.parquet(os.path.join(data_dir, "stock_csv_lines.parquet"))
    want, bad = _expected([(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()])
    got = queries.csv_scan(spark, data_dir)
    assert got.columns == ["file_name", "line_no", *INVENTORY_COLUMNS]
    assert sorted([tuple(r) for r in got.collect()], key=repr) == want
    assert malformed_lines(lines).count() == bad


def test_quoting_tokens_and_headers(spark):
    # Made-up lines for the test: a byte-order mark, other header spellings
    # and column order, quoting, tokens, blank and short lines.
    header = "\ufeffProduct_Name,Category,Supplier_Name,warehouse_locations,Status,Product_ID,Supplier_ID,Expiration_Date,Date_Received,Last_Order_Date"
    lines = [
        ("a.csv", 1, header),
        ("a.csv", 2, '"x ""y"", z",NA,, ,N/A,P1,S1,1/3/2024,1/1/2024,1/2/2024'),
        ("a.csv", 3, ""),
        ("a.csv", 4, "only,nine,fields,here,a,b,c,d,e"),
        ("a.csv", 5, '"NA",null,None,NaN,#N/A N/A,P2,S2,x,y,"a,b"'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r["line_no"]: r.asDict() for r in parse_lines(df).collect()}
    assert sorted(got) == [2, 5]
    assert got[2]["product_name"] == 'x "y", z'
    assert got[2]["category"] is None and got[2]["supplier_name"] is None
    assert got[2]["warehouse_location"] == " "
    assert got[2]["status"] is None
    assert got[2]["expiration_date"] == "1/3/2024" and got[2]["date_received"] == "1/1/2024"
    assert got[5]["product_name"] is None and got[5]["last_order_date"] == "a,b"
    assert [tuple(r) for r in malformed_lines(df).collect()] == [lines[3]]


def test_csv_files_read_from_disk_match_lines(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(os.path.join(data_dir, "stock_csv_lines.parquet"))
    rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    for name in sorted({f for f, _, _ in rows}):
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="\n") as out:
            out.write("\n".join(text for f, _, text in rows if f == name) + "\n")
    from larder.sources.csv_text import lines_from_files

    from_files = parse_lines(lines_from_files(spark, scratch))
    want = queries.csv_scan(spark, data_dir).drop("line_no")
    got = from_files.drop("line_no")
    got_rows = sorted((tuple(r[1:]) + (os.path.basename(r[0]),) for r in got.collect()), key=repr)
    want_rows = sorted((tuple(r[1:]) + (r[0],) for r in want.collect()), key=repr)
    assert got_rows == want_rows
