"""CSV files that also hold stock figures: column types, and the whole refresh, against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter

import duckdb
import pytest

from testdata import data_root
from knn_brute import brute_knn
from larder import queries
from larder.plans.audits import column_type_audit
from larder.schema import DATE_COLUMNS, FIGURE_COLUMNS, INVENTORY_COLUMNS, MAX_LENGTHS, STOCK_COLUMNS, canonical_name
from larder.sources import csv_text
from larder.sources.csv_text import MISSING_TOKENS

COLUMNS = (*INVENTORY_COLUMNS, *STOCK_COLUMNS)
NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
DATES = (
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
)


def to_date(text: str | None) -> dt.datetime | None:
    for shape, layout in DATES:
        if text is not None and re.fullmatch(shape, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, layout)
            except ValueError:
                return None
    return None


def records(data_dir: str) -> list[dict]:
    """The well-formed records in file order."""
    lines = duckdb.sql(f"select file_name, line_no, line from '{data_dir}/stock_wide_csv_lines.parquet' order by all").fetchall()
    headers, found = {}, []
    for file, _, line in lines:
        if file not in headers:
            headers[file] = [canonical_name(n) for n in next(csv.reader([line.removeprefix("\ufeff")]))]
            continue
        fields = next(csv.reader([line]), [])
        if line.strip(" ") and len(fields) == len(COLUMNS):
            found.append({c: None if v in MISSING_TOKENS else v for c, v in zip(headers[file], fields, strict=True)})
    return found


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_column_types(spark, data_dir):
    want = []
    for c in COLUMNS:
        values = [r[c] for r in records(data_dir) if r[c] is not None]
        numbers = sum(bool(NUMBER.fullmatch(v)) for v in values)
        dates = sum(to_date(v) is not None for v in values)
        want.append((c, len(values), numbers, dates, "number" if numbers == len(values) else "text"))
    assert sorted(map(tuple, queries.column_type_audit(spark, data_dir).collect())) == sorted(want)


def test_what_counts_as_a_number(spark):
    numbers = ["1", "-1.", "+.5", " 2e3 ", "\t7", "1E-2"]
    others = ["", ".", "$4.50", "1,200", "1 2", "e5", "0x1", "١", "NaN", "1d", "1\n2"]
    rows = spark.createDataFrame([(v, None) for v in [*numbers, *others]], "a string, b string")
    found = {r.column_name: r for r in column_type_audit(rows, ["a", "b"]).collect()}
    assert (found["a"].numbers, found["a"].inferred_type) == (len(numbers), "text")
    assert tuple(found["b"]) == ("b", 0, 0, 0, "number")


def test_headers_tell_the_columns(spark):
    lines = [("a", 1, "\ufeffStatus,Product_ID,Note"), ("a", 2, "x,1,n"), ("b", 1, "note,PRODUCT_ID,Status_"), ("c", 1, "Status")]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert csv_text.header_columns(table) == ("status", "product_id", "note")
    assert csv_text.header_columns(table.where("false")) == INVENTORY_COLUMNS


def plain_refresh(data_dir: str) -> Counter:
    rows = [r | {"n": k} for k, r in enumerate(records(data_dir))]
    for r in rows:
        for c in FIGURE_COLUMNS:
            r[c] = float(r[c]) if r[c] is not None and NUMBER.fullmatch(r[c]) else None
    gaps = {c: sum(r[c] is None for r in rows) for c in COLUMNS}
    few = [c for c in COLUMNS if 0 < 100 * gaps[c] < 5 * len(rows)]
    many = [c for c in COLUMNS if 100 * gaps[c] > 5 * len(rows)]
    rows = [r for r in rows if all(r[c] is not None for c in few)]
    fills = brute_knn(rows, [c for c in many if c in FIGURE_COLUMNS], "n")
    for c in set(many) - set(FIGURE_COLUMNS):
        times = Counter(r[c] for r in rows if r[c] is not None)
        common = min(times, key=lambda v: (-times[v], v))
        fills |= {(r["n"], c): common for r in rows if r[c] is None}
    for (n, c), value in fills.items():
        next(r for r in rows if r["n"] == n)[c] = value
    distinct = dict.fromkeys(tuple(r[c] if not isinstance(r[c], float) else round(r[c], 6) for c in COLUMNS) for r in rows)
    loaded = Counter()
    for values in distinct:
        row = dict(zip(COLUMNS, values, strict=True))
        row |= {c: to_date(row[c]) for c in DATE_COLUMNS}
        fits = all(row[c] is not None and len(str(row[c]).rstrip(" ")) <= MAX_LENGTHS.get(c, 99) for c in INVENTORY_COLUMNS)
        loaded[tuple(row.values())] += fits
    return +loaded


def test_full_refresh(spark, data_dir):
    found = queries.full_csv_refresh(spark, data_dir)
    assert found.columns == list(COLUMNS)
    rows = Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in found.collect())
    assert rows == plain_refresh(data_dir)
