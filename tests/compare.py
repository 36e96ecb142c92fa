"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("stock_raw", "stock_loaded", "stock_measures", "stock_csv_lines", "stock_wide_csv_lines", "stock_status_exports")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:  # pandas gives DuckDB's dates as timestamps
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    out = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, ref: pd.DataFrame, ordered_by: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    assert len(got) == len(ref), (len(got), len(ref))
    assert rows(got) == rows(ref)
    if ordered_by:
        keys = [tuple(_norm(v) for v in r) for r in got[ordered_by].itertuples(index=False, name=None)]
        assert keys == [tuple(_norm(v) for v in r) for r in ref[ordered_by].itertuples(index=False, name=None)]
