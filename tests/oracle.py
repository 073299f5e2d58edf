"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["trade_ledger", "stock_bars", "fx_bars", "bar_deliveries", "target_weights", "note_labels", "note_lexicon"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(sorted(v, key=repr))
    return v


def _sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def assert_same_bag(spark_rows, sql_rows):
    """Equal as bags of rows; floats within 1e-9, decimals compared by value."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def assert_matches_sql(df, data_dir: str, sql: str):
    assert_same_bag(rows_of(df), duck(data_dir).execute(sql).fetchall())
