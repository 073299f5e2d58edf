"""Small tables built by the tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from deskbook import schemas

D = dt.date


def ledger(spark, rows):
    """rows: (trade_id, date, trader, desk, ticker, qty, price, side[, notes])."""
    out = []
    for i, r in enumerate(rows):
        r = list(r) + [None] * (9 - len(r))
        price = None if r[6] is None else Decimal(str(r[6]))
        out.append((r[0], r[1], r[2], r[3], r[4], r[5], price, r[7], r[8],
                    dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i)))
    return spark.createDataFrame(out, schemas.TRADE_LEDGER)


def stock_bars(spark, rows):
    """rows: (date, ticker, open, close)."""
    return spark.createDataFrame(
        [(d, t, _dec(o), _dec(max(o or 0, c or 0)), _dec(min(o or 0, c or 0)), _dec(c), 1000)
         for d, t, o, c in rows], schemas.STOCK_BARS)


def fx_bars(spark, rows):
    """rows: (date, pair, open, close)."""
    return spark.createDataFrame(
        [(d, t, _dec(o), _dec(max(o or 0, c or 0)), _dec(min(o or 0, c or 0)), _dec(c))
         for d, t, o, c in rows], schemas.FX_BARS)


def weights(spark, rows):
    return spark.createDataFrame([(r, d, _dec(w)) for r, d, w in rows], schemas.TARGET_WEIGHTS)


def _dec(x):
    return None if x is None else Decimal(str(x))


WORKED_TRADES = [
    (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "BUY"),
    (2, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 103, "SELL"),
    (3, D(2024, 2, 2), "ana", "Equity Desk", "AAA", 20, 106, "BUY"),
    (4, D(2024, 2, 2), "ana", "Equity Desk", "AAA", 5, 104, "SELL"),
    (5, D(2024, 2, 1), "bo", "FX Desk", "EUR/USD", 1000, 1.10, "BUY"),
    (6, D(2024, 2, 1), "bo", "FX Desk", "EUR/USD", 1000, 1.12, "SELL"),
    (7, D(2024, 2, 2), "bo", "FX Desk", "EUR/USD", 1000, 1.13, "SELL"),
    (8, D(2024, 2, 1), "cy", "Rates Desk", "ZZZ", 1, 50, "BUY"),
]
WORKED_STOCK = [(D(2024, 2, 1), "AAA", 100, 102), (D(2024, 2, 2), "AAA", 105, 104)]
WORKED_FX = [(D(2024, 2, 1), "EUR/USD", 1.11, 1.25), (D(2024, 2, 2), "EUR/USD", 1.25, 1.13)]
DEFAULT_WEIGHTS = [("North America", "Equity Desk", 0.75), ("Europe", "FX Desk", 0.25)]
