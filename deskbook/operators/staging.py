"""Staging: the typed relations every later model reads.

Staging renames and applies the date floor; it deliberately does not clean.
Repeated rows, amendments, case variants and NULLs all flow on, so that the
data-quality jobs can report them and the books show their effect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.schemas import TRADE_COLUMNS

BAR_FLOOR = dt.date(2024, 1, 1)
EQUITY_DESK = "Equity Desk"
FX_DESK = "FX Desk"


def stage_trades(ledger: DataFrame) -> DataFrame:
    """The nine trade columns, unchanged (``booked_at`` is not carried)."""
    return ledger.select(*TRADE_COLUMNS)


def stage_stock_bars(bars: DataFrame, since: dt.date = BAR_FLOOR) -> DataFrame:
    """Equity bars from ``since`` on, prices renamed to ``*_price``, volume kept."""
    return (bars.where(F.col("run_date") >= F.lit(since))
            .select("run_date", "ticker",
                    F.col("open").alias("open_price"), F.col("high").alias("high_price"),
                    F.col("low").alias("low_price"), F.col("close").alias("close_price"),
                    "volume"))


def stage_fx_bars(bars: DataFrame, since: dt.date = BAR_FLOOR) -> DataFrame:
    """Currency bars from ``since`` on, rates renamed to ``*_rate``; there is no volume."""
    return (bars.where(F.col("run_date") >= F.lit(since))
            .select("run_date", "currency_pair_name",
                    F.col("open").alias("open_rate"), F.col("high").alias("high_rate"),
                    F.col("low").alias("low_rate"), F.col("close").alias("close_rate")))


def stage_weights(weights: DataFrame) -> DataFrame:
    """Target allocation per region and desk, unchanged."""
    return weights.select("region", "desk", "target_allocation")


def desk_trades(trades: DataFrame, desk: str) -> DataFrame:
    """Rows booked on exactly ``desk`` (no trimming or case folding)."""
    return trades.where(F.col("desk") == desk)


def preview(df: DataFrame, limit: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``limit`` rows; with ``order_by`` a repeatable top-k (no full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(limit)


def standard_bars(stock_bars: DataFrame | None, fx_bars: DataFrame | None) -> DataFrame:
    """Staged stock and FX bars in one shape: (desk, instrument, run_date, open, close).

    ``desk`` names the book the bars price, so one join grades both books.
    """
    parts = []
    if stock_bars is not None:
        parts.append(stock_bars.select(
            F.lit(EQUITY_DESK).alias("bar_desk"), F.col("ticker").alias("instrument"),
            "run_date", F.col("open_price").alias("bar_open"),
            F.col("close_price").alias("bar_close")))
    if fx_bars is not None:
        parts.append(fx_bars.select(
            F.lit(FX_DESK).alias("bar_desk"), F.col("currency_pair_name").alias("instrument"),
            "run_date", F.col("open_rate").alias("bar_open"),
            F.col("close_rate").alias("bar_close")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
