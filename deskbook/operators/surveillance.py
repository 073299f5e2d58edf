"""Alerts on trades that compliance should look at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.functions import measures as M
from deskbook.operators.performance import desk_bars, good_trades

_SHOWN = ["trade_id", "trade_date", "trader_name", "desk", "ticker", "trade_type", "quantity", "price"]


def off_market_trades(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Trades priced above the high or below the low of their day, with the bound they passed.

    A missing bar or bound is never passed.
    """
    bars = desk_bars(deliveries).select("desk", "ticker", F.col("run_date").alias("trade_date"), "high", "low")
    passed = F.when(F.col("price") > F.col("high"), F.col("high")).when(F.col("price") < F.col("low"), F.col("low"))
    return (good_trades(clean).select(_SHOWN).join(bars, ["desk", "ticker", "trade_date"])
            .select(*_SHOWN, passed.alias("passed_price")).where("passed_price IS NOT NULL"))


def wash_trades(clean: DataFrame) -> DataFrame:
    """Trades that their trader also made the other way round, on one day at one price, with the first such trade.

    Each side's smallest id is found by grouping, so no two trades are paired.
    """
    deal = ["desk", "trader_name", "ticker", "trade_date", "quantity", "price"]
    trades = good_trades(clean).select(_SHOWN)
    firsts = trades.groupBy(*deal).agg(
        F.min(F.when(F.col("trade_type") == M.BUY, F.col("trade_id"))).alias("buy"),
        F.min(F.when(F.col("trade_type") == M.SELL, F.col("trade_id"))).alias("sell")).where("buy IS NOT NULL AND sell IS NOT NULL")
    other = F.when(F.col("trade_type") == M.BUY, F.col("sell")).otherwise(F.col("buy"))
    return trades.join(firsts, deal).select(*_SHOWN, other.alias("counterpart_id"))


def trade_surveillance(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per trade and alert, ``off_market`` or ``wash_trade``."""
    alerts = off_market_trades(clean, deliveries).withColumn("alert", F.lit("off_market")).unionByName(
        wash_trades(clean).withColumn("alert", F.lit("wash_trade")), allowMissingColumns=True)
    return alerts.select("trade_id", "alert", *_SHOWN[1:], "passed_price", "counterpart_id")
