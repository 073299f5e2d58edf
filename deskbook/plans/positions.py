"""Jobs over clean trades, round trips and positions, and on what late or restated data change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.operators import desk_daily, positions
from deskbook.operators.staging import stage_fx_bars, stage_stock_bars, stage_trades
from deskbook.plans.inputs import ledger
from deskbook.session import table_path
from deskbook.sources import read_source, store_for_reuse, write_table


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "bar_deliveries")


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per trade; good trades are stored as ``clean_trades``, bad ones as ``rejected_trades``."""
    rows = store_for_reuse(positions.clean_trades(ledger(spark, data_dir)), "clean-trades")
    good = F.size("failed_columns") == 0
    return write_table(rows.where(good), table_path(spark, "clean_trades")).unionByName(
        write_table(rows.where(~good), table_path(spark, "rejected_trades")))


def fifo_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised P&L with each sale closing the oldest open lots once."""
    return positions.fifo_round_trips(ledger(spark, data_dir), _deliveries(spark, data_dir))


def pnl_by_trade_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised P&L by the kind of decision that the buyer's note expresses."""
    return positions.pnl_by_trade_driver(ledger(spark, data_dir), _deliveries(spark, data_dir),
                                         read_source(spark, data_dir, "note_lexicon"))


def mark_to_market_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and their P&L at each day's close, open positions included."""
    return positions.mark_to_market_pnl(positions.clean_trades(ledger(spark, data_dir)), _deliveries(spark, data_dir))


def late_booking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD P&L per desk and day that was still unknown at the day's end."""
    return desk_daily.late_booking_impact(ledger(spark, data_dir), stage_fx_bars(read_source(spark, data_dir, "fx_bars")))


def staged_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered bars as the staged stock and currency bars."""
    stock, fx = (deliveries.where(F.col("market") == market).withColumnRenamed("instrument", name)
                 for market, name in (("stock", "ticker"), ("fx", "currency_pair_name")))
    return stage_stock_bars(stock), stage_fx_bars(fx)


def restated_bar_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much USD P&L changes when only the last delivered bar of each day and instrument counts."""
    deliveries = _deliveries(spark, data_dir)
    return desk_daily.restated_bar_impact(stage_trades(ledger(spark, data_dir)), staged_deliveries(deliveries),
                                          staged_deliveries(positions.latest_bars(deliveries)))
