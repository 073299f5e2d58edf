"""Jobs on what trading added, what positions risk, which trades look wrong, and how trades were amended."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators import history, performance, positions, surveillance
from deskbook.plans.inputs import ledger
from deskbook.session import table_path
from deskbook.sources import read_source, store_for_reuse
from deskbook.streaming.state import Tables


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_for_reuse(positions.clean_trades(ledger(spark, data_dir)), "clean-trades")


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "bar_deliveries")


def pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trader's realised P&L, split into the market's move and the prices of buying and selling."""
    bars = _deliveries(spark, data_dir)
    return performance.pnl_attribution(positions.fifo_round_trips(ledger(spark, data_dir), bars), bars)


def signal_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which signals in traders' notes were followed by a market move in the trade's favour."""
    return performance.signal_track_record(_clean(spark, data_dir), _deliveries(spark, data_dir),
                                           read_source(spark, data_dir, "note_lexicon"))


def desk_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each desk could lose in a day with its positions, and how often the next day was worse."""
    bars = _deliveries(spark, data_dir)
    valued = positions.mark_to_market_pnl(positions.clean_trades(ledger(spark, data_dir)), bars)
    return performance.desk_value_at_risk(valued, bars)


def trade_surveillance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on trades priced outside the day's range and on deals a trader made both ways."""
    return surveillance.trade_surveillance(_clean(spark, data_dir), _deliveries(spark, data_dir))


def trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each trade with the time it was valid; each source folder has a stored history of its own."""
    source = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()
    return history.extend_history(ledger(spark, data_dir), Tables(spark, table_path(spark, f"trade_history/{source}")))
