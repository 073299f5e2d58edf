"""Reading a data folder into the staged relations the models use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators import staging
from deskbook.sources import read_source


@dataclass
class Staged:
    """The four staged relations (computed lazily from the source tables)."""

    trades: DataFrame
    stock_bars: DataFrame
    fx_bars: DataFrame
    weights: DataFrame


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "trade_ledger")


def staged(spark: SparkSession, data_dir: str) -> Staged:
    return Staged(
        trades=staging.stage_trades(ledger(spark, data_dir)),
        stock_bars=staging.stage_stock_bars(read_source(spark, data_dir, "stock_bars")),
        fx_bars=staging.stage_fx_bars(read_source(spark, data_dir, "fx_bars")),
        weights=staging.stage_weights(read_source(spark, data_dir, "target_weights")),
    )
