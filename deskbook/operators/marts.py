"""Marts and reports over the P&L book, grades and enriched notes.

Means are computed as an exact decimal sum divided by a count, then carried
as doubles; sums of money stay decimal. Running totals use windows instead of
self-joins, so a daily total is computed once and read in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskbook.functions import measures as M
from deskbook.operators.book import EQUITY_RULE, FX_RULE, BookRule
from deskbook.operators.staging import desk_trades
from deskbook.schemas import PNL_BY_DESK_COLUMNS, PNL_VS_TARGET_COLUMNS


def mean(col: Column) -> Column:
    """Mean of the non-NULL values as a double (NULL when none): exact sum over count."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def _count_label(label: str) -> Column:
    return F.count_if(F.col("price_performance") == label).cast("bigint")


def daily_desk_metrics(legs: DataFrame) -> DataFrame:
    """One row per desk, ticker and sell date with sums, means and grade counts.

    ``trade_date`` is the leg's sell date; ``total_trades`` counts distinct buy
    ids while the grade counts count leg rows; means are over the legs' already
    rounded percentages (buy legs carry their own day's values).
    """
    return (legs.where(F.col("buy_trade_id").isNotNull())
            .groupBy("desk", "ticker", F.col("sell_date").alias("trade_date"),
                     M.region_of(F.col("ticker")).alias("region"))
            .agg(F.count_distinct("buy_trade_id").alias("total_trades"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("pnl_usd").alias("total_pnl_usd"),
                 mean(F.col("quantity")).alias("avg_trade_size"),
                 mean(F.col("pnl_usd")).alias("avg_pnl_usd"),
                 mean(F.col("vs_open_performance_pct")).alias("avg_vs_open_performance_pct"),
                 mean(F.col("vs_close_performance_pct")).alias("avg_vs_close_performance_pct"),
                 mean(F.col("market_daily_performance_pct")).alias("avg_market_performance_pct"),
                 mean(F.col("relative_performance_pct")).alias("avg_relative_performance_pct"),
                 _count_label(M.BEST_PRICE).alias("best_price_trades"),
                 _count_label(M.WORST_PRICE).alias("worst_price_trades"),
                 _count_label(M.MIDDLE_PRICE).alias("middle_price_trades")))


def cumulative_pnl(daily: DataFrame) -> DataFrame:
    """Running USD P&L per desk and ticker by date (dates are unique per desk and ticker)."""
    w = (Window.partitionBy("desk", "ticker").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_pnl_usd", F.sum("total_pnl_usd").over(w))


def pnl_by_desk(legs: DataFrame) -> DataFrame:
    """Daily and cumulative USD P&L and execution quality per desk, ticker and sell date."""
    return cumulative_pnl(daily_desk_metrics(legs)).select(*PNL_BY_DESK_COLUMNS)


def portfolio_rollup(desk_daily: DataFrame) -> DataFrame:
    """By date, desk and region: P&L sum, unweighted means of the means, summed counts."""
    return (desk_daily.groupBy("trade_date", "desk", "region")
            .agg(F.sum("total_pnl_usd").alias("portfolio_value_usd"),
                 F.avg("avg_vs_open_performance_pct").alias("portfolio_vs_open_performance"),
                 F.avg("avg_vs_close_performance_pct").alias("portfolio_vs_close_performance"),
                 F.avg("avg_market_performance_pct").alias("portfolio_market_performance"),
                 F.avg("avg_relative_performance_pct").alias("portfolio_relative_performance"),
                 F.sum("best_price_trades").cast("bigint").alias("total_best_price_trades"),
                 F.sum("worst_price_trades").cast("bigint").alias("total_worst_price_trades"),
                 F.sum("middle_price_trades").cast("bigint").alias("total_middle_price_trades")))


def attach_group_total(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Each row with the total of ``value`` over its group, as a window (no self-join)."""
    return df.withColumn(name, F.sum(value).over(Window.partitionBy(*keys)))


def attach_targets(portfolio: DataFrame, weights: DataFrame) -> DataFrame:
    """Inner join on desk and region (exact text; NULL never matches; repeats repeat).

    The weights are a dimension: Spark broadcasts them when their size
    estimate is under the broadcast threshold and shuffles otherwise.
    """
    w = weights.select(F.col("region").alias("_w_region"), F.col("desk").alias("_w_desk"),
                       "target_allocation")
    return portfolio.join(w, (F.col("desk") == F.col("_w_desk"))
                          & (F.col("region") == F.col("_w_region")))


def pnl_vs_target(desk_daily: DataFrame, weights: DataFrame) -> DataFrame:
    """Each desk and region's share of the day's USD P&L against its target allocation.

    The day's total is taken before the weights join, so groups without a
    target vanish but stay in the denominator. The share can be negative or
    above 1; a zero total gives a NULL share and 'On Target'.
    """
    pv = attach_group_total(portfolio_rollup(desk_daily), ["trade_date"],
                            "portfolio_value_usd", "total_portfolio_value_usd")
    j = attach_targets(pv, weights)
    share = M.allocation_share(F.col("portfolio_value_usd"), F.col("total_portfolio_value_usd"))
    return (j.withColumn("actual_allocation", share)
            .withColumn("allocation_variance",
                        F.col("actual_allocation") - F.col("target_allocation").cast("double"))
            .withColumn("allocation_status",
                        M.allocation_status(F.col("portfolio_value_usd"),
                                            F.col("total_portfolio_value_usd"),
                                            F.col("target_allocation")))
            .select(*PNL_VS_TARGET_COLUMNS))


# --------------------------------------------------------------------------- drivers

def trader_drivers(enriched: DataFrame, driver_col: str = "trade_driver",
                   signal_col: str = "top_signal") -> DataFrame:
    """Each trader's mix of drivers: trades per driver, distinct signals and share.

    Rows without a driver leave the mart and its denominator; a NULL trader is
    dropped. ``signals_used`` is sorted; rows are ordered by trader, then
    trade count descending, then driver.
    """
    stats = (enriched.where(F.col(driver_col).isNotNull() & F.col("trader_name").isNotNull())
             .groupBy("trader_name", F.col(driver_col).alias("trade_driver"))
             .agg(F.count(F.lit(1)).alias("total_trades"),
                  F.array_sort(F.collect_set(signal_col)).alias("signals_used")))
    stats = attach_group_total(stats, ["trader_name"], "total_trades", "_trader_total")
    return (stats.withColumn("driver_percentage",
                             M.driver_share(F.col("total_trades"), F.col("_trader_total")))
            .select("trader_name", "trade_driver", "total_trades", "signals_used",
                    "driver_percentage")
            .orderBy("trader_name", F.desc("total_trades"), "trade_driver"))


# --------------------------------------------------------------------------- reports

def trader_execution_scorecard(grades: DataFrame) -> DataFrame:
    """Per desk and trader: graded trades, grade counts and mean gaps (NULL trader is a group)."""
    return (grades.groupBy("desk", "trader_name")
            .agg(F.count(F.lit(1)).alias("graded_trades"),
                 _count_label(M.BEST_PRICE).alias("best_price_trades"),
                 _count_label(M.WORST_PRICE).alias("worst_price_trades"),
                 _count_label(M.MIDDLE_PRICE).alias("middle_price_trades"),
                 mean(F.col("vs_open_performance_pct")).alias("avg_vs_open_performance_pct"),
                 mean(F.col("relative_performance_pct")).alias("avg_relative_performance_pct")))


def _book_fanout(trades: DataFrame, rule: BookRule) -> DataFrame:
    """Buys, sells and pair count per trader and ticker of one book, without building pairs.

    Per (trader, ticker, date) the buys and sells are counted; an equity sell
    pairs with every buy dated up to its day, so pairs = sum over days of
    sells(day) * buys(up to day), a running sum. Same-day books multiply the
    day's counts. Rows with a NULL date count as rows but pair with nothing.
    """
    book = (desk_trades(trades, rule.desk)
            .where(F.col("trader_name").isNotNull() & F.col("ticker").isNotNull()
                   & F.col("trade_type").isin(M.BUY, M.SELL)))
    daily = (book.groupBy("desk", "trader_name", "ticker", "trade_date")
             .agg(F.count_if(F.col("trade_type") == M.BUY).cast("bigint").alias("b"),
                  F.count_if(F.col("trade_type") == M.SELL).cast("bigint").alias("s")))
    if rule.same_day:
        pairs_today = F.col("b") * F.col("s")
    else:
        w = (Window.partitionBy("desk", "trader_name", "ticker").orderBy("trade_date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        dated_buys = F.when(F.col("trade_date").isNotNull(), F.col("b")).otherwise(F.lit(0))
        pairs_today = F.col("s") * F.sum(dated_buys).over(w)
    daily = daily.withColumn("p", F.when(F.col("trade_date").isNotNull(), pairs_today)
                             .otherwise(F.lit(0)))
    return (daily.groupBy("desk", "trader_name", "ticker")
            .agg(F.sum("b").cast("bigint").alias("buy_rows"),
                 F.sum("s").cast("bigint").alias("sell_rows"),
                 F.sum("p").cast("bigint").alias("pair_count")))


def pair_fanout_by_key(trades: DataFrame) -> DataFrame:
    """Buys, sells and resulting pairs per desk, trader and ticker, before any bar join."""
    return _book_fanout(trades, EQUITY_RULE).unionByName(_book_fanout(trades, FX_RULE))
