"""Totals over matched pairs per trader, winning pairs included, without building a pair.

A pair wins if its sale is dated no earlier than its purchase and priced above
it, which is a comparison in two dimensions. Written in binary, a higher price
first differs from a lower one at a single digit, where it has a 1 and the
other a 0. So trades are listed once per digit of their price, together with
those that share all higher digits; there, every purchase with a 0 is cheaper
than every sale with a 1, and running sums over the days count the pairs.
Only the order of prices matters, so each is replaced by its rank among the
prices that it can meet. Most traders have few trades in a ticker, and so few
digits. The work grows with the trades times these digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskbook.functions import measures as M
from deskbook.operators.desk_daily import PAIR_KEY, pair_totals
from deskbook.operators.staging import EQUITY_DESK, FX_DESK
from deskbook.schemas import MONEY_SUM

#: Units of the fourth decimal place, in which prices are whole numbers.
UNITS = 10_000


def _priced_days(trades: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """Purchases and sales per key, day and price, each split by the sign that they give to a gain.

    A negative quantity or closing rate turns a gain into a loss. A currency
    sale counts once for each closing rate of its day, an equity sale once.
    """
    bought, sold = (F.col("trade_type") == side for side in (M.BUY, M.SELL))
    rates = fx_bars.groupBy(F.lit(FX_DESK).alias("desk"), F.col("currency_pair_name").alias("ticker"),
                            F.col("run_date").alias("trade_date")).agg(
        F.count_if(F.col("close_rate") > 0).alias("plus"), F.count_if(F.col("close_rate") < 0).alias("minus"))
    once = F.when(F.col("desk") == EQUITY_DESK, 1).otherwise(0)
    return (trades.where(F.col("desk").isin(EQUITY_DESK, FX_DESK))
            .dropna(subset=[*PAIR_KEY, "trade_date", "price"])
            .groupBy(*PAIR_KEY, "trade_date", (F.col("price") * UNITS).cast("bigint").alias("units"))
            .agg(F.count_if(bought & (F.col("quantity") > 0)).alias("buys_plus"),
                 F.count_if(bought & (F.col("quantity") < 0)).alias("buys_minus"), F.count_if(sold).alias("sells"))
            .join(rates, ["desk", "ticker", "trade_date"], "left")
            .withColumns({"sells_plus": F.col("sells") * F.coalesce("plus", once),
                          "sells_minus": F.col("sells") * F.coalesce("minus", F.lit(0))})
            .where("buys_plus + buys_minus + sells_plus + sells_minus > 0"))


def list_by_digits(trades: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """The rows of :func:`_priced_days`, once for each digit that ranks among their prices need."""
    span = F.when(F.col("desk") == FX_DESK, F.col("trade_date"))  # currency pairs are made within a day
    met = Window.partitionBy(*PAIR_KEY, "span")
    ranked = (_priced_days(trades, fx_bars).withColumn("span", span)
              .withColumn("place", F.dense_rank().over(met.orderBy("units")) - 1)
              .withColumn("last", F.max("place").over(met)).where("last > 0"))
    return (ranked.withColumn("digit", F.explode(F.sequence(F.lit(1), F.length(F.bin("last")))))
            .withColumns({"higher_digits": F.expr("shiftright(place, digit)"),
                          "one": F.expr("shiftright(place, digit - 1) % 2 = 1")}))


def winning_pairs(trades: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """How many matched pairs made money, per desk and trader; those without any may be missing."""
    sides = ["buys_plus", "buys_minus", "sells_plus", "sells_minus"]
    group = [*PAIR_KEY, "span", "digit", "higher_digits"]
    sums = list_by_digits(trades, fx_bars).groupBy(*group, "trade_date").agg(
        *(F.sum(F.when(F.col("one") == one, F.col(c)).otherwise(0)).alias(f"{c}_{int(one)}")
          for c in sides for one in (False, True)))
    so_far = (Window.partitionBy(*group).orderBy("trade_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # a sale gains on cheaper purchases, or on dearer ones if exactly one sign is negative
    winners = [("sells_plus_1", "buys_plus_0"), ("sells_minus_1", "buys_minus_0"),
               ("sells_plus_0", "buys_minus_1"), ("sells_minus_0", "buys_plus_1")]
    met = sums.withColumns({buys: F.sum(buys).over(so_far) for _, buys in winners})
    return met.groupBy("desk", "trader_name").agg(
        F.sum(sum(F.col(sells) * F.col(buys) for sells, buys in winners)).alias("winning_pairs"))


def round_trip_pnl_by_trader(trades: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """Total USD P&L per desk and trader with each matched pair counted once, and how many pairs made money."""
    totals = pair_totals(trades, fx_bars, "desk", "trader_name")
    return totals.join(winning_pairs(trades, fx_bars), ["desk", "trader_name"], "left").select(
        "desk", "trader_name", F.col("pairs").cast("bigint").alias("pair_count"),
        F.when(F.col("priced_pairs") > 0, F.col("pnl_usd")).cast(MONEY_SUM).alias("total_pnl_usd"),
        F.coalesce("winning_pairs", F.lit(0)).cast("bigint").alias("winning_pairs"))
