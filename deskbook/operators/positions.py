"""Clean trades, first-in-first-out round trips, and positions valued at the day's close.

The P&L book pairs every buy with every later sell. The jobs here use each
traded unit once instead: a round trip closes the oldest open lots, and a
position is what remains of all trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskbook.functions import measures as M
from deskbook.operators import text
from deskbook.operators.staging import BAR_FLOOR, EQUITY_DESK, FX_DESK
from deskbook.schemas import MONEY_SUM, PNL, PNL_USD, TRADE_COLUMNS
from deskbook.sources import store_for_reuse

#: Columns whose values are spelled alike, ignoring case.
SPELLED = ["trader_name", "desk", "ticker"]
BOOK_KEY = ["desk", "trader_name", "ticker"]


def latest_bookings(ledger: DataFrame) -> DataFrame:
    """One row per trade_id: the booking with the latest ``booked_at``."""
    rest = F.struct(*(c for c in ledger.columns if c != "trade_id"))
    return ledger.groupBy("trade_id").agg(F.max_by(rest, "booked_at").alias("row")).select("trade_id", "row.*")


def latest_bars(deliveries: DataFrame) -> DataFrame:
    """One row per market, day and instrument: the bar delivered last."""
    key = ["market", "run_date", "instrument"]
    rest = F.struct("delivery_id", *(c for c in deliveries.columns if c not in [*key, "delivery_id"]))
    return deliveries.groupBy(*key).agg(F.max_by(rest, "delivery_id").alias("row")).select(*key, "row.*")


# --------------------------------------------------------------------------- clean trades

def _trimmed(column: str) -> Column:
    bare = F.regexp_replace(column, r"(?U)^\s+|\s+$", "")
    return F.when(bare != "", bare)


def _spellings(ledger: DataFrame, column: str) -> DataFrame:
    """The most frequent spelling of each value that is equal in lower case; on a tie the smallest."""
    counts = ledger.groupBy(_trimmed(column).alias("value")).count().where("value IS NOT NULL")
    return counts.groupBy(F.lower("value").alias(f"{column}_key")).agg(
        F.min(F.struct(-F.col("count"), F.col("value")))["value"].alias(f"{column}_spelling"))


def clean_trades(ledger: DataFrame) -> DataFrame:
    """The latest booking of every trade in uniform spelling, with the names of the columns at fault.

    ``failed_columns`` is empty for a good trade. A column fails if it is NULL
    (notes may be), if it is a quantity or price not above 0, or a side that is
    neither BUY nor SELL.
    """
    out = latest_bookings(ledger).withColumns({c: _trimmed(c) for c in [*SPELLED, "trade_type"]})
    for column in SPELLED:
        out = out.join(_spellings(ledger, column), F.lower(column) == F.col(f"{column}_key"), "left").withColumn(
            column, F.col(f"{column}_spelling"))
    out = out.withColumn("trade_type", F.upper("trade_type"))
    right = {c: F.col(c).isNotNull() for c in TRADE_COLUMNS if c != "notes"}
    right |= {"quantity": F.col("quantity") > 0, "price": F.col("price") > 0,
              "trade_type": F.col("trade_type").isin(M.BUY, M.SELL)}
    failed = F.array_compact(F.array(*(F.when(~F.coalesce(right[c], F.lit(False)), F.lit(c)) for c in sorted(right))))
    return out.select(*TRADE_COLUMNS, failed.alias("failed_columns"))


# --------------------------------------------------------------------------- round trips

def _meetings(lots: DataFrame, closings: DataFrame, key: list[str], lowest: Column) -> DataFrame:
    """Where the ranges of ``lots`` and ``closings`` overlap, in one sorted pass per key.

    Both sides cover one line without gaps from ``lowest`` on, and each row
    holds the upper end of its range in ``high``. Between two neighbouring ends
    lies a piece of one lot and one closing: the last ones seen from above.
    """
    down = Window.partitionBy(*key).orderBy(F.desc("high"))
    seen = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lots.unionByName(closings, allowMissingColumns=True)
            .select(*key, "high", F.coalesce(F.lead("high").over(down), lowest).alias("low"),
                    *(F.last(c, ignorenulls=True).over(seen).alias(c) for c in ("lot", "closing")))
            .where("high > low AND lot IS NOT NULL AND closing IS NOT NULL"))


def _day_meetings(trades: DataFrame) -> DataFrame:
    """Which buy days' lots each sell day closes, as ranges of the running quantity.

    Sells beyond the open lots close nothing. The quantity closed so far is
    therefore the quantity sold so far, less the largest excess there has been
    of sales over purchases.
    """
    def traded(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("trade_type") == side, F.col("quantity").cast("bigint"))), F.lit(0))

    lapse = F.when(F.col("desk") == FX_DESK, F.col("trade_date"))  # currency lots end with their day
    by_day = Window.partitionBy(*BOOK_KEY, "lapse").orderBy("trade_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (trades.groupBy(*BOOK_KEY, "trade_date").agg(traded(M.BUY).alias("bought"), traded(M.SELL).alias("sold"))
            .withColumn("lapse", lapse)
            .withColumns({"bought_to": F.sum("bought").over(so_far), "sold_to": F.sum("sold").over(so_far)})
            .withColumn("closed_to", F.col("sold_to") + F.least(
                F.lit(0), F.min(F.col("bought_to") - F.col("sold_to")).over(so_far)))
            .withColumn("closed_from", F.lag("closed_to", 1, 0).over(by_day)))
    key = [*BOOK_KEY, "lapse"]
    lots = days.where("bought > 0").select(*key, F.col("bought_to").alias("high"), F.struct(
        "trade_date", (F.col("bought_to") - F.col("bought")).alias("start")).alias("lot"))
    closings = days.where("closed_to > closed_from").select(*key, F.col("closed_to").alias("high"), F.struct(
        "trade_date", F.col("closed_from").alias("start")).alias("closing"))
    return _meetings(lots, closings, key, F.lit(0)).drop("lapse")


def fifo_round_trips(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each sale closes the oldest open lots of its trader and ticker; one row per lot and sale that meet.

    On one day, buys come before sells, then ``trade_id`` decides. Sales beyond
    the open lots are ignored, and currency lots lapse at the end of their day.
    Currency P&L is converted with the sell day's last delivered close, and
    left out where none was delivered.

    Days are matched first, by their sums, and then the trades of each pair of
    days that met. So no task ever holds more than two days of a busy key.
    """
    columns = [c for c in TRADE_COLUMNS if c != "notes"]
    trades = store_for_reuse(latest_bookings(ledger.select(*columns, "booked_at")).where(
        F.col("desk").isin(EQUITY_DESK, FX_DESK) & F.col("trade_type").isin(M.BUY, M.SELL) & (F.col("quantity") > 0))
        .dropna(subset=[*BOOK_KEY, "trade_date"]), "latest-trades")
    met = store_for_reuse(_day_meetings(trades), "met-days").select(
        *BOOK_KEY, F.col("lot.trade_date").alias("buy_date"), F.col("closing.trade_date").alias("sell_date"),
        F.col("low").alias("from"), F.col("high").alias("to"), F.col("lot.start").alias("lots_start"),
        F.col("closing.start").alias("closings_start"))

    in_day = (Window.partitionBy(*BOOK_KEY, "trade_date", "trade_type").orderBy("trade_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = trades.withColumn("running", F.sum(F.col("quantity").cast("bigint")).over(in_day))

    def pieces(side: str, day: str, start: str, name: str) -> DataFrame:
        end = F.col(start) + F.col("running")
        return (running.where(F.col("trade_type") == side).withColumnRenamed("trade_date", day)
                .join(met, [*BOOK_KEY, day]).where((end > F.col("from")) & (end - F.col("quantity") < F.col("to")))
                .select(*BOOK_KEY, "buy_date", "sell_date", "from", F.least(end, "to").alias("high"),
                        F.struct("trade_id", "price").alias(name)))

    trips = _meetings(pieces(M.BUY, "buy_date", "lots_start", "lot"),
                      pieces(M.SELL, "sell_date", "closings_start", "closing"),
                      [*BOOK_KEY, "buy_date", "sell_date", "from"], F.col("from"))
    rates = latest_bars(deliveries.where((F.col("market") == "fx") & (F.col("run_date") >= F.lit(BAR_FLOOR)))).select(
        F.lit(FX_DESK).alias("desk"), F.col("instrument").alias("ticker"), F.col("run_date").alias("sell_date"),
        F.col("close").alias("rate"), F.lit(True).alias("delivered"))
    quantity = (F.col("high") - F.col("low")).cast("int")
    pnl = ((F.col("closing.price") - F.col("lot.price")) * quantity).cast(PNL)
    usd = F.when(F.col("desk") == EQUITY_DESK, pnl.cast(PNL_USD)).otherwise((pnl * F.col("rate")).cast(PNL_USD))
    return (trips.join(rates, ["desk", "ticker", "sell_date"], "left")
            .where((F.col("desk") == EQUITY_DESK) | F.col("delivered"))
            .select(*BOOK_KEY, F.col("lot.trade_id").alias("buy_trade_id"),
                    F.col("closing.trade_id").alias("sell_trade_id"), "buy_date", "sell_date",
                    F.col("lot.price").alias("buy_price"), F.col("closing.price").alias("sell_price"),
                    quantity.alias("quantity"), pnl.alias("pnl"), usd.alias("pnl_usd")))


def pnl_by_trade_driver(ledger: DataFrame, deliveries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Realised P&L by the driver and the sentiment that the buyer's note expresses.

    A trade without a note has neither; a note without a cue has no driver and
    is neutral.
    """
    names = {text.POSITIVE: "_positive", text.NEGATIVE: "_negative"} | {
        label: f"_driver_{i}" for i, label in enumerate(text.DRIVER_LABELS)}
    notes = latest_bookings(ledger.select("trade_id", "trade_type", "notes", "booked_at")).where(
        F.col("trade_type") == M.BUY)
    hits = text.with_hits(notes, "notes", lexicon, names)
    balance = F.col("_positive") - F.col("_negative")
    labels = hits.select(
        F.col("trade_id").alias("buy_trade_id"),
        text.keyword_label([F.col(names[label]) for label in text.DRIVER_LABELS], text.DRIVER_LABELS).alias("trade_driver"),
        F.when(balance > 0, text.POSITIVE).when(balance < 0, text.NEGATIVE).when(balance == 0, "neutral").alias("sentiment"))
    return (fifo_round_trips(ledger, deliveries).join(labels, "buy_trade_id", "left")
            .groupBy("desk", "trade_driver", "sentiment").agg(
                F.count("*").alias("round_trips"), F.count_if(F.col("pnl_usd") > 0).alias("winning_round_trips"),
                F.sum("pnl_usd").cast(MONEY_SUM).alias("total_pnl_usd")))


# --------------------------------------------------------------------------- positions

def mark_to_market_pnl(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every desk's position per ticker, valued at each day's close, with total and daily P&L.

    ``clean`` holds :func:`clean_trades`; only its good trades count, those
    before the first bar too. The last delivered bar that has a close is used.
    Trades are summed per day first, so a busy ticker is one row per day.
    """
    key = ["desk", "ticker"]
    sign = F.when(F.col("trade_type") == M.BUY, 1).otherwise(-1)
    amount = F.col("price") * F.col("quantity")
    traded = (clean.where((F.size("failed_columns") == 0) & F.col("desk").isin(EQUITY_DESK, FX_DESK))
              .groupBy(*key, F.col("trade_date").alias("run_date"))
              .agg(F.sum(sign * F.col("quantity").cast("bigint")).alias("change"),
                   F.sum(F.when(F.col("trade_type") == M.BUY, -amount).otherwise(amount)).alias("cash")))
    desk = F.when(F.col("market") == "stock", EQUITY_DESK).when(F.col("market") == "fx", FX_DESK)
    closes = latest_bars(deliveries.where(F.col("close").isNotNull() & (F.col("run_date") >= F.lit(BAR_FLOOR)))).select(
        desk.alias("desk"), F.col("instrument").alias("ticker"), "run_date", "close").where("desk IS NOT NULL")
    by_day = Window.partitionBy(*key).orderBy("run_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (traded.join(closes, [*key, "run_date"], "full")
            .withColumns({"position": F.sum("change").over(so_far), "balance": F.sum("cash").over(so_far)})
            .where("close IS NOT NULL AND position IS NOT NULL"))
    value = F.col("position") * F.col("close")
    pnl = (value + F.col("balance")).cast("decimal(25,4)")  # narrow enough for an exact product with a rate
    usd = F.when(F.col("desk") == EQUITY_DESK, pnl.cast(MONEY_SUM)).otherwise((pnl * F.col("close")).cast(MONEY_SUM))
    daily = F.col("pnl_usd").cast(PNL_USD) - F.coalesce(F.lag("pnl_usd").over(by_day), F.lit(0)).cast(PNL_USD)
    return (days.select(*key, "run_date", "close", "position", value.cast("decimal(38,4)").alias("market_value"),
                        pnl.cast("decimal(38,4)").alias("pnl"), usd.alias("pnl_usd"))
            .withColumn("daily_pnl_usd", daily.cast(MONEY_SUM)))
