"""What the market gave and what trading added: attributed P&L, signals' track records and value at risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskbook.functions import measures as M
from deskbook.functions.text import tokens
from deskbook.operators.positions import latest_bars
from deskbook.operators.staging import BAR_FLOOR, EQUITY_DESK, FX_DESK
from deskbook.operators.text import DRIVER_LABELS
from deskbook.schemas import MONEY_SUM, PNL_USD
from deskbook.sources import store_for_reuse


def desk_bars(deliveries: DataFrame, closed: bool = False) -> DataFrame:
    """The last delivered bar per desk, ticker and day; with ``closed``, of those bars that have a close."""
    desk = F.when(F.col("market") == "stock", EQUITY_DESK).when(F.col("market") == "fx", FX_DESK)
    rows = deliveries.where(F.col("run_date") >= F.lit(BAR_FLOOR))
    return latest_bars(rows.where("close IS NOT NULL") if closed else rows).select(
        desk.alias("desk"), F.col("instrument").alias("ticker"), "run_date", "open", "high", "low", "close").where(
        "desk IS NOT NULL")


def good_trades(clean: DataFrame) -> DataFrame:
    """Clean trades of the two priced desks without a failed column."""
    return clean.where((F.size("failed_columns") == 0) & F.col("desk").isin(EQUITY_DESK, FX_DESK))


# --------------------------------------------------------------------------- attribution

def pnl_attribution(round_trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each trader's realised P&L, split into the market's move and the gains of buying and selling well.

    The market's part runs from the buy day's open to the sell day's close.
    Buying below that open and selling above that close are the other parts.
    The three add up exactly; where a bar or value is missing, the P&L stays
    unexplained. Round trips without a P&L are counted only.
    """
    bars = desk_bars(deliveries)
    opens = bars.select("desk", "ticker", F.col("run_date").alias("buy_date"), "open")
    closes = bars.select("desk", "ticker", F.col("run_date").alias("sell_date"), "close")
    rows = round_trips.join(opens, ["desk", "ticker", "buy_date"], "left").join(closes, ["desk", "ticker", "sell_date"], "left")

    def usd(gain: Column) -> Column:
        value = (gain * F.col("quantity")).cast("decimal(25,4)")
        return F.when(F.col("desk") == FX_DESK, (value * F.col("close")).cast(PNL_USD)).otherwise(value.cast(PNL_USD))

    known = F.col("pnl_usd").isNotNull()
    explained = known & F.col("open").isNotNull() & F.col("close").isNotNull()
    parts = {
        "total_pnl_usd": F.col("pnl_usd"),
        "market_pnl_usd": F.when(explained, usd(F.col("close") - F.col("open"))),
        "buying_pnl_usd": F.when(explained, usd(F.col("open") - F.col("buy_price"))),
        "selling_pnl_usd": F.when(explained, usd(F.col("sell_price") - F.col("close"))),
        "unexplained_pnl_usd": F.when(known & ~explained, F.col("pnl_usd")),
    }
    return rows.groupBy("desk", "trader_name").agg(
        F.count("*").alias("round_trips"),
        *(F.coalesce(F.sum(part), F.lit(0)).cast(MONEY_SUM).alias(name) for name, part in parts.items()))


# --------------------------------------------------------------------------- signals

#: Market days after a trade on which its signal is judged: a day, a week and a month.
HORIZONS = [1, 5, 20]


def signal_track_record(clean: DataFrame, deliveries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How often, and how far, the market went a trade's way after notes that name a signal.

    ``clean`` holds clean trades. A move is the percentage change of the close
    from the trade's day to the ticker's first, fifth or twentieth bar after
    it, and its negative for a sale. Trades are first counted per term, ticker,
    day and side, so that a busy ticker meets its bars only once a day.
    """
    terms = lexicon.where(F.col("category").isin(DRIVER_LABELS)).select(F.lower("term").alias("term"), "category").distinct()
    named = (good_trades(clean).where("notes IS NOT NULL")
             .select("desk", "ticker", F.col("trade_date").alias("run_date"), "trade_type",
                     F.explode(F.array_distinct(tokens(F.col("notes")))).alias("term"))
             .join(terms, "term").groupBy("term", "category", "desk", "ticker", "run_date", "trade_type")
             .agg(F.count("*").alias("trades")))
    by_day = Window.partitionBy("desk", "ticker").orderBy("run_date")
    change = [F.struct(F.lit(h).alias("horizon"), F.when(
        F.col("close") > 0, (F.lead("close", h).over(by_day) - F.col("close")).cast("double") / F.col("close").cast("double")
        * 100).alias("change")) for h in HORIZONS]
    moves = desk_bars(deliveries, closed=True).select("desk", "ticker", "run_date", F.array(*change).alias("changes")).select(
        "desk", "ticker", "run_date", F.inline("changes")).where("change IS NOT NULL")
    move = F.when(F.col("trade_type") == M.BUY, F.col("change")).otherwise(-F.col("change"))
    return (named.join(moves, ["desk", "ticker", "run_date"]).withColumn("move", move)
            .groupBy("term", "horizon", "category")
            .agg(F.sum("trades").alias("trades"), F.sum(F.when(F.col("move") > 0, F.col("trades")).otherwise(0)).alias("right_trades"),
                 (F.sum(F.col("move") * F.col("trades")) / F.sum("trades")).alias("mean_move_pct")))


# --------------------------------------------------------------------------- value at risk

#: Past market days whose moves a position is tried on, and which of its losses, from the largest, is the value at risk.
PAST_DAYS, RANK = 100, 5


def _held_values(positions: DataFrame, calendar: DataFrame, end: int) -> DataFrame:
    """The USD value of each desk's position in each ticker on every market day, kept until it is valued again."""
    value = F.when(F.col("desk") == FX_DESK, F.col("market_value").cast("decimal(25,4)") * F.col("close")).otherwise(
        F.col("market_value")).cast(MONEY_SUM)
    by_day = Window.partitionBy("desk", "ticker").orderBy("day")
    days = F.sequence("day", F.coalesce(F.lead("day").over(by_day), F.lit(end)) - 1)
    return (positions.join(calendar, "run_date").select("desk", "ticker", value.alias("exposure"), days.alias("days"))
            .select("desk", "ticker", "exposure", F.explode("days").alias("day")))


def desk_value_at_risk(positions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each desk could lose in a day with the positions it holds, and whether the next day was worse.

    ``positions`` are valued positions (``mark_to_market_pnl``). A position is
    held until its ticker is valued again, and tried on the moves from open to
    close of the last hundred market days; the fifth largest loss is the value
    at risk. Rows start with the hundredth market day. A ticker's moves are one
    list as long as the calendar, so positions meet them in one join, and
    losses are summed per desk and pair of days before they are shuffled.
    """
    days = deliveries.where(F.col("run_date") >= F.lit(BAR_FLOOR)).select("run_date").distinct()
    # one row per market day, so one small task can number them
    calendar = store_for_reuse(days.select("run_date", F.row_number().over(Window.orderBy("run_date")).alias("day")),
                               "market-days")
    end = calendar.count() + 1
    held = store_for_reuse(_held_values(positions, calendar, end).where(F.col("day") >= PAST_DAYS), "held-values")
    exposures = held.groupBy("desk", "day").agg(F.sum("exposure").cast(MONEY_SUM).alias("exposure_usd"))
    move = (F.col("close") - F.col("open")).cast("double") / F.col("open").cast("double")
    moves = (desk_bars(deliveries, closed=True).where("open > 0").join(calendar, "run_date").groupBy("desk", "ticker")
             .agg(F.collect_list(F.struct(F.col("day").alias("tried"), move.alias("move"))).alias("moves")))
    since, until = F.col("day") - (PAST_DAYS - 1), F.least(F.col("day") + 1, F.lit(end - 1))
    losses = held.join(moves, ["desk", "ticker"]).select(
        "desk", "day", F.col("exposure").cast("double").alias("exposure"),
        F.inline(F.filter("moves", lambda m: m["tried"].between(since, until)))).select(
        "desk", "day", "tried", (-F.col("exposure") * F.col("move")).alias("loss"))
    # days on which no held ticker moved are losses of nothing
    still = exposures.select("desk", "day", F.explode(F.sequence(since, until)).alias("tried"), F.lit(0.0).alias("loss"))
    tried = losses.unionByName(still).groupBy("desk", "day", "tried").agg(F.sum("loss").alias("loss"))
    past = F.col("tried") <= F.col("day")
    risk = tried.groupBy("desk", "day").agg(
        F.get(F.sort_array(F.collect_list(F.when(past, F.col("loss"))), asc=False), F.lit(RANK - 1)).alias("var_usd"),
        F.max(F.when(~past, F.col("loss"))).alias("next_loss_usd"))
    return (exposures.join(risk, ["desk", "day"]).join(calendar, "day")
            .select("desk", "run_date", "exposure_usd", "var_usd", "next_loss_usd",
                    (F.col("next_loss_usd") > F.col("var_usd")).alias("breached")))
