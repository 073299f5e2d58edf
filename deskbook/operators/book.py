"""The trade P&L book: execution grades, buy-sell matching and leg rows.

Semantics kept on purpose (they define what the books report):

* Matching is many-to-many, not FIFO: every BUY meets every SELL of the same
  trader and ticker dated the same day or later (equity) or the same day (FX).
  Lots are never used up.
* Pair P&L uses the buy's quantity whatever was sold; FX P&L is multiplied by
  the sell day's closing rate even for pairs already quoted in USD.
* A leg row is a graded trade row joined to a pair in which its trade_id is
  the buy or the sell, so both legs carry the pair's full P&L.
* Inner joins drop trades with no bar or no pair; ``how='left'`` keeps them.

Physical plan. The leg join is a disjunction (trade_id = buy id OR sell id),
which Spark can only run as a nested loop. Instead, graded rows are attached
to the buy and sell rows by trade_id *before* the key join, and the two halves
(buy legs and sell legs) are produced by the key join itself. Every shuffle is
therefore over trade-sized inputs; the pair-sized output is produced once,
inside the join, and is never reshuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.functions import measures as M
from deskbook.operators.staging import EQUITY_DESK, FX_DESK, desk_trades, standard_bars
from deskbook.schemas import GRADED_COLUMNS, LEG_COLUMNS, PNL_USD

PAIR_COLUMNS = [
    "desk", "trader_name", "ticker", "buy_trade_id", "sell_trade_id", "buy_date",
    "sell_date", "buy_price", "sell_price", "quantity", "pnl", "pnl_usd",
]


# --------------------------------------------------------------------------- grades

def grade_trades(book: DataFrame, bars: DataFrame, how: str = "inner", also: tuple[str, ...] = ()) -> DataFrame:
    """Grade trade rows against their instrument's bar on the trade date.

    ``bars`` is in the shape of :func:`standard_bars` (bar_desk, instrument,
    run_date, bar_open, bar_close); a trade meets the bars of its own desk.
    A repeated bar repeats the row; with ``how='left'`` a trade with no bar
    keeps NULL open and close, NULL percentages and, if bought or sold, the neutral labels.
    ``also`` names further columns of the bars to keep.
    """
    return _grade(book, bars, how, also)


def _grade(book: DataFrame, bars: DataFrame, how: str, also: tuple[str, ...] = ()) -> DataFrame:
    t, b = book.alias("t"), bars.alias("b")
    cond = ((F.col("t.desk") == F.col("b.bar_desk"))
            & (F.col("t.ticker") == F.col("b.instrument"))
            & (F.col("t.trade_date") == F.col("b.run_date")))
    j = t.join(b, cond, how)
    side, p = F.col("t.trade_type"), F.col("t.price")
    o, c = F.col("b.bar_open"), F.col("b.bar_close")
    return j.select(
        F.col("t.trade_id").alias("trade_id"),
        F.col("t.trade_date").alias("trade_date"),
        F.col("t.trader_name").alias("trader_name"),
        F.col("t.desk").alias("desk"),
        F.col("t.ticker").alias("ticker"),
        F.col("t.quantity").alias("quantity"),
        p.alias("trade_price"),
        side.alias("trade_type"),
        F.col("t.notes").alias("notes"),
        o.alias("day_open"),
        c.alias("day_close"),
        M.vs_open_pct(side, p, o).alias("vs_open_performance_pct"),
        M.vs_close_pct(side, p, c).alias("vs_close_performance_pct"),
        M.market_move_pct(o, c).alias("market_daily_performance_pct"),
        M.vs_open_label(side, p, o).alias("vs_open_price"),
        M.vs_close_label(side, p, c).alias("vs_close_price"),
        M.price_grade(side, p, o, c).alias("price_performance"),
        M.relative_pct(side, p, o, c).alias("relative_performance_pct"),
        *(F.col(f"b.{name}").alias(name) for name in also),
    )


def execution_grades(trades: DataFrame, stock_bars: DataFrame, fx_bars: DataFrame,
                     how: str = "inner") -> DataFrame:
    """Equity rows graded against stock bars and FX rows against FX bars, in one join."""
    book = trades.where(F.col("desk").isin(EQUITY_DESK, FX_DESK))
    return _grade(book, standard_bars(stock_bars, fx_bars), how)


# --------------------------------------------------------------------------- pairs

def _buy_side(book: DataFrame) -> DataFrame:
    return (book.where(F.col("trade_type") == M.BUY)
            .select(F.col("trade_id").alias("buy_trade_id"),
                    F.col("trade_date").alias("buy_date"),
                    F.col("trader_name").alias("_b_trader"),
                    F.col("desk").alias("_b_desk"),
                    F.col("ticker").alias("_b_ticker"),
                    F.col("quantity").alias("_b_qty"),
                    F.col("price").alias("buy_price")))


def _sell_side(book: DataFrame, close_bars: DataFrame | None = None,
               how: str = "inner") -> DataFrame:
    sells = (book.where(F.col("trade_type") == M.SELL)
             .select(F.col("trade_id").alias("sell_trade_id"),
                     F.col("trade_date").alias("sell_date"),
                     F.col("trader_name").alias("_s_trader"),
                     F.col("ticker").alias("_s_ticker"),
                     F.col("price").alias("sell_price"),
                     F.col("notes").alias("sell_notes")))
    if close_bars is None:
        return sells.withColumn("_close", F.lit(None).cast("decimal(12,4)"))
    rates = close_bars.select(F.col("currency_pair_name").alias("_r_pair"),
                              F.col("run_date").alias("_r_date"),
                              F.col("close_rate").alias("_close"))
    cond = (F.col("_s_ticker") == F.col("_r_pair")) & (F.col("sell_date") == F.col("_r_date"))
    return sells.join(rates, cond, how).drop("_r_pair", "_r_date")


def _key_condition(same_day: bool):
    cond = ((F.col("_b_trader") == F.col("_s_trader"))
            & (F.col("_b_ticker") == F.col("_s_ticker")))
    if same_day:
        return cond & (F.col("buy_date") == F.col("sell_date"))
    return cond & (F.col("buy_date") <= F.col("sell_date"))


#: How many pairs of one trader and ticker a join task should make.
PAIRS_PER_PART = 5_000_000
#: How many sells of one trader and ticker are paired together. Their rows come back with every buy, and
#: stored legs take much less room where the same notes follow each other closely.
SELLS_PER_PART = 128


def split_keys(book: DataFrame, buys: DataFrame, sells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spread each key's pairs over as many parts as their number asks for.

    A sell goes to one part, by its id, and a buy to all of them, so every pair is still made once.
    The part goes into the columns ``_b_part`` and ``_s_part``. Only keys of several parts are listed,
    fewer than one for every ``SELLS_PER_PART`` sells, so that they can be sent to the trades
    and no trade is moved to learn its part.
    """
    n_buys, n_sells = (F.count_if(F.col("trade_type") == side) for side in (M.BUY, M.SELL))
    parts = F.greatest(F.floor(n_buys * n_sells / PAIRS_PER_PART), F.floor(n_sells / SELLS_PER_PART))
    keys = F.broadcast(book.groupBy(F.col("trader_name").alias("_trader"), F.col("ticker").alias("_ticker")).agg(
        (F.lit(1) + F.when(n_buys > 0, parts).otherwise(0)).cast("int").alias("_parts")).where("_parts > 1"))

    def with_parts(rows: DataFrame, side: str, part) -> DataFrame:
        mine = (F.col(f"{side}_trader") == F.col("_trader")) & (F.col(f"{side}_ticker") == F.col("_ticker"))
        return rows.join(keys, mine, "left").withColumn(f"{side}_part", part).drop("_trader", "_ticker", "_parts")

    last = F.coalesce("_parts", F.lit(1)) - 1
    return (with_parts(buys, "_b", F.explode(F.sequence(F.lit(0), last))),
            with_parts(sells, "_s", F.coalesce(F.pmod(F.hash("sell_trade_id"), last + 1), F.lit(0))))


def _pair_condition(buys: DataFrame, same_day: bool):
    """The key condition, within parts where the sides have them."""
    cond = _key_condition(same_day)
    return cond & (F.col("_b_part") == F.col("_s_part")) if "_b_part" in buys.columns else cond


def _pnl_columns(converted: bool):
    pnl = (F.col("sell_price") - F.col("buy_price")) * F.col("_b_qty")
    usd = pnl * F.col("_close") if converted else pnl
    return [pnl.alias("pnl"), usd.alias("pnl_usd")]


class BookRule:
    """How one desk's book is matched and priced."""

    def __init__(self, desk: str, same_day: bool, converted: bool):
        self.desk = desk
        self.same_day = same_day
        self.converted = converted


EQUITY_RULE = BookRule(EQUITY_DESK, same_day=False, converted=False)
FX_RULE = BookRule(FX_DESK, same_day=True, converted=True)


def match_trades(trades: DataFrame, rule: BookRule = EQUITY_RULE,
                 fx_bars: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Every buy-sell pair of one desk's book, with pair P&L in trade currency and USD.

    A buy joins every sell of the same trader and ticker dated the same day or
    later (``same_day`` rules need equal dates). For converted books each pair
    meets every closing-rate bar of its sell date; with ``how='left'`` pairs
    with no rate keep a NULL ``pnl_usd``. NULL keys and dates pair with nothing.
    """
    book = desk_trades(trades, rule.desk)
    sells = _sell_side(book, fx_bars if rule.converted else None, how)
    buys, sells = split_keys(book, _buy_side(book), sells)
    pairs = _hinted(buys, TRADE_JOIN).join(_hinted(sells, TRADE_JOIN), _pair_condition(buys, rule.same_day))
    return pairs.select(
        F.col("_b_desk").alias("desk"), F.col("_b_trader").alias("trader_name"),
        F.col("_b_ticker").alias("ticker"), "buy_trade_id", "sell_trade_id", "buy_date",
        "sell_date", "buy_price", "sell_price", F.col("_b_qty").alias("quantity"),
        *_pnl_columns(rule.converted))


# --------------------------------------------------------------------------- legs

def buy_side(book: DataFrame) -> DataFrame:
    """BUY rows of one book in the shape the key join expects."""
    return _buy_side(book)


def sell_side(book: DataFrame, rule: "BookRule", fx_bars: DataFrame | None = None,
              how: str = "inner") -> DataFrame:
    """SELL rows of one book; converted books carry each closing-rate bar of the sell date."""
    return _sell_side(book, fx_bars if rule.converted else None, how)


# Join strategy for joins between two trade-sized relations in the batch book.
# Both sides grow with the ledger, so a sort-merge join is the plan that holds
# at scale; broadcasting either side only pays when it is tiny. The streaming
# engine passes None so Spark can broadcast its small deltas.
TRADE_JOIN = "merge"


def _hinted(df: DataFrame, strategy: str | None) -> DataFrame:
    return df.hint(strategy) if strategy else df


def attach_graded(side: DataFrame, graded: DataFrame, id_col: str,
                  strategy: str | None = None) -> DataFrame:
    """Each buy or sell row with every graded row sharing its trade_id (a trade-sized join).

    The graded rows join under names of their own. Under the trades' names Spark would
    plan them in another way for buys than for sells, and shuffle them twice.
    """
    own = {c: f"_graded_{c}" for c in graded.columns}
    rows = graded.select(*(F.col(c).alias(name) for c, name in own.items()))
    return (_hinted(side, strategy).join(_hinted(rows, strategy), F.col(id_col) == F.col(own["trade_id"]))
            .withColumnsRenamed({name: c for c, name in own.items()}))


def leg_rows(joined: DataFrame, rule: "BookRule") -> DataFrame:
    """Leg columns from a key join of buy and sell rows carrying one graded row."""
    pnl = (F.col("sell_price") - F.col("buy_price")) * F.col("_b_qty")
    usd = pnl * F.col("_close") if rule.converted else pnl
    return joined.select(*GRADED_COLUMNS, pnl.alias("pnl"), usd.alias("pnl_usd"),
                         "buy_trade_id", "sell_trade_id", "buy_date", "sell_date", "buy_price",
                         "sell_price", "sell_notes")


def buy_legs(graded_buys: DataFrame, sells: DataFrame, rule: "BookRule",
             strategy: str | None = None) -> DataFrame:
    """Legs whose graded row is the pair's buy."""
    return leg_rows(_hinted(graded_buys, strategy).join(
        _hinted(sells, strategy), _pair_condition(graded_buys, rule.same_day)), rule)


def sell_legs(buys: DataFrame, graded_sells: DataFrame, rule: "BookRule",
              strategy: str | None = None) -> DataFrame:
    """Legs whose graded row is the pair's sell (a trade that is both sides counts once).

    The graded rows stand on the left, so that all legs of one follow each other. Stored, they take
    much less room: only the buy's id, date and price change from leg to leg.
    """
    cond = _pair_condition(buys, rule.same_day) & (F.col("buy_trade_id") != F.col("sell_trade_id"))
    return leg_rows(_hinted(graded_sells, strategy).join(_hinted(buys, strategy), cond), rule)


def book_legs(trades: DataFrame, graded: DataFrame, rule: BookRule,
              fx_bars: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Leg rows of one desk's book: each graded row with each pair containing its trade_id.

    ``graded`` holds the graded rows of this book (see :func:`grade_trades`).
    A trade that is both the buy and the sell of a pair gives one leg. With
    ``how='left'`` graded rows in no pair keep one row with NULL pair columns,
    and converted pairs without a closing rate keep a NULL ``pnl_usd``.
    """
    book = desk_trades(trades, rule.desk)
    buys = buy_side(book)
    sells = sell_side(book, rule, fx_bars, how)
    how_join = TRADE_JOIN
    graded_buys, some_sells = split_keys(book, attach_graded(buys, graded, "buy_trade_id", how_join), sells)
    some_buys, graded_sells = split_keys(book, buys, attach_graded(sells, graded, "sell_trade_id", how_join))
    legs = (buy_legs(graded_buys, some_sells, rule, how_join)
            .unionByName(sell_legs(some_buys, graded_sells, rule, how_join)))
    if how == "left":
        legs = legs.unionByName(_unpaired_rows(graded, buys, sells, rule))
    return legs


def paired_ids(buys: DataFrame, sells: DataFrame, rule: BookRule) -> DataFrame:
    """The column ``id``: buys and sells that have a counterpart, found without building pairs.

    A buy pairs if its key's last sell is not earlier, and a sell if the first
    buy is not later, so every row meets one row per key (and day, where pairs
    are of one day).
    """
    day = {"buy": ["buy_date"], "sell": ["sell_date"]} if rule.same_day else {"buy": [], "sell": []}
    found = []
    for rows, others, own, other, edge in ((buys, sells, "buy", "sell", F.max), (sells, buys, "sell", "buy", F.min)):
        mine, theirs = own[0], other[0]
        keys = others.groupBy(F.col(f"_{theirs}_trader").alias("_trader"), F.col(f"_{theirs}_ticker").alias("_ticker"),
                              *(F.col(d).alias("_day") for d in day[other])).agg(edge(f"{other}_date").alias("_edge"))
        in_time = F.col("buy_date") <= F.col("_edge") if own == "buy" else F.col("_edge") <= F.col("sell_date")
        same_key = (F.col(f"_{mine}_trader") == F.col("_trader")) & (F.col(f"_{mine}_ticker") == F.col("_ticker")) & in_time
        for d in day[own]:
            same_key &= F.col(d) == F.col("_day")
        found.append(rows.join(keys, same_key).select(F.col(f"{own}_trade_id").alias("id")))
    return found[0].unionByName(found[1])


def _unpaired_rows(graded: DataFrame, buys: DataFrame, sells: DataFrame,
                   rule: BookRule) -> DataFrame:
    """Graded rows whose trade_id is in no pair, with NULL pair columns (no pairs built)."""
    paired = paired_ids(buys, sells, rule)
    lone = graded.join(paired, graded["trade_id"] == paired["id"], "left_anti")
    nulls = {
        "pnl": "decimal(24,4)", "pnl_usd": "decimal(37,8)" if rule.converted else "decimal(24,4)",
        "buy_trade_id": "bigint", "sell_trade_id": "bigint", "buy_date": "date",
        "sell_date": "date", "buy_price": "decimal(12,4)", "sell_price": "decimal(12,4)",
        "sell_notes": "string",
    }
    return lone.select(*GRADED_COLUMNS,
                       *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()])


def equity_trade_pnl(trades: DataFrame, stock_bars: DataFrame, how: str = "inner") -> DataFrame:
    """Equity leg rows with pair P&L (USD equals trade currency) and execution grades."""
    graded = _grade(desk_trades(trades, EQUITY_DESK), standard_bars(stock_bars, None), how)
    return book_legs(trades, graded, EQUITY_RULE, None, how).select(*LEG_COLUMNS)


def fx_trade_pnl(trades: DataFrame, fx_bars: DataFrame, how: str = "inner") -> DataFrame:
    """FX leg rows: same-day pairs, P&L converted with the sell day's closing rate."""
    graded = _grade(desk_trades(trades, FX_DESK), standard_bars(None, fx_bars), how)
    return book_legs(trades, graded, FX_RULE, fx_bars, how).select(*LEG_COLUMNS)


def combine_books(equity: DataFrame, fx: DataFrame) -> DataFrame:
    """UNION ALL of the two books; equity pnl_usd is widened to decimal(37,8) unchanged."""
    return (equity.withColumn("pnl_usd", F.col("pnl_usd").cast(PNL_USD))
            .select(*LEG_COLUMNS)
            .unionByName(fx.withColumn("pnl_usd", F.col("pnl_usd").cast(PNL_USD))
                         .select(*LEG_COLUMNS)))


def trade_pnl(trades: DataFrame, stock_bars: DataFrame, fx_bars: DataFrame,
              how: str = "inner") -> DataFrame:
    """Both books as one trade-level P&L book (bag semantics: nothing deduplicated)."""
    return combine_books(equity_trade_pnl(trades, stock_bars, how),
                         fx_trade_pnl(trades, fx_bars, how))


def matched_pairs(trades: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """Every pair of both books once; FX pairs need a closing-rate bar on the sell date."""
    eq = match_trades(trades, EQUITY_RULE).withColumn("pnl_usd", F.col("pnl_usd").cast(PNL_USD))
    fx = match_trades(trades, FX_RULE, fx_bars)
    return eq.select(*PAIR_COLUMNS).unionByName(fx.select(*PAIR_COLUMNS))
