"""Declared schemas of the input tables and the fixed types of derived columns."""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
WEIGHT = T.DecimalType(5, 4)
PCT = T.DecimalType(20, 2)
PNL = T.DecimalType(24, 4)
PNL_USD = T.DecimalType(37, 8)
MONEY_SUM = T.DecimalType(38, 8)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRADE_LEDGER = _struct(
    ("trade_id", T.LongType()),
    ("trade_date", T.DateType()),
    ("trader_name", T.StringType()),
    ("desk", T.StringType()),
    ("ticker", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", PRICE),
    ("trade_type", T.StringType()),
    ("notes", T.StringType()),
    ("booked_at", T.TimestampNTZType()),
)

STOCK_BARS = _struct(
    ("run_date", T.DateType()),
    ("ticker", T.StringType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", T.LongType()),
)

FX_BARS = _struct(
    ("run_date", T.DateType()),
    ("currency_pair_name", T.StringType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
)

BAR_DELIVERIES = _struct(
    ("delivery_id", T.LongType()),
    ("market", T.StringType()),
    ("run_date", T.DateType()),
    ("instrument", T.StringType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", T.LongType()),
    ("received_at", T.TimestampNTZType()),
)

TARGET_WEIGHTS = _struct(
    ("region", T.StringType()),
    ("desk", T.StringType()),
    ("target_allocation", WEIGHT),
)

NOTE_LABELS = _struct(
    ("trade_id", T.LongType()),
    ("trade_driver", T.StringType()),
    ("signal_answer", T.StringType()),
    ("sentiment", T.StringType()),
)

NOTE_LEXICON = _struct(
    ("term", T.StringType()),
    ("category", T.StringType()),
)

SOURCE_SCHEMAS = {
    "trade_ledger": TRADE_LEDGER,
    "stock_bars": STOCK_BARS,
    "fx_bars": FX_BARS,
    "bar_deliveries": BAR_DELIVERIES,
    "target_weights": TARGET_WEIGHTS,
    "note_labels": NOTE_LABELS,
    "note_lexicon": NOTE_LEXICON,
}

# The nine trade columns every downstream model reads (the ledger minus booked_at).
TRADE_COLUMNS = [f.name for f in TRADE_LEDGER.fields if f.name != "booked_at"]

# Columns of a graded trade row, in output order.
GRADED_COLUMNS = [
    "trade_id", "trade_date", "trader_name", "desk", "ticker", "quantity",
    "trade_price", "trade_type", "notes", "day_open", "day_close",
    "vs_open_performance_pct", "vs_close_performance_pct",
    "market_daily_performance_pct", "vs_open_price", "vs_close_price",
    "price_performance", "relative_performance_pct",
]

# Pair columns appended to a graded row to make a leg row.
LEG_PAIR_COLUMNS = [
    "pnl", "pnl_usd", "buy_trade_id", "sell_trade_id", "buy_date", "sell_date",
    "buy_price", "sell_price", "sell_notes",
]

LEG_COLUMNS = GRADED_COLUMNS + LEG_PAIR_COLUMNS

PNL_BY_DESK_COLUMNS = [
    "desk", "ticker", "trade_date", "region", "total_trades", "total_quantity",
    "total_pnl_usd", "avg_trade_size", "avg_pnl_usd", "avg_vs_open_performance_pct",
    "avg_vs_close_performance_pct", "avg_market_performance_pct",
    "avg_relative_performance_pct", "best_price_trades", "worst_price_trades",
    "middle_price_trades", "cumulative_pnl_usd",
]

PNL_VS_TARGET_COLUMNS = [
    "trade_date", "desk", "region", "target_allocation", "portfolio_value_usd",
    "total_portfolio_value_usd", "portfolio_vs_open_performance",
    "portfolio_vs_close_performance", "portfolio_market_performance",
    "portfolio_relative_performance", "total_best_price_trades",
    "total_worst_price_trades", "total_middle_price_trades", "actual_allocation",
    "allocation_variance", "allocation_status",
]
