"""Winning pairs are counted without pairs, whatever the signs of quantities and rates."""

import random

from pyspark.sql import functions as F

from deskbook.operators import book, pair_counts
from deskbook.operators.staging import stage_fx_bars
from tests import builders as b
from tests.oracle import assert_same_bag, rows_of


def test_counts_equal_those_over_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        desk, ticker = rng.choice([("Equity Desk", "AAA"), ("Equity Desk", "BBB"), ("FX Desk", "EUR/USD"), ("Rates Desk", "R")])
        price = rng.choice([None, -3, 0, 1.0001, 1.0002, 2, 5, 7.5, 1000])
        rows.append((i, rng.choice([None, b.D(2024, 2, 1), b.D(2024, 2, 2), b.D(2024, 2, 5)]), rng.choice(["ana", "bo", None]),
                     desk, ticker, rng.choice([None, -2, 0, 1, 10]), price, rng.choice(["BUY", "SELL", "HOLD"])))
    trades = b.ledger(spark, rows)
    bars = stage_fx_bars(b.fx_bars(spark, [(b.D(2024, 2, 1), "EUR/USD", 1, 1.5), (b.D(2024, 2, 1), "EUR/USD", 1, -1),
                                           (b.D(2024, 2, 2), "EUR/USD", 1, None)]))
    want = book.matched_pairs(trades, bars).groupBy("desk", "trader_name").agg(
        F.count("*"), F.sum("pnl_usd"), F.count_if(F.col("pnl_usd") > 0))
    got = rows_of(pair_counts.round_trip_pnl_by_trader(trades, bars))
    assert len(got) == 4 and sum(row[4] > 0 for row in got) >= 3
    assert_same_bag(got, rows_of(want))


def test_one_price_wins_nothing(spark):
    trades = b.ledger(spark, [(1, b.D(2024, 2, 1), "ana", "Equity Desk", "AAA", 1, 10, "BUY"),
                              (2, b.D(2024, 2, 1), "ana", "Equity Desk", "AAA", 1, 10, "SELL")])
    got = pair_counts.round_trip_pnl_by_trader(trades, stage_fx_bars(b.fx_bars(spark, [])))
    assert [(r.pair_count, int(r.total_pnl_usd), r.winning_pairs) for r in got.collect()] == [(1, 0, 0)]


def test_few_prices_need_few_digits(spark):
    trades = b.ledger(spark, [(i, b.D(2024, 2, 1), "ana", desk, ticker, 1, price, side)
                              for desk, ticker in (("Equity Desk", "AAA"), ("FX Desk", "EUR/USD"))
                              for i, (price, side) in enumerate([(1, "BUY"), (90_000, "SELL")])])
    bars = stage_fx_bars(b.fx_bars(spark, [(b.D(2024, 2, 1), "EUR/USD", 1, 1)]))
    assert pair_counts.list_by_digits(trades, bars).count() == 4  # each trade once, however far apart the prices are
