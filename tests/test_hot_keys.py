"""Busy keys are spread over several parts without changing the pairs."""

import re

from pyspark.sql import functions as F

from deskbook.operators import book
from deskbook.operators.staging import desk_trades
from deskbook.operators.staging import stage_stock_bars, stage_trades
from deskbook.plans.inputs import staged
from tests.builders import D, ledger, stock_bars


def test_splitting_keeps_every_pair(spark, small_dir, monkeypatch):
    s = staged(spark, small_dir)
    want = book.match_trades(s.trades), book.equity_trade_pnl(s.trades, s.stock_bars)
    want = [sorted(map(repr, df.collect())) for df in want]
    monkeypatch.setattr(book, "PAIRS_PER_PART", 50)
    got = book.match_trades(s.trades), book.equity_trade_pnl(s.trades, s.stock_bars)
    assert [sorted(map(repr, df.collect())) for df in got] == want

    equity = desk_trades(s.trades, book.EQUITY_RULE.desk)
    _, sells = book.split_keys(equity, book.buy_side(equity), book.sell_side(equity, book.EQUITY_RULE))
    parts = sells.groupBy("_s_trader", "_s_ticker").agg(F.count_distinct("_s_part").alias("n"))
    assert parts.agg(F.max("n")).first()[0] > 3


def test_many_sells_are_paired_in_parts_and_graded_rows_shuffled_once(spark):
    day = D(2024, 2, 1)
    rows = [(i, day, "ana", "Equity Desk", "AAA", 10, 100 + i, "BUY" if i < 3 else "SELL") for i in range(303)]
    trades = stage_trades(ledger(spark, [*rows, (900, day, None, "Equity Desk", "AAA", 10, 100, "SELL")]))
    _, sells = book.split_keys(trades, book.buy_side(trades), book.sell_side(trades, book.EQUITY_RULE))
    assert sells.select("_s_part").distinct().count() > 1

    legs = book.equity_trade_pnl(trades, stage_stock_bars(stock_bars(spark, [(day, "AAA", 100, 102)])))
    pairs = legs.groupBy("buy_trade_id", "sell_trade_id").count().collect()
    assert len(pairs) == 3 * 300 and {r["count"] for r in pairs} == {2}
    legs.collect()
    plan = legs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*hashpartitioning\(\w*trade_id", plan), plan


def test_legs_of_a_sell_follow_each_other(spark):
    day = D(2024, 2, 1)
    trades = stage_trades(ledger(spark, [(i, day, "ana", "Equity Desk", "AAA", 10, 100 + i, "BUY" if i < 5 else "SELL")
                                         for i in range(45)]))
    legs = book.equity_trade_pnl(trades, stage_stock_bars(stock_bars(spark, [(day, "AAA", 100, 102)]))).collect()
    sells = [r.trade_id for r in legs if r.trade_type == "SELL"]
    assert len(sells) == 5 * 40
    assert 1 + sum(a != b for a, b in zip(sells, sells[1:])) == 40
