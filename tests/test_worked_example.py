"""The hand-worked example: two desks, one off-book trade, bars for two days."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deskbook.operators import book, marts, staging
from tests import builders as b

D = dt.date


@pytest.fixture(scope="module")
def inputs(spark):
    trades = staging.stage_trades(b.ledger(spark, b.WORKED_TRADES))
    stock = staging.stage_stock_bars(b.stock_bars(spark, b.WORKED_STOCK))
    fx = staging.stage_fx_bars(b.fx_bars(spark, b.WORKED_FX))
    weights = staging.stage_weights(b.weights(spark, b.DEFAULT_WEIGHTS))
    return trades, stock, fx, weights


def test_pairs_and_pnl(inputs):
    trades, _, fx, _ = inputs
    pairs = {(r.buy_trade_id, r.sell_trade_id): (r.pnl, r.pnl_usd)
             for r in book.matched_pairs(trades, fx).collect()}
    assert pairs == {(1, 2): (Decimal("30.0000"), Decimal("30.00000000")),
                     (1, 4): (Decimal("40.0000"), Decimal("40.00000000")),
                     (3, 4): (Decimal("-40.0000"), Decimal("-40.00000000")),
                     (5, 6): (Decimal("20.0000"), Decimal("25.00000000"))}


def test_leg_rows(inputs):
    trades, stock, fx, _ = inputs
    legs = book.trade_pnl(trades, stock, fx)
    assert legs.count() == 8
    # Trade 7 has no same-day buy, trade 8 is on another desk.
    assert {r.trade_id for r in legs.collect()} == {1, 2, 3, 4, 5, 6}


EXPECTED_GRADES = {
    1: ("0.00", "1.96", "2.00", "2.00", "Equal to open", "Better than close", "Middle price of day"),
    2: ("3.00", "0.98", "2.00", "3.00", "Better than open", "Better than close", "Best price of day"),
    3: ("-0.95", "-1.92", "-0.95", "-1.89", "Worse than open", "Worse than close",
        "Worst price of day"),
    4: ("-0.95", "0.00", "-0.95", "-0.95", "Worse than open", "Equal to close",
        "Middle price of day"),
    5: ("0.90", "12.00", "12.61", "13.64", "Better than open", "Better than close",
        "Best price of day"),
    6: ("0.90", "-10.40", "12.61", "0.90", "Better than open", "Worse than close",
        "Middle price of day"),
}


def test_execution_grades(inputs):
    trades, stock, fx, _ = inputs
    got = {r.trade_id: (str(r.vs_open_performance_pct), str(r.vs_close_performance_pct),
                        str(r.market_daily_performance_pct), str(r.relative_performance_pct),
                        r.vs_open_price, r.vs_close_price, r.price_performance)
           for r in book.execution_grades(trades, stock, fx).collect()}
    assert {k: got[k] for k in EXPECTED_GRADES} == EXPECTED_GRADES
    assert 7 in got and 8 not in got


def test_pnl_by_desk(inputs):
    trades, stock, fx, _ = inputs
    mart = {(r.ticker, r.trade_date): r
            for r in marts.pnl_by_desk(book.trade_pnl(trades, stock, fx)).collect()}
    assert set(mart) == {("AAA", D(2024, 2, 1)), ("EUR/USD", D(2024, 2, 1)), ("AAA", D(2024, 2, 2))}
    a1, e1, a2 = mart[("AAA", D(2024, 2, 1))], mart[("EUR/USD", D(2024, 2, 1))], mart[("AAA", D(2024, 2, 2))]
    assert (a1.total_trades, a1.total_quantity, a1.total_pnl_usd) == (1, 20, Decimal("60"))
    assert (a1.best_price_trades, a1.worst_price_trades, a1.middle_price_trades) == (1, 0, 1)
    assert (e1.total_trades, e1.total_quantity, e1.total_pnl_usd, e1.region) == (1, 2000, Decimal("50"), "Europe")
    assert (a2.total_trades, a2.total_quantity, a2.total_pnl_usd) == (2, 40, Decimal("0"))
    assert (a2.best_price_trades, a2.worst_price_trades, a2.middle_price_trades) == (0, 1, 3)
    assert a2.cumulative_pnl_usd == Decimal("60") and a1.region == "North America"


def test_pnl_vs_target(inputs):
    trades, stock, fx, weights = inputs
    out = {(r.trade_date, r.desk): r for r in
           marts.pnl_vs_target(marts.pnl_by_desk(book.trade_pnl(trades, stock, fx)), weights).collect()}
    eq, fxr, eq2 = (out[(D(2024, 2, 1), "Equity Desk")], out[(D(2024, 2, 1), "FX Desk")],
                    out[(D(2024, 2, 2), "Equity Desk")])
    assert eq.actual_allocation == pytest.approx(60 / 110) and eq.allocation_status == "Underweight"
    assert fxr.actual_allocation == pytest.approx(50 / 110) and fxr.allocation_status == "Overweight"
    assert eq2.actual_allocation is None and eq2.allocation_status == "On Target"


def test_missing_bar_drops_legs(spark, inputs):
    trades, _, fx, _ = inputs
    stock = staging.stage_stock_bars(b.stock_bars(spark, b.WORKED_STOCK[1:]))
    mart = {(r.ticker, r.trade_date): r
            for r in marts.pnl_by_desk(book.trade_pnl(trades, stock, fx)).collect()}
    assert ("AAA", D(2024, 2, 1)) not in mart
    legs = book.equity_trade_pnl(trades, stock).where(F.col("sell_date") == D(2024, 2, 2))
    assert legs.count() == 3 and mart[("AAA", D(2024, 2, 2))].total_pnl_usd == Decimal("-40")


def test_trades_before_floor_have_no_legs(spark):
    trades = staging.stage_trades(b.ledger(spark, [
        (1, D(2023, 12, 29), "ana", "Equity Desk", "AAA", 10, 100, "BUY"),
        (2, D(2023, 12, 29), "ana", "Equity Desk", "AAA", 10, 101, "SELL")]))
    stock = staging.stage_stock_bars(b.stock_bars(spark, [(D(2023, 12, 29), "AAA", 100, 101)]))
    assert book.equity_trade_pnl(trades, stock).count() == 0


def test_null_open_is_neutral(spark):
    trades = staging.stage_trades(b.ledger(spark, [
        (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "BUY")]))
    stock = staging.stage_stock_bars(b.stock_bars(spark, [(D(2024, 2, 1), "AAA", None, 101)]))
    r = book.execution_grades(trades, stock, stock.limit(0).select(
        F.col("run_date"), F.col("ticker").alias("currency_pair_name"),
        F.col("open_price").alias("open_rate"), F.col("high_price").alias("high_rate"),
        F.col("low_price").alias("low_rate"), F.col("close_price").alias("close_rate"))).first()
    assert r.vs_open_performance_pct is None and r.vs_open_price == "Equal to open"
    assert r.price_performance == "Middle price of day"


def test_other_sides_have_no_labels(spark):
    day, later = D(2024, 2, 1), D(2024, 2, 2)
    sides = ["HOLD", "buy", None, "BUY"]
    trades = staging.stage_trades(b.ledger(spark, [
        (10 * i + k, (day, later)[k], "ana", "Equity Desk", "AAA", 10, 99, side) for i, side in enumerate(sides) for k in (0, 1)]))
    bars = staging.stage_stock_bars(b.stock_bars(spark, [(day, "AAA", 100, 102)]))
    rows = book.equity_trade_pnl(trades, bars, "left").collect()
    labels = {r.trade_id: (r.vs_open_price, r.vs_close_price, r.price_performance) for r in rows}
    nothing = (None, None, None)
    assert labels == {**{10 * i + k: nothing for i in range(3) for k in (0, 1)},
                      30: ("Better than open", "Better than close", "Best price of day"),
                      31: ("Equal to open", "Equal to close", "Middle price of day")}
    assert {str(r.market_daily_performance_pct) for r in rows if r.trade_date == day} == {"2.00"}


def test_preview_takes_the_smallest_with_ties(spark):
    trades = spark.createDataFrame([(i,) for i in (5, 3, 3, 9, 1, 3)], "trade_id long")
    assert [r.trade_id for r in staging.preview(trades, 3, ["trade_id"]).collect()] == [1, 3, 3]
    assert staging.preview(trades, 10, ["trade_id"]).count() == 6


def test_half_way_rounds_away_from_zero(spark):
    trades = staging.stage_trades(b.ledger(spark, [
        (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 199.99, "BUY")]))
    stock = staging.stage_stock_bars(b.stock_bars(spark, [(D(2024, 2, 1), "AAA", 200, 200)]))
    g = book.grade_trades(trades, book.standard_bars(stock, None)).first()
    assert str(g.vs_open_performance_pct) == "0.01"


def test_zero_open_fails(spark):
    trades = staging.stage_trades(b.ledger(spark, [
        (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 10, "BUY")]))
    stock = staging.stage_stock_bars(b.stock_bars(spark, [(D(2024, 2, 1), "AAA", 0, 10)]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|divide"):
        book.grade_trades(trades, book.standard_bars(stock, None)).collect()


def test_slashed_equity_counts_as_europe_and_leaves_targets(spark):
    trades = staging.stage_trades(b.ledger(spark, [
        (1, D(2024, 2, 1), "ana", "Equity Desk", "BRK/B", 10, 100, "BUY"),
        (2, D(2024, 2, 1), "ana", "Equity Desk", "BRK/B", 10, 103, "SELL"),
        (3, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "BUY"),
        (4, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 101, "SELL")]))
    stock = staging.stage_stock_bars(b.stock_bars(spark, [(D(2024, 2, 1), "BRK/B", 100, 102),
                                                          (D(2024, 2, 1), "AAA", 100, 102)]))
    empty_fx = staging.stage_fx_bars(b.fx_bars(spark, [(D(2024, 2, 1), "EUR/USD", 1, 1)]))
    desk = marts.pnl_by_desk(book.trade_pnl(trades, stock, empty_fx))
    assert {r.ticker: r.region for r in desk.collect()} == {"BRK/B": "Europe", "AAA": "North America"}
    out = marts.pnl_vs_target(desk, staging.stage_weights(b.weights(spark, b.DEFAULT_WEIGHTS)))
    rows = out.collect()
    assert len(rows) == 1 and rows[0].total_portfolio_value_usd == Decimal("80")
    assert rows[0].actual_allocation == pytest.approx(20 / 80)


def test_negative_total_shares(spark):
    trades = staging.stage_trades(b.ledger(spark, [
        (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 1, 100, "BUY"),
        (2, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 1, 115, "SELL"),
        (3, D(2024, 2, 1), "bo", "FX Desk", "EUR/USD", 100, 1.25, "BUY"),
        (4, D(2024, 2, 1), "bo", "FX Desk", "EUR/USD", 100, 1.00, "SELL")]))
    stock = staging.stage_stock_bars(b.stock_bars(spark, [(D(2024, 2, 1), "AAA", 100, 102)]))
    fx = staging.stage_fx_bars(b.fx_bars(spark, [(D(2024, 2, 1), "EUR/USD", 1.1, 1.0)]))
    out = {r.desk: r for r in marts.pnl_vs_target(
        marts.pnl_by_desk(book.trade_pnl(trades, stock, fx)),
        staging.stage_weights(b.weights(spark, b.DEFAULT_WEIGHTS))).collect()}
    assert out["Equity Desk"].actual_allocation == pytest.approx(-1.5)
    assert out["Equity Desk"].allocation_status == "Underweight"
    assert out["FX Desk"].actual_allocation == pytest.approx(2.5)
    assert out["FX Desk"].allocation_status == "Overweight"


def test_lots_are_never_used_up(spark):
    """Three daily round trips make six pairs, not three; legs count each pair twice."""
    rows = []
    for day in range(3):
        d = D(2024, 3, 4 + day)
        rows += [(10 * day + 1, d, "ana", "Equity Desk", "AAA", 10, 100 + day, "BUY"),
                 (10 * day + 2, d, "ana", "Equity Desk", "AAA", 10, 101 + day, "SELL")]
    trades = staging.stage_trades(b.ledger(spark, rows))
    stock = staging.stage_stock_bars(b.stock_bars(
        spark, [(D(2024, 3, 4 + i), "AAA", 100, 102) for i in range(3)]))
    assert book.match_trades(trades).count() == 6
    assert book.equity_trade_pnl(trades, stock).count() == 12
