"""Clean trades, round trips, valued positions, and the impact of late or restated data."""

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from deskbook.operators import book, marts, positions
from deskbook.operators.staging import stage_trades
from deskbook.plans import positions as jobs
from deskbook.plans import positions_sql as sql
from deskbook.plans.inputs import ledger
from deskbook.schemas import BAR_DELIVERIES
from deskbook.session import table_path
from deskbook.sources import read_source
from tests import builders as b
from tests.oracle import assert_matches_sql, assert_same_bag, duck, rows_of

D = b.D
CASES = [(jobs.clean_trades, sql.CLEAN_TRADES_SQL), (jobs.mark_to_market_pnl, sql.MARK_TO_MARKET_PNL_SQL),
         (jobs.late_booking_impact, sql.LATE_BOOKING_IMPACT_SQL)]


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_reference_sql(spark, folder, job, statement):
    assert_matches_sql(job(spark, folder), folder, statement)


def test_good_and_bad_trades_are_stored(spark, small_dir):
    n = jobs.clean_trades(spark, small_dir).count()
    good, bad = (spark.read.parquet(table_path(spark, t)) for t in ("clean_trades", "rejected_trades"))
    assert good.where("size(failed_columns) > 0").isEmpty() and bad.where("size(failed_columns) = 0").isEmpty()
    assert good.count() + bad.count() == n and bad.count() > 0


def _queue(folder):
    """Round trips by working through the trades one at a time."""
    con = duck(folder)
    trades = con.execute("""
        SELECT desk, trader_name, ticker, trade_date, trade_type, trade_id, quantity, price
        FROM (SELECT * FROM trade_ledger QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1)
        WHERE desk IN ('Equity Desk', 'FX Desk') AND trade_type IN ('BUY', 'SELL') AND quantity > 0
          AND trader_name IS NOT NULL AND ticker IS NOT NULL AND trade_date IS NOT NULL
        ORDER BY trade_date, trade_type, trade_id""").fetchall()
    rates = {(i, d): c for i, d, c in con.execute("""
        SELECT instrument, run_date, close FROM bar_deliveries WHERE market = 'fx' AND run_date >= DATE '2024-01-01'
        ORDER BY delivery_id""").fetchall()}
    lots, out = defaultdict(deque), []
    for desk, who, ticker, day, side, number, quantity, price in trades:
        fx = desk == "FX Desk"
        open_lots = lots[desk, who, ticker, day if fx else None]
        if side == "BUY":
            open_lots.append([number, day, price, quantity])
            continue
        while quantity and open_lots:
            lot = open_lots[0]
            part = min(quantity, lot[3])
            quantity, lot[3] = quantity - part, lot[3] - part
            if not lot[3]:
                open_lots.popleft()
            if fx and (ticker, day) not in rates:
                continue
            pnl = None if price is None or lot[2] is None else (price - lot[2]) * part
            rate = rates[ticker, day] if fx else 1
            usd = None if pnl is None or rate is None else pnl * rate
            out.append((desk, who, ticker, lot[0], number, lot[1], day, lot[2], price, part, pnl, usd))
    return out


def test_round_trips_equal_a_queue_of_lots(spark, folder):
    want = _queue(folder)
    assert want
    assert_same_bag(rows_of(jobs.fifo_round_trips(spark, folder)), want)


def test_round_trips_with_partial_fills(spark):
    trades = b.ledger(spark, [
        (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "BUY"),
        (2, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 14, 105, "SELL"),  # 4 more than there are
        (3, D(2024, 2, 2), "ana", "Equity Desk", "AAA", 5, 101, "BUY"),
        (4, D(2024, 2, 5), "ana", "Equity Desk", "AAA", 5, 102, "BUY"),
        (5, D(2024, 2, 6), "ana", "Equity Desk", "AAA", 7, 103, "SELL"),
        (6, D(2024, 2, 6), "ana", "Equity Desk", "AAA", 1, None, "SELL"),
    ])
    got = positions.fifo_round_trips(trades, spark.createDataFrame([], BAR_DELIVERIES))
    rows = got.orderBy("sell_trade_id", "buy_trade_id").select("buy_trade_id", "sell_trade_id", "quantity",
                                                              F.col("pnl_usd").cast("int")).collect()
    assert list(map(tuple, rows)) == [(1, 2, 10, 50), (3, 5, 5, 10), (4, 5, 2, 2), (4, 6, 1, None)]


def test_drivers_cover_all_round_trips(spark, folder):
    by_driver = jobs.pnl_by_trade_driver(spark, folder).groupBy("desk").agg(
        F.sum("round_trips"), F.sum("total_pnl_usd"))
    trips = jobs.fifo_round_trips(spark, folder).groupBy("desk").agg(F.count("*"), F.sum("pnl_usd"))
    assert_same_bag(rows_of(by_driver), rows_of(trips))


def test_drivers_of_notes(spark):
    notes = ["Great breakout.", "GREAT BREAKOUT.", " ", None]
    rows = []
    for i, note in enumerate(notes):
        rows += [(2 * i + 1, D(2024, 2, 1), f"t{i}", "Equity Desk", "AAA", 1, 10, "BUY", note),
                 (2 * i + 2, D(2024, 2, 1), f"t{i}", "Equity Desk", "AAA", 1, 12, "SELL", "Awful.")]
    lexicon = spark.createDataFrame([("great", "positive"), ("awful", "negative"), ("breakout", "Market Signal")],
                                    "term string, category string")
    got = positions.pnl_by_trade_driver(b.ledger(spark, rows), spark.createDataFrame([], BAR_DELIVERIES), lexicon)
    assert {(r.trade_driver, r.sentiment, r.round_trips, r.winning_round_trips, int(r.total_pnl_usd))
            for r in got.collect()} == {("Market Signal", "positive", 2, 2, 4), (None, "neutral", 1, 1, 2),
                                        (None, None, 1, 1, 2)}


def test_restated_bars_change_pnl_as_the_leg_book_does(spark, folder):
    deliveries = read_source(spark, folder, "bar_deliveries")
    last = deliveries.join(deliveries.groupBy("market", "run_date", "instrument").agg(
        F.max("delivery_id").alias("delivery_id")).select("delivery_id"), "delivery_id")

    def totals(bars):
        legs = book.trade_pnl(stage_trades(ledger(spark, folder)), *jobs.staged_deliveries(bars))
        return marts.pnl_by_desk(legs).groupBy("desk", "trade_date").agg(F.sum("total_pnl_usd").alias("pnl"))

    want = (totals(deliveries).withColumnRenamed("pnl", "reported").join(totals(last), ["desk", "trade_date"])
            .withColumn("change", F.col("pnl") - F.col("reported")))
    assert_same_bag(rows_of(jobs.restated_bar_impact(spark, folder)), rows_of(want))
