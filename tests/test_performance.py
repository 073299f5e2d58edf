"""Attribution, track records, value at risk, surveillance and trade history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskbook.operators import history, surveillance
from deskbook.plans import performance as jobs
from deskbook.plans import performance_sql as sql
from deskbook.plans import positions
from deskbook.schemas import BAR_DELIVERIES
from tests import builders as b
from tests.oracle import assert_matches_sql, assert_same_bag, duck, rows_of

CASES = [(jobs.trade_surveillance, sql.TRADE_SURVEILLANCE_SQL), (jobs.signal_track_record, sql.SIGNAL_TRACK_RECORD_SQL),
         (jobs.desk_value_at_risk, sql.DESK_VALUE_AT_RISK_SQL), (jobs.trade_history, sql.TRADE_HISTORY_SQL)]


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_reference_sql(spark, folder, job, statement):
    assert_matches_sql(job(spark, folder), folder, statement)


def test_attribution_equals_trip_by_trip_sums(spark, folder):
    bars = {}
    for market, name, day, opened, closed in duck(folder).execute(
            "SELECT market, instrument, run_date, open, close FROM bar_deliveries "
            "WHERE run_date >= DATE '2024-01-01' ORDER BY delivery_id").fetchall():
        bars["FX Desk" if market == "fx" else "Equity Desk", name, day] = opened, closed
    want = {}
    for t in positions.fifo_round_trips(spark, folder).collect():
        sums = want.setdefault((t.desk, t.trader_name), [0] * 6)
        sums[0] += 1
        if t.pnl_usd is None:
            continue
        sums[1] += t.pnl_usd
        opened = bars.get((t.desk, t.ticker, t.buy_date), (None, None))[0]
        closed = bars.get((t.desk, t.ticker, t.sell_date), (None, None))[1]
        if opened is None or closed is None:
            sums[5] += t.pnl_usd
            continue
        times = t.quantity * (closed if t.desk == "FX Desk" else 1)
        for i, gain in enumerate([closed - opened, opened - t.buy_price, t.sell_price - closed], 2):
            sums[i] += gain * times
    got = jobs.pnl_attribution(spark, folder)
    assert all(r.total_pnl_usd == r.market_pnl_usd + r.buying_pnl_usd + r.selling_pnl_usd + r.unexplained_pnl_usd
               for r in got.collect())
    assert_same_bag(rows_of(got), [(*who, *sums) for who, sums in want.items()])


def test_wash_trades_name_the_first_counterpart(spark):
    day = b.D(2024, 2, 1)
    rows = [(i, day, who, "Equity Desk", "AAA", quantity, 10, side) for i, who, quantity, side in [
        (1, "ana", 5, "BUY"), (2, "ana", 5, "BUY"), (3, "ana", 5, "SELL"), (4, "ana", 6, "SELL"), (5, "bo", 5, "SELL")]]
    clean = b.ledger(spark, rows).withColumn("failed_columns", F.array().cast("array<string>"))
    got = surveillance.trade_surveillance(clean, spark.createDataFrame([], BAR_DELIVERIES))
    assert {(r.trade_id, r.alert, r.counterpart_id) for r in got.collect()} == {
        (1, "wash_trade", 3), (2, "wash_trade", 3), (3, "wash_trade", 1)}
