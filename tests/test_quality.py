"""Data-quality checks, freshness, and the CSV seed loader."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deskbook.operators import quality as Q
from deskbook.operators import staging
from deskbook.plans import quality as jobs
from deskbook.plans.inputs import staged
from deskbook.schemas import TARGET_WEIGHTS
from deskbook.sources import load_seed, read_source
from tests import builders as b

D = dt.date


def test_one_violation_each(spark):
    trades = staging.stage_trades(b.ledger(spark, [
        (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "BUY"),
        (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "BUY"),
        (2, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, -5, "SELL"),
        (3, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "HOLD")]))
    assert Q.check_unique(trades, "trade_id").collect()[0].row_count == 2
    assert Q.violations(trades, Q.Check("t", ("price",), "positive")).count() == 1
    assert [r.trade_type for r in Q.check_accepted_values(trades, "trade_type", ("BUY", "SELL")).collect()] == ["HOLD"]
    parents = spark.createDataFrame([(1,), (2,)], "trade_id bigint")
    assert Q.check_relationship(trades, "trade_id", parents, "trade_id").count() == 1


def test_null_passes_value_tests_and_is_a_key_value(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x"), (1.5, None)], "v double, k string")
    assert Q.violations(df, Q.Check("r", ("v",), "between_0_1")).count() == 1
    assert Q.violations(df, Q.Check("r", ("v",), "not_null")).count() == 2
    assert Q.check_unique_combination(df, ["k", "v"]).count() == 1


@pytest.mark.parametrize("newest,status", [
    (dt.datetime(2024, 12, 31, 22, 0, 1), "pass"),   # just under the warn limit
    (dt.datetime(2024, 12, 31, 22, 0, 0), "pass"),   # exactly at it
    (dt.datetime(2024, 12, 31, 21, 59, 59), "warn"),  # just over it
    (dt.datetime(2024, 12, 31, 17, 59, 59), "error"),
])
def test_freshness_limits(spark, newest, status):
    df = spark.createDataFrame([(newest,)], "t timestamp_ntz")
    rule = Q.Freshness("src", "t", dt.timedelta(hours=2), dt.timedelta(hours=6))
    r = Q.check_freshness(df, rule, dt.datetime(2025, 1, 1)).first()
    assert r.status == status
    assert r.age_seconds == int((dt.datetime(2025, 1, 1) - newest).total_seconds())


def test_freshness_without_rows_is_error(spark):
    df = spark.createDataFrame([(None,)], "t date")
    rule = Q.Freshness("src", "t", dt.timedelta(days=1), dt.timedelta(days=2))
    r = Q.check_freshness(df, rule, dt.datetime(2025, 1, 1)).first()
    assert (r.max_loaded_at, r.age_seconds, r.status) == (None, None, "error")


def test_report_has_every_declared_check(spark, small_dir):
    rep = jobs.quality_report(spark, small_dir).collect()
    assert len(rep) == 44 and len({r.check_name for r in rep}) == 44
    assert all(r.status == ("warn" if r.failures > 0 else "pass") for r in rep)
    by = {r.check_name: r.failures for r in rep}
    # The declared desk codes never match the data's spelling.
    assert by["stg_trading_books.desk.accepted_values"] > 0
    assert by["stg_weights.target_allocation.between_0_1"] == 1


def test_stored_failures_equal_failures(spark, small_dir):
    rep = {r.check_name: r.failures for r in jobs.quality_report(spark, small_dir).collect()}
    stored = {r.check_name: r.stored_rows for r in jobs.store_test_failures(spark, small_dir).collect()}
    assert stored == rep
    trades = staged(spark, small_dir).trades
    for check in jobs.STAGED_CHECKS[:13]:
        assert sorted(map(repr, jobs.stored_failures(spark, check).collect())) == sorted(
            map(repr, Q.violations(trades, check).collect())), check.name
    good = trades.where("trade_type = 'BUY' AND quantity > 0").select("trade_id", "quantity").limit(3)
    check = Q.Check("good_trades", ("quantity",), "positive")
    assert jobs._store_failures(spark, {"good_trades": good}, [check]).first().failures == 0
    assert jobs.stored_failures(spark, check).columns == ["trade_id", "quantity"] and jobs.stored_failures(spark, check).isEmpty()

def test_seed_with_trailing_spaces(spark, tmp_path):
    # A hand-edited seed: every value is followed by a space, one field is empty.
    (tmp_path / "w.csv").write_text(
        "region,desk,target_allocation\nNorth America ,Equity Desk ,0.75 \nEurope ,FX Desk ,0.25 \n"
        ",Rates Desk ,0.1000 \n")
    rows = load_seed(spark, str(tmp_path / "w.csv"), TARGET_WEIGHTS).collect()
    assert [(r.region, r.desk, r.target_allocation) for r in rows] == [
        ("North America", "Equity Desk", Decimal("0.7500")), ("Europe", "FX Desk", Decimal("0.2500")),
        (None, "Rates Desk", Decimal("0.1000"))]


def test_seed_rejects_malformed_values(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("region,desk,target_allocation\nEurope ,FX Desk ,lots \n")
    with pytest.raises(Exception):
        load_seed(spark, str(tmp_path / "bad.csv"), TARGET_WEIGHTS).collect()


def test_mart_checks_flag_the_narrow_key(spark, small_dir):
    out = {r.check_name: r for r in jobs.mart_checks(spark, small_dir).collect()}
    assert out["fct_pnl_by_desk.desk+ticker+trade_date.unique_combination"].failures == 0
    assert out["fct_pnl_by_desk.desk+trade_date.unique_combination"].status == "warn"


def test_relationships_hold(spark, small_dir):
    rows = jobs.model_relationship_checks(spark, small_dir).collect()
    assert len(rows) == 4 and all(r.orphans == 0 for r in rows)


def test_duplicate_ids_tell_repeats_from_amendments(spark, tmp_path):
    df = b.ledger(spark, [
        (1, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "BUY"),
        (2, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 10, 100, "BUY"),
        (2, D(2024, 2, 1), "ana", "Equity Desk", "AAA", 20, 100, "BUY")])
    df = df.withColumn("booked_at", F.lit(dt.datetime(2024, 3, 1)))
    df = df.unionByName(df.where(F.col("trade_id") == 1))
    df.write.parquet(str(tmp_path / "trade_ledger.parquet"))
    found = jobs.duplicate_trade_ids(spark, str(tmp_path)).collect()
    assert {r.trade_id: (r.row_count, r.versions) for r in found} == {1: (2, 1), 2: (2, 2)}


def test_source_checks_store_failing_rows(spark, odd_dir):
    report = {r.check_name: r for r in jobs.source_checks(spark, odd_dir).collect()}
    assert len(report) == 10
    row = report["trading_books.trade_date.not_null"]
    stored = jobs.stored_failures(spark, Q.Check("trading_books", ("trade_date",), "not_null"))
    missing = read_source(spark, odd_dir, "trade_ledger").where("trade_date IS NULL").count()
    assert row.failures == stored.count() == missing and row.status == ("warn" if missing else "pass")


def test_driver_mart_faults_are_counted(spark):
    mart = spark.createDataFrame([("ana",), (None,), ("zed",), ("bo",)], "trader_name string")
    trades = spark.createDataFrame([("ana",), ("bo",), (None,)], "trader_name string")
    assert [(r.failures, r.status) for r in jobs.check_driver_mart(mart, trades).collect()] == [(1, "warn"), (1, "warn")]
