"""The project's declared data tests, freshness rules and the reports built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.operators import book, desk_daily, marts
from deskbook.operators import quality as Q
from deskbook.operators.quality import Check, Freshness
from deskbook.plans.inputs import ledger, staged
from deskbook.plans.notes import trader_drivers
from deskbook.session import table_path
from deskbook.sources import read_source, write_table

# Code lists as declared for desks and regions. The data spells them differently
# ('Equity Desk', 'Europe'), so these checks report every value; that is the point
# of keeping the declared lists as they are.
DECLARED_DESKS = ("EQUITIES", "FIXED_INCOME", "FX", "COMMODITIES", "DERIVATIVES")
DECLARED_REGIONS = ("NORTH_AMERICA", "EUROPE", "ASIA_PACIFIC", "EMERGING_MARKETS")
TRADE_SIDES = ("BUY", "SELL")

TRADES, STOCK, FX, WEIGHTS = ("stg_trading_books", "stg_stock_metrics", "stg_forex_metrics",
                              "stg_weights")


def _nn(rel: str, *cols: str) -> list[Check]:
    return [Check(rel, (c,), "not_null") for c in cols]


STAGED_CHECKS: list[Check] = [
    *_nn(TRADES, "trade_id", "trade_date", "trader_name", "desk", "ticker", "quantity", "price",
         "trade_type"),
    Check(TRADES, ("trade_id",), "unique"),
    Check(TRADES, ("trade_type",), "accepted_values", TRADE_SIDES),
    Check(TRADES, ("desk",), "accepted_values", DECLARED_DESKS),
    Check(TRADES, ("quantity",), "positive"),
    Check(TRADES, ("price",), "positive"),
    *_nn(STOCK, "run_date", "ticker", "open_price", "high_price", "low_price", "close_price",
         "volume"),
    *[Check(STOCK, (c,), "positive") for c in ("open_price", "high_price", "low_price",
                                               "close_price")],
    Check(STOCK, ("volume",), "non_negative"),
    Check(STOCK, ("run_date", "ticker"), "unique_combination"),
    *_nn(FX, "run_date", "currency_pair_name", "open_rate", "high_rate", "low_rate", "close_rate"),
    *[Check(FX, (c,), "positive") for c in ("open_rate", "high_rate", "low_rate", "close_rate")],
    Check(FX, ("run_date", "currency_pair_name"), "unique_combination"),
    *_nn(WEIGHTS, "region", "desk", "target_allocation"),
    Check(WEIGHTS, ("desk",), "accepted_values", DECLARED_DESKS),
    Check(WEIGHTS, ("region",), "accepted_values", DECLARED_REGIONS),
    Check(WEIGHTS, ("target_allocation",), "between_0_1"),
    Check(WEIGHTS, ("region", "desk"), "unique_combination"),
]

SOURCES = {"trading_books": "trade_ledger", "us_stock_metrics": "stock_bars", "forex_metrics": "fx_bars",
           "weights_table": "target_weights"}
SOURCE_CHECKS: list[Check] = [
    *_nn("trading_books", "trade_id", "trade_date"),
    Check("trading_books", ("trade_id",), "unique"),
    *_nn("us_stock_metrics", "run_date", "ticker"),
    *_nn("forex_metrics", "run_date", "currency_pair_name"),
    *_nn("weights_table", "region", "desk", "target_allocation"),
]

MART = "fct_pnl_by_desk"
MART_CHECKS: list[Check] = [
    *_nn(MART, "desk", "trade_date", "total_pnl_usd"),
    Check(MART, ("desk",), "accepted_values", DECLARED_DESKS),
    Check(MART, ("desk", "trade_date"), "unique_combination"),
    Check(MART, ("desk", "ticker", "trade_date"), "unique_combination"),
]

FRESHNESS_RULES = {
    "trading_books": (Freshness("trading_books", "trade_date", dt.timedelta(hours=2),
                                dt.timedelta(hours=6)), "trade_ledger"),
    "us_stock_metrics": (Freshness("us_stock_metrics", "run_date", dt.timedelta(days=1),
                                   dt.timedelta(days=2)), "stock_bars"),
    "forex_metrics": (Freshness("forex_metrics", "run_date", dt.timedelta(days=1),
                                dt.timedelta(days=2)), "fx_bars"),
}

# The moment freshness is graded at when the caller gives none: the first
# instant after the last day the tables cover.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def _staged_relations(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = staged(spark, data_dir)
    return {TRADES: s.trades, STOCK: s.stock_bars, FX: s.fx_bars, WEIGHTS: s.weights}


def _store_row_failures(rows: DataFrame, relation: str, checks: Sequence[Check]) -> list[tuple[str, str, int]]:
    """Store the failing rows of all row-level checks of a relation in one scan and one write, one partition per check."""
    path = table_path(rows.sparkSession, f"test_failures/{relation}")
    found = Q.failing_rows(rows, checks)
    found.write.mode("overwrite").partitionBy("check_name").parquet(path)
    stored = rows.sparkSession.read.schema(found.schema).parquet(path)
    counts = {r["check_name"]: r["count"] for r in stored.groupBy("check_name").count().collect()}
    if not counts:  # an empty partition still tells readers the columns
        rows.limit(0).write.parquet(f"{path}/check_name={checks[0].name}")
    return [(check.name, relation, counts.get(check.name, 0)) for check in checks]


def _store_failures(spark: SparkSession, relations: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Store the failing rows or keys of each check, in place of the previous ones (see :func:`stored_failures`).

    Returns ``check_name, relation, failures`` with the stored tables' sizes. Relations and key checks run side by side.
    """
    def store_keys(check: Check) -> list[tuple[str, str, int]]:
        found = Q.violations(relations[check.relation], check)
        return [(check.name, check.relation, write_table(found, table_path(spark, f"test_failures/{check.name}")).count())]

    with ThreadPoolExecutor(8) as pool:
        row_checks = {name: [c for c in checks if c.relation == name and c.kind in Q.ROW_KINDS] for name in relations}
        jobs = [pool.submit(_store_row_failures, relations[name], name, own) for name, own in row_checks.items() if own]
        jobs += [pool.submit(store_keys, c) for c in checks if c.kind in Q.KEY_KINDS]
        counts = {row[0]: row for job in jobs for row in job.result()}
    return spark.createDataFrame([counts[c.name] for c in checks], "check_name string, relation string, failures long")


def stored_failures(spark: SparkSession, check: Check) -> DataFrame:
    """What the last run stored for a check: failing rows, or offending values with their row counts; empty if it passed."""
    if check.kind in Q.KEY_KINDS:
        return spark.read.parquet(table_path(spark, f"test_failures/{check.name}"))
    return spark.read.parquet(table_path(spark, f"test_failures/{check.relation}")).where(
        F.col("check_name") == check.name).drop("check_name")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 44 declared tests on the staged inputs: failures and status per test, failing rows stored."""
    return Q.graded(_store_failures(spark, _staged_relations(spark, data_dir), STAGED_CHECKS))


def store_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each test's failing rows as a table named after the test; report their sizes."""
    return _store_failures(spark, _staged_relations(spark, data_dir), STAGED_CHECKS).select(
        "check_name", F.col("failures").alias("stored_rows"))


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tests declared on the raw sources, before staging drops early bars; failing rows are stored."""
    relations = {name: read_source(spark, data_dir, table) for name, table in SOURCES.items()}
    return Q.graded(_store_failures(spark, relations, SOURCE_CHECKS)).withColumnRenamed("relation", "source")


def driver_mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every row of the driver mart names a trader who occurs among the staged trades."""
    return check_driver_mart(trader_drivers(spark, data_dir), staged(spark, data_dir).trades)


def check_driver_mart(mart: DataFrame, trades: DataFrame) -> DataFrame:
    """The tests declared on the driver mart; failing rows are stored, in place of the previous ones."""
    name = "fct_trader_drivers.trader_name"
    found = {f"{name}.not_null": Q.check_not_null(mart, "trader_name"),
             f"{name}.relationships": Q.check_relationship(mart, "trader_name", trades, "trader_name")}
    counts = [(check, write_table(rows, table_path(mart.sparkSession, f"test_failures/{check}")).count())
              for check, rows in found.items()]
    return Q.graded(mart.sparkSession.createDataFrame(counts, "check_name string, failures long"))


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared tests on the daily desk mart, including the too-narrow desk+date key."""
    s = staged(spark, data_dir)
    mart = desk_daily.pnl_by_desk(s.trades, s.stock_bars, s.fx_bars)
    return Q.quality_report({MART: mart}, MART_CHECKS).select("check_name", "failures", "status")


def source_freshness(spark: SparkSession, data_dir: str,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pass, warn or error per source by the age of its newest row at ``as_of``."""
    parts = [Q.check_freshness(read_source(spark, data_dir, table), rule, as_of)
             for rule, table in FRESHNESS_RULES.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- row-level lists

REQUIRED_TRADE_FIELDS = ["trade_id", "trade_date", "trader_name", "desk", "ticker", "quantity",
                         "price", "trade_type"]


def trade_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ledger row and required field that is NULL (one scan, no shuffle)."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in
                                 REQUIRED_TRADE_FIELDS]), lambda x: x.isNotNull())
    return ledger(spark, data_dir).select("trade_id", "booked_at",
                                          F.explode(missing).alias("column_name"))


def duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids booked more than once; versions counts distinct rows (NULL equal to NULL)."""
    rows = ledger(spark, data_dir)
    # whole rows, notes included, only move for the ids that are repeated
    repeated = rows.where(F.col("trade_id").isNotNull()).groupBy("trade_id").count().where("count > 1").select("trade_id")
    return (rows.join(repeated, "trade_id", "left_semi").groupBy("trade_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.struct(*rows.columns)).alias("versions")))


def invalid_trade_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows per side value that is neither exactly BUY nor SELL (NULL not reported)."""
    return (Q.check_accepted_values(ledger(spark, data_dir), "trade_type", TRADE_SIDES)
            .select("trade_type", F.col("row_count").cast("bigint")))


def nonpositive_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose quantity or price is zero or negative, one row per failed test."""
    tests = F.filter(F.array(F.when(F.col("quantity") <= 0, F.lit("quantity")),
                             F.when(F.col("price") <= 0, F.lit("price"))),
                     lambda x: x.isNotNull())
    return ledger(spark, data_dir).select("trade_id", "booked_at", "quantity", "price",
                                          F.explode(tests).alias("test"))


def _bar_violations(bars: DataFrame, source: str, instrument: str, prices: list[str],
                    volume: str | None) -> DataFrame:
    tests = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("c"), F.lit("not_null").alias("t")))
             for c in ["run_date", instrument, *prices] + ([volume] if volume else [])]
    tests += [F.when(F.col(c) <= 0, F.struct(F.lit(c).alias("c"), F.lit("positive").alias("t")))
              for c in prices]
    if volume:
        tests.append(F.when(F.col(volume) < 0,
                            F.struct(F.lit(volume).alias("c"), F.lit("non_negative").alias("t"))))
    failed = F.filter(F.array(*tests), lambda x: x.isNotNull())
    return (bars.select(F.lit(source).alias("source"), "run_date",
                        F.col(instrument).alias("instrument"), F.explode(failed).alias("f"))
            .select("source", "run_date", "instrument", F.col("f.c").alias("column_name"),
                    F.col("f.t").alias("test")))


def bar_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bars with a missing value, a non-positive price or a negative volume."""
    s = staged(spark, data_dir)
    stock = _bar_violations(s.stock_bars, "stock", "ticker",
                            ["open_price", "high_price", "low_price", "close_price"], "volume")
    fx = _bar_violations(s.fx_bars, "fx", "currency_pair_name",
                         ["open_rate", "high_rate", "low_rate", "close_rate"], None)
    return stock.unionByName(fx)


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys occurring more than once; distinct_closes tells repeats (1) from restatements."""
    s = staged(spark, data_dir)

    def dupes(bars: DataFrame, source: str, instrument: str, close: str) -> DataFrame:
        return (bars.groupBy("run_date", F.col(instrument).alias("instrument"))
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_distinct(close).alias("distinct_closes"))
                .where(F.col("row_count") > 1)
                .select(F.lit(source).alias("source"), "run_date", "instrument", "row_count",
                        "distinct_closes"))

    return (dupes(s.stock_bars, "stock", "ticker", "close_price")
            .unionByName(dupes(s.fx_bars, "fx", "currency_pair_name", "close_rate")))


def weight_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows that are incomplete, outside 0..1, or repeat a region and desk."""
    from pyspark.sql import Window
    w = read_source(spark, data_dir, "target_weights")
    repeats = F.count(F.lit(1)).over(Window.partitionBy("region", "desk"))
    tests = F.filter(F.array(
        F.when(F.col("region").isNull(), F.lit("not_null_region")),
        F.when(F.col("desk").isNull(), F.lit("not_null_desk")),
        F.when(F.col("target_allocation").isNull(), F.lit("not_null_target")),
        F.when((F.col("target_allocation") < 0) | (F.col("target_allocation") > 1),
               F.lit("between_0_1")),
        F.when(F.col("_repeats") > 1, F.lit("unique_combination"))), lambda x: x.isNotNull())
    return (w.withColumn("_repeats", repeats)
            .select("region", "desk", "target_allocation", F.explode(tests).alias("test")))


def model_relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key relationships between built relations: orphan child rows per relationship."""
    s = staged(spark, data_dir)
    equity = book.equity_trade_pnl(s.trades, s.stock_bars)
    fx = book.fx_trade_pnl(s.trades, s.fx_bars)
    legs = book.combine_books(equity, fx)
    target = marts.pnl_vs_target(desk_daily.pnl_by_desk(s.trades, s.stock_bars, s.fx_bars), s.weights)
    rels = [
        ("int_trade_pnl", legs, "stg_trading_books", s.trades, "trade_id"),
        ("int_equity_trade_pnl", equity, "int_trade_pnl", legs, "trade_id"),
        ("int_fx_trade_pnl", fx, "int_trade_pnl", legs, "trade_id"),
        ("fct_pnl_vs_target", target, "stg_weights", s.weights, "desk"),
    ]
    parts = [Q.check_relationship(child.select(fld), fld, parent, fld)
             .agg(F.count(F.lit(1)).cast("bigint").alias("orphans"))
             .select(F.lit(cname).alias("child"), F.lit(pname).alias("parent"),
                     F.lit(fld).alias("field"), "orphans")
             for cname, child, pname, parent, fld in rels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("orphans") > 0, F.lit(Q.WARN))
                          .otherwise(F.lit(Q.PASS)))
