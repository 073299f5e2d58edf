"""Reference SQL (DuckDB dialect) for the data-quality jobs, used by the tests as an independent check."""

_STG_STOCK = """stg_stock AS (
    SELECT run_date, ticker, open AS open_price, high AS high_price, low AS low_price,
           close AS close_price, volume FROM stock_bars WHERE run_date >= DATE '2024-01-01')"""
_STG_FX = """stg_fx AS (
    SELECT run_date, currency_pair_name, open AS open_rate, high AS high_rate, low AS low_rate,
           close AS close_rate FROM fx_bars WHERE run_date >= DATE '2024-01-01')"""

TRADE_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT trade_id, booked_at, '{c}' AS column_name FROM trade_ledger WHERE {c} IS NULL"
    for c in ["trade_id", "trade_date", "trader_name", "desk", "ticker", "quantity", "price",
              "trade_type"])

NONPOSITIVE_TRADE_VALUES_SQL = """
SELECT trade_id, booked_at, quantity, price, 'quantity' AS test FROM trade_ledger WHERE quantity <= 0
UNION ALL
SELECT trade_id, booked_at, quantity, price, 'price' FROM trade_ledger WHERE price <= 0
"""

INVALID_TRADE_TYPES_SQL = """
SELECT trade_type, count(*) AS row_count FROM trade_ledger
WHERE trade_type IS NOT NULL AND trade_type NOT IN ('BUY', 'SELL') GROUP BY trade_type
"""

DUPLICATE_TRADE_IDS_SQL = """
WITH rows AS (SELECT trade_id, count(*) AS row_count FROM trade_ledger WHERE trade_id IS NOT NULL
         GROUP BY trade_id HAVING count(*) > 1),
versions AS (SELECT trade_id, count(*) AS versions FROM (SELECT DISTINCT * FROM trade_ledger)
             GROUP BY trade_id)
SELECT r.trade_id, r.row_count, v.versions FROM rows r JOIN versions v USING (trade_id)
"""

DUPLICATE_BAR_KEYS_SQL = f"""
WITH {_STG_STOCK}, {_STG_FX}
SELECT 'stock' AS source, run_date, ticker AS instrument, count(*) AS row_count,
       count(DISTINCT close_price) AS distinct_closes
FROM stg_stock GROUP BY run_date, ticker HAVING count(*) > 1
UNION ALL
SELECT 'fx', run_date, currency_pair_name, count(*), count(DISTINCT close_rate)
FROM stg_fx GROUP BY run_date, currency_pair_name HAVING count(*) > 1
"""


def _bar_tests(rel: str, source: str, inst: str, prices: list[str], volume: str | None) -> str:
    cols = ["run_date", inst, *prices] + ([volume] if volume else [])
    parts = [f"SELECT '{source}' AS source, run_date, {inst} AS instrument, '{c}' AS column_name,"
             f" 'not_null' AS test FROM {rel} WHERE {c} IS NULL" for c in cols]
    parts += [f"SELECT '{source}', run_date, {inst}, '{c}', 'positive' FROM {rel} WHERE {c} <= 0"
              for c in prices]
    if volume:
        parts.append(f"SELECT '{source}', run_date, {inst}, '{volume}', 'non_negative' FROM {rel}"
                     f" WHERE {volume} < 0")
    return " UNION ALL ".join(parts)


BAR_VALUE_VIOLATIONS_SQL = (
    f"WITH {_STG_STOCK}, {_STG_FX} "
    + _bar_tests("stg_stock", "stock", "ticker",
                 ["open_price", "high_price", "low_price", "close_price"], "volume")
    + " UNION ALL "
    + _bar_tests("stg_fx", "fx", "currency_pair_name",
                 ["open_rate", "high_rate", "low_rate", "close_rate"], None))

WEIGHT_VIOLATIONS_SQL = """
WITH w AS (SELECT *, count(*) OVER (PARTITION BY region, desk) AS n FROM target_weights)
SELECT region, desk, target_allocation, 'not_null_region' AS test FROM w WHERE region IS NULL
UNION ALL SELECT region, desk, target_allocation, 'not_null_desk' FROM w WHERE desk IS NULL
UNION ALL SELECT region, desk, target_allocation, 'not_null_target' FROM w
          WHERE target_allocation IS NULL
UNION ALL SELECT region, desk, target_allocation, 'between_0_1' FROM w
          WHERE target_allocation < 0 OR target_allocation > 1
UNION ALL SELECT region, desk, target_allocation, 'unique_combination' FROM w WHERE n > 1
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (
    SELECT 'trading_books' AS source_name, 'trade_date' AS loaded_at_field,
           CAST(max(trade_date) AS TIMESTAMP) AS max_loaded_at, 7200 AS warn_s, 21600 AS error_s
    FROM trade_ledger
    UNION ALL
    SELECT 'us_stock_metrics', 'run_date', CAST(max(run_date) AS TIMESTAMP), 86400, 172800
    FROM stock_bars
    UNION ALL
    SELECT 'forex_metrics', 'run_date', CAST(max(run_date) AS TIMESTAMP), 86400, 172800
    FROM fx_bars),
a AS (
    SELECT *, CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00') - epoch(max_loaded_at)) AS BIGINT)
                  AS age_seconds
    FROM m)
SELECT source_name, loaded_at_field, max_loaded_at, age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error' WHEN age_seconds > error_s THEN 'error'
            WHEN age_seconds > warn_s THEN 'warn' ELSE 'pass' END AS status
FROM a
"""
