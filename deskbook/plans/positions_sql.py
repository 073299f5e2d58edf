"""DuckDB SQL that states what the position jobs return."""

CLEAN_TRADES_SQL = r"""
WITH trimmed AS (
    SELECT * REPLACE (
        nullif(regexp_replace(trader_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS trader_name,
        nullif(regexp_replace(desk, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS desk,
        nullif(regexp_replace(ticker, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS ticker,
        upper(nullif(regexp_replace(trade_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS trade_type)
    FROM trade_ledger
), spelled AS (
    SELECT kind, lower(value) AS folded, value
    FROM (SELECT 'trader' AS kind, trader_name AS value FROM trimmed
          UNION ALL SELECT 'desk', desk FROM trimmed
          UNION ALL SELECT 'ticker', ticker FROM trimmed)
    WHERE value IS NOT NULL
    GROUP BY kind, value
    QUALIFY row_number() OVER (PARTITION BY kind, lower(value) ORDER BY count(*) DESC, value) = 1
), latest AS (
    SELECT * FROM trimmed QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1
), clean AS (
    SELECT l.trade_id, l.trade_date, t.value AS trader_name, d.value AS desk, i.value AS ticker,
           l.quantity, l.price, l.trade_type, l.notes
    FROM latest l
    LEFT JOIN spelled t ON t.kind = 'trader' AND t.folded = lower(l.trader_name)
    LEFT JOIN spelled d ON d.kind = 'desk' AND d.folded = lower(l.desk)
    LEFT JOIN spelled i ON i.kind = 'ticker' AND i.folded = lower(l.ticker)
)
SELECT *, list_filter([
    CASE WHEN desk IS NULL THEN 'desk' END,
    CASE WHEN price IS NULL OR price <= 0 THEN 'price' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
    CASE WHEN ticker IS NULL THEN 'ticker' END,
    CASE WHEN trade_date IS NULL THEN 'trade_date' END,
    CASE WHEN trade_type IS NULL OR trade_type NOT IN ('BUY', 'SELL') THEN 'trade_type' END,
    CASE WHEN trader_name IS NULL THEN 'trader_name' END], lambda x: x IS NOT NULL) AS failed_columns
FROM clean
"""

MARK_TO_MARKET_PNL_SQL = f"""
WITH good AS (
    SELECT *, CASE trade_type WHEN 'BUY' THEN quantity ELSE -quantity END AS signed
    FROM ({CLEAN_TRADES_SQL}) WHERE len(failed_columns) = 0 AND desk IN ('Equity Desk', 'FX Desk')
), closes AS (
    SELECT CASE market WHEN 'stock' THEN 'Equity Desk' ELSE 'FX Desk' END AS desk, instrument, run_date, close
    FROM bar_deliveries WHERE close IS NOT NULL AND run_date >= DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY market, instrument, run_date ORDER BY delivery_id DESC) = 1
), valued AS (
    SELECT c.desk, c.instrument AS ticker, c.run_date, c.close, sum(g.signed)::BIGINT AS position,
           (sum(g.signed)::DECIMAL(18,0) * c.close)::DECIMAL(38,4) AS market_value,
           (sum(g.signed)::DECIMAL(18,0) * c.close - sum(g.signed * g.price))::DECIMAL(38,4) AS pnl
    FROM closes c JOIN good g ON g.desk = c.desk AND g.ticker = c.instrument AND g.trade_date <= c.run_date
    GROUP BY c.desk, c.instrument, c.run_date, c.close
), converted AS (
    SELECT *, CASE desk WHEN 'FX Desk' THEN pnl::DECIMAL(25,4) * close ELSE pnl::DECIMAL(38,8) END AS pnl_usd FROM valued
)
SELECT *, pnl_usd - coalesce(lag(pnl_usd) OVER (PARTITION BY desk, ticker ORDER BY run_date), 0) AS daily_pnl_usd
FROM converted
"""

LATE_BOOKING_IMPACT_SQL = """
WITH pairs AS (
    SELECT b.desk, s.trade_date, (s.price - b.price) * b.quantity * coalesce(f.close, r.one) AS pnl_usd,
           greatest(b.booked_at, s.booked_at) < s.trade_date + INTERVAL 1 DAY AS known
    FROM trade_ledger b
    JOIN trade_ledger s ON s.desk = b.desk AND s.trader_name = b.trader_name AND s.ticker = b.ticker
        AND b.trade_type = 'BUY' AND s.trade_type = 'SELL' AND b.desk IN ('Equity Desk', 'FX Desk')
        AND (b.trade_date = s.trade_date OR (b.desk = 'Equity Desk' AND b.trade_date < s.trade_date))
    LEFT JOIN (SELECT 'Equity Desk' AS desk, 1::DECIMAL(12,4) AS one) r ON r.desk = b.desk
    LEFT JOIN fx_bars f ON b.desk = 'FX Desk' AND f.currency_pair_name = s.ticker AND f.run_date = s.trade_date
        AND f.run_date >= DATE '2024-01-01'
    WHERE b.desk = 'Equity Desk' OR f.run_date IS NOT NULL
)
SELECT desk, trade_date, coalesce(sum(pnl_usd) FILTER (known), 0) AS first_pnl_usd,
       coalesce(sum(pnl_usd), 0) AS final_pnl_usd,
       coalesce(sum(pnl_usd), 0) - coalesce(sum(pnl_usd) FILTER (known), 0) AS late_pnl_usd,
       count(*) FILTER (NOT known) AS late_pairs
FROM pairs GROUP BY desk, trade_date
"""
