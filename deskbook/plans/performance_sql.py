"""DuckDB SQL that states what the jobs on performance, risk, surveillance and history return."""

from deskbook.plans.positions_sql import CLEAN_TRADES_SQL, MARK_TO_MARKET_PNL_SQL

TRADE_SURVEILLANCE_SQL = f"""
WITH good AS (
    SELECT * FROM ({CLEAN_TRADES_SQL}) WHERE len(failed_columns) = 0 AND desk IN ('Equity Desk', 'FX Desk')
), bars AS (
    SELECT * FROM bar_deliveries WHERE run_date >= DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY market, instrument, run_date ORDER BY delivery_id DESC) = 1
)
SELECT trade_id, 'off_market' AS alert, trade_date, trader_name, desk, ticker, trade_type, quantity, price,
       CASE WHEN price > high THEN high ELSE low END AS passed_price, NULL::BIGINT AS counterpart_id
FROM good JOIN bars ON run_date = trade_date AND instrument = ticker
    AND market = CASE desk WHEN 'FX Desk' THEN 'fx' ELSE 'stock' END
WHERE coalesce(price > high, false) OR coalesce(price < low, false)
UNION ALL
SELECT a.trade_id, 'wash_trade', a.trade_date, a.trader_name, a.desk, a.ticker, a.trade_type, a.quantity, a.price,
       NULL, min(b.trade_id)
FROM good a JOIN good b USING (desk, trader_name, ticker, trade_date, quantity, price)
WHERE a.trade_type <> b.trade_type GROUP BY ALL
"""

SIGNAL_TRACK_RECORD_SQL = f"""
WITH good AS (
    SELECT *, regexp_extract_all(lower(notes), '[a-z0-9]+') AS words
    FROM ({CLEAN_TRADES_SQL}) WHERE len(failed_columns) = 0 AND desk IN ('Equity Desk', 'FX Desk')
), bars AS (
    SELECT *, row_number() OVER (PARTITION BY market, instrument ORDER BY run_date) AS place FROM (
        SELECT * FROM bar_deliveries WHERE close IS NOT NULL AND run_date >= DATE '2024-01-01'
        QUALIFY row_number() OVER (PARTITION BY market, instrument, run_date ORDER BY delivery_id DESC) = 1)
), moves AS (
    SELECT l.term, h.horizon, l.category,
           (n.close - f.close)::DOUBLE / f.close::DOUBLE * 100 * CASE trade_type WHEN 'BUY' THEN 1 ELSE -1 END AS move
    FROM good t
    JOIN note_lexicon l ON l.category IN ('Market Signal', 'Execution Strategy') AND list_contains(t.words, l.term)
    JOIN bars f ON f.run_date = t.trade_date AND f.instrument = t.ticker AND f.close > 0
        AND f.market = CASE t.desk WHEN 'FX Desk' THEN 'fx' ELSE 'stock' END
    CROSS JOIN (VALUES (1), (5), (20)) h(horizon)
    JOIN bars n ON n.market = f.market AND n.instrument = f.instrument AND n.place = f.place + h.horizon
)
SELECT term, horizon, category, count(*), count(*) FILTER (move > 0), avg(move) FROM moves GROUP BY ALL
"""

DESK_VALUE_AT_RISK_SQL = f"""
WITH days AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS day
    FROM (SELECT DISTINCT run_date FROM bar_deliveries WHERE run_date >= DATE '2024-01-01')
), valued AS (
    SELECT desk, ticker, day, CASE desk WHEN 'FX Desk' THEN market_value::DECIMAL(25,4) * close
                                        ELSE market_value::DECIMAL(38,8) END AS exposure,
           lead(day) OVER (PARTITION BY desk, ticker ORDER BY day) AS next_day
    FROM ({MARK_TO_MARKET_PNL_SQL}) JOIN days USING (run_date)
), held AS (
    SELECT v.desk, v.ticker, d.day, v.exposure
    FROM valued v JOIN days d ON d.day >= v.day AND (v.next_day IS NULL OR d.day < v.next_day) WHERE d.day >= 100
), moves AS (
    SELECT CASE market WHEN 'stock' THEN 'Equity Desk' ELSE 'FX Desk' END AS desk, instrument AS ticker, day,
           CASE WHEN open > 0 THEN (close - open)::DOUBLE / open::DOUBLE ELSE 0 END AS move
    FROM (SELECT * FROM bar_deliveries WHERE close IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY market, instrument, run_date ORDER BY delivery_id DESC) = 1)
    JOIN days USING (run_date)
), losses AS (
    SELECT h.desk, h.day, d.day AS tried, -sum(h.exposure::DOUBLE * coalesce(m.move, 0)) AS loss
    FROM held h JOIN days d ON d.day BETWEEN h.day - 99 AND h.day + 1
    LEFT JOIN moves m ON m.desk = h.desk AND m.ticker = h.ticker AND m.day = d.day
    GROUP BY ALL
), risk AS (
    SELECT desk, day, list_reverse_sort(list(loss) FILTER (tried <= day))[5] AS var_usd,
           max(loss) FILTER (tried > day) AS next_loss
    FROM losses GROUP BY ALL
)
SELECT r.desk, run_date, (SELECT sum(exposure) FROM held h WHERE h.desk = r.desk AND h.day = r.day), var_usd, next_loss,
       next_loss > var_usd
FROM risk r JOIN days USING (day)
"""

TRADE_HISTORY_SQL = """
WITH bookings AS (
    SELECT * FROM trade_ledger QUALIFY row_number() OVER (PARTITION BY trade_id, booked_at) = 1
), compared AS (
    SELECT *, row_number() OVER w AS place, list_filter([
        CASE WHEN desk IS DISTINCT FROM lag(desk) OVER w THEN 'desk' END,
        CASE WHEN notes IS DISTINCT FROM lag(notes) OVER w THEN 'notes' END,
        CASE WHEN price IS DISTINCT FROM lag(price) OVER w THEN 'price' END,
        CASE WHEN quantity IS DISTINCT FROM lag(quantity) OVER w THEN 'quantity' END,
        CASE WHEN ticker IS DISTINCT FROM lag(ticker) OVER w THEN 'ticker' END,
        CASE WHEN trade_date IS DISTINCT FROM lag(trade_date) OVER w THEN 'trade_date' END,
        CASE WHEN trade_type IS DISTINCT FROM lag(trade_type) OVER w THEN 'trade_type' END,
        CASE WHEN trader_name IS DISTINCT FROM lag(trader_name) OVER w THEN 'trader_name' END],
        lambda x: x IS NOT NULL) AS changes
    FROM bookings WINDOW w AS (PARTITION BY trade_id ORDER BY booked_at)
)
SELECT * EXCLUDE (booked_at, place, changes), booked_at AS valid_from,
       lead(booked_at) OVER (PARTITION BY trade_id ORDER BY booked_at) AS valid_to,
       CASE WHEN place = 1 THEN [] ELSE changes END AS changed_columns
FROM compared WHERE place = 1 OR len(changes) > 0
"""
