"""Reference SQL (DuckDB dialect) for the lexicon jobs, used by the tests as an independent check."""

_TOKENS = "regexp_extract_all(lower(notes), '[a-z0-9]+')"


_LEX = """lex AS (
    SELECT list(lower(term)) FILTER (WHERE category = 'positive') AS pos,
           list(lower(term)) FILTER (WHERE category = 'negative') AS neg,
           list(lower(term)) FILTER (WHERE category = 'Market Signal') AS sig,
           list(lower(term)) FILTER (WHERE category = 'Execution Strategy') AS exe
    FROM note_lexicon)"""


def _hits(terms: str) -> str:
    return f"CAST(len(list_filter({_TOKENS}, lambda x: list_contains({terms}, x))) AS INTEGER)"


LEXICON_SENTIMENT_SQL = f"""
WITH {_LEX}, h AS (
    SELECT trade_id, booked_at, {_hits('lex.pos')} AS positive_hits,
           {_hits('lex.neg')} AS negative_hits
    FROM trade_ledger, lex WHERE notes IS NOT NULL)
SELECT *, CASE WHEN positive_hits + negative_hits = 0 THEN 0.0
               ELSE (positive_hits - negative_hits) / (positive_hits + negative_hits) END AS sentiment
FROM h
"""

KEYWORD_DRIVER_SQL = f"""
WITH {_LEX}, h AS (
    SELECT trade_id, booked_at, {_hits('lex.sig')} AS signal_hits,
           {_hits('lex.exe')} AS execution_hits
    FROM trade_ledger, lex WHERE notes IS NOT NULL)
SELECT *, CASE WHEN signal_hits = 0 AND execution_hits = 0 THEN NULL
               WHEN signal_hits >= execution_hits THEN 'Market Signal'
               ELSE 'Execution Strategy' END AS trade_driver
FROM h
"""

TRADER_DRIVERS_FROM_MODEL_SQL = f"""
WITH {_LEX}, answered AS (
    SELECT trader_name, notes || ': ' || answer AS notes, answer, lex.sig AS sig, lex.exe AS exe
    FROM (SELECT trader_name, notes, lex, list_filter({_TOKENS}, lambda x: list_contains(lex.sig || lex.exe, x))[1] AS answer
          FROM trade_ledger, lex WHERE trader_name IS NOT NULL) AS asked),
labelled AS (
    SELECT trader_name, answer, CASE WHEN {_hits('sig')} >= {_hits('exe')} THEN 'Market Signal' ELSE 'Execution Strategy' END
           AS trade_driver
    FROM answered WHERE answer IS NOT NULL)
SELECT trader_name, trade_driver, count(*) AS total_trades, list_sort(list(DISTINCT answer)) AS signals_used,
       CAST(round(CAST(count(*) AS DECIMAL(20,0)) * 100 / sum(count(*)) OVER (PARTITION BY trader_name), 2) AS DECIMAL(5,2))
           AS driver_percentage
FROM labelled GROUP BY trader_name, trade_driver
"""

TRADER_DRIVERS_FROM_LABELS_SQL = """
WITH rows AS (
    SELECT t.trader_name, l.trade_driver, l.signal_answer
    FROM trade_ledger t JOIN note_labels l ON t.trade_id = l.trade_id
    WHERE t.notes IS NOT NULL AND t.trader_name IS NOT NULL AND l.trade_driver IS NOT NULL),
stats AS (
    SELECT trader_name, trade_driver, count(*) AS total_trades,
           list_sort(list(DISTINCT signal_answer) FILTER (WHERE signal_answer IS NOT NULL))
               AS signals_used
    FROM rows GROUP BY 1, 2),
totals AS (SELECT trader_name, sum(total_trades) AS n FROM stats GROUP BY 1)
SELECT s.trader_name, s.trade_driver, s.total_trades, s.signals_used,
       CAST(round(CAST(s.total_trades AS DECIMAL(20,0)) * 100 / t.n, 2) AS DECIMAL(5,2))
           AS driver_percentage
FROM stats s JOIN totals t USING (trader_name)
ORDER BY s.trader_name, s.total_trades DESC, s.trade_driver
"""
