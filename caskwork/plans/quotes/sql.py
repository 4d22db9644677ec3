"""DuckDB reference SQL for the quote queries, run against the tables in a data directory."""

from caskwork.functions.sql import drawdown_pct, parse_number, parse_us_timestamp
from caskwork.plans.sales.sql import DAILY_CITY_ALCOHOL

# DuckDB's JSON reader accepts trailing commas, NaN and Infinity, so check for them outside string literals.
OUTSIDE_STRINGS = r"""regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g')"""
LENIENT_JSON = r"(?i),\s*[\]}]|nan|inf"

CHECKED_QUOTES = f"""
WITH objects AS MATERIALIZED (
    SELECT path, line_no,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]')
                     AND NOT regexp_matches({OUTSIDE_STRINGS}, '{LENIENT_JSON}')
           THEN line END AS quote
    FROM quote_json_lines
), members AS (
    SELECT *, list_reverse(json_keys(quote)) AS names, list_reverse(json_extract(quote, '$.*')) AS items
    FROM objects
), fields AS (
    SELECT path, line_no, quote, items[list_position(names, 'symbol')] AS symbol_json,
           items[list_position(names, 'date')] ->> '$' AS date_text,
           replace(items[list_position(names, 'close')] ->> '$', '$', '') AS close_text
    FROM members
)
SELECT path, line_no, symbol_json ->> '$' AS symbol, ({parse_us_timestamp("date_text")})::date AS quote_day,
       {parse_number("close_text")} AS close,
       CASE WHEN quote IS NULL THEN 'bad_json'
            WHEN json_type(symbol_json) IS DISTINCT FROM 'VARCHAR' OR date_text IS NULL OR close_text IS NULL
            THEN 'missing_field'
            WHEN quote_day IS NULL THEN 'bad_date' WHEN close IS NULL THEN 'bad_close' ELSE 'ok' END AS status
FROM fields
"""

QUOTE_JSON_LOAD = f"""
SELECT path, line_no, status, CASE status WHEN 'ok' THEN symbol END AS symbol,
       CASE status WHEN 'ok' THEN epoch_ms(quote_day) END AS ts_ms, CASE status WHEN 'ok' THEN close END AS close
FROM ({CHECKED_QUOTES})
"""

VALID_QUOTES = (
    f"SELECT symbol, quote_day, close FROM ({CHECKED_QUOTES}) WHERE status = 'ok'"
)

NUMBERED_QUOTES = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quote_day, close) AS quote_no FROM ({VALID_QUOTES})
"""


def _drawdown_sql(n: int) -> str:
    peak = f"max(close) OVER (PARTITION BY symbol ORDER BY quote_no ROWS {n - 1} PRECEDING)"
    return f"CASE WHEN quote_no >= {n} THEN {drawdown_pct('close', peak)} END"


DRAWDOWN_MULTI_WINDOW = f"""
SELECT symbol, quote_no, quote_day, close, {_drawdown_sql(5)} AS drawdown_5, {_drawdown_sql(25)} AS drawdown_25,
       {_drawdown_sql(250)} AS drawdown_250
FROM ({NUMBERED_QUOTES})
"""

FULL_FRAMES = f"SELECT *, {_drawdown_sql(25)} AS drawdown_pct FROM ({NUMBERED_QUOTES}) QUALIFY drawdown_pct IS NOT NULL"

ROLLING_DRAWDOWN = (
    f"SELECT symbol, epoch_ms(quote_day) AS ts_ms, drawdown_pct FROM ({FULL_FRAMES})"
)

DAILY_LOWS = f"""
SELECT symbol, quote_day, min(drawdown_pct) AS low, round(low, 6) <= -10 AS deep FROM ({FULL_FRAMES}) GROUP BY 1, 2
"""

DRAWDOWN_EPISODES = f"""
SELECT symbol, min(quote_day) AS start_day, max(quote_day) AS end_day, count(*) AS day_count,
       min(low) AS worst_pct, max(quote_day) = max(last_day) AS ongoing
FROM (
    SELECT *, max(quote_day) OVER (PARTITION BY symbol) AS last_day,
           row_number() OVER (PARTITION BY symbol ORDER BY quote_day)
           - row_number() OVER (PARTITION BY symbol, deep ORDER BY quote_day) AS run
    FROM ({DAILY_LOWS})
) WHERE deep GROUP BY symbol, run
"""

MARKET_DRAWDOWN_BREADTH = f"""
SELECT quote_day, count(*) AS symbol_count, avg(low) AS mean_drawdown_pct, count(*) FILTER (deep) AS deep_count,
       100 * deep_count / symbol_count AS deep_pct,
       first(symbol ORDER BY round(low, 6), symbol) AS worst_symbol,
       first(low ORDER BY round(low, 6), symbol) AS worst_pct
FROM ({DAILY_LOWS}) GROUP BY 1
"""

CONSUMPTION_VS_MARKET_DRAWDOWN = f"""
SELECT city, sale_day, alcohol::double AS total_alcohol, quote_day, mean_drawdown_pct, deep_pct
FROM ({DAILY_CITY_ALCOHOL}) ASOF LEFT JOIN ({MARKET_DRAWDOWN_BREADTH}) ON sale_day >= quote_day
"""

MAX_DRAWDOWN_PER_SYMBOL = f"""
WITH highs AS (
    SELECT symbol, quote_day, max(close) AS close FROM ({VALID_QUOTES}) WHERE close > 0 GROUP BY 1, 2
), falls AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY quote_day) AS peak, 100 * (close - peak) / peak AS fall
    FROM highs
), troughs AS (
    SELECT symbol, quote_day AS trough, peak AS height FROM falls WHERE round(fall, 9) < 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(fall, 9), quote_day) = 1
)
SELECT symbol, count(*) AS day_count, min(if(trough IS NULL, 0, fall)) AS max_drawdown_pct,
       max(quote_day) FILTER (quote_day < trough AND close = height) AS peak_day, max(trough) AS trough_day,
       min(quote_day) FILTER (quote_day > trough AND close >= height) AS recovery_day
FROM falls LEFT JOIN troughs USING (symbol) GROUP BY 1
"""

QUOTE_GAP_AUDIT = f"""
SELECT symbol, quote_day AS last_day, lead(quote_day) OVER w AS next_day,
       (lead(trading_day) OVER w - trading_day - 1)::int AS missing_days
FROM (SELECT DISTINCT symbol, quote_day, dense_rank() OVER (ORDER BY quote_day) AS trading_day FROM ({VALID_QUOTES}))
WINDOW w AS (PARTITION BY symbol ORDER BY quote_day) QUALIFY missing_days > 0
"""
