"""DuckDB reference queries that compute the streaming jobs' final results from the tables in a data folder."""

from caskwork.functions.sql import drawdown_pct, ratio
from caskwork.plans.quotes.sql import NUMBERED_QUOTES, ROLLING_DRAWDOWN
from caskwork.plans.sales.sql import ALCOHOL_LINES, CATEGORY_LINE_COUNTS
from caskwork.plans.study.sql import CITY_YEAR_RATES_NORMALIZED

STREAM_CATEGORY_COUNTS = CATEGORY_LINE_COUNTS

STREAM_ROLLING_DRAWDOWN = ROLLING_DRAWDOWN

STREAM_SALES_ENRICH = f"""
SELECT invoice_item_number, loaded_at, purchase_date, replace(coalesce(city, ''), '"', '') AS city, price,
       alcohol AS pure_alcohol_volume, replace(coalesce(store_name, ''), '"', '') AS store_name
FROM ({ALCOHOL_LINES})
"""

STREAM_DAILY_CITY_CONSUMPTION = f"""
SELECT sale_day, city, count(*) AS line_count, sum(alcohol)::double AS total_alcohol_consumption,
       {ratio("sum(alcohol)", "sum(price)")} AS avg_alcohol_price
FROM ({ALCOHOL_LINES}) WHERE sale_day IS NOT NULL GROUP BY 1, 2
"""

STREAM_SALES_DEDUP = """
SELECT invoice_item_number, sale_date, category_name, bottles_sold, sale_dollars, volume_sold_liters
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM liquor_lines)
"""

STREAM_CITY_YEAR_RATES = f"""
SELECT year, city, population, total_alcohol, avg_alcohol_consumption, violent_crime_total_rate,
       property_crime_total_rate
FROM ({CITY_YEAR_RATES_NORMALIZED})
"""

STREAM_DRAWDOWN_WATCHLIST = f"""
SELECT *, {drawdown_pct("close", "peak_close")} AS drawdown_pct, round(drawdown_pct, 6) <= -10 AS alert
FROM (
    SELECT symbol, quote_no AS quote_count, quote_day, close,
           max(close) OVER (PARTITION BY symbol ORDER BY quote_no ROWS 24 PRECEDING) AS peak_close
    FROM ({NUMBERED_QUOTES}) QUALIFY quote_no = count(*) OVER (PARTITION BY symbol) AND quote_no >= 25
)
"""
