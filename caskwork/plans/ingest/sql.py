"""DuckDB SQL equivalents of the ingestion queries, run against the tables in a data directory."""

from caskwork.functions.sql import parse_csv_fields, ratio
from caskwork.plans.sales.sql import (
    STRENGTHS,
    TYPED_PORTAL_LINES,
    daily_consumption,
    enriched,
)

DATE_RANGE_IMPORT = f"""
SELECT sale_day, invoice_item_number, store_number, city, category_name, price, liters
FROM ({TYPED_PORTAL_LINES}) WHERE sale_day BETWEEN '2020-01-01' AND '2020-12-31'
"""

OVERLAPPING_RANGE_RELOAD = f"""
SELECT sale_day, CASE WHEN sale_day < '2020-06-01' THEN 1 ELSE 2 END AS load_no, count(*) AS line_count,
       sum(price)::decimal(28,2) AS dollars, sum(liters)::decimal(28,3) AS liters
FROM ({TYPED_PORTAL_LINES})
WHERE sale_day BETWEEN '2020-01-01' AND '2020-12-31' AND (sale_day >= '2020-06-01' OR loaded_at < '2020-07-01')
GROUP BY 1
"""

SALES_DELIVERY_LAG = f"""
SELECT date_trunc('month', sale_day)::date AS sale_month, count(*) AS line_count,
       100 * avg((days <= 7)::int) AS within_7d_pct, 100 * avg((days <= 30)::int) AS within_30d_pct,
       100 * avg((days <= 90)::int) AS within_90d_pct, max(days)::int AS longest_lag_days
FROM (SELECT sale_day, loaded_at::date - sale_day AS days FROM ({TYPED_PORTAL_LINES}))
WHERE sale_day IS NOT NULL GROUP BY 1
"""

SALES_CORRECTION_UPSERT = f"""
SELECT invoice_item_number, purchase_date, city, category_name, price, liters, loaded_at
FROM ({TYPED_PORTAL_LINES})
QUALIFY row_number() OVER (
    PARTITION BY invoice_item_number
    ORDER BY loaded_at DESC, liters DESC NULLS LAST, price DESC NULLS LAST, purchase_date DESC NULLS LAST,
             city DESC NULLS LAST, category_name DESC NULLS LAST) = 1
"""

DAILY_CONSUMPTION_REFRESH = f"""
SELECT purchase_date::date AS sale_day, city, count(*) AS line_count,
       sum(liters::decimal(28,3) * abv_pct)::double AS total_alcohol,
       {ratio("total_alcohol", "sum(price)")} AS alcohol_per_dollar
FROM ({SALES_CORRECTION_UPSERT}) JOIN ({STRENGTHS}) USING (category_name)
WHERE purchase_date IS NOT NULL AND liters IS NOT NULL GROUP BY 1, 2
"""

CSV_RECORD_REPAIR = """
WITH pieces AS (
    SELECT *, string_split(line, '"') AS between_quotes,
           sum(len(between_quotes) - 1) OVER (PARTITION BY path ORDER BY line_no) AS quotes_after,
           quotes_after - len(between_quotes) + 1 AS quotes_before
    FROM wrapped_csv_lines WHERE line_no <> 0
), counted AS (
    SELECT *, list_sum(list_transform(between_quotes, lambda piece, i:
                  CASE WHEN (quotes_before + i) % 2 = 1 THEN len(string_split(piece, ',')) - 1 ELSE 0 END))
              AS commas
    FROM pieces
), placed AS (
    SELECT *, ((sum(commas) OVER (PARTITION BY path ORDER BY line_no) - commas) // 23)::bigint AS record_no
    FROM counted
), records AS (
    SELECT path, min(line_no) AS first_line_no, record_no, string_agg(line, '' ORDER BY line_no) AS record,
           bool_and(sum(commas) = 23 AND max(quotes_after) % 2 = 0) OVER (PARTITION BY path ORDER BY record_no)
               AS valid
    FROM placed GROUP BY path, record_no
)
SELECT * FROM records WHERE valid
UNION ALL
SELECT path, line_no, NULL, line, false FROM placed JOIN records USING (path, record_no) WHERE NOT valid
"""

REPAIRED_DAILY_CONSUMPTION = daily_consumption(
    enriched(
        f"SELECT {parse_csv_fields('record')} AS f FROM ({CSV_RECORD_REPAIR}) WHERE valid"
    )
)

SOURCE_FILE_INVENTORY = """
SELECT source, path, count(*) AS line_count, count(*) FILTER (line = '') AS blank_lines,
       sum(strlen(line) + 1)::bigint AS size_bytes, max(strlen(line)) AS longest_line_bytes
FROM (
    SELECT 'sales_csv_lines' AS source, path, line FROM sales_csv_lines
    UNION ALL SELECT 'wrapped_csv_lines', path, line FROM wrapped_csv_lines
    UNION ALL SELECT 'crime_csv_lines', path, line FROM crime_csv_lines
    UNION ALL SELECT 'quote_json_lines', path, line FROM quote_json_lines
) GROUP BY 1, 2
"""
