"""DuckDB reference SQL for the sales queries, run against the tables in a data directory."""

from caskwork.functions.sql import (
    parse_csv_fields,
    parse_dollars,
    parse_liters,
    normalize_name,
    ratio,
    parse_sale_timestamp,
)
from caskwork.schemas import SALES_FIELDS

STRENGTHS = "SELECT category_name, arg_max(abv_pct, line_no) AS abv_pct FROM strength_lookup GROUP BY 1"

SPLIT_CSV_LINES = (
    f"SELECT *, {parse_csv_fields('line')} AS f FROM sales_csv_lines WHERE line_no <> 0"
)

NAMED_FIELDS = ", ".join(
    f"f[{position}] AS {name}" for position, name in enumerate(SALES_FIELDS, 1)
)

TYPED_PORTAL_LINES = f"""
SELECT *, {parse_sale_timestamp("sale_date")} AS purchase_date, purchase_date::date AS sale_day,
       {parse_dollars("sale_dollars")} AS price, {parse_liters("volume_sold_liters")} AS liters
FROM liquor_lines
"""

ALCOHOL_LINES = f"""
SELECT *, (liters::decimal(28,3) * abv_pct)::decimal(29,3) AS alcohol
FROM ({TYPED_PORTAL_LINES}) JOIN ({STRENGTHS}) USING (category_name)
WHERE liters IS NOT NULL
"""

CITY_ALCOHOL_LINES = f"""
SELECT * REPLACE ({normalize_name("city")} AS city) FROM ({ALCOHOL_LINES})
WHERE sale_day IS NOT NULL AND city IS NOT NULL
"""

DAILY_CITY_ALCOHOL = f"SELECT city, sale_day, sum(alcohol) AS alcohol FROM ({CITY_ALCOHOL_LINES}) GROUP BY ALL"

CATEGORY_LINE_COUNTS = f"""
SELECT f[12] AS category_name, count(*) AS sales_count FROM ({SPLIT_CSV_LINES}) WHERE len(f) >= 12 GROUP BY 1
"""


def enriched(parsed_lines_sql: str) -> str:
    """Build the SQL that enriches sales lines whose parsed fields are in the list column ``f``."""
    return f"""
    SELECT {parse_sale_timestamp("g[2]")} AS purchase_date, g[6] AS city, {parse_dollars("g[22]")} AS price,
           (({parse_liters("g[23]")})::decimal(28,3) * abv_pct)::decimal(29,3) AS pure_alcohol_volume,
           g[4] AS store_name
    FROM (SELECT list_transform(f, lambda t: replace(t, '"', '')) AS g FROM ({parsed_lines_sql}) WHERE len(f) >= 23)
    JOIN ({STRENGTHS}) ON g[12] = category_name
    WHERE pure_alcohol_volume IS NOT NULL
    """


def daily_consumption(enriched_sales: str) -> str:
    """Build the SQL for total alcohol and alcohol per dollar by date and city."""
    return f"""
    SELECT purchase_date, city, sum(pure_alcohol_volume)::double AS total_alcohol_consumption,
           {ratio("sum(pure_alcohol_volume)", "sum(price)")} AS avg_alcohol_price
    FROM ({enriched_sales}) GROUP BY ALL
    """


SALES_ALCOHOL_ENRICH = enriched(SPLIT_CSV_LINES)

DAILY_CITY_CONSUMPTION = daily_consumption(SALES_ALCOHOL_ENRICH)

SALES_CSV_TYPED_LOAD = f"""
SELECT * REPLACE ({parse_sale_timestamp("sale_date")} AS sale_date, {parse_dollars("sale_dollars")} AS sale_dollars,
                  {parse_liters("volume_sold_liters")} AS volume_sold_liters)
FROM (SELECT path, line_no, {NAMED_FIELDS} FROM ({SPLIT_CSV_LINES}) WHERE len(f) = 24)
"""

SALES_REJECT_REPORT = f"""
SELECT path, line_no, line,
       CASE WHEN f IS NULL THEN 'bad_quoting'
            WHEN len(f) < 24 THEN 'too_few_fields'
            WHEN len(f) > 24 THEN 'too_many_fields'
            WHEN f[12] = '' THEN 'no_category'
            WHEN f[23] = '' THEN 'no_volume'
            WHEN {parse_liters("f[23]")} IS NULL THEN 'bad_volume'
            WHEN {parse_sale_timestamp("f[2]")} IS NULL THEN 'bad_date'
            WHEN {parse_dollars("f[22]")} IS NULL THEN 'bad_price' END AS reason
FROM ({SPLIT_CSV_LINES}) WHERE reason IS NOT NULL
"""

STRENGTH_LOOKUP_RESOLVE = f"""
WITH entries AS (
    SELECT category_name, count(*) AS entry_count, arg_max(abv_pct, line_no) AS abv_pct,
           min(abv_pct) AS min_abv, max(abv_pct) AS max_abv
    FROM strength_lookup GROUP BY 1
), sold AS (SELECT category_name, sum(liters) AS volume FROM ({TYPED_PORTAL_LINES}) GROUP BY 1)
SELECT entries.*, coalesce(volume, 0)::decimal(28,3) AS liters, (liters * abv_pct)::double AS total_alcohol,
       (liters * (max_abv - min_abv))::double AS alcohol_in_doubt
FROM entries LEFT JOIN sold USING (category_name)
"""

LOOKUP_COVERAGE_BY_MONTH = f"""
SELECT date_trunc('month', sale_day)::date AS sale_month, count(*) AS line_count,
       count(*) FILTER (kind = 'exact') AS exact_lines, count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'normalized') AS normalized_lines,
       count(*) FILTER (kind = 'unknown') AS unknown_lines, 100 * exact_lines / line_count AS exact_pct
FROM (
    SELECT sale_day,
           CASE WHEN category_name IN (SELECT category_name FROM strength_lookup) THEN 'exact'
                WHEN coalesce(trim(category_name, ' '), '') = '' THEN 'blank'
                WHEN {normalize_name("category_name")} IN (SELECT {normalize_name("category_name")} FROM strength_lookup)
                THEN 'normalized' ELSE 'unknown' END AS kind
    FROM ({TYPED_PORTAL_LINES})
) GROUP BY 1
"""

CATEGORY_SHARE_BY_YEAR = f"""
SELECT year, category_name, sales_count, 100 * sales_count / sum(sales_count) OVER w AS count_pct, liters,
       100 * {ratio("liters", "sum(liters) OVER w")} AS liters_pct,
       rank() OVER (w ORDER BY sales_count DESC)::int AS count_rank
FROM (
    SELECT year(sale_day)::int AS year, coalesce(category_name, '') AS category_name, count(*) AS sales_count,
           coalesce(sum(liters), 0)::decimal(28,3) AS liters
    FROM ({TYPED_PORTAL_LINES}) WHERE sale_day IS NOT NULL GROUP BY 1, 2
) WINDOW w AS (PARTITION BY year)
"""

ALCOHOL_UNIT_PRICE_BY_CATEGORY = f"""
SELECT year(sale_day)::int AS year, category_name, count(*) AS line_count,
       100 * {ratio("sum(price)", "sum(alcohol)")} AS dollars_per_liter,
       median(100 * {ratio("price", "alcohol")}) AS median_dollars_per_liter
FROM ({ALCOHOL_LINES}) WHERE sale_day IS NOT NULL AND alcohol > 0 AND price > 0 GROUP BY 1, 2
"""

CONSUMPTION_ROLLUP = f"""
SELECT CASE grouping(year, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'year'
       ELSE 'all' END AS level,
       year, county, city, count(*) AS line_count, count(DISTINCT store_number) AS store_count,
       sum(alcohol)::double AS total_alcohol, {ratio("sum(alcohol)", "sum(price)")} AS alcohol_per_dollar
FROM (
    SELECT year(sale_day)::int AS year, coalesce({normalize_name("county")}, '') AS county,
           coalesce({normalize_name("city")}, '') AS city, store_number, alcohol, price
    FROM ({ALCOHOL_LINES}) WHERE sale_day IS NOT NULL
) GROUP BY ROLLUP (year, county, city) HAVING count(*) > 0
"""

TOP_STORES_PER_CITY = f"""
SELECT year, city, row_number() OVER (w ORDER BY alcohol DESC, store_number)::int AS store_rank,
       store_number, store_name, alcohol::double AS total_alcohol,
       100 * {ratio("alcohol", "sum(alcohol) OVER w")} AS share_pct
FROM (
    SELECT year(sale_day)::int AS year, city, store_number, max(store_name) AS store_name,
           sum(alcohol) AS alcohol
    FROM ({CITY_ALCOHOL_LINES}) WHERE store_number IS NOT NULL GROUP BY 1, 2, 3
) WINDOW w AS (PARTITION BY year, city) QUALIFY store_rank <= 3
"""

CITY_CONSUMPTION_MOVING_AVERAGE = f"""
SELECT city, sale_day, alcohol::double AS total_alcohol,
       (sum(alcohol) OVER (PARTITION BY city ORDER BY sale_day RANGE INTERVAL 27 DAYS PRECEDING))::double / 28
           AS avg_28d,
       (sum(alcohol) OVER (PARTITION BY city, year(sale_day) ORDER BY sale_day))::double AS year_to_date
FROM ({DAILY_CITY_ALCOHOL})
"""

CONSUMPTION_SEASONALITY = f"""
WITH sold AS (
    SELECT sale_day, sum(alcohol) AS alcohol FROM ({ALCOHOL_LINES}) WHERE sale_day IS NOT NULL GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::date AS sale_day FROM sold
), days AS (SELECT sale_day, coalesce(alcohol, 0) AS alcohol FROM calendar LEFT JOIN sold USING (sale_day))
SELECT month(sale_day)::int AS month, isodow(sale_day)::int AS weekday, count(*) AS day_count,
       sum(alcohol)::double / count(*) AS avg_daily_alcohol,
       {ratio("avg_daily_alcohol", "SELECT sum(alcohol)::double / count(*) FROM days")} AS seasonal_index
FROM days GROUP BY 1, 2
"""

CITY_CONSUMPTION_DRAWDOWN = f"""
SELECT *, max(total_alcohol) OVER (w ROWS 12 PRECEDING) AS peak_alcohol,
       100 * (total_alcohol - peak_alcohol) / peak_alcohol AS drawdown_pct
FROM (
    SELECT city, date_trunc('week', sale_day)::date AS week_start, sum(alcohol)::double AS total_alcohol
    FROM ({CITY_ALCOHOL_LINES}) GROUP BY 1, 2 HAVING sum(alcohol) > 0
) WINDOW w AS (PARTITION BY city ORDER BY week_start) QUALIFY row_number() OVER w >= 13
"""

CONSUMPTION_OUTLIER_DAYS = f"""
WITH centred AS (
    SELECT city, sale_day, alcohol::double AS total_alcohol,
           median(alcohol::double) OVER (PARTITION BY city) AS median_alcohol
    FROM ({DAILY_CITY_ALCOHOL}) QUALIFY count(*) OVER (PARTITION BY city) >= 10
), spread AS (SELECT *, median(abs(total_alcohol - median_alcohol)) OVER (PARTITION BY city) AS mad FROM centred)
SELECT *, {ratio("total_alcohol - median_alcohol", "1.4826 * mad")} AS score FROM spread WHERE abs(score) > 3.5
"""

FILE_OVERLAP_AUDIT = f"""
SELECT path, min(sale_date)::date AS first_day, max(sale_date)::date AS last_day, count(*) AS line_count,
       count(*) FILTER (is_repeat) AS repeat_lines,
       coalesce(sum(sale_dollars) FILTER (is_repeat), 0)::decimal(28,2) AS repeat_dollars
FROM (
    SELECT *, path > min(path) OVER (PARTITION BY invoice_item_number) AS is_repeat
    FROM ({SALES_CSV_TYPED_LOAD}) WHERE invoice_item_number <> '' AND sale_date IS NOT NULL
) GROUP BY 1
"""

SALES_AMOUNT_AUDIT = f"""
WITH typed AS ({TYPED_PORTAL_LINES}), checks AS (
    SELECT invoice_item_number, loaded_at, 'liters' AS measure, liters::decimal(28,3) AS stated,
           (bottles_sold::decimal(20,0) * bottle_volume_ml * 0.001)::decimal(28,3) AS expected
    FROM typed
    UNION ALL
    SELECT invoice_item_number, loaded_at, 'dollars', price::decimal(28,3),
           (bottles_sold::decimal(20,0) * ({parse_dollars("state_bottle_retail")}))::decimal(28,3)
    FROM typed
)
SELECT * FROM checks WHERE abs(stated - expected) > 0.01
"""

STORE_HISTORY_BUILD = f"""
WITH days AS (
    SELECT store_number, sale_day, store_name, address FROM ({TYPED_PORTAL_LINES})
    WHERE sale_day IS NOT NULL AND store_number IS NOT NULL AND store_name IS NOT NULL AND address IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_number, sale_day ORDER BY loaded_at DESC, store_name DESC, address DESC) = 1
), changes AS (
    SELECT * FROM days WINDOW w AS (PARTITION BY store_number ORDER BY sale_day)
    QUALIFY store_name IS DISTINCT FROM lag(store_name) OVER w OR address IS DISTINCT FROM lag(address) OVER w
)
SELECT store_number, row_number() OVER w::int AS version_no, store_name, address, sale_day AS valid_from,
       lead(sale_day) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY store_number ORDER BY sale_day)
"""

STORE_IDENTITY_GROUPS = f"""
WITH RECURSIVE sites AS (
    SELECT DISTINCT store_number, nullif({normalize_name("city")}, '') AS city,
           nullif({normalize_name("store_name")}, '') AS store_name, nullif({normalize_name("address")}, '') AS address
    FROM liquor_lines WHERE store_number IS NOT NULL
), links AS (
    SELECT a.store_number AS source, b.store_number AS target FROM sites a JOIN sites b USING (city, store_name)
    UNION
    SELECT a.store_number, b.store_number FROM sites a JOIN sites b USING (city, address)
), reached AS (
    SELECT store_number, store_number AS other FROM sites
    UNION
    SELECT store_number, target FROM reached JOIN links ON other = source
)
SELECT store_number, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""
