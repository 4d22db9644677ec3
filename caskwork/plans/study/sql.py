"""DuckDB SQL equivalents of the study queries, run against the tables in a data directory."""

from caskwork.functions.sql import normalize_name, ratio
from caskwork.plans.crime.sql import CRIME_TEXT_TYPED_LOAD
from caskwork.plans.sales.sql import SALES_ALCOHOL_ENRICH, TYPED_PORTAL_LINES
from caskwork.schemas import OFFENCES

RATE_COLUMNS = ", ".join(
    [
        f"{ratio('alcohol', 'population')} AS avg_alcohol_consumption",
        *(f"{ratio(name, 'population / 100')} AS {name}_rate" for name in OFFENCES),
    ]
)

CITY_YEAR_CRIME_RATES = f"""
SELECT year, city, {RATE_COLUMNS}
FROM (
    SELECT year(purchase_date)::int AS year, city, sum(pure_alcohol_volume) AS alcohol
    FROM ({SALES_ALCOHOL_ENRICH}) GROUP BY 1, 2
) JOIN (SELECT * REPLACE (upper(city) AS city) FROM ({CRIME_TEXT_TYPED_LOAD})) USING (year, city)
"""

NORMALIZED_CRIME = f"SELECT * REPLACE ({normalize_name('city')} AS city) FROM ({CRIME_TEXT_TYPED_LOAD})"

CITY_YEAR_RATES_NORMALIZED = f"""
WITH strengths AS (
    SELECT {normalize_name("category_name")} AS category_key, arg_max(abv_pct, line_no) AS abv_pct
    FROM strength_lookup GROUP BY 1
), totals AS (
    SELECT year(sale_day)::int AS year, {normalize_name("city")} AS city,
           sum(liters::decimal(28,3) * abv_pct) AS alcohol
    FROM ({TYPED_PORTAL_LINES}) JOIN strengths ON {normalize_name("category_name")} = category_key
    WHERE liters IS NOT NULL GROUP BY 1, 2
), towns AS (
    SELECT * FROM ({NORMALIZED_CRIME}) WHERE city <> '' AND population > 0
    QUALIFY row_number() OVER (PARTITION BY year, city ORDER BY path DESC, line_no DESC) = 1
)
SELECT year, city, population, alcohol::double AS total_alcohol, {RATE_COLUMNS}
FROM totals JOIN towns USING (year, city)
"""

CRIME_JOIN_COVERAGE = f"""
WITH sold AS (
    SELECT year(sale_day)::int AS year, {normalize_name("city")} AS city, count(*) AS sold
    FROM ({TYPED_PORTAL_LINES}) GROUP BY 1, 2
), reported AS (
    SELECT year, city, count(*) AS reported FROM ({NORMALIZED_CRIME}) WHERE population IS NOT NULL GROUP BY 1, 2
)
SELECT year, city, coalesce(sold.sold, 0) AS sales_lines, coalesce(reported.reported, 0) AS crime_lines,
       CASE WHEN crime_lines = 0 THEN 'sales_only' WHEN sales_lines = 0 THEN 'crime_only'
            WHEN crime_lines = 1 THEN 'matched' ELSE 'repeated_crime' END AS status
FROM sold FULL JOIN reported USING (year, city) WHERE year IS NOT NULL AND city <> ''
"""

CITY_YEAR_CHANGES = f"""
WITH panel AS ({CITY_YEAR_RATES_NORMALIZED})
SELECT b.year, b.city, b.avg_alcohol_consumption - a.avg_alcohol_consumption AS alcohol_change,
       CASE WHEN a.avg_alcohol_consumption > 0 THEN 100 * alcohol_change / a.avg_alcohol_consumption END
           AS alcohol_change_pct,
       b.violent_crime_total_rate - a.violent_crime_total_rate AS violent_rate_change,
       b.property_crime_total_rate - a.property_crime_total_rate AS property_rate_change
FROM panel a JOIN panel b ON a.city = b.city AND a.year + 1 = b.year
"""

ALCOHOL_CRIME_CORRELATION = f"""
WITH pairs AS (
    SELECT year, offence, CASE WHEN y IS NOT NULL THEN avg_alcohol_consumption END AS x, y
    FROM ({CITY_YEAR_RATES_NORMALIZED})
    UNPIVOT INCLUDE NULLS (y FOR offence IN ({", ".join(f"{name}_rate AS {name}" for name in OFFENCES)}))
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY year, offence ORDER BY round(x, 9))
           + (count(*) OVER (PARTITION BY year, offence, round(x, 9)) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY year, offence ORDER BY round(y, 9))
           + (count(*) OVER (PARTITION BY year, offence, round(y, 9)) - 1) / 2 AS ry
    FROM pairs
)
SELECT year, offence, count(y) AS city_count,
       CASE WHEN city_count >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN city_count >= 3 AND round(min(x), 9) < round(max(x), 9) AND round(min(y), 9) < round(max(y), 9)
            THEN corr(rx, ry) FILTER (y IS NOT NULL) END AS spearman
FROM ranked GROUP BY 1, 2
"""


def _weighted_rate_sql(rate_col: str) -> str:
    return ratio(
        f"sum({rate_col} * p.population)",
        f"sum(p.population) FILTER ({rate_col} IS NOT NULL)",
    )


CRIME_BY_CONSUMPTION_QUINTILE = f"""
SELECT year, quintile, count(*) AS city_count, sum(p.population)::bigint AS population,
       {ratio("sum(total_alcohol)", "sum(p.population)")} AS alcohol_per_head,
       {_weighted_rate_sql("violent_crime_total_rate")} AS violent_rate,
       {_weighted_rate_sql("property_crime_total_rate")} AS property_rate
FROM (
    SELECT *, (5 * (row_number() OVER (PARTITION BY year ORDER BY round(avg_alcohol_consumption, 9), city) - 1)
               // count(*) OVER (PARTITION BY year) + 1)::int AS quintile
    FROM ({CITY_YEAR_RATES_NORMALIZED})
) p GROUP BY 1, 2
"""
