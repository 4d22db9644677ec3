"""DuckDB reference SQL for the crime queries, run against the tables in a data directory."""

from caskwork.functions.sql import normalize_name, parse_integer
from caskwork.schemas import CRIME_NUMERIC_FIELDS, OFFENCES


def _numbers(cells: str, first: int) -> str:
    return ", ".join(
        f"{parse_integer(f'{cells}[{i}]')} AS {name}"
        for i, name in enumerate(CRIME_NUMERIC_FIELDS, first)
    )


def _with_state(rows: str) -> str:
    return f"""
    SELECT *, last_value(nullif(cells[1], '') IGNORE NULLS) OVER w AS state,
           max(CASE WHEN cells[1] <> '' THEN row_no END) OVER w AS label_row_no
    FROM ({rows}) WINDOW w AS (PARTITION BY path ORDER BY row_no)
    """


CRIME_TEXT_TYPED_LOAD = f"""
SELECT path, line_no, {parse_integer("f[1]")} AS year, nullif(f[2], '') AS city, {_numbers("f", 3)}
FROM (SELECT *, string_split(line, ',') AS f FROM crime_csv_lines)
"""

CRIME_TOTALS_AUDIT = f"""
WITH crime AS ({CRIME_TEXT_TYPED_LOAD}), checks AS (
    SELECT path, line_no, 'violent' AS measure, year, city, violent_crime_total::bigint AS stated,
           murder_and_nonnegligent_manslaughter::bigint + rape + robbery + aggravated_assault AS expected
    FROM crime
    UNION ALL
    SELECT path, line_no, 'property', year, city, property_crime_total,
           burglary::bigint + larceny_theft + motor_vehicle_theft
    FROM crime
)
SELECT * FROM checks WHERE stated <> expected
"""

MULTI_STATE_ROWS = "SELECT * FROM crime_sheet_rows WHERE report_year >= 2020"

SHEET_STATE_FILL = f"""
SELECT path, row_no, state, label_row_no, nullif(cells[2], '') AS city FROM ({_with_state(MULTI_STATE_ROWS)})
"""

HOME_STATE_TOWNS = f"""
SELECT * FROM (
    SELECT path, row_no, report_year AS year, edition, coalesce(town[1], '') AS city, {_numbers("town", 2)}
    FROM (
        SELECT path, row_no, report_year, edition, cells[2:] AS town
        FROM ({_with_state(MULTI_STATE_ROWS)}) WHERE lower(state) = 'veldora'
        UNION ALL
        SELECT path, row_no, report_year, edition, cells
        FROM crime_sheet_rows WHERE report_year < 2020 AND cells[1] NOT IN ('', 'City')
    )
) WHERE coalesce({", ".join(CRIME_NUMERIC_FIELDS)}) IS NOT NULL
"""

CRIME_SHEET_NORMALIZE = f"SELECT * EXCLUDE (edition) FROM ({HOME_STATE_TOWNS})"

CRIME_YEAR_RELOAD = f"""
SELECT * EXCLUDE (path, row_no) FROM ({HOME_STATE_TOWNS}) QUALIFY edition = max(edition) OVER (PARTITION BY year)
"""

CRIME_EDITION_CHANGES = f"""
WITH towns AS (
    SELECT year, edition, city, list_sort(list(DISTINCT [{", ".join(CRIME_NUMERIC_FIELDS)}]::varchar)) AS figures,
           dense_rank() OVER (PARTITION BY year ORDER BY edition DESC) AS age,
           edition > min(edition) OVER (PARTITION BY year) AS replaces_one
    FROM ({HOME_STATE_TOWNS}) GROUP BY 1, 2, 3
)
SELECT year, city, CASE WHEN a.figures IS NULL THEN 'added' WHEN b.figures IS NULL THEN 'removed'
                   ELSE 'revised' END AS change
FROM (FROM towns WHERE age = 2) a FULL JOIN (FROM towns WHERE age = 1 AND replaces_one) b USING (year, city)
WHERE a.figures IS DISTINCT FROM b.figures
"""

LATEST_MULTI_STATE_ROWS = (
    f"{MULTI_STATE_ROWS} QUALIFY edition = max(edition) OVER (PARTITION BY report_year)"
)

STATE_CRIME_RATES = f"""
SELECT year, state, offence, count(*) AS town_count, sum(population)::bigint AS population,
       sum(cases)::bigint AS offence_count, 100 * sum(cases) / sum(population) AS rate
FROM (
    SELECT report_year AS year, {normalize_name("state")} AS state, {_numbers("cells", 3)}
    FROM ({_with_state(LATEST_MULTI_STATE_ROWS)})
) UNPIVOT (cases FOR offence IN ({", ".join(OFFENCES)}))
WHERE state IS NOT NULL AND population > 0 GROUP BY 1, 2, 3
"""
