"""Expected results for exact queries that cannot be expressed in SQL, computed by brute force from a data directory."""

import datetime
import hashlib
import itertools
import math
from collections import Counter, defaultdict

import duckdb
import numpy as np

from caskwork.plans.crime.sql import CRIME_TEXT_TYPED_LOAD
from caskwork.plans.study.sql import CITY_YEAR_RATES_NORMALIZED
from caskwork.schemas import CRIME_FIELDS, OFFENCES, SALES_FIELDS, TABLE_SCHEMAS
from tests.support import plain
from tests.support.builders import read_rows


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).fetchall()


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def normalize_key(name):
    return (name or "").upper().strip(" ")


def read_archived_sales(data_dir):
    for download in read_rows(data_dir, "sales_archives"):
        for member, lines in plain.sales_files(download) or []:
            for line_no, fields in enumerate(map(plain.csv_fields, lines)):
                if line_no and len(fields or []) == 24:
                    yield download["path"], member, line_no, fields


def bulk_archive_import(data_dir):
    for *lineage, f in read_archived_sales(data_dir):
        yield *lineage, f[0], plain.parse_sale_time(f[1]), f[3], f[5], f[
            11
        ], plain.dollars(f[21]), plain.liters(f[22])


def stream_archive_import(data_dir):
    loaded_counts = Counter(path for path, *_ in read_archived_sales(data_dir))
    for download in read_rows(data_dir, "sales_archives"):
        path, files = download["path"], plain.sales_files(download)
        line_count = sum(len(lines[1:]) for _, lines in files or [])
        yield path, "damaged" if files is None else "loaded", len(
            files or []
        ), loaded_counts[path], line_count - loaded_counts[path]


def archive_member_inventory(data_dir):
    for source in ("sales_archives", "crime_downloads"):
        for download in read_rows(data_dir, source):
            members = (
                plain.read_zip_members(download["content"])
                if download["path"].endswith(".zip")
                else None
            )
            for member_no, (name, content) in enumerate(members or []):
                if not name.endswith("/"):
                    yield source, download["path"], member_no, name, len(
                        content
                    ), hashlib.sha256(content).hexdigest()


def archive_named_member_extract(data_dir):
    for download in read_rows(data_dir, "crime_downloads"):
        path, year, members = (
            download["path"],
            download["report_year"],
            plain.read_zip_members(download["content"]),
        )
        matches = [
            content
            for name, content in members or []
            if name == f"city_offenses_{year}.xlsx"
        ]
        if year >= 2020 and matches:
            yield path, year, "found", len(matches[0]), hashlib.sha256(
                matches[0]
            ).hexdigest()
        elif year >= 2020:
            yield path, year, "damaged" if members is None else "missing", None, None


def workbook_sheet_rows(data_dir):
    for download in read_rows(data_dir, "crime_downloads"):
        yield from ((download["path"], *row) for row in plain.read_sheet_rows(download))


def crime_workbook_import(data_dir):
    for download in read_rows(data_dir, "crime_downloads"):
        state = ""
        for _, cells in plain.read_sheet_rows(download):
            cells = cells + [""] * 13
            if download["report_year"] >= 2020:
                state = cells.pop(0) or state
                include_row = state.lower() == "veldora"
            else:
                include_row = cells[0] not in ("", "City")
            numbers = [plain.parse_int(cell) for cell in cells[1:12]]
            if include_row and total(numbers) is not None:
                yield download["report_year"], cells[0], *numbers


def shared_sales_table_load(data_dir):
    def is_in_range(time):
        return time and datetime.datetime(2022, 7, 1) <= time < datetime.datetime(
            2023, 1, 1
        )

    portal_rows = (
        [row[name] for name in SALES_FIELDS]
        for row in read_rows(data_dir, "liquor_lines")
    )
    for source, rows in {
        "bulk": (fields for *_, fields in read_archived_sales(data_dir)),
        "range": portal_rows,
    }.items():
        for f in rows:
            time, text_fields = plain.parse_sale_time(f[1]), (
                f[i] or "" for i in (3, 5, 11)
            )
            if bool(is_in_range(time)) == (source == "range"):
                yield source, f[
                    0
                ], time, time and time.date(), *text_fields, plain.dollars(
                    f[21]
                ), plain.liters(
                    f[22]
                )


def _enrich_sales(data_dir, sales):
    """Join (time, city, category, price, liters) sales to the ABV lookup and yield (time, city, price, alcohol).

    Sales with a null volume or an unmatched category are dropped.
    """
    lookup = sorted(
        read_rows(data_dir, "strength_lookup"), key=lambda entry: entry["line_no"]
    )
    abv_by_category = {entry["category_name"]: entry["abv_pct"] for entry in lookup}
    for time, city, category, price, liters in sales:
        if liters is not None and category.replace('"', "") in abv_by_category:
            yield time, city.replace('"', ""), price, liters * abv_by_category[
                category.replace('"', "")
            ]


def imported_sales_reports(data_dir):
    sales = [(row[2], *row[5:]) for row in shared_sales_table_load(data_dir)]
    for category, count in Counter(row[2] for row in sales).items():
        yield "categories", category, count, *[None] * 16
    daily_amounts = defaultdict(list)
    for time, city, *amounts in _enrich_sales(data_dir, sales):
        daily_amounts[time, city].append(amounts)
    for (time, city), amounts in daily_amounts.items():
        price, alcohol = map(total, zip(*amounts))
        alcohol_per_dollar = float(alcohol) / float(price) if price else None
        yield "daily", None, None, time, None, city, float(
            alcohol
        ), alcohol_per_dollar, *[None] * 11
    crime_rows = run_sql(
        data_dir, f"SELECT {', '.join(CRIME_FIELDS)} FROM ({CRIME_TEXT_TYPED_LOAD})"
    )
    for year, city, *rates in _compute_rates(data_dir, sales, crime_rows):
        yield "rates", None, None, None, year, city, None, None, *rates


def downloads_to_rates_run(data_dir):
    sales = ((row[4], *row[6:]) for row in bulk_archive_import(data_dir))
    return _compute_rates(data_dir, sales, crime_workbook_import(data_dir))


def _compute_rates(data_dir, sales, crime_rows):
    alcohol_totals = defaultdict(int)
    for time, city, _, amount in _enrich_sales(data_dir, sales):
        if time:
            alcohol_totals[time.year, city] += amount
    for year, city, population, *counts in crime_rows:
        if city and (year, city.upper()) in alcohol_totals:
            alcohol_per_capita = (
                float(alcohol_totals[year, city.upper()]) / population
                if population
                else None
            )
            rates = [
                count / (population / 100) if population and count is not None else None
                for count in counts
            ]
            yield year, city.upper(), alcohol_per_capita, *rates


def csv_record_salvage(data_dir):
    return plain.salvaged(read_rows(data_dir, "wrapped_csv_lines"))


def sales_feeds_union(data_dir):
    repaired_records = plain.repaired(read_rows(data_dir, "wrapped_csv_lines"))
    feeds = {
        "portal": [
            [row[name] for name in SALES_FIELDS]
            for row in read_rows(data_dir, "liquor_lines")
        ],
        "csv": [
            plain.csv_fields(row["line"])
            for row in read_rows(data_dir, "sales_csv_lines")
            if row["line_no"]
        ],
        "repaired": [
            plain.csv_fields(record)
            for *_, record, is_valid in repaired_records
            if is_valid
        ],
        "archive": [fields for *_, fields in read_archived_sales(data_dir)],
    }
    groups = defaultdict(list)
    for feed, rows in feeds.items():
        for fields in (fields for fields in rows if len(fields or []) == 24):
            time = plain.parse_sale_time(fields[1])
            groups[feed, time and time.date().replace(day=1)].append(fields)
    for group_key, rows in groups.items():
        amounts = total(plain.dollars(f[21]) for f in rows), total(
            plain.liters(f[22]) for f in rows
        )
        yield *group_key, len(rows), *amounts


def unmatched_categories(data_dir):
    known_categories = {
        entry["category_name"] for entry in read_rows(data_dir, "strength_lookup")
    }
    volumes = defaultdict(list)
    for row in read_rows(data_dir, "liquor_lines"):
        volumes[row["category_name"]].append(plain.liters(row["volume_sold_liters"]))
    for name in volumes.keys() - known_categories - {None}:
        scored = (
            (
                plain.edit_distance(normalize_key(name), normalize_key(candidate)),
                candidate,
            )
            for candidate in known_categories
        )
        distance, closest = min(scored, default=(None, None))
        yield name, len(volumes[name]), total(volumes[name]), closest, distance


def city_spelling_groups(data_dir):
    sales = [
        row for row in read_rows(data_dir, "liquor_lines") if normalize_key(row["city"])
    ]
    line_counts = Counter(normalize_key(row["city"]) for row in sales)
    city_zip_pairs = {
        (normalize_key(row["city"]), row["zip_code"])
        for row in sales
        if row["zip_code"] is not None
    }
    edges = [
        (a, b)
        for (a, zip_a), (b, zip_b) in itertools.combinations(city_zip_pairs, 2)
        if zip_a == zip_b and plain.edit_distance(a, b) <= 2
    ]
    for spelling, group in plain.connected_components(line_counts, edges).items():
        yield spelling, line_counts[spelling], len(group), min(
            group, key=lambda name: (-line_counts[name], name)
        )


def _build_panel_by_offence(data_dir):
    """Yield each offence with its (year, city, population, alcohol per capita, rate) rows, excluding null rates."""
    panel = run_sql(data_dir, CITY_YEAR_RATES_NORMALIZED)
    for rate_index, offence in enumerate(OFFENCES, 5):
        yield offence, [
            (*row[:3], row[4], row[rate_index])
            for row in panel
            if row[rate_index] is not None
        ]


def alcohol_crime_fixed_effects(data_dir):
    for offence, rows in _build_panel_by_offence(data_dir):
        years, cities, slope = {row[0] for row in rows}, {row[1] for row in rows}, None
        if rows:
            dummies = np.array(
                [[level in row[:2] for level in (*years, *cities)] for row in rows],
                float,
            )
            observed = np.array([row[3:] for row in rows])
            x, y = (observed - dummies @ np.linalg.lstsq(dummies, observed)[0]).T
            slope = (
                x @ y / (x @ x) if x @ x > 1e-12 * (observed[:, 0] ** 2).sum() else None
            )
        yield offence, len(rows), len(cities), slope


def crime_rate_regression(data_dir):
    for offence, rows in _build_panel_by_offence(data_dir):
        design = np.array([[1, row[3], math.log(row[2])] for row in rows]).reshape(
            -1, 3
        )
        rates = np.array([row[4] for row in rows])
        train_mask = np.array([row[0] < 2022 for row in rows], bool)
        coefficients, rmse = [None] * 3, None
        if train_mask.sum() >= 3 and np.linalg.matrix_rank(design[train_mask]) == 3:
            coefficients = np.linalg.lstsq(design[train_mask], rates[train_mask])[0]
            rmse = (
                None
                if train_mask.all()
                else math.sqrt(
                    np.mean((design @ coefficients - rates)[~train_mask] ** 2)
                )
            )
        yield offence, train_mask.sum(), (~train_mask).sum(), *coefficients, rmse


BRUTE_FORCE = {
    compute.__name__: compute
    for compute in (
        alcohol_crime_fixed_effects,
        archive_member_inventory,
        archive_named_member_extract,
        bulk_archive_import,
        city_spelling_groups,
        crime_rate_regression,
        crime_workbook_import,
        csv_record_salvage,
        downloads_to_rates_run,
        imported_sales_reports,
        sales_feeds_union,
        shared_sales_table_load,
        stream_archive_import,
        unmatched_categories,
        workbook_sheet_rows,
    )
}
