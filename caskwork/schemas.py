"""Column names and types of the datasets that the jobs read and write."""

# Sales line fields in file order, with the source types used by the sales portal.
SALES_FIELD_TYPES = {
    "invoice_item_number": "string",
    "sale_date": "string",
    "store_number": "bigint",
    "store_name": "string",
    "address": "string",
    "city": "string",
    "zip_code": "string",
    "store_location": "string",
    "county_number": "bigint",
    "county": "string",
    "category": "bigint",
    "category_name": "string",
    "vendor_number": "bigint",
    "vendor_name": "string",
    "item_number": "bigint",
    "item_description": "string",
    "pack": "int",
    "bottle_volume_ml": "int",
    "state_bottle_cost": "string",
    "state_bottle_retail": "string",
    "bottles_sold": "int",
    "sale_dollars": "string",
    "volume_sold_liters": "string",
    "volume_sold_gallons": "string",
}
SALES_FIELDS = tuple(SALES_FIELD_TYPES)

# Offence count columns of a crime report, in file order.
OFFENCES = (
    "violent_crime_total",
    "murder_and_nonnegligent_manslaughter",
    "rape",
    "robbery",
    "aggravated_assault",
    "property_crime_total",
    "burglary",
    "larceny_theft",
    "motor_vehicle_theft",
    "arson",
)
CRIME_NUMERIC_FIELDS = ("population", *OFFENCES)
CRIME_FIELDS = ("year", "city", *CRIME_NUMERIC_FIELDS)

ENRICHED_FIELD_TYPES = {
    "purchase_date": "timestamp",
    "city": "string",
    "price": "decimal(18,2)",
    "pure_alcohol_volume": "decimal(29,3)",
    "store_name": "string",
}
ENRICHED_FIELDS = tuple(ENRICHED_FIELD_TYPES)


def to_ddl(field_types: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())


LINES_SCHEMA = "path string, line_no bigint, line string"

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "liquor_lines": f"{to_ddl(SALES_FIELD_TYPES)}, loaded_at timestamp",
    "sales_csv_lines": LINES_SCHEMA,
    "wrapped_csv_lines": LINES_SCHEMA,
    "sales_archives": "path string, content binary",
    "strength_lookup": "line_no bigint, category_name string, abv_pct int",
    "crime_csv_lines": LINES_SCHEMA,
    "crime_sheet_rows": "path string, row_no bigint, report_year int, edition int, cells array<string>",
    "crime_downloads": "path string, report_year int, content binary",
    "quote_json_lines": f"{LINES_SCHEMA}, loaded_at timestamp",
}
