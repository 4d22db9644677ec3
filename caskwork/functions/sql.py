"""DuckDB SQL versions of the parsers and metrics, used to build each package's ``sql`` module.

They are implemented independently of the Spark expressions so the two can be cross-checked.
"""

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",]*)'


def parse_number(text: str) -> str:
    """Build SQL to parse an unrounded double with absolute value below 10^12, or null otherwise."""
    value = f"try_cast(trim({text}, ' ') AS double)"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') AND abs({value}) < 1e12 THEN {value} END"


def parse_liters(text: str) -> str:
    """Build SQL to parse a volume to three decimal places."""
    return f"CASE WHEN {parse_number(text)} IS NOT NULL THEN try_cast(trim({text}, ' ') AS decimal(18,3)) END"


def parse_dollars(text: str) -> str:
    """Build SQL to remove all ``$`` signs and parse the amount to two decimal places."""
    amount = f"replace({text}, '$', '')"
    return f"CASE WHEN {parse_number(amount)} IS NOT NULL THEN try_cast(trim({amount}, ' ') AS decimal(18,2)) END"


def parse_integer(text: str) -> str:
    """Build SQL to parse a 32-bit integer, truncating toward zero."""
    return f"try_cast(trunc({parse_number(text)}) AS int)"


def parse_us_timestamp(text: str) -> str:
    """Build SQL to parse an ``M/d/yyyy`` date as a timestamp at midnight."""
    is_us_date = f"regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {text} NOT LIKE '%0000'"
    return f"CASE WHEN {is_us_date} THEN try_strptime({text}, '%m/%d/%Y') END"


def parse_sale_timestamp(text: str) -> str:
    """Build SQL to parse a sale timestamp in US or ISO format."""
    iso_pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?)?"
    is_iso = f"regexp_full_match({text}, '{iso_pattern}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_iso} THEN try_cast({text} AS timestamp) ELSE {parse_us_timestamp(text)} END"


def normalize_name(text: str) -> str:
    """Build SQL to trim and uppercase a name."""
    return f"upper(trim({text}, ' '))"


def parse_csv_fields(line: str) -> str:
    """Build SQL to split a CSV line into a list of unquoted fields, or null if the line is malformed."""
    tokens = f"regexp_extract_all({line} || ',', '{CSV_FIELD_PATTERN},', 1)"
    unquote = """lambda t: CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"') ELSE t END"""
    is_well_formed = (
        f"regexp_full_match({line}, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*')"
    )
    return f"CASE WHEN {is_well_formed} THEN list_transform({tokens}, {unquote}) END"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL to divide two values as doubles, returning null for a zero denominator."""
    return f"({numerator})::double / nullif(({denominator})::double, 0)"


def drawdown_pct(close: str, peak: str) -> str:
    """Build SQL for the percentage drawdown, clamping the peak to at least the smallest positive double."""
    positive_peak = f"greatest({peak}, '5e-324'::double)"
    return f"least(0, ({close} - {positive_peak}) / {positive_peak}) * 100"
