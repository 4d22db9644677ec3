"""The command line: one subcommand per job. Run ``python -m caskwork --help`` for the list."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from caskwork.catalog import QUERIES
from caskwork.errors import BadInputError, ReconciliationError
from caskwork.operators import validation
from caskwork.plans.crime import downloads as crime_downloads
from caskwork.plans.crime.sheets import MULTI_STATE_FROM_YEAR
from caskwork.plans.crime.text import parse_crime_lines
from caskwork.plans.ingest import bulk, corrections, date_ranges, exports, feeds
from caskwork.plans.ingest.sales_table import read_imported_sales
from caskwork.plans.quotes import drawdown, loading
from caskwork.plans.sales import categories, consumption, enrichment
from caskwork.plans.sales import lines as sales_lines
from caskwork.plans.sales.strengths import read_lookup
from caskwork.plans.study import rates, run
from caskwork.schemas import ENRICHED_FIELDS, TABLE_SCHEMAS
from caskwork.session import build_session
from caskwork.sources.archives import read_zipped_lines
from caskwork.sources.downloads import read_downloads
from caskwork.sources.ranges import RangeSource
from caskwork.sources.text import read_lines, scan_lines
from caskwork.storage import files
from caskwork.storage.table_set import TableSet
from caskwork.streaming import quotes as quote_streams
from caskwork.streaming import sales as sales_streams
from caskwork.streaming.runner import read_parquet_stream, watch_folder

Arguments = argparse.Namespace
Option = tuple[str, dict]
COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[Option]]
] = {}


def option(flag: str, description: str, **settings) -> Option:
    """The arguments for ``add_argument``, as a value that several commands can share."""
    return flag, {"help": description, **settings}


def register_command(*options: Option) -> Callable:
    """Make a function a subcommand, named after it and described by its docstring."""

    def register(function: Callable) -> Callable:
        COMMANDS[function.__name__.replace("_", "-")] = (function, options)
        return function

    return register


INPUTS_ARG = option("inputs", "files or folders to read", nargs="+")
SALES_INPUTS_ARG = option(
    "inputs", "files or folders to read, or one importer's destination", nargs="+"
)
OUTPUT_ARG = option("output", "folder to create; it must not exist")
OUTPUT_PREFIX_ARG = option(
    "output", "start of the output folder's path; a unique suffix is added and printed"
)
DESTINATION_ARG = option("destination", "folder of the stored tables")
LOOKUP_OPTION = option(
    "--lookup", "headerless file of category_name,abv_pct lines", required=True
)
STATE_OPTION = option("--state", "state whose towns to keep", required=True)
HEADER_OPTION = option(
    "--no-header", "the files have no header line", dest="header", action="store_false"
)
ORDERED_OPTION = option("--ordered", "sort the output", action="store_true")
FRAME_SIZE_OPTION = option(
    "-n",
    "quotes per frame (default: %(default)s)",
    type=int,
    default=drawdown.DEFAULT_WINDOW_SIZE,
)
NORMALIZE_KEYS_OPTION = option(
    "--normalize-keys", "upper-case and trim categories and cities", action="store_true"
)
ON_ERROR_OPTION = option(
    "--on-error",
    "fail at a bad line (default), or drop it and write it to <output>.rejects",
    choices=validation.ERROR_MODES,
    default="fail",
)
DATE_RANGE_OPTIONS = (
    option("--start", "first day, yyyy-MM-dd", required=True),
    option("--end", "last day, included", required=True),
)
ENRICHED_INPUT_OPTIONS = (
    option(
        "--lookup",
        "the inputs are raw or imported sales, to enrich with this strength file",
    ),
    option(
        "--legacy",
        "the inputs are enriched sales in the older unquoted format",
        action="store_true",
    ),
    HEADER_OPTION,
    NORMALIZE_KEYS_OPTION,
    ON_ERROR_OPTION,
)
WORKBOOK_OPTIONS = (
    option(
        "--on-error",
        "fail at a damaged file or missing workbook (default), or skip and report it",
        choices=crime_downloads.ERROR_MODES,
        default="fail",
    ),
    option(
        "--workbook",
        "member to look for (default: %(default)s)",
        default=crime_downloads.WORKBOOK_NAME_TEMPLATE,
    ),
)
WATCH_OPTIONS = (
    option("folder", "folder in which files arrive"),
    DESTINATION_ARG,
    option(
        "--every", "keep running, with a batch at this interval, such as '1 minute'"
    ),
)


@register_command(
    SALES_INPUTS_ARG, OUTPUT_PREFIX_ARG, HEADER_OPTION, ORDERED_OPTION, ON_ERROR_OPTION
)
def count_categories(spark: SparkSession, args: Arguments) -> None:
    """Count sales lines per category, as tab-separated text."""
    lines = _read_sales_input(spark, args.inputs)
    print(
        categories.run_category_counts(
            lines, args.output, args.on_error, args.header, args.ordered
        )
    )


@register_command(
    SALES_INPUTS_ARG,
    OUTPUT_PREFIX_ARG,
    LOOKUP_OPTION,
    HEADER_OPTION,
    NORMALIZE_KEYS_OPTION,
    ON_ERROR_OPTION,
)
def enrich_sales(spark: SparkSession, args: Arguments) -> None:
    """Give sales lines their pure alcohol, as five-column CSV."""
    lines = _read_sales_input(spark, args.inputs)
    lookup = read_lookup(spark, args.lookup)
    print(
        enrichment.run_enrichment(
            lines, lookup, args.output, args.on_error, args.header, args.normalize_keys
        )
    )


@register_command(SALES_INPUTS_ARG, OUTPUT_ARG, *ENRICHED_INPUT_OPTIONS)
def daily_consumption(spark: SparkSession, args: Arguments) -> None:
    """Total the alcohol of enriched sales per date and city, as CSV."""
    consumption.run_daily_consumption(_read_enriched_sales(spark, args), args.output)


@register_command(
    SALES_INPUTS_ARG,
    OUTPUT_ARG,
    option("--crime", "crime text files", nargs="+", required=True),
    *ENRICHED_INPUT_OPTIONS,
)
def city_year_rates(spark: SparkSession, args: Arguments) -> None:
    """Put each city's yearly alcohol per head, from enriched sales, beside its crime rates, as CSV."""
    rates.run_rates(
        _read_enriched_sales(spark, args),
        parse_crime_lines(read_lines(spark, args.crime)),
        args.output,
    )


@register_command(
    INPUTS_ARG, OUTPUT_ARG, FRAME_SIZE_OPTION, ORDERED_OPTION, ON_ERROR_OPTION
)
def rolling_drawdown(spark: SparkSession, args: Arguments) -> None:
    """Give each JSON quote's fall from its symbol's recent peak, as tab-separated text."""
    drawdown.run_rolling_drawdown(
        scan_lines(spark, args.inputs), args.output, args.n, args.on_error, args.ordered
    )


@register_command(INPUTS_ARG, OUTPUT_ARG, HEADER_OPTION)
def load_sales(spark: SparkSession, args: Arguments) -> None:
    """Convert the whole lines of sales CSV files to typed Parquet."""
    sales = sales_lines.parse_well_formed_sales(
        read_lines(spark, args.inputs), header=args.header
    )
    sales_lines.with_typed_fields(sales).write.parquet(args.output)


@register_command(INPUTS_ARG, OUTPUT_ARG, HEADER_OPTION)
def validate_sales(spark: SparkSession, args: Arguments) -> None:
    """Sort sales CSV lines into good and faulty ones, with the reason."""
    sales_lines.run_validation(read_lines(spark, args.inputs), args.output, args.header)


@register_command(INPUTS_ARG, OUTPUT_ARG)
def load_quotes(spark: SparkSession, args: Arguments) -> None:
    """Convert JSON quotes to typed Parquet, with the rejects beside them."""
    loading.run_quote_load(read_lines(spark, args.inputs), args.output)


@register_command(
    INPUTS_ARG,
    OUTPUT_ARG,
    option(
        "--after-fault",
        "stop trusting the file (default), continue with the next line, or search for the next record",
        choices=exports.REPAIR_STRATEGIES,
        default="stop",
    ),
    option(
        "--columns",
        "fields per record (default: %(default)s)",
        type=int,
        default=sales_lines.FIELD_COUNT,
    ),
    option("--unzip", "read the .csv members of .zip inputs", action="store_true"),
    HEADER_OPTION,
    ORDERED_OPTION,
)
def repair_csv(spark: SparkSession, args: Arguments) -> None:
    """Rejoin records that run over several lines; the rest goes to <output>.rejects."""
    lines = (
        read_zipped_lines(spark, args.inputs, ".csv")
        if args.unzip
        else read_lines(spark, args.inputs)
    )
    exports.run_repair(
        lines, args.output, args.after_fault, args.columns, args.header, args.ordered
    )


@register_command(INPUTS_ARG, DESTINATION_ARG)
def unpack_archives(spark: SparkSession, args: Arguments) -> None:
    """Store every member of some ZIP archives, with its size and digest."""
    feeds.run_archive_expansion(
        {"files": read_downloads(spark, args.inputs)}, args.destination
    )


@register_command(INPUTS_ARG, DESTINATION_ARG)
def import_sales(spark: SparkSession, args: Arguments) -> None:
    """Land bulk sales downloads, zipped or plain, that are new or have changed."""
    tables = bulk.import_downloads(read_downloads(spark, args.inputs), args.destination)
    outcomes = dict(
        tables.read_last_write("attempts").groupBy("status").count().collect()
    )
    print(
        f"{outcomes.get('loaded', 0)} loaded and {outcomes.get('damaged', 0)} damaged downloads"
    )


@register_command(
    option("inputs", "Parquet files or folders of portal rows", nargs="+"),
    DESTINATION_ARG,
    *DATE_RANGE_OPTIONS,
)
def import_range(spark: SparkSession, args: Arguments) -> None:
    """Replace a range of days in the sales table, checked against the source's row count."""
    date_ranges.load_range(
        _read_portal_rows(spark, args.inputs), args.start, args.end, args.destination
    )


@register_command(
    option("address", "URL of a range-serving endpoint"),
    DESTINATION_ARG,
    *DATE_RANGE_OPTIONS,
    option(
        "--slice-days", "days per request (default: %(default)s)", type=int, default=30
    ),
    option(
        "--count-url",
        "count request (default: %(default)s)",
        default=RangeSource.count_template,
    ),
    option(
        "--rows-url",
        "rows request (default: %(default)s)",
        default=RangeSource.rows_template,
    ),
    option(
        "--land",
        "also replace the range's days in the sales table",
        action="store_true",
    ),
)
def extract_range(spark: SparkSession, args: Arguments) -> None:
    """Backfill a range of days from an endpoint in slices, reconciling each slice's row count."""
    source = RangeSource(
        args.address, count_template=args.count_url, rows_template=args.rows_url
    )
    tables = date_ranges.extract_range(
        spark, source, args.start, args.end, args.slice_days, args.destination
    )
    if args.land:
        extracted = tables.read("extract").drop("slice_start")
        date_ranges.load_range(extracted, args.start, args.end, args.destination)


@register_command(
    option("inputs", "Parquet deliveries, merged one by one", nargs="+"),
    DESTINATION_ARG,
)
def merge_corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge deliveries into a table with one current row per invoice line."""
    corrections.merge_deliveries(
        [_read_portal_rows(spark, [path]) for path in args.inputs], args.destination
    )


@register_command(
    option("inputs", "Parquet deliveries", nargs="+"), DESTINATION_ARG, LOOKUP_OPTION
)
def refresh_totals(spark: SparkSession, args: Arguments) -> None:
    """Bring the stored daily city totals up to date with new, late and corrected sales."""
    delivery = _read_portal_rows(spark, args.inputs)
    lookup = read_lookup(spark, args.lookup)
    corrections.refresh_daily_totals(delivery, lookup, args.destination)


@register_command(INPUTS_ARG, DESTINATION_ARG, *WORKBOOK_OPTIONS)
def extract_workbooks(spark: SparkSession, args: Arguments) -> None:
    """Store the workbook of each crime archive. A file's year is taken from its path."""
    archives = _read_crime_downloads(spark, args.inputs)
    crime_downloads.run_extraction(
        archives, args.destination, args.on_error, args.workbook
    )


@register_command(
    INPUTS_ARG,
    DESTINATION_ARG,
    STATE_OPTION,
    option("--years", "years to load (default: all)", nargs="+", type=int),
    option(
        "--cutoff-year",
        "first year of the multi-state layout",
        type=int,
        default=MULTI_STATE_FROM_YEAR,
    ),
    *WORKBOOK_OPTIONS,
)
def import_crime(spark: SparkSession, args: Arguments) -> None:
    """Land one state's towns from crime downloads, and print the CSV export of each year."""
    settings = {
        "on_error": args.on_error,
        "cutoff_year": args.cutoff_year,
        "workbook_name": args.workbook,
    }
    fetched = _read_crime_downloads(spark, args.inputs)
    tables = crime_downloads.import_workbooks(
        fetched, args.state, args.destination, args.years, **settings
    )
    print(json.dumps(tables.notes["exports"], indent=2))


@register_command(
    DESTINATION_ARG,
    option("--sales", "bulk sales downloads", nargs="+", required=True),
    option("--crime", "crime downloads", nargs="+", required=True),
    LOOKUP_OPTION,
    STATE_OPTION,
)
def run_study(spark: SparkSession, args: Arguments) -> None:
    """Run, or resume, every stage from raw downloads to city-year rates, and print the stages' figures."""
    inputs = read_downloads(spark, args.sales), _read_crime_downloads(spark, args.crime)
    tables = run.run_study(
        *inputs, read_lookup(spark, args.lookup), args.state, args.destination
    )
    print(json.dumps(tables.notes["stages"], indent=2))


@register_command(*WATCH_OPTIONS)
def watch_category_counts(spark: SparkSession, args: Arguments) -> None:
    """Keep the category counts current as sales CSV files arrive."""
    sales_streams.keep_category_counts(
        watch_folder(spark, args.folder), args.destination, args.every
    )


@register_command(*WATCH_OPTIONS)
def watch_downloads(spark: SparkSession, args: Arguments) -> None:
    """Import each bulk sales download once as it arrives."""
    sales_streams.import_download_stream(
        watch_folder(spark, args.folder), args.destination, args.every
    )


@register_command(*WATCH_OPTIONS, LOOKUP_OPTION)
def watch_enriched_sales(spark: SparkSession, args: Arguments) -> None:
    """Enrich Parquet deliveries as they arrive."""
    lookup = read_lookup(spark, args.lookup)
    sales_streams.maintain_enriched_sales(
        _read_sales_arrivals(spark, args), lookup, args.destination, args.every
    )


@register_command(*WATCH_OPTIONS, LOOKUP_OPTION)
def watch_daily_consumption(spark: SparkSession, args: Arguments) -> None:
    """Keep the daily city totals current as Parquet deliveries arrive."""
    lookup = read_lookup(spark, args.lookup)
    sales_streams.maintain_daily_consumption(
        _read_sales_arrivals(spark, args), lookup, args.destination, args.every
    )


@register_command(*WATCH_OPTIONS)
def watch_distinct_sales(spark: SparkSession, args: Arguments) -> None:
    """Keep the lines of arriving Parquet deliveries that have not been seen before."""
    sales_streams.maintain_distinct_sales(
        _read_sales_arrivals(spark, args), args.destination, args.every
    )


@register_command(
    *WATCH_OPTIONS,
    LOOKUP_OPTION,
    option("--crime", "crime text files", nargs="+", required=True),
)
def watch_city_year_rates(spark: SparkSession, args: Arguments) -> None:
    """Keep the alcohol and crime panel current as Parquet deliveries arrive."""
    static = read_lookup(spark, args.lookup), parse_crime_lines(
        read_lines(spark, args.crime)
    )
    sales_streams.maintain_city_year_rates(
        _read_sales_arrivals(spark, args), *static, args.destination, args.every
    )


@register_command(*WATCH_OPTIONS, FRAME_SIZE_OPTION)
def watch_drawdowns(spark: SparkSession, args: Arguments) -> None:
    """Keep the history of rolling drawdowns as JSON quote files arrive."""
    quote_streams.maintain_drawdown_history(
        watch_folder(spark, args.folder), args.destination, args.every, args.n
    )


@register_command(*WATCH_OPTIONS, FRAME_SIZE_OPTION)
def watch_alerts(spark: SparkSession, args: Arguments) -> None:
    """Keep each symbol's latest drawdown and alert as JSON quote files arrive."""
    quote_streams.maintain_watchlist(
        watch_folder(spark, args.folder), args.destination, args.every, args.n
    )


@register_command()
def list_queries(spark: SparkSession, args: Arguments) -> None:
    """List the named queries over a data folder."""
    for name, function in QUERIES.items():
        print(f"{name}: {function.__doc__}")


@register_command(
    option("name", "see list-queries", choices=QUERIES, metavar="name"),
    option("data_dir", "folder of <table>.parquet files or folders"),
    option(
        "--output",
        "write the result to this new folder as Parquet, rather than show its first rows",
    ),
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data folder."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main() -> None:
    """Run the command line. Faults of the arguments or the data end it with a message, not a traceback."""
    try:
        dispatch(sys.argv[1:])
    except (
        BadInputError,
        ReconciliationError,
        FileExistsError,
        ValueError,
        SparkRuntimeException,
    ) as fault:
        sys.exit(f"caskwork: {fault}")


def dispatch(argv: Sequence[str]) -> None:
    """Run the subcommand that the arguments name."""
    parser = argparse.ArgumentParser(
        prog="caskwork", description="Spark jobs for sales, crime and quotes."
    )
    subcommands = parser.add_subparsers(metavar="command", required=True)
    for name, (function, options) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subcommand.set_defaults(function=function)
        for flag, settings in options:
            subcommand.add_argument(flag, **settings)
    args = parser.parse_args(argv)
    args.function(SparkSession.getActiveSession() or build_session(), args)


def _read_sales_input(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The sales table if the input is an importer's destination, else the lines of the text files."""
    if not any(TableSet.exists_at(spark, path) for path in paths):
        return scan_lines(spark, paths)
    if len(paths) > 1:
        raise ValueError("an importer's destination must be the only input")
    return read_imported_sales(spark, paths[0])


def _read_enriched_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    files.require_path_absent(spark, args.output)
    if args.legacy:
        return enrichment.read_legacy_enriched(spark, args.inputs)
    lines = _read_sales_input(spark, args.inputs)
    if not args.lookup and "line" not in lines.columns:
        raise ValueError("imported sales need --lookup to be enriched")
    if not args.lookup:
        return enrichment.parse_enriched(lines)
    checked = enrichment.enrich_csv(
        lines, read_lookup(spark, args.lookup), args.header, args.normalize_keys
    )
    return validation.apply_error_policy(
        checked,
        ENRICHED_FIELDS,
        args.on_error,
        validation.get_rejects_path(args.output),
    )


def _read_portal_rows(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["liquor_lines"]).parquet(*paths)


def _read_sales_arrivals(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet_stream(spark, args.folder, "liquor_lines")


def _read_crime_downloads(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return crime_downloads.with_year_from_path(read_downloads(spark, paths))
