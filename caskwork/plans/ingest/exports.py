"""Repair sales exports whose records are split across multiple lines."""

from functools import partial

from pyspark.sql import DataFrame

from caskwork.operators.records import repair_records
from caskwork.operators.salvage import recover_records, salvage_records
from caskwork.operators.validation import select_valid_rows, get_rejects_path
from caskwork.plans.sales.consumption import daily_consumption
from caskwork.plans.sales.enrichment import enrich_csv
from caskwork.plans.sales.lines import FIELD_COUNT
from caskwork.schemas import ENRICHED_FIELDS
from caskwork.storage import files
from caskwork.storage.scratch import materialize

# A sales record starts with its identifier and a US- or ISO-format date, each optionally quoted.
SALES_RECORD_START = (
    r'\A("?)[^",]+\1,"?(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})'
)

REPAIR_STRATEGIES = {
    "stop": repair_records,
    "continue": salvage_records,
    "search": partial(recover_records, start_pattern=SALES_RECORD_START),
}


def run_repair(
    lines: DataFrame,
    output: str,
    after_fault: str = "stop",
    n_columns: int = FIELD_COUNT,
    header: bool = True,
    ordered: bool = False,
) -> DataFrame:
    """Write valid records as headerless text, one per line, and invalid ones to the rejects path; return both.

    After a malformed record, ``"stop"`` rejects the rest of the file, ``"continue"`` resumes at the next line,
    and ``"search"`` resumes at the next line matching ``SALES_RECORD_START``. With ``ordered``, the part files
    preserve the input order.
    """
    if after_fault not in REPAIR_STRATEGIES:
        raise ValueError(
            f"after_fault must be one of {tuple(REPAIR_STRATEGIES)}, not {after_fault!r}"
        )
    files.require_path_absent(lines.sparkSession, output)
    records = materialize(
        REPAIR_STRATEGIES[after_fault](lines, n_columns, header=header), "records"
    )
    valid_records = records.filter("valid")
    (
        valid_records.orderBy("path", "first_line_no") if ordered else valid_records
    ).select("record").write.text(output)
    records.filter("NOT valid").write.parquet(get_rejects_path(output))
    return records


def records_to_lines(records: DataFrame) -> DataFrame:
    """Convert the valid records from ``repair_records`` to headerless ``path``, ``line_no``, ``line`` rows."""
    return records.filter("valid").selectExpr(
        "path", "first_line_no AS line_no", "record AS line"
    )


def compute_repaired_consumption(
    lines: DataFrame, lookup: DataFrame, rejects_path: str
) -> DataFrame:
    """Repair exports and compute daily alcohol per city; write unrepairable lines to a new ``rejects_path``."""
    records = repair_records(lines, FIELD_COUNT)
    records.filter("NOT valid").write.parquet(rejects_path)
    return daily_consumption(
        select_valid_rows(
            enrich_csv(records_to_lines(records), lookup, header=False), ENRICHED_FIELDS
        )
    )
