"""Test that jobs using sampling, salting or row numbering stay correct when stages are recomputed."""

import pytest

from caskwork.catalog import QUERIES
from caskwork.plans.ingest.sql import CSV_RECORD_REPAIR, DATE_RANGE_IMPORT
from caskwork.plans.quotes.sql import DRAWDOWN_MULTI_WINDOW
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import run_sql
from tests.support.faults import losing_shuffle_outputs

REFERENCE_SQL = {
    "drawdown_multi_window": DRAWDOWN_MULTI_WINDOW,
    "csv_record_repair": CSV_RECORD_REPAIR,
    "date_range_import": DATE_RANGE_IMPORT,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_shuffle_output_loss_does_not_change_result(strained, awkward_dir, name):
    with losing_shuffle_outputs(strained):
        result = collect_rows(QUERIES[name](strained, awkward_dir))
    assert_same_rows(result, run_sql(awkward_dir, REFERENCE_SQL[name]))
