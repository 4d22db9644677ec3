"""Test drawdowns on synthetic quotes against hand-computed expected values."""

import datetime

from caskwork.plans.quotes.drawdown import compute_max_drawdowns
from tests.support.builders import make_df
from tests.support.compare import collect_rows


def test_negligible_drawdown_rounds_to_exactly_zero(spark):
    days = [datetime.date(2021, 3, day) for day in (1, 2, 3)]
    closes = {
        "DENTED": (100.0, 100 - 1e-11, 100.0),
        "HALVED": (8.0, 4.0, 8.0),
        "RISING": (1.0, 2.0, 3.0),
    }
    rows = [
        (symbol, day, close)
        for symbol, series in closes.items()
        for day, close in zip(days, series)
    ]
    assert sorted(
        collect_rows(
            compute_max_drawdowns(
                make_df(spark, rows, "symbol string, quote_day date, close double")
            )
        )
    ) == [
        ("DENTED", 3, 0.0, None, None, None),
        ("HALVED", 3, -50.0, *days),
        ("RISING", 3, 0.0, None, None, None),
    ]
