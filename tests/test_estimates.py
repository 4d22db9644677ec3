"""Test that estimates stay within their documented error bounds of the exact results."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit

from caskwork.operators.sampling import stratified_sample
from caskwork.plans.estimates import queries, sketches
from caskwork.plans.quotes.sql import FULL_FRAMES
from caskwork.plans.sales.sql import ALCOHOL_LINES, TYPED_PORTAL_LINES
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import run_sql

ALCOHOL_BY_CATEGORY = f"SELECT category_name, list(alcohol::double ORDER BY alcohol) FROM ({ALCOHOL_LINES}) GROUP BY 1"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantiles(result, sorted_values_by_group, probabilities):
    assert {row[0] for row in result} == sorted_values_by_group.keys()
    for group, count, *estimates in result:
        values = sorted_values_by_group[group]
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count) + 1)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def assert_frequent_pairs(result, counts):
    row_count = sum(counts.values())
    assert {row[:2] for row in result} >= {
        pair for pair, count in counts.items() if count >= 0.001 * row_count
    }
    for city, category, estimate, total in result:
        assert total == row_count and counts[city, category] >= 0.0005 * row_count
        assert abs(estimate - counts[city, category]) <= 0.0005 * row_count


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT upper(trim(category_name, ' ')) AS name, year(sale_day) AS year, count(*),
               count(DISTINCT store_number), count(DISTINCT item_number), count(DISTINCT invoice_item_number)
        FROM ({TYPED_PORTAL_LINES}) WHERE sale_day IS NOT NULL AND category_name IS NOT NULL
        GROUP BY GROUPING SETS ((name, year), (name))"""
    expected = {row[:3]: row[3:] for row in run_sql(data_dir, exact_sql)}
    result = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_category_reach(spark, data_dir))
    }
    assert result == {
        group: pytest.approx(counts, rel=0.05) for group, counts in expected.items()
    }


def test_large_distinct_counts_do_not_depend_on_duplicates_or_row_order(spark):
    columns = (
        "'RUM' AS category_name",
        "'1/2/2020' AS sale_date",
        "id AS store_number",
        "id % 9000 AS item_number",
    )
    sales_df = spark.range(60_000, numPartitions=1).selectExpr(
        *columns, "string(id) AS invoice_item_number"
    )
    baseline = collect_rows(
        sketches.estimate_category_distinct_counts(sales_df).drop("line_count")
    )
    assert baseline[0][2:] == pytest.approx((60_000, 9000, 60_000), rel=0.05)
    reversed_df = (
        sales_df.union(sales_df).coalesce(1).sortWithinPartitions(desc("store_number"))
    )
    for duplicated_df in (reversed_df, sales_df.union(sales_df).repartition(5)):
        assert_same_rows(
            sketches.estimate_category_distinct_counts(duplicated_df).drop(
                "line_count"
            ),
            baseline,
        )


def test_alcohol_quantiles_are_within_half_a_percent_in_rank(spark, data_dir):
    result = collect_rows(queries.approx_alcohol_quantiles(spark, data_dir))
    assert_near_quantiles(
        result, dict(run_sql(data_dir, ALCOHOL_BY_CATEGORY)), (0.5, 0.9, 0.99)
    )


def test_drawdown_quantiles_are_within_half_a_percent_in_rank(spark, data_dir):
    month_expr = "date_trunc('month', quote_day)::date"
    exact_sql = f"SELECT {month_expr}, list(drawdown_pct ORDER BY drawdown_pct) FROM ({FULL_FRAMES}) GROUP BY 1"
    result = collect_rows(queries.approx_drawdown_quantiles(spark, data_dir))
    assert_near_quantiles(result, dict(run_sql(data_dir, exact_sql)), (0.01, 0.05, 0.5))


def test_frequent_pairs_have_no_false_negatives_or_false_positives(spark, data_dir):
    pairs = run_sql(data_dir, "SELECT city, category_name FROM liquor_lines")
    counts = Counter(pair for pair in pairs if None not in pair)
    assert_frequent_pairs(
        collect_rows(queries.approx_frequent_city_categories(spark, data_dir)), counts
    )


def test_finds_frequent_pairs_in_long_tailed_data(spark):
    city_expr = "if(id % 4 = 0, '1:' || floor(sqrt(id % 160001)), 'rare' || id) AS city"
    sales_df = spark.range(480_000).selectExpr(city_expr, "'RUM' AS category_name")
    counts = Counter(collect_rows(sales_df))
    assert sum(count >= 480 for count in counts.values()) > 20
    assert_frequent_pairs(collect_rows(sketches.find_frequent_pairs(sales_df)), counts)


def test_sampled_totals_are_within_six_standard_errors(spark, data_dir):
    alcohol_by_category = dict(run_sql(data_dir, ALCOHOL_BY_CATEGORY))
    result = collect_rows(queries.sampled_alcohol_estimate(spark, data_dir))
    assert {row[0] for row in result} == alcohol_by_category.keys()
    for category, row_count, sample_size, estimate in result:
        values = alcohol_by_category[category]
        assert (row_count, sample_size) == (
            len(values),
            min(row_count, max(200, math.ceil(row_count / 10))),
        )
        margin = (
            1e-6
            if sample_size == row_count
            else 6 * row_count * statistics.stdev(values) / math.sqrt(sample_size)
        )
        assert abs(estimate - sum(values)) <= margin


def test_sampling_treats_duplicates_individually_and_is_deterministic_per_seed(
    spark, strained
):
    rows = [("a", -1)] * 2000 + [("a", i) for i in range(2000)] + [("b", None)] * 3

    def draw_sample(session, input_rows, seed):
        df = make_df(session, input_rows, "key string, value int")
        return Counter(
            collect_rows(stratified_sample(df, "key", lambda _: lit(400), seed))
        )

    sample = draw_sample(spark, rows, seed=1)
    assert sample.total() == 403 and sample["b", None, 3, 3, 1.0] == 3
    assert 160 < sample["a", -1, 4000, 400, 10.0] < 240
    assert draw_sample(strained, rows[::-1], seed=1) == sample
    assert draw_sample(spark, rows, seed=2) != sample
