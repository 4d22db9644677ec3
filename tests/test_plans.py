"""Check physical plans for shuffles, broadcasts, predicate pushdown, column pruning and Python UDFs."""

import re

import pytest

from caskwork.catalog import QUERIES
from caskwork.operators.joins import broadcast_if_small, join_aggregate
from caskwork.operators.records import repair_records
from caskwork.operators.validation import select_valid_rows
from caskwork.plans.ingest.date_ranges import filter_sales_by_range
from caskwork.plans.quotes.drawdown import compute_rolling_drawdown
from caskwork.plans.quotes.loading import parse_valid_quotes
from caskwork.plans.sales.enrichment import enrich_csv
from caskwork.schemas import ENRICHED_FIELDS
from caskwork.sources.tables import read_table, read_tables
from caskwork.sources.text import read_lines, scan_lines
from tests.support.builders import make_lookup_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    """Return the first partitioning key of each hash shuffle in the plan."""
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


def test_enrichment_parses_each_line_once_without_shuffling_sales(
    spark, sample_dir, plan_of
):
    enriched = enrich_csv(
        *read_tables(spark, sample_dir, "sales_csv_lines", "strength_lookup")
    )
    plan = plan_of(select_valid_rows(enriched, ENRICHED_FIELDS))
    assert plan.count("regexp_extract_all") == 1
    assert "BroadcastHashJoin" in plan and extract_shuffle_keys(plan) == [
        "category_name"
    ]
    assert "Python" not in plan and "Arrow" not in plan


def test_table_over_size_limit_is_not_broadcast(strained, sample_dir, plan_of):
    sales, lookup = read_tables(strained, sample_dir, "liquor_lines", "strength_lookup")
    assert "Broadcast" in plan_of(
        sales.join(broadcast_if_small(lookup), "category_name")
    )
    assert "Broadcast" not in plan_of(
        sales.join(broadcast_if_small(lookup, limit_bytes=100), "category_name")
    )


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1m"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    df = session.range(1_500_000).selectExpr(
        "if(id % 4 = 0, id, 1) AS key", "xxhash64(id) AS payload"
    )
    total = join_aggregate(df, df.groupBy("key").count(), ["key"]).selectExpr(
        "count(*)", "max(payload % count)"
    )
    assert total.collect()[0][0] == 1_500_000
    assert "skew=true" in plan_of(total)


def test_drawdown_shuffles_unskewed_symbols_once(spark, sample_dir, plan_of):
    quotes = parse_valid_quotes(read_table(spark, sample_dir, "quote_json_lines"))
    assert "Python" not in plan_of(quotes)
    assert extract_shuffle_keys(plan_of(compute_rolling_drawdown(quotes))) == ["symbol"]


def test_record_repair_shuffles_once_by_chunk(spark, sample_dir, plan_of):
    plan = plan_of(
        repair_records(read_table(spark, sample_dir, "wrapped_csv_lines"), 24)
    )
    assert len(extract_shuffle_keys(plan)) == 1 and re.search(
        r"hashpartitioning\(path#\d+, _chunk", plan
    )


def test_line_numbering_does_not_shuffle(strained, tmp_path, plan_of):
    (tmp_path / "a.txt").write_text("a\nb\n")
    assert extract_shuffle_keys(plan_of(read_lines(strained, str(tmp_path)))) == []


def test_text_file_enrichment_is_lazy_and_scans_once(strained, tmp_path, plan_of):
    (tmp_path / "a.txt").write_text("a\nb\n")
    get_job_ids = strained.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    enriched = enrich_csv(
        scan_lines(strained, str(tmp_path)), make_lookup_df(strained, ("RUM", 40))
    )
    plan = plan_of(select_valid_rows(enriched, ENRICHED_FIELDS))
    assert set(get_job_ids()) <= initial_job_ids
    assert len(re.findall(r"\) Scan text", plan)) == 1 and extract_shuffle_keys(
        plan
    ) == ["category_name"]


def test_date_range_filter_is_pushed_down_to_scan(spark, sample_dir, tmp_path, plan_of):
    in_range = filter_sales_by_range(
        read_table(spark, sample_dir, "liquor_lines"), "2020-03-02", "2020-03-04"
    )
    assert re.search(
        r"PushedFilters: .*2020-03-02.*StringEndsWith\(sale_date,/2020\)",
        plan_of(in_range),
    )
    in_range.write.partitionBy("sale_day").parquet(f"{tmp_path}/days")
    one_day = filter_sales_by_range(
        spark.read.parquet(f"{tmp_path}/days"), "2020-03-03", "2020-03-03"
    )
    assert re.search(
        r"PartitionFilters: .*sale_day#\d+ >= 2020-03-03", plan_of(one_day)
    )


def test_top_stores_applies_partial_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 4, Partial",
        plan_of(QUERIES["top_stores_per_city"](spark, sample_dir)),
    )


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["city_consumption_moving_average"](spark, sample_dir))
    assert (
        "ReadSchema: struct<sale_date:string,city:string,category_name:string,volume_sold_liters:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(city), IsNotNull(category_name)]" in plan
