"""Test that models beat their baselines on held-out data without target leakage."""

import datetime
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from caskwork.plans.crime.text import parse_crime_lines
from caskwork.plans.models import categories, forecast, queries, risk, segments
from caskwork.plans.quotes.loading import parse_valid_quotes
from caskwork.plans.quotes.sql import DAILY_LOWS
from caskwork.plans.sales.sql import CITY_ALCOHOL_LINES
from caskwork.plans.study import towns
from caskwork.sources.tables import read_table, read_tables
from tests.support import plain
from tests.support.builders import (
    make_df,
    make_lines_df,
    make_lookup_df,
    read_rows,
    make_sale,
    make_table_df,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import normalize_key, run_sql

BEFORE_2022 = "sale_date NOT LIKE '%2022%'"


def compute_roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()[list(labels)]
    positives = sum(labels)
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_predicts_correct_category_for_most_unseen_items(spark, sample_dir):
    known = {
        normalize_key(entry["category_name"])
        for entry in read_rows(sample_dir, "strength_lookup")
    }
    labels_by_item = defaultdict(list)
    train_items = set()
    for row in read_rows(sample_dir, "liquor_lines"):
        label, sale_time = normalize_key(row["category_name"]), plain.parse_sale_time(
            row["sale_date"]
        )
        labels_by_item[row["item_description"]].append(label)
        if label in known and sale_time and sale_time.year < 2022:
            train_items.add(row["item_description"])
    expected = [
        (
            item,
            len(labels),
            min(
                known & set(labels),
                key=lambda label: (-labels.count(label), label),
                default=None,
            ),
        )
        for item, labels in labels_by_item.items()
        if item not in train_items
    ]
    result = collect_rows(queries.missing_category_predict(spark, sample_dir))
    assert_same_rows([row[:3] for row in result], expected)
    assert {row[3] for row in result} <= known
    assert (
        np.mean([actual == predicted for *_, actual, predicted in result if actual])
        > 0.5
    )


def test_category_prediction_uses_description_and_ignores_label(spark):
    train_items = [("RUM", "Old Cane"), ("RUM", "Dark Cane"), ("gin ", "Dry Juniper")]
    rows = [
        make_sale(category=category, item_description=text)
        for category, text in train_items
    ]
    rows += [
        make_sale(date="1/1/2022", item_description=text)
        for text in ("x " * 5000 + "juniper", "", "???", None)
    ]
    lookup = make_lookup_df(spark, ("RUM", 40), ("GIN", 44))
    result = categories.predict_categories(
        make_table_df(spark, "liquor_lines", rows), lookup, 2022
    )
    assert_same_rows(
        result.drop("item_description"),
        [(1, "RUM", "GIN"), (1, "RUM", "RUM"), (1, "RUM", "RUM")],
    )


def test_strength_estimates_beat_mean_baseline_without_leakage(spark, sample_dir):
    result = {
        name: rest
        for name, _, *rest in collect_rows(
            queries.unknown_strength_estimate(spark, sample_dir)
        )
    }
    listed, estimated = np.array(
        [pair for pair in result.values() if pair[0] is not None]
    ).T
    assert (
        np.abs(estimated - listed).mean() < 0.5 * np.abs(listed - listed.mean()).mean()
    )
    assert all(
        listed.min() <= estimate <= listed.max() for _, estimate in result.values()
    )

    name = min(name for name, pair in result.items() if pair[0] is not None)
    sales, lookup = read_tables(spark, sample_dir, "liquor_lines", "strength_lookup")
    altered = lookup.withColumn(
        "abv_pct", when(col("category_name") == name, 99).otherwise(col("abv_pct"))
    )
    reestimated = categories.estimate_strengths(sales, altered).where(
        col("category_name") == name
    )
    assert_same_rows(
        reestimated.select("listed_abv", "estimated_abv"), [(99, result[name][1])]
    )


def test_strength_estimate_is_null_for_only_listed_category(spark):
    sales = make_table_df(
        spark,
        "liquor_lines",
        [make_sale(), make_sale(category="new"), make_sale(category=" ")],
    )
    result = categories.estimate_strengths(sales, make_lookup_df(spark, ("RUM", 40)))
    assert_same_rows(result, [("RUM", 1, 40, None), ("NEW", 1, None, 40)])


def test_store_clustering_converges_and_is_deterministic(spark, sample_dir):
    predicate = "category_name IN (SELECT category_name FROM strength_lookup) AND store_number IS NOT NULL"
    lines = pd.DataFrame(
        run_sql(
            sample_dir,
            f"SELECT store_number, category_name FROM liquor_lines WHERE {predicate}",
        )
    )
    counts = pd.crosstab(lines[0], lines[1]).loc[lambda table: table.sum(axis=1) >= 20]
    mixes = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    result = sorted(collect_rows(queries.store_mix_clusters(spark, sample_dir)))
    stores, _, clusters, distances = map(np.array, zip(*result))
    assert list(stores) == list(counts.index) and set(clusters) == set(range(5))
    centroid_dists = np.array(
        [
            np.linalg.norm(mixes - mixes[clusters == c].mean(axis=0), axis=1)
            for c in range(5)
        ]
    )
    assert distances == pytest.approx(centroid_dists.min(axis=0))
    assert (distances**2).sum() <= 0.85 * ((mixes - mixes.mean(axis=0)) ** 2).sum()

    sales, lookup = read_tables(spark, sample_dir, "liquor_lines", "strength_lookup")
    assert_same_rows(segments.segment_stores(sales.repartition(7), lookup), result)


@pytest.mark.parametrize("distinct_mixes", [1, 3, 5])
def test_assigns_one_cluster_per_distinct_mix_up_to_k(spark, distinct_mixes):
    gin_counts = [0] * 40 + [0, 1, 2, 3, 20][:distinct_mixes]
    rows = [
        make_sale(category="GIN" if line < gin_count else "RUM", store_number=store)
        for store, gin_count in enumerate(gin_counts)
        for line in range(20)
    ]
    lookup = make_lookup_df(spark, ("RUM", 40), ("GIN", 44))
    result = collect_rows(
        segments.segment_stores(make_table_df(spark, "liquor_lines", rows), lookup)
    )
    assert {row[2] for row in result} == set(range(distinct_mixes))
    assert max(row[3] for row in result) < 1e-9


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    query = f"SELECT city, date_trunc('month', sale_day)::date, sum(alcohol) FROM ({CITY_ALCOHOL_LINES}) GROUP BY ALL"
    monthly_totals = {
        (city, month): alcohol for city, month, alcohol in run_sql(sample_dir, query)
    }
    expected = [
        (
            city,
            month,
            monthly_totals.get((city, month), 0),
            monthly_totals.get((city, month.replace(year=2021)), 0),
        )
        for city in {city for city, month in monthly_totals if month.year < 2022}
        for month in (datetime.date(2022, number, 1) for number in range(1, 13))
    ]
    result = collect_rows(queries.city_consumption_forecast(spark, sample_dir))
    assert_same_rows([row[:4] for row in result], expected)
    actual, naive, predicted = np.array([row[2:] for row in result]).T
    assert np.abs(predicted - actual).mean() < np.abs(naive - actual).mean()
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.35
    )

    sales, lookup = read_tables(spark, sample_dir, "liquor_lines", "strength_lookup")
    train_only_forecast = forecast.forecast_year(sales.where(BEFORE_2022), lookup, 2022)
    assert_same_rows(
        train_only_forecast.drop("actual_alcohol"),
        [row[:2] + row[3:] for row in result],
    )


def test_risk_auc_is_comparable_to_current_drawdown_baseline_without_lookahead(
    spark, sample_dir
):
    labels_sql = f"""
        SELECT symbol, quote_day, lead(deep, 5) OVER (PARTITION BY symbol ORDER BY quote_day) AS label, -low
        FROM ({DAILY_LOWS}) QUALIFY label IS NOT NULL AND year(quote_day) >= 2022"""
    expected = sorted(run_sql(sample_dir, labels_sql))
    result = sorted(collect_rows(queries.drawdown_risk_model(spark, sample_dir)))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    _, _, labels, probabilities = zip(*result)
    assert (
        compute_roc_auc(labels, probabilities)
        > compute_roc_auc(labels, [row[3] for row in expected]) - 0.01
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)

    quotes = parse_valid_quotes(
        read_table(spark, sample_dir, "quote_json_lines")
    ).where("quote_day < '2022-04-01'")
    full_scores = {row[:2]: row[3] for row in result}
    assert all(
        row[3] == pytest.approx(full_scores[row[:2]])
        for row in collect_rows(risk.predict_risk(quotes, 2022))
    )


def test_risk_model_handles_history_without_drawdowns(spark):
    rows = [
        ("A", datetime.date(2021, 11, 1) + datetime.timedelta(day), 5.0)
        for day in range(90)
    ]
    result = collect_rows(
        risk.predict_risk(
            make_df(spark, rows, "symbol string, quote_day date, close double"), 2022
        )
    )
    assert len(result) == 24 and all(0 <= row[3] < 0.1 for row in result)


def test_cities_match_by_highest_confidence_method_or_stay_unmatched(spark):
    cases = {
        ("BIRCHMONT", "1", 9): ("BIRCHMONT", "exact"),
        ("BIRCMONT", "1", 2): ("BIRCHMONT", "postal"),
        ("BIRCMO", "1", 1): ("BIRCHMONT", "postal"),
        ("ELSEWHERE", "1", 1): (None, "unmatched"),
        ("ST. ORRIN", "2", 3): ("SAINT ORRIN", "normalized"),
        ("CAFÉ HILL", "3", 3): ("CAFÉ HILL", "exact"),
        ("CAFE HILL", None, 1): ("CAFÉ HILL", "normalized"),
        ("DUNMERE, NORTH", "4", 3): ("DUNMERE", "normalized"),
        ("ELMSTOW", "5", 3): ("ELMSTOW3", "normalized"),
        ("FENWICKE", "6", 3): ("FENWICK", "similar"),
        ("BORCHMONT", "7", 3): (None, "unmatched"),
        ("GARSEY", "8", 3): (None, "unmatched"),
    }
    rows = [
        make_sale(city=city.title(), zip_code=zip_code)
        for city, zip_code, count in cases
        for _ in range(count)
    ]
    sales = make_table_df(spark, "liquor_lines", [*rows, make_sale(city=None)])
    names = [
        "Birchmont3",
        "Birchmont ",
        "Saint Orrin",
        "Café Hill",
        "Dunmere, North",
        "Elmstow3",
        "Fenwick",
    ]
    crime_lines = [f"2020,{name},100,1" for name in [*names, "Gorsey", "Gersey"]]
    crime = parse_crime_lines(
        make_lines_df(spark, {"f": [*crime_lines, "2020,Elsewhere,,,"]})
    )

    matches = towns.match_cities(sales, crime).drop("distance")
    assert_same_rows(
        matches,
        [(city, count, *outcome) for (city, _, count), outcome in cases.items()],
    )
    panel = towns.build_reconciled_panel(
        sales, make_lookup_df(spark, ("RUM", 40)), crime
    )
    counts = {
        "BIRCHMONT": 12,
        "SAINT ORRIN": 3,
        "CAFÉ HILL": 4,
        "ELMSTOW3": 3,
        "FENWICK": 3,
    }
    assert_same_rows(
        panel.select("city", "total_alcohol"),
        [(city, 60 * count) for city, count in counts.items()],
    )


def test_distinct_cities_with_similar_names_are_not_merged(spark):
    cities = [
        *[("OAKLAND", "1")] * 2,
        ("OAKS", "1"),
        ("DUNMERE", "2"),
        ("DUNMERE, NORTH", "3"),
        ("DUNMERE, VL", "2"),
    ]
    sales = make_table_df(
        spark,
        "liquor_lines",
        [make_sale(city=city, zip_code=zip_code) for city, zip_code in cities],
    )
    crime = parse_crime_lines(
        make_lines_df(spark, {"f": ["2020,Oakland,100,1", "2020,Dunmere,100,1"]})
    )
    matches = dict(
        collect_rows(
            towns.match_cities(sales, crime).select("sales_city", "crime_city")
        )
    )
    unmatched = {"OAKS": None, "DUNMERE, NORTH": None}
    assert matches == {
        "OAKLAND": "OAKLAND",
        "DUNMERE": "DUNMERE",
        "DUNMERE, VL": "DUNMERE",
        **unmatched,
    }
