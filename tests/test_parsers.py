"""Fuzz the value, CSV and JSON parsers against pure-Python references using synthetic, mostly malformed input."""

import datetime
import itertools
import random
from decimal import Decimal

from pyspark.sql.functions import col, lit, unix_millis

from caskwork.functions import dates, numbers
from caskwork.operators.parsing import split_csv
from caskwork.plans.quotes.loading import validate_quotes
from tests.support import plain
from tests.support.awkward import EDGE_CASE_DATES, EDGE_CASE_NUMBERS, EDGE_CASE_QUOTES
from tests.support.builders import make_df, make_lines_df
from tests.support.compare import collect_rows


def generate_mutations(seed_texts, alphabet, count):
    """Return the seed texts plus variants with a few characters inserted, removed or replaced."""
    rng = random.Random(0)
    corpus = set(seed_texts)
    while len(corpus) < count:
        text = rng.choice(seed_texts) or ""
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        corpus.add(text)
    return list(corpus)


def test_number_parsers_match_exact_decimal_reference(spark):
    extremes = [
        "999999999999.995",
        "2147483647.9",
        "-2147483648.9",
        "2147483648",
        "0e50",
        "1e-999999999",
    ]
    texts = generate_mutations(
        [*EDGE_CASE_NUMBERS, *extremes, "0.00499999999999999999"],
        "0159.eE+- $,\n",
        3000,
    )
    text = col("text")
    parsed = make_df(spark, [(t,) for t in texts], "text string").select(
        text,
        numbers.parse_dollars(text),
        numbers.parse_liters(text),
        numbers.whole_number(text),
        numbers.parse_number(text),
    )
    for raw, *values in collect_rows(parsed):
        as_decimal = plain.parse_decimal(raw)
        as_double = None if as_decimal is None else float(as_decimal)
        assert values == [
            plain.dollars(raw),
            plain.liters(raw),
            plain.parse_int(raw),
            as_double,
        ], raw


def test_decimals_round_half_away_from_zero_and_integers_truncate(spark):
    columns = [
        numbers.parse_dollars(lit("$-2.345")),
        numbers.parse_liters(lit(".0005")),
        numbers.whole_number(lit("-7.9")),
    ]
    assert collect_rows(spark.range(1).select(*columns)) == [
        (Decimal("-2.35"), Decimal("0.001"), -7)
    ]


def test_date_parsing_is_strict_and_uses_utc_regardless_of_session_timezone(strained):
    extremes = [
        "0000-01-01",
        "1/1/0000",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31T23:59:59.999",
        "02/09/2020",
    ]
    texts = generate_mutations([*EDGE_CASE_DATES, *extremes], "0123679/-T:. \n", 4000)
    text = col("text")
    timestamp = dates.parse_sale_timestamp(text)
    parsed = make_df(strained, [(t,) for t in texts], "text string").select(
        text,
        unix_millis(timestamp),
        dates.sale_day(text),
        dates.to_utc_date(timestamp),
        dates.parse_us_date(text),
    )
    for raw, *values in collect_rows(parsed):
        sale_time = plain.parse_sale_time(raw)
        millis = sale_time and (
            sale_time - datetime.datetime(1970, 1, 1)
        ) // datetime.timedelta(milliseconds=1)
        sale_date = sale_time and sale_time.date()
        assert values == [
            millis,
            sale_date,
            sale_date,
            sale_date if sale_time and "/" in raw else None,
        ], raw


def test_split_csv_matches_reference_on_all_short_lines(spark):
    texts = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product('a,"', repeat=size)
    ]
    texts += [' "a"', '"a" ', 'a\\,"b\\"', '"é,𝒜",\t']
    parsed = split_csv(
        make_lines_df(spark, {"f": texts}), {f"f{i}": i for i in range(8)}
    )
    for _, _, line, field_count, *fields in collect_rows(parsed):
        assert (
            None if field_count is None else fields[:field_count]
        ) == plain.csv_fields(line), line


def test_split_csv_does_not_truncate_very_long_line(spark):
    field = 'say "no", ' * 100_000
    line = '"' + field.replace('"', '""') + '"' + ",x" * 50_000
    parsed = split_csv(make_lines_df(spark, {"f": [line]}), {"first": 0})
    assert collect_rows(parsed.select("field_count", "first")) == [(50_001, field)]


def test_quote_validation_matches_strict_json_parser(spark):
    edge_cases = [
        '{"symbol":"A","date":"1/2/2020","close":1}]',
        '{"symbol":"A","date":"1/2/2020","close":1},{"_seal":1}]{}',
        '{"symbol":"A}","date":"1/2/2020","close":-0.5e1,"_corrupt":"x"}',
        '{"\\u0073ymbol":"\\u00e9\\"","date":"1\\/2\\/2020","close":"$ 5 "}',
        '{"symbol":{"a":1,"a":2},"date":"1/2/2020","close":[1]}',
        '{"symbol":true,"date":"1/2/2020","close":1}',
        '{"symbol":"true","date":"1/2/2020","close":1e999}',
        '{"symbol":1e999,"date":"1/2/2020","close":1}',
        "{'symbol':'A','date':'1/2/2020','close':1}",
    ]
    texts = generate_mutations(
        EDGE_CASE_QUOTES + edge_cases, '{}[]",:\\ \t01.e-/x', 6000
    )
    validated = validate_quotes(make_lines_df(spark, {"f": texts}))
    for line, reason, *values in collect_rows(
        validated.select("line", "reason", "symbol", "quote_day", "close")
    ):
        assert (reason or "ok", None if reason else tuple(values)) == plain.parse_quote(
            line
        ), line
