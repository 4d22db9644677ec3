"""Match city names in the sales data to towns in the crime reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from caskwork.functions.text import normalize_name
from caskwork.operators.joins import join_aggregate
from caskwork.operators.similarity import find_similar_pairs
from caskwork.plans.sales.places import count_spellings_by_zip
from caskwork.plans.study.rates import (
    join_crime_reports,
    deduplicate_crime_reports,
    aggregate_yearly_alcohol,
)
from caskwork.schemas import CRIME_NUMERIC_FIELDS
from caskwork.storage.scratch import materialize

# Abbreviations that place names commonly start with.
ABBREVIATIONS = {"ST": "SAINT", "STE": "SAINTE", "MT": "MOUNT", "FT": "FORT"}
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUY"
FOOTNOTE_MARK = r"(?<=\p{L}) ?[0-9*†‡][0-9*†‡, ]*\z"
MIN_VARIANT_LENGTH = 4
MOST_EDITS, LETTERS_PER_EDIT = 2, 3


def town_key(name: Column | str) -> Column:
    """Build a join key: normalize case, strip accents, punctuation and footnote marks, and expand abbreviations."""
    without_footnote = regexp_replace(normalize_name(name), FOOTNOTE_MARK, "")
    key = trim(
        regexp_replace(
            translate(without_footnote, ACCENTED, UNACCENTED), r"[-.'\s]+", " "
        )
    )
    for abbreviation, expansion in ABBREVIATIONS.items():
        key = regexp_replace(key, rf"\A{abbreviation} ", f"{expansion} ")
    return key


def extract_crime_towns(crime_df: DataFrame) -> DataFrame:
    """Return each town's join ``key`` and normalized ``crime_city``, preferring names without footnote marks."""
    valid_df = crime_df.filter(
        isnotnull("year") & coalesce(*CRIME_NUMERIC_FIELDS).isNotNull()
    )
    spellings_df = valid_df.groupBy(normalize_name("city").alias("name")).count()
    best_name = min_by(
        "name", struct(col("name").rlike(FOOTNOTE_MARK), -col("count"), "name")
    )
    return (
        spellings_df.groupBy(town_key("name").alias("key"))
        .agg(best_name.alias("crime_city"))
        .filter("key != ''")
    )


def match_cities(sales_df: DataFrame, crime_df: DataFrame) -> DataFrame:
    """Match each normalized ``sales_city`` to a ``crime_city``, with its line count, ``method`` and edit ``distance``.

    Match methods, in order of precedence:

    - 'exact': the two names are equal;
    - 'normalized': their ``town_key`` values are equal. If needed, the sales name is truncated at the first comma,
      unless the truncated name is itself a sales city that appears only in other zip codes;
    - 'postal': the name is a misspelled or truncated form of the most frequent name in its zip code, which matches;
    - 'similar': exactly one of the still unmatched towns is within edit distance 1;
    - 'unmatched': no match. Some towns file no crime report, and a false match is worse than none.
    """
    towns_df = materialize(extract_crime_towns(crime_df), "towns")

    # Also look up each variant by its dominant spelling's key, so both end up matched or both unmatched.
    zip_counts_df = count_spellings_by_zip(sales_df)
    candidate_keys = array(
        "own_key", _before_comma("own_key"), "leader_key", _before_comma("leader_key")
    )
    city_zips_df = zip_counts_df.select(
        town_key("spelling").alias("key"), "zip_code"
    ).distinct()
    is_different_city = (
        (col("key") != col("own_key")) & col("sells") & isnull("sells_here")
    )
    best_match_df = (
        _with_dominant_zip_spelling(zip_counts_df)
        .select("*", posexplode(candidate_keys).alias("attempt", "key"))
        .join(
            city_zips_df.withColumn("sells_here", lit(True)),
            ["key", "zip_code"],
            "left",
        )
        .join(
            city_zips_df.select("key", lit(True).alias("sells")).distinct(),
            "key",
            "left",
        )
        .join(towns_df, "key", "left")
        .withColumn(
            "crime_city", when(is_different_city, None).otherwise(col("crime_city"))
        )
        .groupBy("spelling", "line_count", "leader_key")
        .agg(
            F.min(when(isnotnull("crime_city"), struct("attempt", "crime_city"))).alias(
                "first"
            )
        )
    )
    matches_df = materialize(
        best_match_df.select("*", "first.*").drop("first"), "matched-cities"
    )

    unmatched_keys_df = (
        matches_df.filter("crime_city IS NULL")
        .select(col("leader_key").alias("key"))
        .distinct()
    )
    unmatched_towns_df = towns_df.join(
        matches_df.select("crime_city").distinct(), "crime_city", "left_anti"
    )
    fuzzy_matches_df = (
        find_similar_pairs(
            unmatched_keys_df.filter(length("key") >= MIN_VARIANT_LENGTH),
            unmatched_towns_df,
            "key",
            1,
        )
        .join(towns_df, col("right") == col("key"))
        .groupBy(col("left").alias("leader_key"))
        .agg(when(count("*") == 1, F.min("crime_city")).alias("near_town"))
    )
    method = (
        when(col("crime_city") == col("spelling"), "exact")
        .when(col("attempt") < 2, "normalized")
        .when(isnotnull("crime_city"), "postal")
        .when(isnotnull("near_town"), "similar")
        .otherwise("unmatched")
    )
    matched_town = coalesce("crime_city", "near_town")
    return matches_df.join(fuzzy_matches_df, "leader_key", "left").select(
        col("spelling").alias("sales_city"),
        "line_count",
        matched_town.alias("crime_city"),
        method.alias("method"),
        levenshtein("spelling", matched_town).alias("distance"),
    )


def build_reconciled_panel(
    sales_df: DataFrame, lookup_df: DataFrame, crime_df: DataFrame
) -> DataFrame:
    """Build the city-year panel, aggregating sales across all spellings that ``match_cities`` maps to each town."""
    matches_df = match_cities(sales_df, crime_df).select(
        col("sales_city").alias("city"), "crime_city"
    )
    totals_df = (
        aggregate_yearly_alcohol(sales_df, lookup_df)
        .join(matches_df, "city")
        .groupBy("year", col("crime_city").alias("city"))
        .agg(F.sum("alcohol").alias("alcohol"))
    )
    keyed_df = join_aggregate(
        crime_df.withColumn("key", town_key("city")),
        extract_crime_towns(crime_df),
        ["key"],
    )
    return join_crime_reports(
        totals_df,
        deduplicate_crime_reports(keyed_df.withColumn("city", col("crime_city"))),
    )


def _with_dominant_zip_spelling(counts_df: DataFrame) -> DataFrame:
    """Return each spelling's line count, most frequent ``zip_code``, ``own_key`` and ``leader_key``.

    ``leader_key`` is the key of the zip code's dominant spelling for variants of it, and ``own_key`` otherwise.
    """
    line_count = col("line_count")
    top_spelling = min_by("spelling", struct(-line_count, "spelling"))
    dominant_df = (
        counts_df.filter("zip_code IS NOT NULL")
        .groupBy("zip_code")
        .agg(top_spelling.alias("leader"))
    )
    top_zip = min_by("zip_code", struct(isnull("zip_code"), -line_count, "zip_code"))
    spellings_df = counts_df.groupBy("spelling").agg(
        F.sum(line_count).alias("line_count"), top_zip.alias("zip_code")
    )
    keyed_df = join_aggregate(
        spellings_df, dominant_df, ["zip_code"], "left"
    ).withColumns({"own_key": town_key("spelling"), "leader_key": town_key("leader")})
    dominant_prefix = left("leader_key", length("own_key") + 1)
    edit_distance = least(
        levenshtein("own_key", "leader_key"), levenshtein("own_key", dominant_prefix)
    )
    max_distance = least(lit(MOST_EDITS), floor(length("own_key") / LETTERS_PER_EDIT))
    is_variant = (edit_distance <= max_distance) & (
        length("own_key") >= MIN_VARIANT_LENGTH
    )
    return keyed_df.withColumn(
        "leader_key", when(is_variant, col("leader_key")).otherwise(col("own_key"))
    )


def _before_comma(col_name: str) -> Column:
    return trim(substring_index(col_name, ",", 1))
