"""Transformations for crime worksheet rows: ``path``, ``row_no``, ``report_year`` and text ``cells``.

There are two layouts. Older sheets cover one state: city, population, then the offences. Newer sheets cover
multiple states and add a leading state column, populated only on the first row of each state's block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from caskwork.functions.measures import percent
from caskwork.functions.text import empty_to_null, normalize_name
from caskwork.operators.joins import join_aggregate
from caskwork.operators.ordered import forward_fill
from caskwork.plans.crime.text import with_crime_counts
from caskwork.schemas import CRIME_NUMERIC_FIELDS, OFFENCES
from caskwork.storage.merge import repartition_for_write
from caskwork.storage.scratch import materialize
from caskwork.storage.table_set import TableSet

MULTI_STATE_FROM_YEAR = 2020


def with_state(df: DataFrame) -> DataFrame:
    """Add the forward-filled ``state`` label and its ``label_row_no`` to multi-state sheet rows."""
    first_cell = get("cells", 0)
    label = when(
        first_cell != "",
        struct(first_cell.alias("state"), col("row_no").alias("label_row_no")),
    )
    filled_df = forward_fill(df.withColumn("label", label), "label", ["path"], "row_no")
    return filled_df.select(*df.columns, "label.*")


def get_labelled_rows(
    df: DataFrame, cutoff_year: int = MULTI_STATE_FROM_YEAR
) -> DataFrame:
    """Return the state and city for each row of the multi-state sheets."""
    labelled_df = with_state(df.filter(col("report_year") >= cutoff_year))
    city = empty_to_null(get("cells", 1))
    return labelled_df.select(
        "path", "row_no", "state", "label_row_no", city.alias("city")
    )


def extract_state_rows(
    df: DataFrame, state: str, cutoff_year: int = MULTI_STATE_FROM_YEAR
) -> DataFrame:
    """Extract one state's rows from both sheet layouts and add the typed crime columns.

    ``is_town`` is false for rows with no numeric values, such as titles and footnotes.
    """
    is_multi_state = col("report_year") >= cutoff_year
    single_state_df = df.filter(~is_multi_state & ~get("cells", 0).isin("", "City"))
    multi_state_df = with_state(df.filter(is_multi_state)).filter(
        lower("state") == lower(lit(state))
    )
    town_cells = when(
        is_multi_state, F.slice("cells", 2, 1 + len(CRIME_NUMERIC_FIELDS))
    ).otherwise(col("cells"))
    return with_crime_counts(
        single_state_df.unionByName(multi_state_df.select(*df.columns)),
        town_cells,
        first=1,
    ).withColumns(
        {
            "year": col("report_year"),
            "city": coalesce(get(town_cells, 0), lit("")),
            "is_town": coalesce(*CRIME_NUMERIC_FIELDS).isNotNull(),
        }
    )


def split_towns_and_rejects(
    df: DataFrame, state: str, cutoff_year: int
) -> tuple[DataFrame, DataFrame]:
    """Return a state's town rows, and the location and cells of rows rejected for having no numeric values."""
    staged_df = materialize(extract_state_rows(df, state, cutoff_year), "state-rows")
    return staged_df.filter("is_town"), staged_df.filter("NOT is_town").select(
        "path", "row_no", "cells", "year"
    )


def run_normalization(
    df: DataFrame,
    state: str,
    rejects_path: str,
    cutoff_year: int = MULTI_STATE_FROM_YEAR,
) -> DataFrame:
    """Return a state's towns in a single typed schema and write its titles and footnotes to ``rejects_path``."""
    towns_df, rejected_df = split_towns_and_rejects(df, state, cutoff_year)
    rejected_df.write.parquet(rejects_path)
    return towns_df.select("path", "row_no", "year", "city", *CRIME_NUMERIC_FIELDS)


def load_editions(
    df: DataFrame,
    state: str,
    output_path: str,
    cutoff_year: int = MULTI_STATE_FROM_YEAR,
) -> DataFrame:
    """Load sheets into the ``crime`` table in ascending ``edition`` order and return the table.

    Each edition overwrites every year partition it has towns for, so editions are never mixed within a year.
    """
    columns = ["year", "edition", "city", *CRIME_NUMERIC_FIELDS]
    towns_df = materialize(
        extract_state_rows(df, state, cutoff_year).filter("is_town").select(*columns),
        "editions",
    )
    years_by_edition = towns_df.groupBy("edition").agg(collect_set("year")).collect()
    tables = TableSet(df.sparkSession, output_path)
    for edition, years in sorted(years_by_edition):
        edition_df = repartition_for_write(
            towns_df.filter(col("edition") == edition), "year"
        )
        tables.replace_partitions("crime", edition_df, "year", years)
        tables.publish()
    return tables.read("crime") if "crime" in tables else towns_df


def diff_editions(
    df: DataFrame, state: str, cutoff_year: int = MULTI_STATE_FROM_YEAR
) -> DataFrame:
    """Return the towns 'added', 'removed' or 'revised' between each year's previous and latest editions."""
    towns_df = extract_state_rows(df, state, cutoff_year).filter("is_town")
    counts_df = materialize(
        towns_df.select("year", "edition", "city", *CRIME_NUMERIC_FIELDS), "editions"
    )
    editions = sort_array(collect_set("edition"), asc=False)
    edition_pairs_df = counts_df.groupBy("year").agg(
        get(editions, 1).alias("prior"), get(editions, 0).alias("latest")
    )
    in_prior = bool_or("in_prior")
    in_latest = bool_or("in_latest")
    has_changed = bool_or(col("in_prior") != col("in_latest"))
    return (
        join_aggregate(
            counts_df, edition_pairs_df.filter("prior IS NOT NULL"), ["year"]
        )
        .groupBy("year", "city", *CRIME_NUMERIC_FIELDS)
        .agg(
            expr("bool_or(edition = prior) AS in_prior"),
            expr("bool_or(edition = latest) AS in_latest"),
        )
        .groupBy("year", "city")
        .agg(
            when(
                has_changed,
                when(~in_prior, "added")
                .when(~in_latest, "removed")
                .otherwise("revised"),
            ).alias("change")
        )
        .filter("change IS NOT NULL")
    )


def compute_rates_by_state(
    df: DataFrame, cutoff_year: int = MULTI_STATE_FROM_YEAR
) -> DataFrame:
    """Compute rates per 100 residents by state and offence from the latest edition of each multi-state year."""
    multi_state_df = df.filter(col("report_year") >= cutoff_year)
    latest_editions_df = multi_state_df.groupBy("report_year").agg(
        F.max("edition").alias("edition")
    )
    # Safe to broadcast: there is only one row per year.
    current_df = multi_state_df.join(
        broadcast(latest_editions_df), ["report_year", "edition"], "left_semi"
    )
    towns_df = with_crime_counts(with_state(current_df), col("cells"), first=2)
    counts_df = towns_df.filter("state IS NOT NULL AND population > 0").unpivot(
        ["report_year", "state", "population"], list(OFFENCES), "offence", "cases"
    )
    return (
        counts_df.filter("cases IS NOT NULL")
        .groupBy(
            col("report_year").alias("year"),
            normalize_name("state").alias("state"),
            "offence",
        )
        .agg(
            count("*").alias("town_count"),
            F.sum("population").alias("population"),
            F.sum("cases").alias("offence_count"),
        )
        .withColumn("rate", percent(col("offence_count"), col("population")))
    )
