"""Impute the missing item categories and category strengths (ABV) that cause enrichment to drop sales.

Both models are tables of word statistics, trained by aggregation and applied with a join, so neither the
vocabulary nor the model has to fit on a single machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    log1p,
    min_by,
    struct,
    when,
    year,
    zeroifnull,
)

from caskwork.functions.dates import sale_day
from caskwork.functions.measures import ratio
from caskwork.functions.text import words
from caskwork.operators.joins import broadcast_if_small, join_aggregate
from caskwork.plans.sales.lines import sale_measure_columns
from caskwork.plans.sales.strengths import join_strength
from caskwork.storage.scratch import materialize

# A feature shared by all categories, so that those with no known words still get an estimate.
WILDCARD = "*"
# Smoothing weight of a category's own word frequencies relative to the global frequencies.
OWN_FREQUENCY_ODDS = 2.0
# Prior variance of ABV, in squared percentage points.
PRIOR_STRENGTH_VARIANCE = 200.0
# Minimum fraction of a category's items that must contain a word for it to be a feature of the category.
TYPICAL_WORD_SHARE = 0.25


def predict_categories(
    sales: DataFrame, lookup: DataFrame, first_test_year: int
) -> DataFrame:
    """Predict the category of each item description not seen in training, using naive Bayes on its words.

    Trains on lines dated before ``first_test_year`` whose category is in the lookup. Returns
    ``item_description``, ``line_count``, ``actual_category`` (the item's most frequent category among
    those in the lookup, never used for prediction) and ``predicted_category``.
    """
    sales_with_abv = join_strength(
        sales.filter("item_description IS NOT NULL"),
        lookup,
        "left",
        normalize_keys=True,
    )
    has_abv = isnotnull("abv_pct")
    is_training = has_abv & (year(sale_day(col("sale_date"))) < first_test_year)
    labelled = sales_with_abv.groupBy(
        "item_description", when(has_abv, col("category_name")).alias("label")
    )
    labelled = materialize(
        labelled.agg(
            count("*").alias("lines"), (count_if(is_training) > 0).alias("trains")
        ),
        "descriptions",
    )
    mode_label = min_by("label", struct(isnull("label"), -col("lines"), "label"))
    unseen_items = (
        labelled.groupBy("item_description")
        .agg(
            F.sum("lines").alias("line_count"),
            mode_label.alias("actual_category"),
            bool_or("trains").alias("seen"),
        )
        .filter("NOT seen")
        .drop("seen")
    )
    priors, word_scores = _fit_naive_bayes(labelled.filter("trains"))
    item_words = unseen_items.select(
        "item_description", explode(words("item_description")).alias("word")
    )
    best_labels = (
        join_aggregate(item_words, word_scores, ["word"])
        .groupBy("item_description", "label", "prior")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("item_description")
        .agg(
            F.min(
                struct((-col("evidence") - col("prior")).alias("cost"), "label")
            ).alias("best")
        )
    )
    # Among labels with no matching words, only the one with the highest prior can be predicted.
    fallback = priors.agg(
        F.min(struct((-col("prior")).alias("cost"), "label"))
    ).scalar()
    prediction = least("best", fallback).label.alias("predicted_category")
    return unseen_items.join(best_labels, "item_description", "left").select(
        *unseen_items.columns, prediction
    )


def estimate_strengths(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimate each sold category's ABV from similar categories in the lookup, excluding itself (leave-one-out).

    A category's features are the words in its name, frequent words in its item descriptions, and its price
    band. Each feature predicts the mean ABV of the other categories that share it, with a higher weight for
    lower variance. Returns ``category_name``, ``line_count``, ``listed_abv`` and ``estimated_abv``.
    """
    category_cols = ["category_name", "abv_pct"]
    categorized_sales = join_strength(
        sales, lookup, "left", normalize_keys=True
    ).filter("category_name != ''")
    agg_exprs = [F.sum(name).alias(name) for name in ("line_count", "price", "liters")]
    lines = categorized_sales.withColumns(
        {"line_count": lit(1), **sale_measure_columns()}
    )
    items = materialize(
        lines.groupBy(*category_cols, "item_description").agg(*agg_exprs), "items"
    )
    categories = items.groupBy(*category_cols).agg(
        *agg_exprs, count("*").alias("items")
    )

    price_band = concat(
        lit("$"), floor(2 * ln(ratio(col("price"), col("liters")))).cast("string")
    )
    category_features = concat(
        words("category_name"), array_compact(array(price_band, lit(WILDCARD)))
    )
    item_words = items.select(
        "category_name", explode(words("item_description")).alias("clue")
    )
    word_counts = (
        item_words.groupBy("category_name", "clue")
        .count()
        .join(categories, "category_name")
    )
    features = (
        word_counts.filter(col("count") >= TYPICAL_WORD_SHARE * col("items"))
        .select(*category_cols, "line_count", "clue")
        .union(
            categories.select(*category_cols, "line_count", explode(category_features))
        )
    )
    features = materialize(features.distinct(), "clues")

    abv = zeroifnull("abv_pct").cast("double")
    moments = {
        "peers": isnotnull("abv_pct").cast("int"),
        "total": abv,
        "squares": abv * abv,
    }
    feature_stats = features.groupBy("clue").agg(
        *(F.sum(term).alias(name) for name, term in moments.items())
    )
    leave_one_out = features.join(feature_stats, "clue").withColumns(
        {name: col(name) - term for name, term in moments.items()}
    )
    mean = ratio(col("total"), col("peers"))
    variance = ratio(
        col("squares") - mean * col("total") + PRIOR_STRENGTH_VARIANCE, col("peers")
    )
    weight = F.pow(variance, -3)
    return leave_one_out.groupBy(
        "category_name", "line_count", col("abv_pct").alias("listed_abv")
    ).agg(F.round(ratio(F.sum(weight * mean), F.sum(weight)), 4).alias("estimated_abv"))


def _fit_naive_bayes(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each label's ``prior`` and a smoothed log-likelihood ratio per word and label.

    Each label's name is added as a training example. Scores are decimals so that sums, and therefore ties,
    do not depend on row order.
    """
    label_documents = (
        examples.select("label").distinct().withColumn("item_description", col("label"))
    )
    documents = examples.select("label", "item_description").unionByName(
        label_documents
    )
    label_counts = materialize(
        documents.groupBy("label").agg(count("*").alias("label_texts")), "label-sizes"
    )
    document_count = label_counts.agg(F.sum("label_texts")).scalar()
    priors = label_counts.withColumn(
        "prior", (col("label_texts") / document_count).cast("decimal(18,9)")
    )

    occurrences = documents.select(
        "label", explode(words("item_description")).alias("word")
    )
    word_counts = materialize(
        occurrences.groupBy("word", "label").agg(count("*").alias("uses")),
        "word-counts",
    )
    word_totals = word_counts.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    lift = (col("uses") / col("label_texts")) / (col("word_uses") / document_count)
    word_score = (
        log1p(OWN_FREQUENCY_ODDS * lift).cast("decimal(18,9)").alias("evidence")
    )
    joined = word_counts.join(word_totals, "word").join(
        broadcast_if_small(priors), "label"
    )
    return priors, joined.select("word", "label", "prior", word_score)
