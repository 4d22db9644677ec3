"""Quality filtering based on distribution divergence, using only built-in Spark functions.

Prose in a given language has a stable distribution of character classes and common words. Menus, all-caps text,
symbol noise and keyword spam do not. Reference distributions are fitted on the corpus; each document is then
scored independently by its Jensen-Shannon distances from them, without shuffling any text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    grouping,
    isnotnull,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from caskwork.functions.text import count_occurrences
from caskwork.llm.documents import WORD_PATTERN, bind_once, words
from caskwork.operators.joins import broadcast_if_small
from caskwork.operators.parsing import evaluate_once
from caskwork.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
# Lowercase letters, caseless letters and combining marks.
NON_UPPERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Uppercase letters, digits and sentence punctuation. The remaining classes are whitespace, non-uppercase letters and "other".
RARE_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:!?¡¿…'"()\p{Pd}\p{Pi}\p{Pf}]""",
)
# Most documents have no digits, so set a minimum reference frequency to avoid penalizing dates or phone numbers.
DIGIT_CLASS, LEAST_DIGIT_SHARE = 1, 0.01

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances use base-2 logarithms, so they range from 0 to 1.

    The two distance thresholds apply to very long texts and are relaxed for shorter ones to allow for sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    common_words: int = 20
    min_chars_to_compare: int = 150
    min_words_to_compare: int = 50
    min_reference_docs: int = 10


@dataclass(frozen=True)
class LanguageReferences:
    """Materialized reference distributions of common words and character classes for each language."""

    words: DataFrame
    chars: DataFrame


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> LanguageReferences:
    """Fit reference distributions on all documents, grouped by ``lang``.

    Each character class uses its median frequency across documents, which is robust to low-quality outliers. Common
    words are the most frequent lowercase words, with ties broken by code point order. A language with fewer
    than ``min_reference_docs`` documents long enough to compare has no reference.
    """
    char_counts_df = _with_char_counts(
        docs.select(col("lang").cast("string"), "text"), col("text")
    )
    return LanguageReferences(
        _fit_word_distributions(docs, rules),
        _fit_char_distributions(char_counts_df, rules),
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: LanguageReferences | None = None,
) -> DataFrame:
    """Return each document's counts, distances, rejection ``reason`` (if any) and ``kept`` flag.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    repeated trigrams. ``base_failed`` flags texts with too few words (including null and empty texts) or too
    many repeated words. A distance is null, and never causes rejection, if the text is too short to compare or
    has no reference. If ``lang`` is null or has no reference, only the character distribution is checked,
    against the corpus-wide reference. A distance equal to its threshold passes.
    """
    metrics_df = _compute_quality_metrics(
        docs,
        rules,
        references.words if references else _fit_word_distributions(docs, rules),
    )
    doc_id = col("row.doc_id").cast("bigint").alias("doc_id")
    # Materialize the metrics without the text; they are reused to fit the character references.
    metrics_df = materialize(
        metrics_df.select(doc_id, "*").drop("row"), "quality-measures"
    )
    assessed_df = _apply_quality_rules(
        metrics_df,
        rules,
        references.chars if references else _fit_char_distributions(metrics_df, rules),
    )
    return assessed_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "char_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: LanguageReferences | None = None,
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged."""
    references = references or fit_references(docs, rules)
    return (
        _apply_quality_rules(
            _compute_quality_metrics(docs, rules, references.words),
            rules,
            references.chars,
        )
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    divergence = (
        _array_sum(zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return sqrt(F.abs(divergence))


def _fit_word_distributions(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's ``common_words`` and their ``word_shares``, with a final bin for all other words."""
    occurrences = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), explode(words("text")).alias("word")
    )
    counts = occurrences.groupBy("lang", "word").count()
    lowercase_counts = evaluate_once(
        counts, is_plain=col("word").rlike(rf"\A[{NON_UPPERCASE_LETTERS}]+\z")
    ).filter("is_plain")
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = (
        lowercase_counts.withColumn("place", rank)
        .filter(col("place") <= rules.common_words)
        .groupBy("lang")
    )
    top_words = top_words.agg(
        array_sort(collect_list(struct("place", "word", "count"))).alias("top")
    )
    distributions = top_words.join(
        counts.groupBy("lang").agg(F.sum("count").alias("total")), "lang"
    ).select(
        "lang",
        col("top.word").alias("common_words"),
        _normalize_counts(_append_remainder(col("top.count"), col("total"))).alias(
            "word_shares"
        ),
    )
    return materialize(distributions, "word-references")


def _fit_char_distributions(
    char_counts_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute ``char_shares`` for each language with enough documents, plus a corpus-wide row flagged ``is_corpus``."""
    eligible_docs = char_counts_df.filter(
        col("n_chars") >= max(1, rules.min_chars_to_compare)
    ).select("lang", "char_counts")
    frequencies = evaluate_once(
        eligible_docs, shares=_normalize_counts(col("char_counts"))
    )
    # An exact median keeps a count per distinct value, so rounding bounds its memory usage.
    medians = [
        median(F.round(col("shares")[i], 3)) for i in range(len(RARE_CHAR_CLASSES) + 3)
    ]
    medians[DIGIT_CLASS] = greatest(medians[DIGIT_CLASS], lit(LEAST_DIGIT_SHARE))
    distributions = frequencies.rollup("lang").agg(
        (grouping("lang") == 1).alias("is_corpus"),
        F.count("*").alias("docs"),
        array(*medians).alias("medians"),
    )
    distributions = distributions.filter(col("docs") >= rules.min_reference_docs)
    return materialize(
        distributions.withColumn("char_shares", _normalize_counts(col("medians"))),
        "character-references",
    )


def _compute_quality_metrics(
    docs: DataFrame, rules: QualityRules, word_references: DataFrame
) -> DataFrame:
    """Compute all metrics that require the text, keeping each input record in a ``row`` struct."""
    text = coalesce("row.text", lit(""))
    tokens = col("words")
    df = docs.select(col("lang").cast("string"), struct("*").alias("row"))
    df = df.join(broadcast_if_small(word_references), "lang", "left")
    df = evaluate_once(
        df, words=words(text), uses=_extract_common_words(text, col("common_words"))
    )
    df = _with_char_counts(
        evaluate_once(df, windows=_sorted_trigram_keys(tokens)), text
    )
    word_counts = _append_remainder(
        transform(
            "common_words", lambda word: _count_word_occurrences(col("uses"), word)
        ),
        size(tokens),
    )
    word_distance = jensen_shannon_distance(
        _normalize_counts(word_counts), col("word_shares")
    )
    metrics = {
        "n_words": size(tokens).cast("bigint"),
        "word_chars": (col("n_chars") - col("n_spaces")).cast("bigint"),
        "n_symbols": regexp_count("residue", lit(SYMBOL_PATTERN)).cast("bigint"),
        "n_dup_lines": _count_duplicate_lines(text).cast("bigint"),
        "n_repeat_words": _count_repeated_words(tokens, col("windows")).cast("bigint"),
        "word_distance": when(
            size(tokens) >= rules.min_words_to_compare, word_distance
        ),
        "word_limit": _adjust_distance_threshold(
            rules.max_word_distance, size("word_shares"), size(tokens)
        ),
    }
    return evaluate_once(df, **metrics).select(
        "row", "lang", "n_chars", "char_counts", *metrics
    )


def _apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules, char_references: DataFrame
) -> DataFrame:
    corpus_reference = char_references.filter("is_corpus").first()
    char_shares = coalesce(
        "char_shares",
        lit(corpus_reference and corpus_reference.char_shares).cast("array<double>"),
    )
    char_distance = jensen_shannon_distance(
        _normalize_counts(col("char_counts")), char_shares
    )
    metrics_df = metrics_df.join(
        broadcast_if_small(char_references), "lang", "left"
    ).withColumns(
        {
            "char_distance": when(
                col("n_chars") >= rules.min_chars_to_compare, char_distance
            ),
            "word_distance": when(isnotnull("char_shares"), col("word_distance")),
        }
    )

    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    char_threshold = _adjust_distance_threshold(
        rules.max_char_distance, size(char_shares), col("n_chars")
    )
    reason = (
        when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(col("char_distance") > char_threshold, "unusual_characters")
        .when(col("word_distance") > col("word_limit"), "unusual_words")
    )
    return metrics_df.withColumns(
        {
            "base_failed": is_short | is_repetitive,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _adjust_distance_threshold(
    threshold: float, num_bins: Column, sample_size: Column
) -> Column:
    """Relax a threshold by twice the expected divergence of a sample of this size drawn from the reference."""
    return sqrt(
        threshold**2 + 2 * try_divide(num_bins - 1, sample_size * (8 * math.log(2)))
    )


def _with_char_counts(df: DataFrame, text: Column) -> DataFrame:
    """Add ``n_chars``, ``n_spaces`` and the per-class ``char_counts``.

    Most classes are counted in ``residue``, the short string left after removing a-z and spaces from the text.
    """
    df = evaluate_once(
        df, n_chars=length(text), residue=regexp_replace(text, "[a-z ]+", "")
    )
    *class_counts, whitespace_count = (
        regexp_count("residue", lit(pattern))
        for pattern in (*RARE_CHAR_CLASSES, f"[{NON_UPPERCASE_LETTERS}]", r"\s")
    )
    df = evaluate_once(
        df,
        in_residue=array(*class_counts, whitespace_count),
        blanks=count_occurrences(text, " "),
    )
    residue_counts = col("in_residue")
    n_spaces = element_at(residue_counts, -1) + col("blanks")
    n_unclassified = length("residue") - _array_sum(residue_counts)
    partial_counts = concat(
        F.slice(residue_counts, 1, len(RARE_CHAR_CLASSES)),
        array(n_unclassified, n_spaces),
    )
    return df.withColumns(
        {
            "n_spaces": n_spaces,
            "char_counts": _append_remainder(partial_counts, col("n_chars")),
        }
    )


def _extract_common_words(text: Column, common_words: Column) -> Column:
    """Concatenate every occurrence of a common word, each formatted as ``<word>``.

    Common words contain only letters, so they need no regex escaping.
    """
    pattern = concat(lit(r"\s("), array_join(common_words, "|"), lit(r")(?=\s)"))
    matches = regexp_extract_all(concat(lit(" "), text, lit(" ")), pattern, 1)
    return concat(lit("<"), array_join(matches, "><"), lit(">"))


def _count_word_occurrences(delimited_words: Column, word: Column) -> Column:
    shortened = replace(
        delimited_words, concat(lit("<"), word, lit(">")), concat(word, lit(">"))
    )
    return octet_length(delimited_words) - octet_length(shortened)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _sorted_trigram_keys(tokens: Column) -> Column:
    """Return one key per trigram, sorted so that identical trigrams are adjacent.

    A key holds the trigram's hash in its high bits and its start position in its low bits. The last two
    trigrams are truncated, so they never match another.
    """

    def encode_trigram(word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(word, get(tokens, start + 1), get(tokens, start + 2)), 31
        ).bitwiseOR(start)

    return sort_array(transform(tokens, encode_trigram))


def _count_repeated_words(tokens: Column, trigram_keys: Column) -> Column:
    """Count the words covered by repeated trigrams. Hash matches are compared by text to rule out collisions."""

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        trigram = concat_ws(" ", *(get(tokens, start + i) for i in range(3)))
        return struct(trigram.alias("words"), start.alias("start"))

    candidates = array_distinct(
        _filter_adjacent_matches(
            trigram_keys, lambda a, b: shiftright(a.bitwiseXOR(b), 31) == 0
        )
    )
    repeated = _filter_adjacent_matches(
        sort_array(transform(candidates, decode_trigram)),
        lambda a, b: a.words == b.words,
    )
    return size(
        array_distinct(
            flatten(transform(repeated, lambda w: sequence(w.start, w.start + 2)))
        )
    )


def _filter_adjacent_matches(
    elements: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of every adjacent pair that satisfies ``predicate``."""

    def collect_pairs(arr: Column) -> Column:
        indices = F.filter(
            sequence(lit(0), size(arr)),
            lambda i: predicate(get(arr, i), get(arr, i + 1)),
        )
        return flatten(transform(indices, lambda i: array(arr[i], arr[i + 1])))

    return bind_once(elements, collect_pairs)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _append_remainder(counts: Column, total: Column) -> Column:
    return bind_once(
        counts.cast("array<double>"),
        lambda arr: array_append(arr, total - _array_sum(arr)),
    )


def _normalize_counts(counts: Column) -> Column:
    return bind_once(
        counts,
        lambda arr: transform(arr, lambda count: try_divide(count, _array_sum(arr))),
    )
