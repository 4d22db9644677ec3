import math
import random
from collections import Counter

import numpy as np
import pytest

from caskwork.llm import exchange, language_model
from caskwork.llm.count_filter import CountFilter, estimate_counts
from tests.llm import plain
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_prose
from tests.support.compare import assert_same_rows, collect_rows


def test_count_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(rng.zipf(1.8, 20_000), [0] * 20_000)
    expected = np.array([int(count).bit_length() for count in counts])
    actual = CountFilter.build(keys[:20_000], counts[:20_000]).levels(keys)
    assert (actual >= expected).all() and (actual > expected).mean() < 0.03
    assert estimate_counts(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


@pytest.mark.parametrize("fan_out", [exchange.FAN_OUT, 2], ids=["direct", "relayed"])
def test_counts_and_scores_match_reference_with_and_without_broadcast(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    rows = make_edge_case_rows() + [(i, generate_prose(i, 60)) for i in range(20)]
    training_rows = rows[1::2]
    model = language_model.train_model(
        make_documents_df(spark, training_rows), order=3, block_bytes=9000
    )
    broadcast_rows, partitioned_rows = (
        collect_rows(
            language_model.score_texts(
                make_documents_df(spark, rows), model, broadcast_limit, block_bytes=9000
            )
        )
        for broadcast_limit in (2**20, 0)
    )
    expected = plain.compute_laplace_scores(
        [row[1] for row in training_rows], [row[1] for row in rows]
    )
    assert_same_rows(
        [row[:4] for row in broadcast_rows],
        [(row[0], *scores) for row, scores in zip(rows, expected)],
    )
    assert_same_rows(partitioned_rows, broadcast_rows)
    assert model.tokens == sum(len(plain.tokens(row[1])) for row in training_rows)
    assert all(-math.inf < row[4] < 0 for row in broadcast_rows)


def test_held_out_scores_approximate_exact_model_and_depend_on_word_order(spark):
    rng = random.Random(4)

    def generate_markov_words():
        states = [0]
        for _ in range(300):
            states.append((states[-1] * 7 + rng.randint(1, 3)) % 101)
        return [f"w{state}" for state in states]

    training_texts = [" ".join(generate_markov_words()) for _ in range(60)]
    held_out_words = generate_markov_words()
    texts = [
        " ".join(held_out_words),
        " ".join(rng.sample(held_out_words, len(held_out_words))),
    ]
    model = language_model.train_model(
        make_documents_df(spark, list(enumerate(training_texts))), order=2
    )
    ordered, shuffled = sorted(
        language_model.score_texts(
            make_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.score > ordered.base_score / 2

    def extract_bigrams(text):
        return list(zip([None, *plain.tokens(text)], plain.tokens(text)))

    bigram_counts = Counter(
        bigram for text in training_texts for bigram in extract_bigrams(text)
    )
    unigram_counts = Counter(
        token for text in training_texts for token in plain.tokens(text)
    )
    exact_score = 0
    for context, token in extract_bigrams(texts[0]):
        weight = language_model.MAX_ORDER_WEIGHT / (
            1 + language_model.HALF_WEIGHT_COUNT / unigram_counts[context]
        )
        unigram_prob = (unigram_counts[token] + 1) / (
            unigram_counts.total() + len(unigram_counts) + 1
        )
        exact_score += math.log10(
            weight * bigram_counts[context, token] / unigram_counts[context]
            + (1 - weight) * unigram_prob
        )
    assert ordered.score == pytest.approx(exact_score, rel=0.05)


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark):
    model = language_model.train_model(make_documents_df(spark, []), order=2)
    for broadcast_limit in (2**20, -1):
        assert collect_rows(
            language_model.score_texts(
                make_documents_df(spark, [(1, "a b")]), model, broadcast_limit
            )
        ) == [(1, 3, 0, 0, 0)]
