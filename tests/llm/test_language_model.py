"""Tests for the Pitman-Yor language model against exact counts and a reference Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milemarker.llm.language_model import score_documents
from milemarker.llm.parcels import Inbox, encode_messages
from milemarker.llm.seating import sample_table_counts, log_stirling
from tests.llm.corpus import row_multiset, make_docs_df, edge_case_docs, tokenize_words

BOUNDARY_TOKEN = ""


def first_order_markov_text(seed: int) -> str:
    """Generate 40 words from a first-order Markov chain with two likely successors per word."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(40):
        word = (
            (3 * word + rng.randint(1, 2)) % 60
            if rng.random() < 0.8
            else rng.randrange(300)
        )
        words.append(f"W{word}")
    return " ".join(words)


def extract_bigrams(text: str | None) -> list[tuple[str, str]]:
    return list(pairwise([BOUNDARY_TOKEN, *tokenize_words(text), BOUNDARY_TOKEN]))


def second_order_markov_text(seed: int) -> str:
    """Generate 40 words, each mostly predictable from the previous two but not from one alone."""
    rng = random.Random(seed)
    words = [rng.randrange(11), rng.randrange(11)]
    while len(words) < 40:
        words.append(
            (words[-1] + 3 * words[-2]) % 11
            if rng.random() < 0.85
            else rng.randrange(200)
        )
    return " ".join(f"w{word}" for word in words)


def extract_ngrams(text: str | None, order: int) -> list[tuple[str, ...]]:
    padded = [*[BOUNDARY_TOKEN] * (order - 1), *tokenize_words(text), BOUNDARY_TOKEN]
    return list(zip(*(padded[offset:] for offset in range(order))))


class ReferenceRestaurant:
    """Chinese restaurant process that tracks table sizes and resamples one customer at a time."""

    def __init__(self, discount, parent, rng, vocab_size):
        self.discount = discount
        self.parent = parent
        self.rng = rng
        self.outcomes = vocab_size
        self.tables = defaultdict(list)
        self.n_tables = 0
        self.n_customers = 0

    def opening(self, dish):
        base_prob = self.parent.probability(dish) if self.parent else 1 / self.outcomes
        return (1 + self.discount * self.n_tables) * base_prob

    def probability(self, dish):
        discounted_count = sum(self.tables[dish]) - self.discount * len(
            self.tables[dish]
        )
        return (discounted_count + self.opening(dish)) / (1 + self.n_customers)

    def add(self, dish):
        sizes = self.tables[dish]
        weights = [size - self.discount for size in sizes] + [self.opening(dish)]
        (table,) = self.rng.choices(range(len(weights)), weights)
        self.n_customers += 1
        if table == len(sizes):
            sizes.append(0)
            self.n_tables += 1
            if self.parent:
                self.parent.add(dish)
        sizes[table] += 1

    def remove(self, dish):
        sizes = self.tables[dish]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        self.n_customers -= 1
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            self.n_tables -= 1
            if self.parent:
                self.parent.remove(dish)


def reference_log_probability(train_ngrams, test_ngrams):
    """Return the log10 probability of the test n-grams given the training n-grams.

    The n-grams can be of any order, as long as they all have the same one.
    """

    @cache
    def estimate_discount(order):
        count_of_counts = Counter(
            Counter(ngram[-order:] for ngram in train_ngrams).values()
        )
        return (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )

    @cache
    def get_restaurant(*context):
        parent = get_restaurant(*context[1:]) if context else None
        return ReferenceRestaurant(
            estimate_discount(len(context) + 1), parent, rng, vocab_size
        )

    rng = random.Random(0)
    vocab_size = len({ngram[-1] for ngram in train_ngrams}) + 1
    samples = []
    for sweep in range(25):
        for *context, word in train_ngrams:
            if sweep:
                get_restaurant(*context).remove(word)
            get_restaurant(*context).add(word)
        samples.append(
            [
                get_restaurant(*context).probability(word)
                for *context, word in test_ngrams
            ]
        )
    return np.log10(np.mean(samples[10:], axis=0)).sum()


@pytest.mark.parametrize("order", [2, 3])
def test_counts_and_base_scores_are_exact(spark, order):
    docs = [*((n, first_order_markov_text(n)) for n in range(30)), *edge_case_docs()]
    is_held_out = {n: n is not None and n % 5 == 1 and n > 0 for n, _ in docs}
    counts = Counter(
        w for n, text in docs if not is_held_out[n] for _, w in extract_bigrams(text)
    )
    total = counts.total()

    options = {"burn_in": 0, "samples": 1, "block_bytes": 20_000, "order": order}
    scored = score_documents(
        make_docs_df(spark, docs), F.col("doc_id") % 5 == 1, **options
    )

    def expected_row(n, text):
        freqs = [counts[word] for _, word in extract_bigrams(text)]
        base_score = math.fsum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in freqs
        )
        return (
            n,
            is_held_out[n],
            len(freqs),
            sum(map(bool, freqs)),
            total,
            round(base_score, 5),
            True,
        )

    actual = scored.withColumns(
        {
            "base_score": F.round("base_score", 5),
            "score": F.col("score").between(-1e9, -1e-9),
        }
    )
    assert row_multiset(actual, *scored.columns[:7]) == Counter(
        expected_row(*doc) for doc in docs
    )


def test_held_out_scores_match_reference_sampler_and_beat_unigrams(spark):
    docs = [(n, first_order_markov_text(n)) for n in range(120)]
    train_bigrams, test_bigrams = (
        [pair for _, text in split for pair in extract_bigrams(text)]
        for split in (docs[:100], docs[100:])
    )
    scored = score_documents(
        make_docs_df(spark, docs), F.col("doc_id") >= 100, block_bytes=4_000
    )
    score, base_score = (
        scored.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )

    assert score == pytest.approx(
        reference_log_probability(train_bigrams, test_bigrams), rel=0.01
    )
    assert score > 0.75 * base_score


@pytest.mark.parametrize("order", [2, 3])
def test_handles_empty_training_set(spark, order):
    options = {"burn_in": 0, "samples": 1, "order": order}
    assert (
        score_documents(make_docs_df(spark, []), F.lit(False), **options).collect()
        == []
    )
    scored = score_documents(
        make_docs_df(spark, [(1, "a b"), (2, None)]), F.lit(True), **options
    )
    assert row_multiset(
        scored, "n_tokens", "n_known", "base_score", "score"
    ) == Counter([(3, 0, 0, 0), (1, 0, 0, 0)])


def test_stirling_numbers_match_closed_form():
    discount = 0.25
    expected = [(1 - discount) * (2 - discount), 3 * (1 - discount), 1]
    assert np.exp(log_stirling(3, discount)[3, 1:]) == pytest.approx(expected)


@pytest.mark.parametrize("customers", [2, 7, 256, 257, 1500])
@pytest.mark.parametrize("weight", [0.01, 3.0, 200.0])
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_table_counts_follow_conditional_distribution(customers, weight, discount):
    table_counts = np.arange(1, customers + 1)
    logits = log_stirling(customers, discount)[customers, 1:] + table_counts * math.log(
        weight
    )
    probs = np.exp(logits - np.logaddexp.reduce(logits))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)

    inputs = np.full(4_000, customers), np.full(4_000, weight)
    samples = sample_table_counts(*inputs, discount, np.random.default_rng(0))

    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.02 + 0.3 * std)
    assert samples.std() == pytest.approx(std, abs=0.03 + 0.1 * std)


@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300)), min_size=1))
def test_messages_round_trip_integers_in_order(records):
    columns = np.array(records).T
    messages = pa.concat_tables(
        encode_messages("numbers", sender, 7, *columns) for sender in (2, 1)
    )
    senders, *received = Inbox(messages).requests("numbers", 2)
    assert senders.tolist() == [1] * len(records) + [2] * len(records)
    assert list(zip(*received)) == records * 2


def test_exact_sampling_is_unbiased_beyond_stirling_lookup_table():
    logits = log_stirling(257, 0.75)[257, 1:] + np.arange(257) * np.log(30)
    mean = np.average(np.arange(1, 258), weights=np.exp(logits - logits.max()))
    inputs = np.full(20_000, 257), np.full(20_000, 30.0)
    samples = sample_table_counts(*inputs, 0.75, np.random.default_rng(0), exact=True)
    assert samples.mean() == pytest.approx(mean, abs=0.15)


@pytest.mark.parametrize("exact", [False, True])
def test_high_frequency_bigram_scores_match_reference_sampler(spark, exact):
    docs = [
        (n, f"{first_order_markov_text(n)} {'very common ' * 12}") for n in range(50)
    ]
    train_bigrams = [
        pair for n, text in docs if n % 5 for pair in extract_bigrams(text)
    ]
    test_bigrams = [
        pair for n, text in docs if not n % 5 for pair in extract_bigrams(text)
    ]
    assert max(Counter(train_bigrams).values()) > 256
    scored = score_documents(
        make_docs_df(spark, docs), F.col("doc_id") % 5 == 0, exact=exact
    )
    (score,) = scored.filter("held_out").agg(F.sum("score")).first()
    assert score == pytest.approx(
        reference_log_probability(train_bigrams, test_bigrams), rel=0.01
    )


@pytest.mark.parametrize("order", [3, 4])
def test_higher_orders_match_reference_sampler_and_beat_bigrams(spark, order):
    docs = [(n, second_order_markov_text(n)) for n in range(120)]

    def reference_score(ngram_order):
        ngrams = [extract_ngrams(text, ngram_order) for _, text in docs]
        return reference_log_probability(sum(ngrams[:100], []), sum(ngrams[100:], []))

    scored = score_documents(
        make_docs_df(spark, docs), F.col("doc_id") >= 100, order=order
    )
    (score,) = scored.filter("held_out").agg(F.sum("score")).first()

    assert score == pytest.approx(reference_score(order), rel=0.01)
    assert score > 0.8 * reference_score(2)


def test_scores_are_independent_of_fan_in(spark):
    docs = make_docs_df(
        spark, [(n, second_order_markov_text(n)) for n in range(40)]
    ).repartition(4, "doc_id")
    options = {
        "held_out": F.col("doc_id") >= 30,
        "burn_in": 0,
        "samples": 1,
        "order": 3,
    }
    direct, relayed = (
        score_documents(docs, fan_in=fan_in, **options) for fan_in in (4, 2)
    )
    assert sorted(relayed.collect()) == sorted(direct.collect())


@pytest.mark.parametrize("options", [{"order": 1}, {"fan_in": 1}, {"samples": 0}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        score_documents(make_docs_df(spark, []), F.lit(False), **options)
