"""Test that the sampler converges to the posterior and that scores match the Pitman-Yor formula."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    get_text_by_id,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows, assert_same_rows
from wardlens.llm import language_model, parcels
from wardlens.llm.corpus import hash_strings
from wardlens.llm.language_model import (
    BOUNDARY,
    SamplingConfig,
    SeatingSampler,
    fit_language_model,
    score_texts,
)

VOCABULARY = generate_text("vocabulary", 60).split()


def _generate_markov_text(seed: int) -> str:
    """Generate text in which every word has three possible successors."""
    steps = random.Random(seed).choices([1, 7, 20], k=80)
    return " ".join(VOCABULARY[index % 60] for index in itertools.accumulate(steps))


TRAINING_ROWS = [
    *[(n, _generate_markov_text(n)) for n in range(100)],
    (100, "la " * 20_000),
    *make_edge_case_rows(1000),
]
HELD_OUT_ROWS = [
    *[(n, _generate_markov_text(n)) for n in range(200, 210)],
    (210, f"Unseen {VOCABULARY[3]} {VOCABULARY[3]} la unseen"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_documents_df(spark, TRAINING_ROWS))


def _tokenize(text: str) -> list[int]:
    return [
        *hash_strings(pa.array(words_of(text), pa.string())).view(np.int64).tolist(),
        BOUNDARY,
    ]


def _collect_seating_counts(model) -> tuple[Counter, Counter]:
    customers, tables = Counter(), Counter()
    for batch in model.cells.toArrow().to_batches(1):
        cell = language_model._CELL.unpack(batch)
        bigrams = list(
            zip(
                cell["words"][cell["restaurant"]].tolist(),
                cell["words"][cell["dish"]].tolist(),
                strict=True,
            )
        )
        customers.update(dict(zip(bigrams, cell["customers"].tolist(), strict=True)))
        tables.update(dict(zip(bigrams, cell["mean_tables"].tolist(), strict=True)))
    return customers, tables


def _posterior_mean(
    customers: int, discount: float, concentration: float, parent_prob: float
) -> float:
    """Return the expected table count, marginalizing over all seating arrangements one customer at a time."""
    weights = np.ones(1)
    for num_seated in range(1, customers):
        tables = np.arange(1, num_seated + 1)
        existing_table = weights * (num_seated - discount * tables)
        new_table = weights * (concentration + discount * tables) * parent_prob
        weights = (
            np.append(existing_table, 0) + np.append(0, new_table)
        ) / weights.sum()
    return np.average(np.arange(1, customers + 1), weights=weights)


@pytest.mark.parametrize(
    ("customers", "elsewhere"),
    [(1, 50), (2, 5), (7, 50), (40, 200), (200, 900), (3000, 9000)],
)
@pytest.mark.parametrize("discount", [0.0, 0.8])
def test_sampled_table_counts_match_exact_posterior(customers, elsewhere, discount):
    sampler = SeatingSampler(discount)
    rng = np.random.default_rng(0)
    ones = np.ones(2000, np.int64)
    tables = ones
    for _ in range(25):
        tables = sampler.sweep(
            customers * ones, tables, elsewhere * ones, 0.1 * ones, rng
        )
    assert 1 <= tables.min() and tables.max() <= customers
    assert tables.mean() == pytest.approx(
        _posterior_mean(customers, discount, elsewhere, 0.1), rel=0.03
    )


def test_customer_counts_match_bigrams_and_table_counts_propagate_to_parent(model):
    customers, tables = _collect_seating_counts(model)
    texts = get_text_by_id(TRAINING_ROWS).values()
    assert customers == Counter(
        bigram
        for text in texts
        for bigram in itertools.pairwise([BOUNDARY, *_tokenize(text)])
    )
    assert all(1 <= tables[bigram] <= n for bigram, n in customers.items())
    assert any(mean % 1 for mean in tables.values())
    tables_by_word = Counter()
    for (_, word), mean in tables.items():
        tables_by_word[word] += mean
    for row in model.words.collect():
        assert (
            abs(row.served - tables_by_word[row.word]) < 0.51
            and 1 <= row.parent_tables <= row.served
        )


def test_scores_match_per_token_formula(spark, model, monkeypatch):
    (customers, tables), words = _collect_seating_counts(model), {
        row.word: row for row in model.vocabulary().collect()
    }
    counts = Counter(
        token
        for text in get_text_by_id(TRAINING_ROWS).values()
        for token in _tokenize(text)
    )
    discount = model.sampling.discount
    strength = model.sampling.strength

    def compute_probability(context: int, word: int | None) -> float:
        parent_prob = words[word].parent if word in words else model.unknown_probability
        backoff_weight = strength + discount * (
            words[context].own_tables if context in words else 0
        )
        discounted_count = customers[context, word] - discount * tables[context, word]
        return (discounted_count + backoff_weight * parent_prob) / (
            strength + counts[context]
        )

    for context in _tokenize(f"la {VOCABULARY[0]} unseen"):
        assert sum(
            compute_probability(context, word) for word in [*words, None]
        ) == pytest.approx(1)

    expected = []
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in get_text_by_id(TRAINING_ROWS + HELD_OUT_ROWS).items():
        tokens = _tokenize(text)
        unigram_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        score = sum(
            math.log10(compute_probability(*bigram))
            for bigram in itertools.pairwise([BOUNDARY, *tokens])
        )
        num_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                num_known,
                unigram_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )
    # Cells this small force hot cells to be replicated and tokens to pass through an intermediate shuffle.
    monkeypatch.setattr(parcels, "CELL_TEXT_BYTES", 20_000)
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    assert_rows(
        score_texts(model, create_documents_df(spark, TRAINING_ROWS + HELD_OUT_ROWS)),
        expected,
    )
    # The Markov source has a perplexity of 3; its unigram perplexity is 60.
    assert all(
        3 < perplexity < 4.5
        for doc_id, *_, perplexity in expected
        if 200 <= doc_id < 210
    )


def test_empty_model_treats_all_tokens_as_unknown(spark):
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert_rows(
        score_texts(
            empty_model, create_documents_df(spark, [(1, "two words")]), passes=1
        ),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_empty_input_returns_no_scores(spark, model):
    assert score_texts(model, create_documents_df(spark, []), passes=1).collect() == []


def test_scores_are_independent_of_partition_count(spark):
    docs_df = create_documents_df(spark, TRAINING_ROWS[:40])
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    scores = []
    try:
        for num_partitions in (4, 25):
            spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
            scores.append(
                score_texts(fit_language_model(docs_df), docs_df, passes=1).collect()
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert_same_rows(*scores)


def test_exact_sampling_supports_large_customer_counts():
    sampler = SamplingConfig(steps_per_sweep=600, exact_customers=600).seating(0.5)
    ones = np.ones(2000, np.int64)
    tables, rng = ones, np.random.default_rng(0)
    for _ in range(25):
        tables = sampler.sweep(600 * ones, tables, 200 * ones, 0.1 * ones, rng)
    assert tables.mean() == pytest.approx(_posterior_mean(600, 0.5, 200, 0.1), rel=0.01)
