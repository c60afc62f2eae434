"""A hierarchical Pitman-Yor bigram model, trained on a whole corpus and used to score texts.

Follows Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", 2006, and uses its Chinese
restaurant process terminology. Each context word has a restaurant, whose customers are the tokens that follow it and
whose dishes are the distinct words among them. Each table adds one customer to the parent restaurant shared by all
contexts. The parent's base distribution is uniform over the known words and one unknown word.

The model stays distributed, as buckets of bigrams (keyed by ``cell``) and a vocabulary table. In each round every
bucket resamples its seating by Gibbs sampling, holding the other buckets' table counts fixed. Per-word statistics are
then shuffled by word to recompute the totals and resample the parent restaurant. A predictive probability is
linear in its restaurant's table counts, so their means over the samples give the averaged probability.

Predictions depend only on how many tables serve each dish, so only that count is stored. A Gibbs step removes a
random customer and reseats them. The probability that they were at a singleton table, which then closes, is a ratio
of generalised Stirling numbers (Chen, Du and Buntine, "Sampling table configurations for the hierarchical
Poisson-Dirichlet process", 2011). Every step is vectorised across all dishes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    pmod,
    sequence,
    xxhash64,
)

from wardlens.llm import parcels
from wardlens.llm.corpus import (
    COUNTING_BATCH_BYTES,
    lengths_to_offsets,
    hash_strings,
    in_fold,
    split_batches,
    split_words,
    count_text_bytes,
    get_document_texts,
)
from wardlens.sources.scratch import drop_materialized, materialize
from wardlens.sources.tables import repartition_if_needed

# The token that ends every text. It is also the context of a text's first token.
BOUNDARY = 0
_MULTIPLIER = 0x2545F4914F6CDD1D

# Defaults for :class:`SamplingConfig`.
STEPS_PER_SWEEP = 48
EXACT_CUSTOMERS = 256
# Minimum number of buckets per side of the grid, even for a small corpus.
MIN_SIDE = 3

_PAIR_COUNTS = parcels.RecordSchema(context=np.int64, word=np.int64, n=np.int64)
_TOKENS = parcels.RecordSchema(context=np.int64, word=np.int64, doc_id=np.int64)
# A bucket's bigrams; ``restaurant`` and ``dish`` are indices into the bucket's sorted word list.
_PAIRS = parcels.RecordSchema(
    restaurant=np.int32,
    dish=np.int32,
    customers=np.int64,
    tables=np.int64,
    mean_tables=np.float64,
)
_CELL = parcels.RecordSchema(words=np.int64, **_PAIRS.types)
# ``count`` and ``own_tables`` describe the word's own restaurant; ``served`` counts the tables with it as their dish.
_REPORTS = parcels.RecordSchema(
    word=np.int64,
    origin=np.int64,
    count=np.int64,
    own_tables=np.float64,
    served=np.float64,
)
_TOTALS = parcels.RecordSchema(
    word=np.int64,
    origin=np.int64,
    count=np.int64,
    own_tables=np.float64,
    parent=np.float64,
)
# Partial scores: sums over ``n_known`` tokens of a document or, when that is 0, one ``word`` missing from a bucket.
_ANSWERS = parcels.RecordSchema(
    doc_id=np.int64,
    word=np.int64,
    n_known=np.int64,
    log_counts=np.float64,
    score=np.float64,
)
_SUMS = ("n_known", "log_counts", "score")


@dataclass(frozen=True)
class Grid:
    """A 2D partitioner over a square grid of buckets: a bigram's context selects the row and its word the column.

    This spreads the bigrams of even the most frequent word over ``side`` buckets, while no word appears in more than
    twice as many.
    """

    side: int

    @classmethod
    def for_corpus(cls, texts: DataFrame) -> "Grid":
        """Size the grid so a bucket fits in a task. Sampling is seeded per bucket, so cluster size is not a factor."""
        return cls(
            max(
                MIN_SIDE,
                math.ceil(math.sqrt(count_text_bytes(texts) / parcels.CELL_TEXT_BYTES)),
            )
        )

    @property
    def cells(self) -> int:
        return self.side * self.side

    def cell_of_pair(self, pairs: parcels.Records) -> np.ndarray:
        """Return the bucket id of each (``context``, ``word``) pair."""
        return self._line(pairs["context"] >> 32) * self.side + self._line(
            pairs["word"]
        )

    def home_of_word(self, records: parcels.Records) -> np.ndarray:
        """Return the bucket that aggregates each ``word``: the intersection of its row and column."""
        return self.cell_of_pair({"context": records["word"], "word": records["word"]})

    def _line(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes & 0xFFFFFFFF) * self.side) >> 32


def word_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[parcels.Records]:
    """Yield every token as a 64-bit hash ``word``, with its preceding ``context`` token and its ``doc_id``."""
    for batch in split_batches(batches, COUNTING_BATCH_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        tokens = np.insert(
            hash_strings(words.distinct).view(np.int64)[words.codes],
            words.bounds[1:],
            BOUNDARY,
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(words.bounds) + 1)
        yield {"context": np.roll(tokens, 1), "word": tokens, "doc_id": doc_ids}


def count_pairs(pairs: parcels.Records) -> parcels.Records:
    """Return the distinct bigrams with their total count ``n``; input records without ``n`` count once."""
    codes, keys = pd.factorize(pairs["context"] * _MULTIPLIER + pairs["word"])
    contexts = np.empty(len(keys), np.int64)
    contexts[codes] = pairs["context"]
    counts = np.bincount(codes, pairs.get("n")).astype(np.int64)
    return {"context": contexts, "word": keys - contexts * _MULTIPLIER, "n": counts}


class SeatingSampler:
    """A Gibbs sampler for restaurants with the given discount; see :class:`SamplingConfig` for its two limits."""

    def __init__(
        self,
        discount: float,
        steps_per_sweep: int = STEPS_PER_SWEEP,
        exact_customers: int = EXACT_CUSTOMERS,
    ):
        self.discount = discount
        self.steps = steps_per_sweep
        self.exact = exact_customers
        self.alone = np.zeros((self.exact + 1, self.exact + 1))
        log_stirling = np.zeros(1)
        for customers in range(2, self.exact + 1):
            log_new = np.append(-np.inf, log_stirling)
            log_existing = np.append(
                log_stirling
                + np.log(customers - 1 - discount * np.arange(1, customers)),
                -np.inf,
            )
            log_stirling = np.logaddexp(log_new, log_existing)
            self.alone[customers, 1 : customers + 1] = np.exp(log_new - log_stirling)

    def sweep(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        base_weight: np.ndarray,
        parent: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return each dish's table count after one Gibbs step per customer.

        A new table has the weight ``(base_weight + discount * tables) * parent``. Here ``base_weight`` is the
        restaurant's strength plus the discount for each table of its other dishes, and ``parent`` is the dish's
        probability in the parent restaurant.
        """
        # A dish with one customer always has one table. Sort the rest by descending count so each step updates a prefix.
        active = np.flatnonzero(customers > 1)
        active = active[
            np.argsort(
                -np.minimum(customers[active], self.exact + 1).astype(np.int16),
                kind="stable",
            )
        ]
        counts, table_counts, base_weight, parent = (
            values[active] for values in (customers, tables, base_weight, parent)
        )
        batch_sizes = -(-counts // self.steps)
        n_approx = np.count_nonzero(counts > self.exact)
        n_batched = np.count_nonzero(batch_sizes > 1)

        def sample_successes(probs: np.ndarray) -> np.ndarray:
            bernoulli_draws = rng.random(len(probs) - n_batched) < probs[n_batched:]
            return np.concatenate(
                [
                    rng.binomial(batch_sizes[:n_batched], probs[:n_batched]),
                    bernoulli_draws,
                ]
            )

        n = len(active)
        for step in range(min(self.steps, counts.max(initial=0))):
            n = np.count_nonzero(counts[:n] > step)
            c, t = counts[:n], table_counts[:n]
            approx_probs = self._alone_in_crowd(c[:n_approx], t[:n_approx])
            removed = sample_successes(
                np.concatenate([approx_probs, self.alone[c[n_approx:], t[n_approx:]]])
            )
            # Resample each customer in a batch as if it were the only one removed.
            remaining = t - removed / batch_sizes[:n]
            new_table_weight = (base_weight[:n] + self.discount * remaining) * parent[
                :n
            ]
            added = sample_successes(
                new_table_weight
                / (new_table_weight + c - 1 - self.discount * remaining)
            )
            table_counts[:n] = np.clip(t - removed + added, 1, c)
        tables = tables.copy()
        tables[active] = table_counts
        return tables

    def _alone_in_crowd(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        scaled = 1 + (tables - 1) * ((self.exact - 1) / (customers - 1))
        return np.interp(scaled, np.arange(self.exact + 1), self.alone[self.exact])


@dataclass(frozen=True)
class SamplingConfig:
    """Pitman-Yor hyperparameters for both levels and Gibbs sampler settings. The first round is burn-in.

    A dish with up to ``steps_per_sweep`` customers gets one exact Gibbs step per customer. A larger one is resampled in
    that many batches, which bounds the time per sweep. Above ``exact_customers``, the singleton-table probability is
    interpolated from the ratio of tables to customers. Setting both to the count of the most frequent word makes every
    step exact, but memory per task is then quadratic in that count.
    """

    discount: float = 0.9
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 1.0
    rounds: int = 2
    sweeps: int = 4
    seed: int = 42
    steps_per_sweep: int = STEPS_PER_SWEEP
    exact_customers: int = EXACT_CUSTOMERS

    def __post_init__(self):
        if not (0 <= self.discount < 1 and 0 <= self.parent_discount < 1):
            raise ValueError("A discount must be at least 0 and below 1")
        if (
            min(self.strength, self.parent_strength) <= 0
            or self.rounds < 2
            or self.sweeps < 1
        ):
            raise ValueError(
                "Strengths must be positive, and sampling needs two rounds of at least one sweep"
            )
        if (
            not 1
            <= self.steps_per_sweep
            <= self.exact_customers
            < np.iinfo(np.int16).max
        ):
            raise ValueError(
                "Expected 1 <= steps_per_sweep <= exact_customers < 32,767"
            )

    def seating(self, discount: float) -> SeatingSampler:
        """Create the sampler for one level of the hierarchy."""
        return SeatingSampler(discount, self.steps_per_sweep, self.exact_customers)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the materialized seating of all restaurants, plus corpus and parent restaurant totals."""

    sampling: SamplingConfig
    grid: Grid
    cells: DataFrame
    words: DataFrame
    train_tokens: int
    vocabulary_size: int
    parent_customers: int
    parent_tables: float

    @property
    def unknown_probability(self) -> float:
        """The unknown word's probability in the parent restaurant, which is also added to that of every known word."""
        new_table_weight = (
            self.sampling.parent_strength
            + self.sampling.parent_discount * self.parent_tables
        )
        return (
            new_table_weight
            / (self.vocabulary_size + 1)
            / (self.sampling.parent_strength + self.parent_customers)
        )

    def vocabulary(self) -> DataFrame:
        """Return the vocabulary table, with each word's probability in the ``parent`` restaurant."""
        discounted_count = col("served") - self.sampling.parent_discount * col(
            "parent_tables"
        )
        total = self.sampling.parent_strength + self.parent_customers
        return self.words.withColumn(
            "parent", discounted_count / total + self.unknown_probability
        )


def fit_language_model(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Train the model on every token of the documents.

    Texts are split on ASCII whitespace with A-Z lower-cased, and one end token is appended; a null text is treated
    as empty. Words are identified by 64-bit hashes. Input rows are handled as in
    :func:`~wardlens.llm.corpus.get_document_texts`. With empty input, every token is unknown and has probability 1.
    """
    texts = get_document_texts(docs)
    grid = Grid.for_corpus(texts)

    def initialize_seating(
        key: tuple[pa.Scalar, ...], partial_counts: pa.Table
    ) -> pa.Table:
        pairs = count_pairs(_PAIR_COUNTS.unpack(partial_counts))
        codes, words = pd.factorize(
            np.concatenate([pairs["context"], pairs["word"]]), sort=True
        )
        restaurant, dish = codes.reshape(2, -1)
        order = np.argsort(restaurant * len(words) + dish)
        tables = np.floor(pairs["n"][order] ** sampling.discount)
        bucket = {
            "words": words,
            "restaurant": restaurant[order],
            "dish": dish[order],
            "customers": pairs["n"][order],
        }
        return _build_bucket_row(
            key, {**bucket, "tables": tables, "mean_tables": tables}
        )

    pair_counts = parcels.ShuffleRoute(
        _PAIR_COUNTS, grid.cell_of_pair, grid.cells, count_pairs
    ).send(texts, word_pairs)
    buckets = pair_counts.groupBy("cell").applyInArrow(
        initialize_seating, f"{_CELL.schema}, tokens long"
    )
    model = _fit_parent_restaurant(buckets, grid, sampling, sampling.parent_discount, 0)
    for round_num in range(1, sampling.rounds + 1):
        base_mass = model.unknown_probability * (
            sampling.parent_strength + model.parent_customers
        )
        previous = model
        model = _fit_parent_restaurant(
            _resample_seating(model, round_num), grid, sampling, base_mass, round_num
        )
        drop_materialized(previous.cells, previous.words)
    return model


def _build_bucket_row(key: tuple[pa.Scalar, ...], cell: parcels.Records) -> pa.Table:
    row = _CELL.pack([(key[0].as_py(), cell)]).append_column(
        "tokens", pa.array([cell["customers"].sum()])
    )
    return pa.Table.from_batches([row])


def _fit_parent_restaurant(
    buckets: DataFrame,
    grid: Grid,
    sampling: SamplingConfig,
    base_mass: float,
    round_num: int,
) -> LanguageModel:
    """Materialize the buckets and sample the parent restaurant's seating, weighting new tables by ``base_mass``."""
    sampler = sampling.seating(sampling.parent_discount)

    def emit_word_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[parcels.Records]:
        for row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            bucket = _CELL.unpack(row)
            n_words = len(bucket["words"])
            yield {
                "word": bucket["words"],
                "origin": np.full(n_words, row["cell"][0].as_py()),
                "count": np.bincount(
                    bucket["restaurant"], bucket["customers"], n_words
                ),
                "own_tables": np.bincount(
                    bucket["restaurant"], bucket["mean_tables"], n_words
                ),
                "served": np.bincount(bucket["dish"], bucket["mean_tables"], n_words),
            }

    def sample_parent_tables(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        word_stats = _REPORTS.unpack(rows)
        codes, words = pd.factorize(word_stats["word"], sort=True)
        order = np.argsort(codes * grid.cells + word_stats["origin"])
        offsets = lengths_to_offsets(np.bincount(codes))
        sum_fields = ("count", "own_tables", "served")
        totals = {
            name: np.add.reduceat(word_stats[name][order], offsets[:-1])
            for name in sum_fields
        }
        totals["served"] = np.rint(totals["served"]).astype(np.int64)
        # Words are hashed evenly across buckets, so estimate the uniform base probability from this bucket's size.
        base_probs = np.full(len(words), 1 / (len(words) * grid.cells + 1))
        rng = np.random.default_rng([sampling.seed, round_num, 0, key[0].as_py()])
        samples = [np.ones(len(words), np.int64)]
        for _ in range(2 * sampling.sweeps):
            samples.append(
                sampler.sweep(
                    totals["served"],
                    samples[-1],
                    base_mass / base_probs,
                    base_probs,
                    rng,
                )
            )
        source_buckets = pa.ListArray.from_arrays(offsets, word_stats["origin"][order])
        mean_tables = np.mean(samples[-sampling.sweeps :], axis=0)
        return pa.table(
            {
                "word": words,
                **totals,
                "parent_tables": mean_tables,
                "origins": source_buckets,
            }
        )

    buckets = materialize(buckets)
    grouped_stats = (
        parcels.ShuffleRoute(_REPORTS, grid.home_of_word, grid.cells)
        .send(buckets, emit_word_stats)
        .groupBy("cell")
    )
    schema = "word long, count long, own_tables double, served long, parent_tables double, origins array<long>"
    words = materialize(grouped_stats.applyInArrow(sample_parent_tables, schema))
    sums = words.agg(
        F.sum("count"), count("*"), F.sum("served"), F.round(F.sum("parent_tables"), 3)
    ).first()
    return LanguageModel(
        sampling, grid, buckets, words, *[total or 0 for total in sums]
    )


def _get_buckets_with_totals(model: LanguageModel) -> DataFrame:
    """Return each bucket's bigrams and the packed totals of its words, as input for :func:`_unpack_bucket`."""

    def emit_word_totals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[parcels.Records]:
        for batch in batches:
            n_origins = batch["origins"].value_lengths().to_numpy()
            fields = {
                name: np.repeat(batch[name].to_numpy(), n_origins)
                for name in _TOTALS.types
                if name != "origin"
            }
            yield {**fields, "origin": batch["origins"].flatten().to_numpy()}

    totals = parcels.ShuffleRoute(_TOTALS, itemgetter("origin"), model.grid.cells).send(
        model.vocabulary(), emit_word_totals
    )
    return model.cells.drop("words", "tokens").unionByName(
        totals, allowMissingColumns=True
    )


def _unpack_bucket(rows: pa.Table) -> tuple[parcels.Records, parcels.Records]:
    totals = _TOTALS.unpack(rows)
    order = np.argsort(totals["word"])
    return _PAIRS.unpack(rows), {name: values[order] for name, values in totals.items()}


def _resample_seating(model: LanguageModel, round_num: int) -> DataFrame:
    """Run one round of Gibbs sweeps over the context restaurants and return the updated buckets."""
    sampling = model.sampling
    sampler = model.sampling.seating(model.sampling.discount)

    def resample_bucket(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        pairs, words = _unpack_bucket(rows)
        active = np.flatnonzero(pairs["customers"] > 1)
        restaurant, customers, tables, mean = (
            pairs[name][active]
            for name in ("restaurant", "customers", "tables", "mean_tables")
        )
        parent = words["parent"][pairs["dish"][active]]
        n_words = len(words["word"])
        fixed_tables = words["own_tables"] - np.bincount(restaurant, mean, n_words)
        rng = np.random.default_rng([sampling.seed, round_num, 1, key[0].as_py()])
        for sweep in range(1, sampling.sweeps + 1):
            other_tables = (fixed_tables + np.bincount(restaurant, tables, n_words))[
                restaurant
            ] - tables
            tables = sampler.sweep(
                customers,
                tables,
                sampling.strength + sampling.discount * other_tables,
                parent,
                rng,
            )
            n_samples = max(1, (round_num - 2) * sampling.sweeps + sweep)
            mean = mean + (tables - mean) / n_samples
        all_tables = pairs["tables"].copy()
        all_means = pairs["mean_tables"].copy()
        all_tables[active], all_means[active] = tables, mean
        return _build_bucket_row(
            key,
            {
                **pairs,
                "words": words["word"],
                "tables": all_tables,
                "mean_tables": all_means,
            },
        )

    return (
        _get_buckets_with_totals(model)
        .groupBy("cell")
        .applyInArrow(resample_bucket, f"{_CELL.schema}, tokens long")
    )


def score_texts(model: LanguageModel, docs: DataFrame, passes: int = 2) -> DataFrame:
    """Score each document's full text; a null or blank text consists of just the end token.

    Returns one row per ``doc_id`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
    probability), ``perplexity`` and ``base_score`` (log10 probability under an add-one smoothed unigram baseline).
    Input rows are handled as in :func:`~wardlens.llm.corpus.get_document_texts`; empty input gives an empty result.

    Tokens are shuffled to the model's buckets, and each of the ``passes`` covers a subset of the buckets. More passes
    scan the texts more often but need less disk for the shuffle; the result is the same.
    """
    texts = get_document_texts(docs)
    n_buckets = parcels.estimate_bucket_count(texts)
    # Handle skew by replicating buckets that are expected to receive more tokens than one task can hold.
    token_fraction = col("tokens") / max(model.train_tokens, 1)
    replica_counts = model.cells.select(
        "cell", F.round(token_fraction * n_buckets).cast("long").alias("n")
    )
    replicas = materialize(replica_counts.where(col("n") > 1))
    doc_route = parcels.ShuffleRoute(
        _ANSWERS,
        parcels.make_hash_partitioner("doc_id", n_buckets),
        n_buckets,
        _sum_partial_scores,
    )
    pass_scores = [
        materialize(
            _compute_partial_scores(model, texts, replicas, doc_route, i, passes)
        )
        for i in range(passes)
    ]
    drop_materialized(replicas)
    partial_scores = reduce(DataFrame.unionByName, pass_scores)

    # Words missing from a bucket still need their word-only terms, so look them up in the full vocabulary.
    strength = model.sampling.strength
    discount = model.sampling.discount
    weight = (
        col("parent")
        * (strength + discount * col("own_tables"))
        / (strength + col("count"))
    )
    unmatched = (
        partial_scores.where(col("n_known") == 0)
        .join(model.vocabulary(), "word", "left")
        .fillna(0, "count")
    )
    unmatched_terms = unmatched.select(
        "doc_id",
        lit(1).alias("n_tokens"),
        (col("count") > 0).cast("int").alias("n_known"),
        log10(col("count") + 1).alias("log_counts"),
        log10(coalesce(weight, lit(model.unknown_probability))).alias("score"),
    )
    matched_terms = partial_scores.where(col("n_known") > 0).select(
        "doc_id", col("n_known").alias("n_tokens"), *_SUMS
    )
    terms = matched_terms.unionByName(unmatched_terms)
    log_total = math.log10(model.train_tokens + model.vocabulary_size + 1)
    return (
        terms.groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in ("n_tokens", *_SUMS)])
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
            "score",
            F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
        )
    )


def _sum_partial_scores(answers: parcels.Records) -> parcels.Records:
    """Sum the partial scores per document, passing records for unmatched words through unchanged."""
    is_known = answers["n_known"] > 0
    doc_codes, doc_ids = pd.factorize(answers["doc_id"][is_known])
    sums = {name: np.bincount(doc_codes, answers[name][is_known]) for name in _SUMS}
    sums |= {"doc_id": doc_ids, "word": np.zeros_like(doc_ids)}
    return {
        name: np.append(sums[name], answers[name][~is_known]).astype(dtype)
        for name, dtype in _ANSWERS.types.items()
    }


def _compute_partial_scores(
    model: LanguageModel,
    texts: DataFrame,
    replicas: DataFrame,
    doc_route: parcels.ShuffleRoute,
    pass_index: int,
    passes: int,
) -> DataFrame:
    """Score the tokens in one pass's buckets, then shuffle the scores via ``doc_route`` and sum them per document.

    log P(w | u) is log P(w) in the parent, plus the log backoff weight of u, plus a *lift* if the bigram was seen in
    training. Every token of a text is also the context of exactly one token, so the bucket of (u, w) can add the
    first term for u instead of w, and a text needs only one lookup per token.
    """
    grid = model.grid
    strength = model.sampling.strength
    discount = model.sampling.discount

    def emit_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[parcels.Records]:
        for pairs in word_pairs(batches):
            selected = np.flatnonzero(grid.cell_of_pair(pairs) % passes == pass_index)
            yield {name: values[selected] for name, values in pairs.items()}

    def score_bucket(bucket_rows: pa.Table, token_rows: pa.Table) -> pa.Table:
        (pairs, words), tokens = _unpack_bucket(bucket_rows), _TOKENS.unpack(token_rows)
        word_index = pd.Index(words["word"])
        backoff_mass = strength + discount * words["own_tables"]
        restaurant = word_index.get_indexer(tokens["context"])
        dish = word_index.get_indexer(tokens["word"])
        discounted_counts = pairs["customers"] - discount * pairs["mean_tables"]
        lifts = np.log10(
            1
            + discounted_counts
            / (backoff_mass[pairs["restaurant"]] * words["parent"][pairs["dish"]])
        )
        stride = np.int64(len(word_index) + 1)
        pair_indices = pd.Index(
            pairs["restaurant"] * stride + pairs["dish"]
        ).get_indexer(restaurant * stride + dish)
        word_scores = np.log10(
            words["parent"] * backoff_mass / (strength + words["count"])
        )
        # Failed lookups return index -1, which selects the appended 0.
        partial_scores = {
            "doc_id": tokens["doc_id"],
            "word": np.where(restaurant < 0, tokens["context"], 0),
            "n_known": restaurant >= 0,
            "log_counts": np.append(np.log10(words["count"] + 1), 0)[restaurant],
            "score": np.append(word_scores, 0)[restaurant]
            + np.append(lifts, 0)[pair_indices],
        }
        return pa.table(doc_route.dispatch(partial_scores))

    def aggregate_scores(rows: pa.Table) -> pa.Table:
        return pa.table(_sum_partial_scores(_ANSWERS.unpack(rows)))

    n_replicas = coalesce("n", lit(1))
    group_keys = ["cell", "replica"]
    buckets = (
        _get_buckets_with_totals(model)
        .where(col("cell") % passes == pass_index)
        .join(replicas, "cell", "left")
    )
    buckets = buckets.withColumn(
        "replica", explode(sequence(lit(0), n_replicas - 1))
    ).drop("n")
    tokens = (
        parcels.ShuffleRoute(_TOKENS, grid.cell_of_pair, grid.cells)
        .send(texts, emit_tokens)
        .join(replicas, "cell", "left")
    )
    tokens = tokens.withColumn("replica", pmod(xxhash64("doc_id"), n_replicas)).drop(
        "n"
    )
    scored = (
        buckets.groupBy(*group_keys)
        .cogroup(tokens.groupBy(*group_keys))
        .applyInArrow(score_bucket, _ANSWERS.schema)
    )
    schema = "doc_id long, word long, n_known long, log_counts double, score double"
    return (
        doc_route.relayed(scored).groupBy("cell").applyInArrow(aggregate_scores, schema)
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model with one seventh of the documents held out, and return every document's score and perplexity.

    The scores are also written to ``out_dir`` if it is given.
    """
    docs = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    held_out = in_fold(2, 7)
    model = fit_language_model(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = score_texts(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
    # The bigram lookups are already materialized; only the vocabulary table is read again.
    drop_materialized(model.cells)
    if out_dir:
        scored.write.parquet(f"{out_dir}/perplexities.parquet")
        scored = spark.read.parquet(f"{out_dir}/perplexities.parquet")
    return scored
