"""Spearman correlations with missing values, re-ranked over pairwise-complete rows.

Sorting once per pair would shuffle the table thousands of times. However, a value's rank in a pair
depends only on how many smaller and equal values occur *where the other variable is non-null*.
Each such row subset is a *scope*. One pass counts each variable's values per scope, running totals
convert the counts to ranks, and a second pass sums the rank products. Variables without nulls
share scope 0.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode_outer, struct

from wardlens.functions.columns import quote
from wardlens.operators.correlation import correlation_from_sums, build_named_matrix
from wardlens.operators.imputation import count_nulls
from wardlens.operators.joins import salted_lookup_join
from wardlens.operators.ordering import running_totals
from wardlens.operators.quantiles import approx_quantiles
from wardlens.operators.vectors import as_matrix, pack, group_indices_by_key
from wardlens.sources.scratch import checkpoint, materialize
from wardlens.sources.small import PortableBroadcast

# Maximum number of ranks to broadcast, at 8 bytes each. Variables that do not fit fall back to a join.
BROADCAST_RANKS = 4_000_000
APPROXIMATE_BANDS = 1024


class _RankLayout(NamedTuple):
    """The indices of variables with nulls, and the bin edges of approximately ranked variables."""

    width: int
    gappy: list[int]
    edges: Mapping[int, np.ndarray]

    @property
    def scope_names(self) -> list[str]:
        return [f"scope_{scope}" for scope in range(len(self.gappy) + 1)]

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's values with one row per variable, and a row mask for each scope."""
        values = as_matrix(batch["vector"]).T.copy()
        for variable, edges in self.edges.items():
            x = values[variable]
            # Each edge gets its own bin, so heavily tied values are not merged with adjacent values.
            values[variable] = np.where(
                np.isnan(x), x, edges.searchsorted(x) + edges.searchsorted(x, "right")
            )
        return values, np.vstack(
            [np.ones(batch.num_rows, bool), ~np.isnan(values[self.gappy])]
        )


class _RankTable(NamedTuple):
    """Centred ranks indexed by scope and entry, with each variable's start offset and sorted values."""

    ranks: np.ndarray
    values: Mapping[int, tuple[int, np.ndarray]]


def spearman_matrix(
    df: DataFrame, key: str, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute the Spearman correlation matrix, using average ranks for ties; ``key`` uniquely identifies rows.

    If ``exact`` is false, floating-point columns are ranked in about a thousand quantile bins. This
    keeps their value counts small enough to broadcast regardless of cardinality.
    """
    _, null_counts = count_nulls(
        df, [name for name in columns if df.schema[name].nullable]
    )
    incomplete_variables = [
        index for index, name in enumerate(columns) if null_counts.get(name)
    ]
    layout = _RankLayout(
        len(columns), incomplete_variables, {} if exact else _band_edges(df, columns)
    )
    vectors = df.select(key, pack(col(quote(name)) for name in columns).alias("vector"))
    value_counts = checkpoint(_count_values_by_scope(vectors, layout))

    oversized_variables = _find_oversized_variables(value_counts, layout)
    is_oversized = col("variable").isin(oversized_variables)
    table = PortableBroadcast(
        df.sparkSession,
        _build_rank_table(value_counts.filter(~is_oversized).toArrow(), layout),
    )
    if oversized_variables:
        vectors = _join_ranks(
            vectors, key, value_counts.filter(is_oversized), oversized_variables, layout
        )

    sums = _rank_products(vectors.drop(key), table, layout).groupBy("a", "b")
    r = correlation_from_sums(F.sum("products"), F.sum("squares_a"), F.sum("squares_b"))
    return build_named_matrix(sums.agg(F.sum("n").alias("n"), r.alias("r")), columns)


def _find_oversized_variables(
    value_counts: DataFrame, layout: _RankLayout
) -> list[int]:
    """Return the variables that exceed the broadcast budget, which is allocated by ascending cardinality."""
    budget = BROADCAST_RANKS // len(layout.scope_names)
    oversized = []
    for variable, size in sorted(
        value_counts.groupBy("variable").count().collect(), key=lambda row: row["count"]
    ):
        budget -= size
        # A binned variable has bounded cardinality and is always broadcast.
        if budget < 0 and variable not in layout.edges:
            oversized.append(variable)
    return oversized


def _band_edges(df: DataFrame, columns: Sequence[str]) -> dict[int, np.ndarray]:
    """Return approximate quantile bin edges for each floating-point column, keyed by column index."""
    continuous = [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type in ("double", "float")
    ]
    probabilities = [
        index / APPROXIMATE_BANDS for index in range(APPROXIMATE_BANDS + 1)
    ]
    stats = (
        approx_quantiles(df, continuous, probabilities).collect() if continuous else []
    )
    return {
        columns.index(row.measure): np.unique(
            [row.min_value, *row.quantiles, row.max_value]
        )
        for row in stats
    }


def _count_values_by_scope(df: DataFrame, layout: _RankLayout) -> DataFrame:
    """Count the occurrences of each ``variable`` and ``value`` in every scope."""
    names = layout.scope_names

    def count_batch_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, scope_masks = layout.read(batch)
            scope_indices, row_indices = np.nonzero(scope_masks)
            for variable, x in enumerate(values):
                distinct = np.unique(x)
                flat_indices = (
                    scope_indices * len(distinct)
                    + distinct.searchsorted(x)[row_indices]
                )
                counts = np.bincount(
                    flat_indices, minlength=len(names) * len(distinct)
                ).reshape(len(names), -1)
                valid = ~np.isnan(distinct)
                columns = {
                    "variable": np.full(valid.sum(), variable, np.int32),
                    "value": distinct[valid],
                }
                yield pa.record_batch(
                    columns
                    | dict(
                        zip(names, np.ascontiguousarray(counts[:, valid]), strict=True)
                    )
                )

    schema = "variable int, value double, " + ", ".join(
        f"{name} bigint" for name in names
    )
    partial_counts = df.select("vector").mapInArrow(count_batch_values, schema)
    return (
        partial_counts.groupBy("variable", "value")
        .sum(*names)
        .toDF("variable", "value", *names)
    )


def _build_rank_table(value_counts: pa.Table, layout: _RankLayout) -> _RankTable:
    """Compute each value's average rank in every scope, centred on that scope's mean rank."""
    value_counts = value_counts.sort_by(
        [("variable", "ascending"), ("value", "ascending")]
    )
    counts = np.array([value_counts[name].to_numpy() for name in layout.scope_names])
    ranks = np.zeros(counts.shape)
    distinct = value_counts["value"].to_numpy()
    values = {}
    for variable, indices in group_indices_by_key(value_counts["variable"].to_numpy()):
        cumulative = counts[:, indices].cumsum(axis=1)
        ranks[:, indices] = cumulative - (counts[:, indices] + cumulative[:, -1:]) / 2
        values[variable] = (indices[0], distinct[indices])
    return _RankTable(ranks, values)


def _join_ranks(
    df: DataFrame,
    key: str,
    counts: DataFrame,
    variables: list[int],
    layout: _RankLayout,
) -> DataFrame:
    """Add a ``joined`` array with each row's centred ranks for the variables too large to broadcast."""
    centred = pack(
        col(f"running_{name}") - (col(name) + col(f"total_{name}")) / 2
        for name in layout.scope_names
    )
    ranks = running_totals(counts, ["variable"], ["value"], layout.scope_names)
    ranks = materialize(
        ranks.select(
            "variable", "value", centred.alias("ranks"), col("scope_0").alias("n")
        )
    )
    exploded = df.select(key, posexplode_outer("vector").alias("variable", "value"))
    exploded = exploded.filter(
        col("variable").isin(variables) & col("value").isNotNull()
    )
    ranks_by_key = (
        salted_lookup_join(exploded, ranks, ["variable", "value"], "ranks")
        .groupBy(key)
        .agg(collect_list(struct("variable", "ranks")).alias("joined"))
    )
    return df.join(ranks_by_key, key, "left")


def _lookup_ranks(
    batch: pa.RecordBatch, values: np.ndarray, table: _RankTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's rank matrix (scope by entry) and the entry index of each value."""
    indices = np.zeros(values.shape, np.int64)
    for variable, (offset, distinct) in table.values.items():
        indices[variable] = offset + distinct.searchsorted(values[variable])
    if "joined" not in batch.schema.names or not len(
        joined_ranks := batch["joined"].flatten()
    ):
        return table.ranks, indices
    positions = (
        joined_ranks.field("variable").to_numpy(),
        batch["joined"].value_parent_indices().to_numpy(),
    )
    indices[positions] = table.ranks.shape[1] + np.arange(len(joined_ranks))
    return np.hstack([table.ranks, as_matrix(joined_ranks.field("ranks")).T]), indices


def _rank_products(
    df: DataFrame, broadcast_table: PortableBroadcast, layout: _RankLayout
) -> DataFrame:
    """Compute per-partition ``n``, sums of squares and sum of products of centred ranks, for indices ``a < b``."""
    complete_variables = [
        variable for variable in range(layout.width) if variable not in layout.gappy
    ]
    # Group variables by scope. In a pair of scopes, each one's variables are ranked within the other scope.
    scope_variables = [
        np.array(complete_variables, int),
        *[np.array([variable]) for variable in layout.gappy],
    ]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = broadcast_table.open()
        n = np.zeros((layout.width, layout.width), np.int64)
        squares = np.zeros(n.shape)
        products = np.zeros(n.shape)
        for batch in batches:
            values, scope_masks = layout.read(batch)
            ranks, indices = _lookup_ranks(batch, values, table)
            for first, second in itertools.combinations_with_replacement(
                range(len(scope_variables)), 2
            ):
                complete_rows = np.flatnonzero(scope_masks[first] & scope_masks[second])
                pair_ranks = {
                    (scope, other_scope): ranks[other_scope].take(
                        indices[np.ix_(scope_variables[scope], complete_rows)]
                    )
                    for scope, other_scope in {(first, second), (second, first)}
                }
                for (scope, other_scope), scope_ranks in pair_ranks.items():
                    block = np.ix_(scope_variables[scope], scope_variables[other_scope])
                    n[block] += len(complete_rows)
                    squares[block] += np.square(scope_ranks).sum(axis=1, keepdims=True)
                    products[block] += scope_ranks @ pair_ranks[other_scope, scope].T
        a, b = np.triu_indices(layout.width, 1)
        yield pa.record_batch(
            [a, b, n[a, b], products[a, b], squares[a, b], squares[b, a]],
            ["a", "b", "n", "products", "squares_a", "squares_b"],
        )

    return df.mapInArrow(
        sum_batches,
        "a bigint, b bigint, n bigint, products double, squares_a double, squares_b double",
    )
