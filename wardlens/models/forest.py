"""A fitted tree ensemble, stored and persisted as a table of split nodes and leaves."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wardlens.operators.vectors import as_matrix, sigmoid
from wardlens.sources.releases import Release

FOREST_TABLE = "forest_nodes"
# Sentinel feature index for leaf nodes.
LEAF = -1
# Target number of decision paths (rows * trees) traversed per batch.
PATH_BATCH_SIZE = 1 << 16


class VectorizedTrees(NamedTuple):
    """Trees of maximum depth ``depth``, flattened into arrays for vectorized traversal.

    A row moves to a node's ``left`` child if its ``feature`` value is at most ``threshold``, and otherwise to the right
    child at ``left + 1``. A leaf is its own left child and has an infinite threshold, so rows stay there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def walk(
        self, matrix: np.ndarray, row_indices: np.ndarray, roots: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the node indices reached by the selected rows at each depth, starting with the roots."""
        flat_values = matrix.ravel()
        row_offsets = row_indices * matrix.shape[1]
        left = self.left.astype(np.intp)
        nodes = roots
        yield np.broadcast_arrays(nodes, row_indices)[0]
        for _ in range(self.depth):
            nodes = left[nodes] + (
                flat_values[row_offsets + self.feature[nodes]] > self.threshold[nodes]
            )
            yield nodes


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble stored as parallel arrays with one entry per node, sorted by ``tree`` and ``node``.

    Both IDs are 1-based, and the children of node ``n`` are ``2n`` and ``2n + 1``. A row's log-odds are the sum of
    ``value`` over the leaves it reaches. An internal node stores the value it would have as a leaf and the ``gain``
    of its split.
    """

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return np.concatenate(
            [self.value[path[-1]].sum(axis=1) for path in self._paths(matrix)]
        )

    def training_margins(self, matrix: np.ndarray) -> np.ndarray:
        """Compute :meth:`margins` by summing trees sequentially, reproducing the rounding seen during training."""
        return np.concatenate(
            [
                self.value[path[-1]].cumsum(axis=1).take(-1, axis=1)
                for path in self._paths(matrix)
            ]
        )

    @property
    def last_tree(self) -> int:
        """The ID of the most recently added tree."""
        return self.tree[-1].item()

    def up_to(self, last_tree: int) -> Self:
        """Return a forest containing the trees up to and including ``last_tree``."""
        return type(self)(
            **{
                name: values[self.tree <= last_tree]
                for name, values in vars(self).items()
            }
        )

    @classmethod
    def joined(cls, forests: Sequence[Self]) -> Self:
        """Merge partial forests, deduplicating by ``tree`` and ``node``. Inputs may overlap and be in any order."""
        nodes = {
            name: np.concatenate([getattr(forest, name) for forest in forests])
            for name in vars(forests[0])
        }
        _, unique_indices = np.unique(
            (nodes["tree"].astype(np.int64) << 32) + nodes["node"], return_index=True
        )
        return cls(**{name: values[unique_indices] for name, values in nodes.items()})

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with the predicted ``probability``."""
        probability = _apply_to_features(
            lambda matrix: pa.array(sigmoid(self.margins(matrix))), "double"
        )
        return df.withColumn("probability", probability).drop("features")

    @property
    def baseline(self) -> float:
        """The log-odds before any split is applied: the sum of the root values."""
        return self.value[self.node == 1].sum().item()

    def contributions(self) -> Column:
        """Return an array column of each feature's contribution to the row's log-odds, relative to the baseline."""
        return _apply_to_features(
            lambda matrix: _to_list_array(self._moves(matrix)), "array<double>"
        )

    def drivers(self, k: int) -> Column:
        """Return a struct column of the top ``k`` :meth:`contributions` by magnitude; ties go to the lower index.

        ``places`` holds the feature indices and ``moves`` their contributions. ``log_odds`` is the baseline plus
        the contributions of all features.
        """

        def get_top_contributions(matrix: np.ndarray) -> pa.Array:
            contribs = self._moves(matrix)
            indices = np.argsort(-np.abs(contribs), axis=1, kind="stable")[
                :, :k
            ].astype(np.int32)
            log_odds = np.column_stack(
                [np.full(len(contribs), self.baseline), contribs]
            ).cumsum(axis=1)[:, -1]
            fields = [
                _to_list_array(indices),
                _to_list_array(np.take_along_axis(contribs, indices, axis=1)),
                pa.array(log_odds),
            ]
            return pa.StructArray.from_arrays(fields, ["places", "moves", "log_odds"])

        return _apply_to_features(
            get_top_contributions,
            "struct<places: array<int>, moves: array<double>, log_odds: double>",
        )

    def _moves(self, matrix: np.ndarray) -> np.ndarray:
        num_features, batch_contribs = matrix.shape[1], []
        for path in map(np.array, self._paths(matrix)):
            flat_indices = (
                np.maximum(self.feature[path[:-1]], 0)
                + num_features * np.arange(path.shape[1])[:, None]
            )
            deltas = np.diff(self.value[path], axis=0)
            batch_contribs.append(
                np.bincount(
                    flat_indices.ravel(), deltas.ravel(), path.shape[1] * num_features
                )
            )
        return np.concatenate(batch_contribs, dtype=float).reshape(matrix.shape)

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's share of the total split gain, or equal shares if there are no splits."""
        is_split = self.feature != LEAF
        gains = (
            np.bincount(self.feature[is_split], self.gain[is_split], num_features)
            if is_split.any()
            else np.ones(num_features)
        )
        return (gains / gains.sum()).tolist()

    def node_counts(self, df: DataFrame) -> DataFrame:
        """Count the rows reaching each ``tree`` and ``node`` (``cases``) and those with ``label`` 1 (``positives``)."""

        def count_node_visits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            visits = np.zeros((2, len(self.node)), np.int64)
            for batch in batches:
                matrix = as_matrix(batch["features"])
                labels = batch["label"].to_numpy()
                for label in (0, 1):
                    for path in map(np.array, self._paths(matrix[labels == label])):
                        is_first_visit = np.diff(path, axis=0, prepend=-1) != 0
                        visits[label] += np.bincount(
                            path[is_first_visit], minlength=len(self.node)
                        )
            yield pa.record_batch(
                [self.tree, self.node, visits.sum(axis=0), visits[1]], column_names
            )

        column_names = ["tree", "node", "cases", "positives"]
        partials_df = df.select("label", "features").mapInArrow(
            count_node_visits, "tree int, node int, cases long, positives long"
        )
        return (
            partials_df.groupBy("tree", "node")
            .sum("cases", "positives")
            .toDF(*column_names)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the forest as a DataFrame with one row per node."""
        return spark.createDataFrame(pa.table(vars(self)))

    def save(self, release: Release) -> None:
        """Write the node :meth:`table` to the release."""
        release.write(FOREST_TABLE, self.table(release.spark).coalesce(1))

    @classmethod
    def load(cls, release: Release) -> Self:
        """Load a forest written by :meth:`save`."""
        nodes = (
            release.read(FOREST_TABLE)
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        return cls(**{name: nodes[name].to_numpy() for name in nodes.column_names})

    def _paths(self, matrix: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield the decision paths for each batch of rows, as one (rows, trees) array of node indices per depth."""
        is_leaf = self.feature == LEAF
        keys = (self.tree.astype(np.int64) << 32) + self.node
        left = np.where(
            is_leaf, np.arange(len(keys)), np.searchsorted(keys, keys + self.node)
        )
        depth = int(self.node.max()).bit_length() - 1
        trees = VectorizedTrees(
            np.maximum(self.feature, 0),
            np.where(is_leaf, np.inf, self.threshold),
            left,
            self.value,
            depth,
        )
        roots = np.flatnonzero(self.node == 1)
        for row_indices in np.array_split(
            np.arange(len(matrix)), 1 + len(matrix) * len(roots) // PATH_BATCH_SIZE
        ):
            yield list(trees.walk(matrix, row_indices[:, None], roots))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _apply_to_features(
    kernel: Callable[[np.ndarray], pa.Array], result_type: str
) -> Column:
    def apply(vectors: pa.Array) -> pa.Array:
        return kernel(as_matrix(vectors))

    return arrow_udf(apply, result_type)("features")
