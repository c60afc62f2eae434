"""PCA whitening of embeddings, using an exact covariance computed with the polarization identity.

Values are quantized to an integer grid and centred. Spark then aggregates only sums of squares, for each dimension and
for each pairwise sum of dimensions. Since ``var(a + b) - var(a) - var(b) = 2 cov(a, b)``, these determine the full
covariance matrix. The sums are integers, so the subtraction loses no precision and the result is independent of
partitioning. No vectors are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode

from wardlens.operators.vectors import as_matrix

COMPONENTS = 32
# Limited because the covariance matrix is decomposed on the driver.
MAX_DIMENSIONS = 4096
# Eigenvalues below this fraction of the largest are treated as rounding noise around zero.
LEAST_VARIANCE = 1e-11

# Arbitrary-precision integers are summed as digits in this base; a long can hold the sum of two billion digits.
_DIGIT_BASE = 1 << 32
_LONG_LIMIT = 1 << 63
_DECIMAL_DIGITS = 38


class Grid(NamedTuple):
    """Quantization grid that maps a value ``c`` to the integer ``floor(steps * c) + offset``."""

    steps: int = 64
    offset: int = 1_000_000

    def place(
        self, vectors: pa.Array, num_dims: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a validity mask and a matrix of the valid vectors, zero-padded to ``num_dims`` and then quantized."""
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row_indices = np.repeat(np.arange(len(vectors)), lengths)
        is_valid = np.array(vectors.is_valid())
        is_valid[row_indices[~(np.abs(values) < _LONG_LIMIT / 2 / self.steps)]] = False
        has_value = (
            np.arange(
                lengths[is_valid].max(initial=0) if num_dims is None else num_dims
            )
            < lengths[is_valid, None]
        )
        if has_value.sum() < lengths[is_valid].sum():
            raise ValueError(f"Expected vectors of at most {num_dims} entries")
        quantized = np.full(has_value.shape, self.offset, np.int64)
        quantized[has_value] += np.floor(
            self.steps * values[is_valid[row_indices]]
        ).astype(np.int64)
        return is_valid, quantized


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``n`` quantized vectors, represented as ``centre + remainders / n``."""

    n: int
    centre: np.ndarray
    remainders: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """Mean and covariance of quantized vectors, with the top eigenvalues (``variances``) and eigenvectors (``axes``)."""

    grid: Grid
    mean: ExactMean
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Explained variance ratio of each component."""
        return (self.variances / self.covariance.trace()).tolist()

    def whiten(self, embeddings_df: DataFrame) -> DataFrame:
        """Return the ``vec_id``, ``whitened`` vector and ``deviation`` of each valid row.

        The deviation is ``n**2`` times the exact squared distance from the mean, or null if it exceeds 38 digits.
        """
        mean = self.mean
        projection = self.axes / np.sqrt(self.variances)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid, quantized = self.grid.place(
                    batch["embedding"], len(mean.centre)
                )
                centred = quantized - mean.centre
                whitened = (centred - mean.remainders / max(mean.n, 1)) @ projection
                offsets = np.arange(len(quantized) + 1) * len(self.variances)
                columns = {
                    "vec_id": batch["vec_id"].filter(is_valid),
                    "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel()),
                    "deviation": _deviations(centred, mean),
                }
                yield pa.record_batch(columns)

        input_df = embeddings_df.select(col("vec_id").cast("long"), "embedding")
        return input_df.mapInArrow(
            project,
            f"vec_id long, whitened array<double>, deviation decimal({_DECIMAL_DIGITS}, 0)",
        )


def fit_whitening(
    embeddings_df: DataFrame, components: int = COMPONENTS, grid: Grid = Grid()
) -> WhiteningModel:
    """Fit a transform that gives the top principal components identity covariance, in two scans of ``embedding``.

    A vector is invalid if it is null or contains a value that is null, non-finite or beyond 2**62 when quantized.
    Short or empty vectors are zero-padded. Duplicate rows and rows with a null id are included, and other columns are
    ignored. Zero-variance directions cannot be whitened and are dropped, so input with fewer than two distinct vectors
    yields no components. Tied eigenvalues may yield any orthonormal basis. The sign of each eigenvector is chosen so
    that its largest-magnitude entry is positive.
    """
    mean = _compute_mean(embeddings_df, grid)
    if len(mean.centre) > MAX_DIMENSIONS:
        raise ValueError(f"Expected at most {MAX_DIMENSIONS:,} dimensions")
    covariance = _compute_covariance(embeddings_df, grid, mean)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        eigenvalues > LEAST_VARIANCE * eigenvalues.max(initial=0)
    )[::-1][:components]
    signs = [np.sign(max(eigenvectors[:, index], key=abs)) for index in top_indices]
    return WhiteningModel(
        grid,
        mean,
        covariance,
        eigenvalues[top_indices],
        eigenvectors[:, top_indices] * signs,
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        design_matrices = (
            np.column_stack([np.ones(len(batch)), as_matrix(batch["whitened"])])
            for batch in batches
            if len(batch)
        )
        sums = np.ravel(sum((design.T @ design for design in design_matrices), 0.0))
        yield pa.record_batch({"cell": np.arange(len(sums)), "part": sums})

    partial_sums_df = whitened.select("whitened").mapInArrow(
        compute_gram_matrix, "cell long, part double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    if len(totals) <= 1:
        return 0.0
    moments = totals.reshape(round(len(totals) ** 0.5), -1) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return np.abs(covariance - np.eye(len(covariance))).max().item()


def _compute_mean(embeddings_df: DataFrame, grid: Grid) -> ExactMean:
    def compute_count_and_sums(vectors: pa.Array) -> np.ndarray:
        shifted = grid.place(vectors)[1] - grid.offset
        return np.insert(
            _widen_if_needed(shifted, len(shifted) * _max_abs(shifted)).sum(axis=0),
            0,
            len(shifted),
        )

    n, *sums = _compute_exact_sums(embeddings_df, compute_count_and_sums).tolist() or [
        0
    ]
    centre = np.array([grid.offset + total // n for total in sums], np.int64)
    return ExactMean(n, centre, np.array([total % n for total in sums], np.int64))


def _compute_covariance(
    embeddings_df: DataFrame, grid: Grid, mean: ExactMean
) -> np.ndarray:
    """Compute the population covariance matrix (divisor ``n``), exact until the final rounding to double."""
    num_dims = len(mean.centre)
    if not num_dims:
        return np.zeros((0, 0))
    sum_squares = _compute_exact_sums(
        embeddings_df,
        lambda vectors: _sum_polarization_squares(
            grid.place(vectors, num_dims)[1] - mean.centre
        ),
    )
    # Variances scaled by n**2; the second term corrects for the offset between the integer centre and the true mean.
    scaled_variances = np.zeros((num_dims, num_dims), object)
    scaled_variances[np.triu_indices(num_dims)] = (
        mean.n * sum_squares
        - _sum_polarization_squares(mean.remainders[None]).astype(object)
    )
    diagonal = scaled_variances.diagonal()
    cross_terms = np.triu(scaled_variances - diagonal[:, None] - diagonal, 1)
    return (
        (cross_terms + cross_terms.T + 2 * np.diag(diagonal)) / (2 * mean.n**2)
    ).astype(np.float64)


def _sum_polarization_squares(centred: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each dimension and each pairwise sum of dimensions, in upper-triangular order."""
    columns = np.ascontiguousarray(
        _widen_if_needed(centred, len(centred) * (2 * _max_abs(centred)) ** 2).T
    )
    sums = []
    for index, column in enumerate(columns):
        pair_sums = columns[index:].copy()
        pair_sums[1:] += column
        sums.append((pair_sums * pair_sums).sum(axis=1))
    return np.concatenate(sums)


def _deviations(centred: np.ndarray, mean: ExactMean) -> pa.Array:
    scaled = (
        mean.n
        * _widen_if_needed(
            centred, centred.shape[1] * (mean.n * (_max_abs(centred) + 1)) ** 2
        )
        - mean.remainders
    )
    totals = (scaled * scaled).sum(axis=1)
    decimal_type = pa.decimal128(_DECIMAL_DIGITS, 0)
    if totals.dtype == object:
        return pa.array(
            [total if total < 10**_DECIMAL_DIGITS else None for total in totals],
            decimal_type,
        )
    return pa.array(totals).cast(decimal_type)


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _widen_if_needed(values: np.ndarray, max_result: int) -> np.ndarray:
    """Convert ``values`` to arbitrary-precision Python integers if ``max_result`` would overflow a long."""
    return values if max_result < _LONG_LIMIT else values.astype(object)


def _compute_exact_sums(
    embeddings_df: DataFrame, compute_terms: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``compute_terms`` to each batch of vectors and sum the integer results element-wise without overflow."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, object)
        for batch in batches:
            terms = compute_terms(batch["embedding"]).astype(object)
            totals = np.append(
                totals, np.zeros(max(len(terms) - len(totals), 0), object)
            )
            totals[: len(terms)] += terms
        cells = np.arange(len(totals))
        signs = np.sign(totals)
        remaining = np.abs(totals)
        power = 0
        while power == 0 or remaining.any():
            digit = (signs * (remaining % _DIGIT_BASE)).astype(np.int64)
            yield pa.record_batch(
                {"cell": cells, "power": np.full_like(cells, power), "digit": digit}
            )
            remaining = remaining // _DIGIT_BASE
            power = power + 1

    partial_sums_df = embeddings_df.select("embedding").mapInArrow(
        compute_partial_sums, "cell long, power long, digit long"
    )
    cells, powers, sums = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("cell", "power").sum("digit").toArrow()
    )
    totals = np.zeros(cells.max(initial=-1) + 1, object)
    np.add.at(totals, cells, sums.astype(object) * _DIGIT_BASE ** powers.astype(object))
    return totals


def whitened_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Whiten the embeddings so that distances are not dominated by a few high-variance directions.

    Returns one row per valid vector (see :func:`fit_whitening`) and ``component`` (1 to at most 32), with the
    ``whitened`` value, the ``explained`` variance ratio, and the ``identity_error`` across all whitened vectors.
    ``deviation`` is null if it overflows a long. The whitened vectors are written to ``out_dir`` if provided.
    """
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = fit_whitening(embeddings_df)
    whitened_df = model.whiten(embeddings_df)
    if out_dir:
        whitened_df.write.parquet(out_dir)
        whitened_df = spark.read.parquet(out_dir)
    exploded_df = whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return exploded_df.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.mean.n).cast("long").alias("n"),
        col("deviation").try_cast("long"),
        "whitened",
        get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )
