"""Weighted, regularized logistic regression using MLlib, or Newton's method when MLlib would need too many passes."""

import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wardlens.models import fitting
from wardlens.models.linear import ConvergenceWarning, LogisticModel, LogisticSettings
from wardlens.models.proximal_newton import train_logistic_together
from wardlens.operators.vectors import as_matrix, sigmoid

MAX_ITERATIONS = 1000
# The default tolerance gives a ROC-AUC within 0.0001 of that at the optimum. Use the strict one to report coefficients.
USUAL_TOLERANCE = 1e-4
STRICT_TOLERANCE = 1e-8
# Newton's method converges quadratically, so only rounding error remains after a step this small.
LAST_NEWTON_STEP = 1e-7
MAX_NEWTON_STEPS = 20


def train_logistic(
    samples_df: DataFrame,
    candidates: Sequence[LogisticSettings],
    tolerance: float = USUAL_TOLERANCE,
) -> dict[int, list[LogisticModel]]:
    """Fit one model per hyperparameter candidate for each ``sample``.

    Rows must have ``key``, ``label``, ``weight`` and ``features``. Features must already be standardized, because
    the penalty is applied without rescaling.

    With a strict ``tolerance``, MLlib needs dozens of passes per candidate over its own cached copy of the data. If
    any sample is too large for a single task, the proximal Newton solver is used instead. It reaches the same minima
    for all candidates in about ten passes.
    """
    if tolerance < USUAL_TOLERANCE:
        counts = samples_df.groupBy("sample").agg(
            count("*").alias("n"), count_if(col("label") == 1).alias("ones")
        )
        counts = sorted(counts.collect())
        # The Newton solver needs both classes: a single-class sample has no finite minimum.
        if any(row.n > fitting.MAX_TASK_ROWS for row in counts) and all(
            0 < row.ones < row.n for row in counts
        ):
            models = next(
                train_logistic_together(
                    samples_df, {row.sample: candidates for row in counts}
                ),
                {},
            )
            return {
                row.sample: [models[row.sample, settings] for settings in candidates]
                for row in counts
            }

    def fit_with_mllib(
        train_df: DataFrame, total_weight: float, settings: LogisticSettings
    ) -> LogisticModel:
        # MLlib divides the loss by the total weight, so scale the penalty by the same factor.
        model = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=1 / (settings.c * total_weight),
            elasticNetParam=settings.l1_ratio,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=tolerance,
        ).fit(train_df)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            warnings.warn(
                f"{settings} did not converge in {MAX_ITERATIONS} iterations",
                ConvergenceWarning,
                2,
            )
        return LogisticModel(
            model.intercept, tuple(model.coefficients.toArray().tolist())
        )

    feature_vector = array_to_vector("features").alias("features")
    return fitting.fit_on_samples(
        samples_df,
        lambda _: feature_vector,
        candidates,
        fit_with_mllib,
        store=len(candidates) > 1,
    )


def refine_ridge(train_df: DataFrame, model: LogisticModel, c: float) -> LogisticModel:
    """Refine a ridge model fitted on ``train_df`` to full convergence using Newton's method.

    MLlib stops when the objective no longer changes, so its probabilities are accurate to five or six digits
    at best. Two or three Newton steps, each one pass over the data, then reach full precision.
    """
    params = np.array([model.intercept, *model.coefficients])
    if not np.isfinite(params).all():
        return model
    penalty = (np.arange(len(params)) > 0) / c
    for _ in range(MAX_NEWTON_STEPS):
        gradient, hessian = _loss_derivatives(train_df, model)
        step = np.linalg.solve(hessian + np.diag(penalty), gradient + penalty * params)
        params = params - step
        model = LogisticModel(params[0].item(), tuple(params[1:].tolist()))
        if np.abs(step).max() < LAST_NEWTON_STEP:
            return model
    raise ArithmeticError(
        f"The ridge model did not reach its minimum in {MAX_NEWTON_STEPS} Newton steps"
    )


def _loss_derivatives(
    train_df: DataFrame, model: LogisticModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the weighted log loss, with the intercept as the first parameter."""
    params = np.array([model.intercept, *model.coefficients])

    def accumulate_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(params) + 1, len(params)))
        for batch in batches:
            features = as_matrix(batch["features"])
            weights = batch["weight"].to_numpy()
            design_matrix = np.column_stack([np.ones(len(features)), features])
            probabilities = sigmoid(design_matrix @ params)
            sums[0] += design_matrix.T @ (
                weights * (probabilities - batch["label"].to_numpy())
            )
            sums[1:] += (
                design_matrix.T
                * (weights * probabilities * (1 - probabilities))
                @ design_matrix
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partials_df = train_df.select("label", "weight", "features").mapInArrow(
        accumulate_derivatives, "cell bigint, part double"
    )
    cell_totals = (
        partials_df.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    totals = cell_totals["total"].to_numpy().reshape(-1, len(params))
    return totals[0], totals[1:]
