"""Solver-independent hyperparameters and fitted model for logistic regression."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from wardlens.functions.columns import exclude_from_codegen
from wardlens.sources.releases import Release
from wardlens.sources.small import create_local_df


class ConvergenceWarning(UserWarning):
    """The solver reached its iteration limit before converging."""


class LogisticSettings(NamedTuple):
    """Elastic-net hyperparameters.

    The objective is ``c * sum(weight * log_loss) + l1_ratio * sum(|beta|) + (1 - l1_ratio) / 2 * sum(beta**2)``.
    """

    c: float = 1.0
    l1_ratio: float = 0.0


class LogisticModel(NamedTuple):
    """A fitted logistic regression model."""

    intercept: float
    coefficients: tuple[float, ...]

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix. Identical rows get exactly the same result."""
        return self.intercept + (matrix * self.coefficients).sum(axis=1)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with the predicted ``probability``."""
        features = col("features")
        terms = exclude_from_codegen(
            features[i] * coefficient for i, coefficient in enumerate(self.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return df.withColumn("probability", probability).drop("features")

    def save(self, release: Release) -> None:
        """Write the model as the single-row table ``logistic``."""
        release.write(
            "logistic",
            create_local_df(
                release.spark, [self], "intercept double, coefficients array<double>"
            ),
        )

    @classmethod
    def load(cls, release: Release) -> Self:
        """Load a model written by :meth:`save`."""
        row = release.read("logistic").first()
        return cls(row.intercept, tuple(row.coefficients))
