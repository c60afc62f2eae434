"""Reference implementations in pandas and NumPy for job results that cannot be expressed in SQL."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from wardlens import registry

YES = ("yes", "true", "1")
NO = ("no", "false", "0")


def to_yes_indicator(values: pd.Series) -> pd.Series:
    return values.fillna("").str.lower().isin(YES).astype(float)


def labelled(cases: pd.DataFrame) -> tuple[pd.DataFrame, pd.Series]:
    """Return the cases with a known outcome and their binary labels."""
    labelled_cases = cases[cases[registry.TARGET].str.lower().isin([*YES, *NO])]
    return labelled_cases, to_yes_indicator(labelled_cases[registry.TARGET]).astype(int)


def add_derived_columns(cases: pd.DataFrame) -> pd.DataFrame:
    counts = {
        name: sum(to_yes_indicator(cases[flag]) for flag in flags)
        for name, flags in registry.FLAG_COUNT_COLUMNS.items()
    }
    return cases.assign(
        **counts, wait_days=(cases.surgery_date - cases.admission_date).dt.days
    )


def encode(
    cases: pd.DataFrame, columns: Sequence[str], max_one_hot_levels: int = 0
) -> pd.DataFrame:
    """Encode flags as 0/1, median-impute numeric columns, and mode-impute then one-hot or ordinal encode strings."""
    encoded = {}
    for name in columns:
        values = cases[name]
        if name in registry.FLAGS:
            encoded[name] = to_yes_indicator(values)
        elif values.dtype != object:
            encoded[name] = values.fillna(
                values.median() if values.notna().any() else 0
            )
        else:
            imputed = values.fillna(min(values.mode(), default="Unknown"))
            levels = sorted(set(imputed))
            if len(levels) <= max_one_hot_levels:
                encoded |= {f"{name}={level}": imputed == level for level in levels[1:]}
            else:
                encoded[name] = imputed.map(
                    {level: code for code, level in enumerate(levels)}
                )
    return pd.DataFrame(encoded).astype(float)


def drop_constant_columns(matrix: pd.DataFrame) -> pd.DataFrame:
    return matrix.loc[:, matrix.nunique() > 1]


def standardize(matrix: pd.DataFrame) -> pd.DataFrame:
    return (matrix - matrix.mean()) / matrix.std(ddof=0)


def compute_vifs(matrix: pd.DataFrame) -> dict[str, float]:
    """Compute the variance inflation factor (VIF) of each non-constant column with a separate least-squares fit."""
    scaled = standardize(drop_constant_columns(matrix))
    vifs = {}
    r_matrix = pd.DataFrame(np.linalg.qr(scaled, mode="r"), columns=scaled.columns)
    for name, target in r_matrix.items():
        predictors = r_matrix.drop(columns=name).to_numpy()
        residual = (
            target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-10)[0]
        )
        residual_variance = (residual**2).sum() / len(scaled)
        vifs[name] = 1 / residual_variance if residual_variance >= 1e-9 else np.inf
    return vifs


def eliminate_by_vif(
    matrix: pd.DataFrame,
) -> tuple[list[tuple[str, float]], dict[str, float]]:
    """Return the eliminated ``(column, VIF)`` pairs in removal order and the final VIFs of the remaining columns."""
    removed, vifs = [], compute_vifs(matrix)
    while max(vifs.values()) > 10 and len(removed) < 10:
        max_vif_column = max(reversed(vifs), key=vifs.get)
        removed.append((max_vif_column, vifs.pop(max_vif_column)))
        vifs = compute_vifs(matrix[list(vifs)])
    return removed, vifs


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


class LogisticProblem:
    """Class-balanced logistic regression with an elastic net penalty. The first coefficient is the intercept."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, c: float, l1_ratio: float
    ):
        self.design = np.column_stack([np.ones(len(features)), features])
        self.labels = labels
        self.weights = c * balanced_weights(labels)
        penalty_mask = np.arange(self.design.shape[1]) > 0
        self.l1 = l1_ratio * penalty_mask
        self.l2 = (1 - l1_ratio) * penalty_mask

    def objective(self, coefs: np.ndarray) -> float:
        margins = self.design @ coefs
        loss = self.weights @ (np.logaddexp(0, margins) - self.labels * margins)
        return loss + self.l1 @ np.abs(coefs) + self.l2 @ coefs**2 / 2

    def solve(self, n_iterations: int = 6000) -> np.ndarray:
        """Fit the coefficients using accelerated proximal gradient descent (FISTA) with adaptive restarts."""
        step_size = 1 / (
            np.linalg.norm(self.design * np.sqrt(self.weights)[:, None], 2) ** 2 / 4 + 1
        )
        coefs = lookahead = np.zeros(self.design.shape[1])
        steps_since_restart = 0
        for _ in range(n_iterations):
            grad = (
                self.design.T
                @ (self.weights * (sigmoid(self.design @ lookahead) - self.labels))
                + self.l2 * lookahead
            )
            updated = lookahead - step_size * grad
            prev_coefs = coefs
            coefs = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * self.l1, 0
            )
            steps_since_restart = (
                0
                if (lookahead - coefs) @ (coefs - prev_coefs) > 0
                else steps_since_restart + 1
            )
            lookahead = coefs + steps_since_restart / (steps_since_restart + 3) * (
                coefs - prev_coefs
            )
        return coefs
