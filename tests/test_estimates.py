"""Test that the approximate jobs stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from wardlens.plans import correlations
from wardlens.sources.releases import require_latest


def _is_near_quantile(estimate: float, values: pd.Series, probability: float) -> bool:
    """Return whether the quantile estimate has a relative rank error of at most 0.001."""
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [
            math.floor((probability - 0.001) * n),
            math.ceil((probability + 0.001) * n + 1),
        ],
        1,
        n,
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_spearman_is_close_to_exact_matrix(spark, learning_dir):
    exact = correlations.spearman_matrix(spark, learning_dir).collect()
    approx = correlations.spearman_matrix_approx(spark, learning_dir).collect()
    assert {row[:3]: row.r for row in approx} == pytest.approx(
        {row[:3]: row.r for row in exact}, abs=0.01
    )
