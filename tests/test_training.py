"""Tests for model convergence, held-out accuracy and consistent scoring after a reload."""

import statistics

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from wardlens import registry
from wardlens.functions.clinical import add_derived_columns
from wardlens.models import logistic
from wardlens.models.logistic import LogisticSettings
from wardlens.models.risk_model import RiskModel
from wardlens.plans import training
from wardlens.sources.releases import require_latest
from wardlens.sources.tables import read_cases


@pytest.fixture(scope="module")
def scaled(messy_cases) -> tuple[pd.DataFrame, np.ndarray]:
    cases, labels = brute_force.labelled(messy_cases)
    features = brute_force.drop_constant_columns(
        brute_force.encode(cases, registry.PREDICTORS)
    )
    return brute_force.standardize(features), labels.to_numpy()


def _score_with_saved_model(spark, data_dir: str, model_dir) -> pd.Series:
    cases = add_derived_columns(
        read_cases(spark, data_dir), *registry.DERIVED_PREDICTORS
    )
    scores = RiskModel.load_latest(spark, str(model_dir)).score(cases, ["case_id"])
    return scores.toPandas().set_index("case_id").probability


def _assert_best_is_marked(trials: list) -> None:
    assert all(
        len(row.fold_aucs) == 5 and row.mean_auc == statistics.fmean(row.fold_aucs)
        for row in trials
    )
    assert [row for row in trials if row.is_best] == [
        max(trials, key=lambda row: row.mean_auc)
    ]
    assert max(row.mean_auc for row in trials) > 0.70


def test_ridge_probabilities_match_reference_solution(
    spark, messy_dir, scaled, tmp_path
):
    features, labels = scaled
    risks = (
        training.logistic_weighted_risk(spark, messy_dir, str(tmp_path))
        .toPandas()
        .set_index("case_id")
    )
    problem = brute_force.LogisticProblem(
        features.to_numpy(), labels, c=1.0, l1_ratio=0.0
    )
    assert len(risks) == len(labels) and list(risks.label[features.index]) == list(
        labels
    )
    expected = brute_force.sigmoid(problem.design @ problem.solve())
    np.testing.assert_allclose(risks.probability[features.index], expected, rtol=1e-9)
    np.testing.assert_array_equal(
        _score_with_saved_model(spark, messy_dir, tmp_path)[risks.index],
        risks.probability,
    )


def test_coefficients_minimize_objective_for_each_penalty(spark, messy_dir, scaled):
    features, labels = scaled
    result = training.logistic_penalty_coefficients(spark, messy_dir).toPandas()
    coefs_by_ratio = result.pivot(
        index="feature", columns="l1_ratio", values="coefficient"
    )
    assert sorted(coefs_by_ratio.index) == sorted(["intercept", *features]) and list(
        coefs_by_ratio
    ) == [0, 0.5, 1]
    for l1_ratio, coefs in coefs_by_ratio.loc[["intercept", *features]].items():
        problem = brute_force.LogisticProblem(
            features.to_numpy(), labels, 0.01, l1_ratio
        )
        assert problem.objective(coefs.to_numpy()) == pytest.approx(
            problem.objective(problem.solve()), rel=1e-7
        )


def test_warns_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    columns = [
        "0 AS sample",
        "id AS key",
        "int(id > 30) AS label",
        "1D AS weight",
        "array(id / 9) AS features",
    ]
    with pytest.warns(logistic.ConvergenceWarning, match="did not converge"):
        logistic.train_logistic(
            spark.range(50).selectExpr(*columns), [LogisticSettings()]
        )


def test_logistic_grid_search_saves_best_candidate(spark, learning_dir, tmp_path):
    # The first penalty is strong enough to shrink every coefficient to zero.
    candidates = [
        LogisticSettings(1e-5, 1.0),
        LogisticSettings(0.01, 0.5),
        LogisticSettings(10.0, 0.0),
    ]
    trials = training.logistic_grid_search(
        spark, learning_dir, str(tmp_path), candidates
    ).collect()
    assert [(row.c, row.l1_ratio) for row in trials] == candidates
    assert trials[0].fold_aucs == [0.5] * 5
    _assert_best_is_marked(trials)
    assert _score_with_saved_model(spark, learning_dir, tmp_path).nunique() > 1000
