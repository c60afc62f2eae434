"""Check that traversing the exported trees reproduces the model's risk scores and feature contributions."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import connect_duckdb
from wardlens import registry
from wardlens.models.risk_model import RiskModel
from wardlens.plans import training, training_sql
from wardlens.sources.releases import require_latest
from wardlens.sources.tables import read_cases


@pytest.fixture(scope="module")
def exported(spark, learning_dir, tmp_path_factory) -> tuple[pd.DataFrame, str]:
    out_dir = str(tmp_path_factory.mktemp("trees"))
    return training.export_tree_model(spark, learning_dir, out_dir).toPandas(), out_dir


@pytest.fixture(scope="module")
def paths(spark, learning_dir, exported) -> pd.DataFrame:
    """Return the nodes on each case's decision paths, computed in SQL from the exported tables."""
    with connect_duckdb(learning_dir) as connection:
        for name in ("tree_nodes", "feature_layout"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{require_latest(spark, exported[1]).path}/{name}/*.parquet'"
            )
        return connection.sql(training_sql.CASE_PATHS).df()


def test_nodes_form_valid_trees_with_correct_case_counts(exported, paths):
    nodes = exported[0].set_index(["tree", "node"]).sort_index()
    split_nodes = nodes.index[nodes.feature.notna()]
    children = {
        (tree, 2 * node + side) for tree, node in split_nodes for side in (0, 1)
    }
    assert (
        set(nodes.index) == children | {(tree, 1) for tree in range(1, 101)}
        and max(split_nodes.unique("node")) == 7
    )
    assert (nodes.feature.isna() == nodes.threshold.isna()).all()
    assert (nodes.feature.isna() != nodes.leaf_value.isna()).all()
    assert set(nodes.feature.dropna()) <= {*registry.DATE_COLUMNS, *registry.PREDICTORS}
    expected_counts = paths.groupby(["tree", "node"]).label.agg(["size", "sum"])
    np.testing.assert_array_equal(nodes[["cases", "positives"]], expected_counts)


def test_exported_tables_reproduce_risk_scores(spark, learning_dir, exported, paths):
    traced = paths.groupby("case_id").agg({"leaf_value": "sum", "label": "max"})
    model = RiskModel.load_latest(spark, exported[1])
    scores = (
        model.score(read_cases(spark, learning_dir), ["case_id"])
        .toPandas()
        .set_index("case_id")
    )
    np.testing.assert_allclose(
        scores.probability[traced.index],
        brute_force.sigmoid(traced.leaf_value),
        atol=1e-12,
    )
    losses = np.logaddexp(0, traced.leaf_value) - traced.label * traced.leaf_value
    assert (
        np.average(
            losses, weights=brute_force.balanced_weights(traced.label.to_numpy())
        )
        < 0.65
    )
    assert brute_force.roc_auc(traced.label, traced.leaf_value) > 0.70


def test_risk_drivers_are_largest_absolute_path_contributions(
    spark, learning_dir, exported, paths
):
    drivers = (
        training.case_risk_drivers(spark, learning_dir, exported[1])
        .toPandas()
        .sort_values("driver_rank")
    )
    assert len(drivers) == 3 * read_cases(spark, learning_dir).count()
    values = (
        require_latest(spark, exported[1])
        .read("forest_nodes")
        .toPandas()
        .set_index(["tree", "node"])
        .value
    )
    features = exported[0].set_index(["tree", "node"]).feature
    for case_id, visited in paths[paths.case_id % 500 == 0].groupby("case_id"):
        steps = visited[visited.node > 1]
        children, parents = (
            list(zip(steps.tree, nodes, strict=True))
            for nodes in (steps.node, steps.node // 2)
        )
        contributions = (
            (values[children] - values[parents].to_numpy())
            .groupby(features[parents].to_numpy())
            .sum()
        )
        expected = contributions[contributions.abs().nlargest(3).index]
        actual = drivers[drivers.case_id == case_id]
        assert list(actual.feature) == list(expected.index)
        np.testing.assert_allclose(actual.contribution, expected)
        np.testing.assert_allclose(actual.log_odds, visited.leaf_value.sum())


def test_single_class_input_exports_no_nodes(spark, small_dir, tmp_path):
    negative_cases = read_cases(spark, small_dir).where(f"{registry.TARGET} = 'no'")
    negative_cases.write.parquet(f"{tmp_path}/surgical_cases.parquet")
    assert training.export_tree_model(spark, str(tmp_path)).isEmpty()
