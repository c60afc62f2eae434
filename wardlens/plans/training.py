"""Jobs that train, tune and compare post-operative complication models.

Each model is published with its imputation values, category encodings, scaling parameters and feature
order, so that it can be loaded for scoring with ``RiskModel.load_latest``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    get,
    lit,
    posexplode_outer,
    when,
)

from wardlens.functions.clinical import add_derived_columns
from wardlens.functions.risk import prediction
from wardlens.models import tuning
from wardlens.models.binning import MAX_BINS
from wardlens.models.boosting import TreeSettings, train_boosted_trees
from wardlens.models.experiment import Experiment
from wardlens.models.forest import LEAF, Forest
from wardlens.models.logistic import (
    STRICT_TOLERANCE,
    LogisticSettings,
    refine_ridge,
    train_logistic,
)
from wardlens.models.risk_model import RiskModel
from wardlens.models.search import Search, Tuned, Variant, tune
from wardlens.models.tuning import ALL_FOLDS, LOGISTIC, TREES
from wardlens.operators import evaluation
from wardlens.operators.neighbour_graph import EXACT, RECALL
from wardlens.operators.reshape import union_all
from wardlens.operators.sampling import (
    HELD_OUT,
    TEST_SHARE,
    split_name,
    stratified_folds,
)
from wardlens.plans.evaluation import model_metrics, rank_models
from wardlens.plans.feature_selection import saved_features
from wardlens.plans.matrices import labelled
from wardlens.registry import CASE_ID, DATE_COLUMNS, PREDICTORS
from wardlens.sources.releases import Release, publish
from wardlens.sources.scratch import releasing_scratch, new_scratch_path
from wardlens.sources.small import create_local_df
from wardlens.sources.tables import read_cases

TOP_FEATURES = 20
TOP_DRIVERS = 3
RIDGE = LogisticSettings(c=1.0, l1_ratio=0.0)
PENALTY_COMPARISON = tuple(
    LogisticSettings(c=0.01, l1_ratio=ratio) for ratio in (0.0, 0.5, 1.0)
)

VARIANTS = {
    "logistic_weighted": Variant(LOGISTIC, oversample=False),
    "logistic_smote": Variant(LOGISTIC, oversample=True),
    "trees_weighted": Variant(TREES, oversample=False),
    "trees_smote": Variant(TREES, oversample=True),
}

# Each pass collects per-bin sums for every model, so the 50-candidate searches use fewer bins.
WIDE_SEARCH_BINS = 32
LOGISTIC_CANDIDATES = tuple(
    tuning.grid_candidates(LogisticSettings, tuning.LOGISTIC_GRID)
)
TREE_CANDIDATES = tuple(tuning.random_tree_candidates(tuning.TREE_GRID))
FULL_SEARCH = Search(
    LOGISTIC_CANDIDATES,
    tuple(tuning.random_tree_candidates(tuning.PENALISED_TREE_GRID)),
    max_bins=WIDE_SEARCH_BINS,
    recall=EXACT,
)
SEARCHES = {"routine": Search(), "full": FULL_SEARCH}

_LOGISTIC_SETTINGS = "c double, l1_ratio double"
_TREE_SETTINGS = "trees int, max_depth int, learning_rate double, row_share double, column_share double"
_TRIAL_RESULTS = "fold_aucs array<double>, mean_auc double, is_best boolean"
_NODES = "tree int, node int, feature string, threshold double, leaf_value double, cases bigint, positives bigint"


def _split_cases(cases: DataFrame, features: Sequence[str] = PREDICTORS) -> DataFrame:
    """Assign each labelled case a stratified ``fold``, holding out 20% of each class for testing."""
    labelled_cases = labelled(add_derived_columns(cases, *features)).select(
        CASE_ID, "label", *features
    )
    return stratified_folds(labelled_cases, CASE_ID, test_share=TEST_SHARE)


def _publish_model(
    spark: SparkSession, out_dir: str | None, model: RiskModel, **reports: DataFrame
) -> None:
    with publish(spark, out_dir) as release:
        model.save(release, **reports)


def _build_full_data_experiment(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PREDICTORS
) -> Experiment:
    return Experiment(
        labelled(read_cases(spark, data_dir, spread=True)).withColumn("fold", lit(0)),
        features,
    )


def _fit_weighted_trees(experiment: Experiment, max_bins: int) -> RiskModel:
    (fitted,) = train_boosted_trees(
        experiment.weighted(TREES), {ALL_FOLDS: [TreeSettings()]}, max_bins
    )
    return experiment.model(TREES, fitted[ALL_FOLDS, TreeSettings()])


def _tune_single_model(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str, search: Search
) -> Tuned:
    cases = _split_cases(read_cases(spark, data_dir, spread=True))
    _, results = tune(cases, PREDICTORS, {name: VARIANTS[name]}, search, out_dir)
    return results[name]


@releasing_scratch
def logistic_weighted_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an interpretable baseline: class-weighted ridge logistic regression on all labelled cases.

    Returns the fitted probability for each case. There is no held-out set, so the scores are in-sample
    and do not measure generalisation.
    """
    experiment = _build_full_data_experiment(spark, data_dir)
    training_data = experiment.weighted(LOGISTIC)
    (fitted,) = train_logistic(training_data, [RIDGE])[ALL_FOLDS]
    model = experiment.model(LOGISTIC, refine_ridge(training_data, fitted, RIDGE.c))
    _publish_model(spark, out_dir, model)
    return experiment.scores(model).drop("fold")


def logistic_penalty_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coefficients under strong ridge, elastic-net and lasso regularisation.

    Returns one row per ``l1_ratio`` and term. Features are standardised, so the coefficients are
    comparable.
    """
    experiment = _build_full_data_experiment(spark, data_dir)
    fitted = train_logistic(
        experiment.weighted(LOGISTIC), PENALTY_COMPARISON, STRICT_TOLERANCE
    )[ALL_FOLDS]
    rows = []
    for settings, (intercept, coefficients) in zip(
        PENALTY_COMPARISON, fitted, strict=True
    ):
        terms = zip(
            ["intercept", *experiment.encoder.names],
            [intercept, *coefficients],
            strict=True,
        )
        rows += [(settings.l1_ratio, *term) for term in terms]
    return create_local_df(
        spark, rows, "l1_ratio double, feature string, coefficient double"
    )


@releasing_scratch
def boosted_trees_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Train and save 100 class-weighted boosted trees, which can learn thresholds and interactions.

    Returns the probability and ``split`` of each labelled case, so that train and test performance can be
    compared to detect overfitting.
    """
    experiment = Experiment(_split_cases(read_cases(spark, data_dir, spread=True)))
    model = _fit_weighted_trees(experiment, max_bins)
    _publish_model(spark, out_dir, model)
    predicted = prediction(col("probability")).alias("prediction")
    return experiment.scores(model).select(
        CASE_ID, "label", split_name().alias("split"), "probability", predicted
    )


@releasing_scratch
def export_tree_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Train 100 class-weighted trees on all of ``training_matrix`` and publish them as a portable node table.

    Returns one row per ``tree`` and ``node``. A case moves from node ``n`` to ``2n`` if its encoded ``feature`` is at
    most ``threshold``, otherwise to ``2n + 1``. Its log-odds are the sum of the ``leaf_value`` reached in each tree.
    ``cases`` and ``positives`` are the node's training sample counts. The rows are written as ``tree_nodes``, along
    with the model and its feature order, imputation values, category encodings and minimum dates. If either class is
    missing, no model is trained and the result is empty.
    """
    if labelled(read_cases(spark, data_dir)).select("label").distinct().count() < 2:
        return create_local_df(spark, [], _NODES)
    experiment = _build_full_data_experiment(
        spark, data_dir, (*DATE_COLUMNS, *PREDICTORS)
    )
    model = _fit_weighted_trees(experiment, max_bins)
    node_stats = model.classifier.table(spark).join(
        model.classifier.node_counts(experiment.matrix), ["tree", "node"]
    )
    is_split = col("feature") != LEAF
    nodes = node_stats.select(
        "tree",
        "node",
        get(lit(experiment.encoder.names), "feature").alias("feature"),
        when(is_split, col("threshold")).alias("threshold"),
        when(~is_split, col("value")).alias("leaf_value"),
        "cases",
        "positives",
    )
    with publish(spark, out_dir) as release:
        model.save(release, tree_nodes=nodes)
    return release.read("tree_nodes")


@releasing_scratch
def case_risk_drivers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the three features that contribute most to each case's tree model prediction.

    At each split on a case's decision path, the change in node value is attributed to the split feature. The
    ``contribution`` values of all features plus the model's ``baseline`` sum to the case's ``log_odds``. Ties are
    broken by feature order. Uses the latest model in ``model_dir`` if given, and otherwise trains one as in
    ``boosted_trees_risk``.
    """
    cases = read_cases(spark, data_dir, spread=True)
    if model_dir:
        model = RiskModel.load_latest(spark, model_dir)
    else:
        model = _fit_weighted_trees(Experiment(_split_cases(cases)), MAX_BINS)
    forest, encoder = model.classifier, model.encoder
    if not isinstance(forest, Forest):
        raise ValueError(f"The model in {model_dir} is not one of trees")
    encoded = encoder.transform(
        add_derived_columns(cases, *encoder.sources()), [CASE_ID]
    )
    attributions = encoded.select(
        CASE_ID, forest.drivers(TOP_DRIVERS).alias("top")
    ).select(CASE_ID, "top.*")
    return attributions.select(
        "*", posexplode_outer("places").alias("at", "place")
    ).select(
        CASE_ID,
        (col("at") + 1).alias("driver_rank"),
        get(lit(encoder.names), "place").alias("feature"),
        get("moves", "at").alias("contribution"),
        lit(forest.baseline).alias("baseline"),
        "log_odds",
    )


@releasing_scratch
def logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[LogisticSettings] = LOGISTIC_CANDIDATES,
) -> DataFrame:
    """Cross-validate the class-weighted logistic model over the penalty grid, then refit and save the best.

    Regularisation is sensitive to feature scale, so imputation, encoding and scaling are refitted for each fold.
    """
    result = _tune_single_model(
        spark, data_dir, out_dir, "logistic_weighted", Search(logistic=candidates)
    )
    rows = [
        (*trial.settings, trial.fold_aucs, trial.mean_auc, trial is result.best)
        for trial in result.candidates
    ]
    trials = create_local_df(spark, rows, f"{_LOGISTIC_SETTINGS}, {_TRIAL_RESULTS}")
    _publish_model(spark, out_dir, result.model, trials=trials)
    return trials


@releasing_scratch
def boosted_random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[TreeSettings] = TREE_CANDIDATES,
    max_bins: int = WIDE_SEARCH_BINS,
) -> DataFrame:
    """Cross-validate class-weighted boosted trees over 50 sampled settings, then refit and save the best.

    All 250 models are trained in shared passes. A rerun with the same ``out_dir`` resumes from the last checkpoint.
    """
    result = _tune_single_model(
        spark,
        data_dir,
        out_dir,
        "trees_weighted",
        Search(trees=candidates, max_bins=max_bins),
    )
    rows = []
    for candidate_id, trial in enumerate(result.candidates, 1):
        param_values = [getattr(trial.settings, name) for name in tuning.TREE_GRID]
        rows.append(
            (
                candidate_id,
                *param_values,
                trial.fold_aucs,
                trial.mean_auc,
                trial is result.best,
            )
        )
    trials = create_local_df(
        spark, rows, f"candidate int, {_TREE_SETTINGS}, {_TRIAL_RESULTS}"
    )
    _publish_model(spark, out_dir, result.model, trials=trials)
    return trials


def _top_features(
    spark: SparkSession, names: Sequence[str], forests: dict[str, Forest]
) -> DataFrame:
    rows = []
    for variant, forest in forests.items():
        importances = zip(names, forest.importances(len(names)), strict=True)
        top_features = sorted(importances, key=lambda pair: (-pair[1], pair[0]))[
            :TOP_FEATURES
        ]
        rows += [(variant, rank, *pair) for rank, pair in enumerate(top_features, 1)]
    return create_local_df(
        spark,
        rows,
        "variant string, importance_rank int, feature string, importance double",
    )


@releasing_scratch
def feature_importance(
    spark: SparkSession, data_dir: str, recall: float = RECALL
) -> DataFrame:
    """Compare feature importance between class-weighted and SMOTE boosted trees.

    Returns the top 20 features for each variant, ranked by share of total split gain. A ``recall`` of 1
    makes SMOTE use exact nearest-neighbour search.
    """
    experiment = Experiment(_split_cases(read_cases(spark, data_dir, spread=True)))
    variants = {
        "trees_weighted": experiment.weighted(TREES),
        "trees_smote": tuning.oversampled(
            tuning.as_samples(experiment.training(TREES), [ALL_FOLDS]), recall
        ),
    }
    # Union the variants as two samples of one table so that they share training passes.
    samples = union_all(
        df.withColumn("sample", lit(sample_id))
        for sample_id, df in enumerate(variants.values())
    )
    (fitted,) = train_boosted_trees(
        samples, dict.fromkeys(range(len(variants)), [TreeSettings()])
    )
    forests = {
        name: fitted[sample_id, TreeSettings()]
        for sample_id, name in enumerate(variants)
    }
    return _top_features(spark, experiment.encoder.names, forests)


def train_and_write_model(
    cases: DataFrame,
    release: Release,
    features: Sequence[str],
    search: Search,
    log_dir: str | None,
) -> DataFrame:
    """Train on raw or cleaned cases, write the ``train_risk_model`` outputs and return the held-out scores."""
    experiment, results = tune(
        _split_cases(cases, features), features, VARIANTS, search, log_dir
    )
    return _write_comparison(release, experiment, results, search)


def _write_comparison(
    release: Release,
    experiment: Experiment,
    results: Mapping[str, Tuned],
    search: Search,
) -> DataFrame:
    """Evaluate the refitted variants on the held-out set, save the best with all reports, and return the scores."""
    spark, by = release.spark, ["variant"]
    models = {name: result.model for name, result in results.items()}
    scores = union_all(
        experiment.scores(model).withColumn("variant", lit(name))
        for name, model in models.items()
    )
    scores = scores.filter(col("fold") == HELD_OUT).select(
        "variant", CASE_ID, "label", "probability"
    )
    held_out = release.write("held_out_scores", scores)
    eval_scores = held_out.withColumnRenamed("probability", "score")
    cv_rows = [
        (name, result.best.mean_auc, result.best.settings._asdict())
        for name, result in results.items()
    ]
    cv_summary = create_local_df(
        spark, cv_rows, "variant string, cv_auc double, settings map<string, double>"
    )
    ranked = rank_models(
        model_metrics(eval_scores, "variant").join(cv_summary, by),
        "variant",
        search.rank_by,
    )
    comparison = release.write("model_comparison", ranked)

    best_variant = comparison.filter(col("model_rank") == 1)
    metadata = best_variant.select(
        "variant",
        "roc_auc",
        "average_precision",
        "settings",
        "cv_auc",
        lit(len(experiment.encoder.features)).alias("feature_count"),
        col("n").alias("test_size"),
        current_timestamp().alias("trained_at"),
    )
    points = evaluation.curve_points(eval_scores, by)
    forests = {
        name: models[name].classifier
        for name, variant in VARIANTS.items()
        if variant.learner == TREES
    }
    models[best_variant.first().variant].save(
        release,
        model_metadata=metadata,
        confusion_matrices=evaluation.confusion_matrix(eval_scores, by),
        classification_reports=evaluation.classification_report(eval_scores, by),
        roc_curves=evaluation.roc_curve(points),
        precision_recall_curves=evaluation.precision_recall_curve(points),
        calibration_curves=evaluation.calibration_curve(eval_scores, by),
        feature_importance=_top_features(spark, experiment.encoder.names, forests),
    )
    is_best = (col("model_rank") == 1).alias("is_best")
    summary = comparison.select(
        "variant", "cv_auc", col("roc_auc").alias("test_auc"), is_best
    )
    return held_out.join(summary, by)


@releasing_scratch
def train_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    source: str | None = None,
    search: Search | None = None,
) -> DataFrame:
    """Tune logistic regression and boosted trees, each with class weights and with SMOTE, and save the best.

    Trains on the feature list that ``select_features`` published in ``features_dir``, or on all candidate
    features by default. ``source`` may point to the cleaned table. The model with the highest ROC-AUC on
    the 20% held-out set is saved with ``model_metadata``. Also writes the ``model_comparison``, confusion
    matrices, classification reports and curves for all four variants, and feature importance for the trees.
    A rerun with the same ``out_dir`` skips completed trials.
    """
    cases = read_cases(spark, data_dir, spread=True, source=source)
    features = saved_features(spark, features_dir)
    with publish(spark, out_dir) as release:
        return train_and_write_model(
            cases, release, features, search or Search(), out_dir
        )


@releasing_scratch
def tune_risk_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    source: str | None = None,
    search: Search = FULL_SEARCH,
) -> DataFrame:
    """Run the full hyperparameter search for ``train_risk_model`` and report every trial.

    Runs five-fold cross-validation over 35 penalties per logistic variant and 50 sampled settings per tree variant.
    SMOTE uses the exact five nearest neighbours. Returns one row per ``variant``, ``candidate`` and ``fold``;
    ``is_best`` marks the candidate with the highest mean ``auc`` in each variant.

    Completed trials are appended to ``finished_trials`` in ``out_dir``. A rerun skips them unless the training data or
    settings have changed, and resumes incomplete trials from the ``grown_trees`` checkpoint. The best candidates of
    the four variants are refitted, compared and saved as in ``train_risk_model``. The returned rows are also written
    as ``trials``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    features = saved_features(spark, features_dir)
    cases = _split_cases(
        read_cases(spark, data_dir, spread=True, source=source), features
    )
    experiment, results = tune(cases, features, VARIANTS, search, out_dir)
    param_names = (*LogisticSettings._fields, *TreeSettings._fields)
    rows = [
        (
            variant,
            candidate_id,
            fold,
            *map(trial.settings._asdict().get, param_names),
            *metrics,
            trial is result.best,
        )
        for variant, result in results.items()
        for candidate_id, trial in enumerate(result.candidates, 1)
        for fold, metrics in enumerate(trial.outcomes)
    ]
    schema = (
        f"variant string, candidate int, fold int, {_LOGISTIC_SETTINGS}, {_TREE_SETTINGS}, leaf_l1 double,"
        " leaf_l2 double, fitted_rows bigint, validation_rows bigint, auc double, is_best boolean"
    )
    with publish(spark, out_dir) as release:
        _write_comparison(release, experiment, results, search)
        return release.write("trials", create_local_df(spark, rows, schema).coalesce(1))
