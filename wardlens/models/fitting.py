"""Fit an MLlib estimator separately on each sample of a DataFrame."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardlens.session import run_concurrently, compute_task_count
from wardlens.sources.scratch import checkpoint

MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 250_000


def fit_on_samples[S, M](
    samples_df: DataFrame,
    get_features_col: Callable[[int], Column],
    param_grid: Sequence[S],
    fit: Callable[[DataFrame, float, S], M],
    store: bool,
) -> dict[int, list[M]]:
    """Fit a model for each entry of ``param_grid`` on each ``sample`` of rows with ``key``, ``label`` and ``weight``.

    ``fit`` receives the sample's rows with an MLlib ``features`` vector, their total weight and the hyperparameters.
    Rows are repartitioned and sorted by ``key`` so that results do not depend on the input's physical layout. If
    ``store`` is set, each prepared sample is checkpointed rather than recomputed for every fit. Fits run concurrently
    and are submitted in sample order.
    """
    spark = samples_df.sparkSession
    sample_stats = sorted(
        samples_df.groupBy("sample")
        .agg(count("*").alias("rows"), F.sum("weight").alias("weight"))
        .collect()
    )

    def prepare_sample(sample_id: int, num_rows: int) -> DataFrame:
        num_partitions = compute_task_count(
            spark, num_rows, MIN_TASK_ROWS, MAX_TASK_ROWS
        )
        sorted_df = (
            samples_df.filter(col("sample") == sample_id)
            .repartition(num_partitions, "key")
            .sortWithinPartitions("key")
        )
        train_df = sorted_df.select("label", "weight", get_features_col(sample_id))
        return checkpoint(train_df) if store else train_df

    train_dfs = run_concurrently(
        spark,
        [partial(prepare_sample, stats.sample, stats.rows) for stats in sample_stats],
    )
    fit_jobs = [
        partial(fit, train_df, stats.weight, params)
        for stats, train_df in zip(sample_stats, train_dfs, strict=True)
        for params in param_grid
    ]
    models = iter(run_concurrently(spark, fit_jobs))
    return {stats.sample: [next(models) for _ in param_grid] for stats in sample_stats}
