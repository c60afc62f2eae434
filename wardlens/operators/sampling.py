"""Exact-size stratified splits and folds, and class weights, for a binary (0/1) ``label`` column.

Rows are ordered by a seeded hash of their unique key, so assignments are deterministic regardless
of row order, partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    lit,
    posexplode,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from wardlens.operators.ordering import SLICE, row_numbers, slice_count
from wardlens.sources.small import broadcast_if_small

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
# Fold ID for the rows that are held out from all training.
HELD_OUT = -1


def _draw(key: str, seed: int) -> Column:
    """Return a seeded hash of the key. xxHash64 permutes the 64-bit integers, so distinct keys never collide."""
    return xxhash64(lit(seed), col(key).cast("bigint"))


def with_random_positions(
    df: DataFrame, key: str, by: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add each row's ``position`` in a pseudo-random order of its group, and the ``group_size``.

    Hashes are uniform, so their leading bits give balanced range slices without a sampling pass.
    """
    slice_bits = slice_count(df).bit_length()
    hashed = df.withColumn("draw", _draw(key, seed)).withColumn(
        SLICE, shiftright("draw", 64 - slice_bits)
    )
    return row_numbers(hashed, by, ["draw"])


def stratified_folds(
    df: DataFrame,
    key: str,
    n_folds: int = FOLDS,
    test_share: float = 0.0,
    seed: int = SEED,
    stratify: bool = True,
) -> DataFrame:
    """Add ``fold``, holding out ``test_share`` of each class and splitting the rest into equal folds.

    The holdout size is rounded to the nearest row, and its rows are marked ``HELD_OUT``.

    Only keys and labels are ranked, to find each fold's upper hash boundary. Rows are then assigned
    by comparing against those few boundaries, which avoids shuffling the full table.
    """
    stratum = col("label") if stratify else lit(0)
    ranked = with_random_positions(
        df.select(key, stratum.alias("stratum")), key, ["stratum"], seed
    )
    position = col("position")
    size = col("group_size")
    n_test = floor(size * test_share + 0.5)
    fold = when(position <= n_test, HELD_OUT).otherwise(
        floor((position - n_test - 1) * n_folds / (size - n_test))
    )
    boundaries = (
        ranked.groupBy("stratum", fold.cast("int").alias("fold"))
        .agg(F.max("draw").alias("draw"))
        .collect()
    )
    assignment = when(lit(False), HELD_OUT)
    for boundary in sorted(boundaries):
        assignment = assignment.when(
            (stratum == boundary.stratum) & (col("_draw") <= boundary.draw),
            boundary.fold,
        )
    return (
        df.withColumn("_draw", _draw(key, seed))
        .withColumn("fold", assignment)
        .drop("_draw")
    )


def split_name() -> Column:
    """Map ``fold`` to ``test`` for held-out rows and ``train`` otherwise."""
    return when(col("fold") == HELD_OUT, "test").otherwise("train")


def stratified_split(
    df: DataFrame,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    stratify: bool = True,
) -> DataFrame:
    """Add a train/test ``split`` column. The ``test`` rows match the holdout set of :func:`stratified_folds`."""
    return (
        stratified_folds(df, key, 1, test_share, seed, stratify)
        .withColumn("split", split_name())
        .drop("fold")
    )


def class_weights(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add two weight columns that each give both classes the same total weight.

    ``balanced_weight`` sums to the row count; ``positive_weight`` keeps the weight of label 0 at 1.
    """
    grouped = df.withColumn("_all", lit(0)).groupBy("_all", *by)
    sizes = grouped.agg(
        array(count_if(col("label") == 0), count_if(col("label") == 1)).alias("sizes")
    )
    n_negative = col("sizes")[0]
    n_positive = col("sizes")[1]
    weights = sizes.select(
        *by, "sizes", posexplode("sizes").alias("label", "size")
    ).select(
        *by,
        "label",
        try_divide(n_negative + n_positive, 2 * col("size")).alias("balanced_weight"),
        try_divide(n_negative, "size").alias("positive_weight"),
    )
    weighted = df.join(broadcast_if_small(weights), [*by, "label"])
    return weighted.select(*df.columns, "balanced_weight", "positive_weight")
