"""Lookup joins that handle data skew from hot keys and null keys.

``lookup_df`` has one row per join key, with the ``value_col`` to look up and the key's row count ``n``.
The join key columns must have the same types on both sides.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wardlens.functions.columns import quote
from wardlens.functions.flags import all_present_flag
from wardlens.session import get_shuffle_partitions
from wardlens.sources.scratch import materialize
from wardlens.sources.small import localize_if_small, create_local_df

# Number of most frequent keys to broadcast. Any other key holds at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 1000
# Keys with at most this many rows are not worth salting.
MIN_SALT_ROWS = 1000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """Left-join ``value_col`` onto ``df``, using a broadcast join for a small lookup and a salted join otherwise."""
    local_df = localize_if_small(lookup_df.select(*on, value_col))
    if local_df is None:
        return salted_lookup_join(df, materialize(lookup_df), on, value_col)
    return broadcast_lookup_join(df, local_df, on, value_col)


def broadcast_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """Perform a :func:`lookup_join` against a table known to be small enough to broadcast."""
    joined_df = df.join(broadcast(lookup_df.select(*on, value_col)), list(on), "left")
    return joined_df.select(*map(quote, [*df.columns, value_col]))


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """Perform a :func:`lookup_join` against a materialized table of any size.

    Only the hot keys are broadcast. Rows that match them, and rows with a null key, are salted
    so that they spread evenly across the shuffle join that resolves the remaining rows.
    """
    hot_keys_df = (
        lookup_df.orderBy(desc("n"))
        .limit(HOT_KEYS)
        .withColumnRenamed(value_col, "_hot")
    )
    is_resolved = col("_hot").isNotNull() | (all_present_flag(on) == 0)
    # Use a hash because the optimizer would remove a constant from the join key.
    default_salt = F.hash(*on)
    return (
        broadcast_lookup_join(df, hot_keys_df, on, "_hot")
        .withColumn(
            "_salt", when(is_resolved, spark_partition_id()).otherwise(default_salt)
        )
        .join(
            lookup_df.select(*on, value_col, default_salt.alias("_salt")).hint("merge"),
            [*on, "_salt"],
            "left",
        )
        .select(
            *map(quote, df.columns), coalesce("_hot", quote(value_col)).alias(value_col)
        )
    )


class HotKeys:
    """Values of ``key`` with too many rows for one task, based on the row count column ``n`` in ``counts_df``.

    Only key hashes are collected, at most one per shuffle partition, so keys and lookup rows can be arbitrarily wide.
    """

    def __init__(self, counts_df: DataFrame, key: str, n: str = "n"):
        num_partitions = get_shuffle_partitions(counts_df.sparkSession)
        candidates_df = counts_df.filter(col(n) > MIN_SALT_ROWS).select(
            xxhash64(key), n
        )
        sizes = dict(candidates_df.orderBy(desc(n)).limit(num_partitions).collect())
        # No uncollected key has more rows than the mean of the collected keys.
        target_size = max(sum(sizes.values()) / num_partitions, MIN_SALT_ROWS)
        self.key = key
        self.salts = {
            key_hash: math.ceil(size / target_size)
            for key_hash, size in sizes.items()
            if size > target_size
        }

    def join(
        self, df: DataFrame, lookup_df: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join on the key, salting hot keys by ``salt_by`` and replicating their lookup rows."""
        if not self.salts:
            return df.join(lookup_df, self.key, how)

        def add_salt_counts(input_df: DataFrame) -> DataFrame:
            hot_keys_df = create_local_df(
                input_df.sparkSession, self.salts.items(), "_hash long, _salts int"
            )
            return input_df.join(
                broadcast(hot_keys_df), xxhash64(self.key) == col("_hash"), "left"
            ).drop("_hash")

        num_salts = coalesce("_salts", lit(1))
        salted_df = (
            add_salt_counts(df)
            .withColumn("_salt", pmod(F.hash(salt_by), num_salts))
            .drop("_salts")
        )
        replicated_df = (
            add_salt_counts(lookup_df)
            .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
            .drop("_salts")
        )
        return salted_df.join(
            replicated_df.hint("merge"), [self.key, "_salt"], how
        ).drop("_salt")
