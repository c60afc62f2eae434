"""Upsert change records into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardlens.functions.columns import quote
from wardlens.sources.scratch import materialize

# Bloom filter size in 64-bit words, which bounds the broadcast size. Each changed key sets one bit.
FILTER_WORDS = 1 << 20


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    version_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert one change per key, returning the merged table and the changes with their ``merge_action``.

    Each change is ``inserted`` or ``updated``, based on its key alone, and overwrites every column it shares
    with the target, even with nulls. Other columns are unchanged, or null for new keys. Regardless of the
    number of changes, full target rows are shuffled only if they may match an update.

    ``version_col`` names a column on both sides; changes older than the matching target row are discarded.
    """
    stored_version = col(version_col) if version_col else lit(None)
    existing_df = target_df.select(
        key, lit("updated").alias("merge_action"), stored_version.alias("_stored")
    )
    joined_df = changes_df.join(existing_df, key, "left").fillna(
        {"merge_action": "inserted"}
    )
    if version_col:
        joined_df = joined_df.filter(
            col("_stored").isNull() | (col(version_col) >= col("_stored"))
        )
    actions_df = materialize(joined_df.drop("_stored"))
    update_cols = [
        name for name in changes_df.columns if name != key and name in target_df.columns
    ]
    updates_df = actions_df.filter(col("merge_action") == "updated").select(
        key, struct(*update_cols).alias("_change")
    )
    inserts_df = actions_df.filter(col("merge_action") == "inserted").select(
        key, *update_cols
    )

    def merge_column(name: str) -> Column:
        return (
            when(col("_change").isNull(), col(quote(name)))
            .otherwise(col("_change")[name])
            .alias(name)
        )

    columns = [
        merge_column(name) if name in update_cols else quote(name)
        for name in target_df.columns
    ]
    candidates_df, unchanged_df = _split_by_keys(target_df, updates_df, key)
    merged_df = candidates_df.join(updates_df, key, "left").select(*columns)
    return (
        merged_df.unionByName(unchanged_df).unionByName(
            inserts_df, allowMissingColumns=True
        ),
        actions_df,
    )


def _split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for ``keys_df``, using a single-hash Bloom filter."""
    # Cast both sides to the type a join would compare them in, so equal keys hash equally.
    common_type = df.select(key).union(keys_df.select(key)).schema[0].dataType
    key_hash = xxhash64(col(key).cast(common_type))
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bloom_df = broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def latest_values(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's row count ``n`` and the latest non-null value of each column."""
    sort_key = struct(*map(quote, order_by))
    latest = [
        max_by(quote(name), when(col(quote(name)).isNotNull(), sort_key)).alias(name)
        for name in columns
    ]
    return df.groupBy(key).agg(count("*").alias("n"), *latest)
