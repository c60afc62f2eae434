"""Check that temporary Spark settings do not leak into the user's session."""

from wardlens.session import clone_session_for_small_rows, temporary_settings


def test_overlapping_contexts_keep_setting_until_last_exit(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    user_set_key = "spark.sql.shuffle.partitions"
    first, second = (
        temporary_settings(spark, {unset_key: "5", user_set_key: "999"})
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (
            spark.conf.get(unset_key) == "5" and spark.conf.get(user_set_key) != "999"
        )
    assert spark.conf.get(unset_key, None) is None and spark.conf.get(
        user_set_key, None
    )


def test_small_row_session_changes_only_arrow_batch_size(spark, as_if_large):
    original_conf = spark.conf.getAll
    conf_diff = dict(
        clone_session_for_small_rows(spark).conf.getAll.items() ^ original_conf.items()
    )
    assert list(conf_diff) == ["spark.sql.execution.arrow.maxBytesPerBatch"]
    assert (
        spark.conf.getAll == original_conf
        and spark.active().conf.getAll == original_conf
    )
