"""Tests for conversation repair against a reference edit script search. All turns are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm import plain_repair
from tests.llm.corpora import LONG_TEXT_WORD_COUNT, generate_text
from tests.support import assert_rows, physical_plan
from wardlens.llm import conversation_repair
from wardlens.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    repaired_conversations,
)
from wardlens.sources.small import create_local_df


def _create_conversations_df(spark, rows):
    conflicting_columns = (
        "n",
        "rows",
        "piece",
        "shape",
        "position",
        "is_long",
        "cost",
        "a.b",
    )
    df = create_local_df(spark, rows, plain_repair.CONVERSATION_SCHEMA).repartition(3)
    return df.select("*", *[lit("other").alias(name) for name in conflicting_columns])


def _assert_repaired(spark, rows) -> None:
    result = repair_conversations(_create_conversations_df(spark, rows))
    assert_rows(result.report, plain_repair.get_expected_reports(rows))
    assert_rows(
        result.turns.select("conv_id", "turn", "role", "text"),
        plain_repair.get_expected_turns(rows),
    )


def test_repair_matches_worked_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi!"),
        (1, 5, "user", "And th"),
        (2, 0, "user", "Anyone?"),
    ]
    result = repair_conversations(_create_conversations_df(spark, rows))
    assert_rows(
        result.report.drop("repaired_sha256"),
        [(1, 2, 0, 1, 1, 3, 5, "KKDRD"), (2, 0, 0, 0, 0, 0, 2, "D")],
    )
    expected = [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hello?", "K", 1),
        (2, "assistant", "Hi!", "R", 2),
    ]
    assert_rows(result.turns.drop("conv_id"), expected)


def test_custom_edit_costs_change_repair(spark):
    df = _create_conversations_df(
        spark, [(1, 7, "assistant", "Yes."), (2, 0, "user", "Anyone?")]
    )
    turns = repair_conversations(df, EditCosts(delete=9, insert=1)).turns
    expected = [
        (1, 0, "", "I", None),
        (1, 1, "Yes.", "K", 7),
        (2, 0, "Anyone?", "K", 0),
        (2, 1, "", "I", None),
    ]
    assert_rows(turns.drop("role"), expected)
    with pytest.raises(ValueError, match="Insertions"):
        repair_conversations(df, EditCosts(insert=0))


def test_edge_cases_get_min_cost_repair_with_lexicographic_tie_break(spark):
    rows = plain_repair.generate_conversation_rows(seed=1)
    edge_cases = [
        (-1, None, None, None),
        (-2, 0, "user", generate_text("long", LONG_TEXT_WORD_COUNT) + "."),
        (-2, 1, "assistant", "Ok."),
    ]
    _assert_repaired(
        spark, [*rows, *rows[::9], *edge_cases, (None, 0, "user", "Whose?")]
    )


def test_chunked_repair_of_long_conversations_matches_reference(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr(conversation_repair, "PIECE_ROWS", 5)
    rows = plain_repair.generate_conversation_rows(
        seed=2, lengths=(400, 5, 6, 10, 11, 15, 23, 3, 2)
    )
    duplicate_turns = [(50, None, "user", "Same.")] * 30
    late_system = [
        *[(51, turn, "user", "") for turn in range(12)],
        (51, 20, "system", "S."),
        (51, 21, "user", "U."),
    ]
    _assert_repaired(
        spark, [*rows, *duplicate_turns, *late_system, (51, 22, "assistant", "A.")]
    )


def test_empty_input_returns_no_rows(spark):
    _assert_repaired(spark, [])


def test_job_writes_valid_conversations_with_one_shuffle(spark, small_dir, tmp_path):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/conversations.parquet").to_pylist()
    ]
    report = repaired_conversations(spark, small_dir, f"{tmp_path}/turns")
    assert_rows(report, plain_repair.get_expected_reports(rows))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/turns").drop("edit", "source_turn"),
        plain_repair.get_expected_turns(rows),
    )
    assert (
        physical_plan(repaired_conversations(spark, small_dir)).count(
            "hashpartitioning"
        )
        == 1
    )
