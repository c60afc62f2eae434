"""Test that shards are balanced and colocate linked documents where capacity allows."""

import itertools
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import create_documents_df, get_text_by_id, make_edge_case_rows
from tests.support import physical_plan
from wardlens.llm.sharding import assign_shards, build_links_by_key, compute_move_quotas
from wardlens.sources.small import create_local_df


def _collect_shard_assignments(
    assignments_df, doc_ids, num_shards: int
) -> dict[int, int]:
    """Return each document's shard, asserting that all are assigned, shards are balanced and slots are contiguous."""
    rows = assignments_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc_ids)
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    return {row.doc_id: row.shard for row in rows}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.sampled_from(list(itertools.permutations(range(4), 2))), st.integers(0, 20)
    ),
    st.lists(st.integers(0, 10), min_size=4, max_size=4),
)
def test_quotas_use_free_capacity_without_exceeding_it(requested_moves, free_capacity):
    quotas = compute_move_quotas(requested_moves, free_capacity)
    assert all(0 < n <= requested_moves[move] for move, n in quotas.items())
    for shard, free_slots in enumerate(free_capacity):
        assert (
            sum(
                n * ((target == shard) - (source == shard))
                for (source, target), n in quotas.items()
            )
            <= free_slots
        )
        requested, granted = (
            sum(n for move, n in flows.items() if move[1] == shard)
            for flows in (requested_moves, quotas)
        )
        assert granted >= min(requested, free_slots)


def test_full_shards_exchange_documents_in_a_cycle():
    requested_moves = {(0, 1): 9, (1, 2): 5, (2, 3): 3, (3, 1): 4, (3, 4): 7}
    assert compute_move_quotas(requested_moves, [0] * 5) == {
        (1, 2): 3,
        (2, 3): 3,
        (3, 1): 3,
    }


def test_finds_minimum_bisection_of_small_corpus(spark):
    texts = "aaabbccddefg"
    docs_df = create_documents_df(spark, enumerate(texts))
    shard_by_doc = _collect_shard_assignments(
        assign_shards(docs_df, build_links_by_key(docs_df, col("text")), 2),
        range(12),
        2,
    )

    def count_cut_edges(partition) -> int:
        return sum(
            texts[a] == texts[b]
            for a in partition
            for b in range(12)
            if b not in partition
        )

    min_cut = min(map(count_cut_edges, itertools.combinations(range(12), 6)))
    assert (
        count_cut_edges([doc_id for doc_id, shard in shard_by_doc.items() if shard])
        == min_cut
    )


def test_colocates_duplicates_with_edge_case_rows_and_no_python_udfs(
    spark, stored_plans
):
    rows = [
        (doc_id, f"text {doc_id % 30 if doc_id < 90 else doc_id}")
        for doc_id in range(400)
    ] + make_edge_case_rows(1000)
    docs_df = create_documents_df(spark, rows)
    assignments_df = assign_shards(docs_df, build_links_by_key(docs_df, col("text")), 7)
    shard_by_doc = _collect_shard_assignments(assignments_df, get_text_by_id(rows), 7)
    assert all(
        shard_by_doc[doc_id] == shard_by_doc[doc_id % 30] for doc_id in range(90)
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian",
        "".join([*stored_plans, physical_plan(assignments_df)]),
    )


def test_oversized_group_fills_a_shard_and_invalid_links_are_ignored(spark):
    links = [(0, leaf) for leaf in range(100)] + [(1, 0), (None, 5), (7, 999)]
    assignments_df = assign_shards(
        spark.range(300).toDF("doc_id"),
        create_local_df(spark, links, "a int, b int"),
        6,
    )
    shard_by_doc = _collect_shard_assignments(assignments_df, range(300), 6)
    assert max(Counter(shard_by_doc[doc_id] for doc_id in range(100)).values()) == 50


def test_oversized_group_does_not_split_small_groups(spark):
    small_group_links = [
        (root, root + offset) for root in range(400, 520, 3) for offset in (1, 2)
    ]
    links = [(0, leaf) for leaf in range(400)] + small_group_links
    assignments_df = assign_shards(
        spark.range(1200).toDF("doc_id"),
        create_local_df(spark, links, "a long, b long"),
        6,
        rounds=1,
    )
    shard_by_doc = _collect_shard_assignments(assignments_df, range(1200), 6)
    assert all(shard_by_doc[a] == shard_by_doc[b] for a, b in small_group_links)


def test_swaps_recover_communities_when_all_shards_are_full(spark):
    rng = random.Random(5)
    links = [
        (a, b)
        for a, b in itertools.combinations(range(240), 2)
        if rng.random() < (0.002, 0.2)[a % 3 == b % 3]
    ]
    assignments_df = assign_shards(
        spark.range(240).toDF("doc_id"),
        create_local_df(spark, links, "a long, b long"),
        3,
    )
    shard_by_doc = _collect_shard_assignments(assignments_df, range(240), 3)
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.15 * len(links)


def test_empty_input_returns_no_assignments(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        assign_shards(docs_df, build_links_by_key(docs_df, col("text")), 24).collect()
        == []
    )
