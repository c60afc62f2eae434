"""Test that packing preserves every token, respects all three sequence limits and needs little padding."""

import random
import zlib
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    get_text_by_id,
    make_edge_case_rows,
    generate_text,
)
from tests.support import physical_plan
from wardlens.llm.packing import (
    TOKENIZER,
    CachingEncoder,
    SequenceLimits,
    assemble_sequences,
    chunk_conversations,
    chunk_documents,
    dot_product_packing,
    pack,
    pack_documents,
    get_tokenizer_path,
)
from wardlens.sources.small import create_local_df

EDGE_CASE_STRINGS = [*"aZßÉ×!'1. \n\x0b\x1c\x00\u00a0\u0301Σİ字", "'s", "<|endoftext|>"]
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))


def _reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def _collect_sequences(packed_rows: list, limits: SequenceLimits) -> dict[int, list]:
    """Group examples by sequence in offset order, asserting that offsets are contiguous and limits are respected."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            previous.length or 0 for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        assert (
            sum(row.length or 0 for row in rows) <= limits.tokens
            and len(rows) <= limits.segments
        )
        assert sum(row.loss_tokens or 0 for row in rows) <= limits.loss_tokens
    return sequences


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(reference_tokenizer.to_str())
    assert encoder._is_by_word == (name == TOKENIZER)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts), 1)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            _reference_token_ids(reference_tokenizer, text) for text in texts
        ]

    assert_ids_match()


def test_complementary_items_share_a_bin():
    # Packing by token count alone would leave no room for a loss-heavy item alongside any of the three long items.
    demands = np.array([[6, 6, 6, 4, 4, 4, 4], [1] * 7, [1, 1, 1, 1, 7, 7, 7]])
    bins, offsets = dot_product_packing(demands, np.array([10, 2, 8]))
    assert bins.max() == 3 and list(bins[:3]) == list(bins[4:]) and offsets[3] == 0


def test_documents_round_trip_through_packing(spark, tokenizer, monkeypatch):
    monkeypatch.setattr("wardlens.llm.packing.POOL_EXAMPLES", 400)
    rng = random.Random(7)
    limits = SequenceLimits(512, 64, 512)
    rows = [
        (n, generate_text(n, int(rng.lognormvariate(3.5, 1)))) for n in range(600)
    ] + make_edge_case_rows(1000)
    chunks_df = chunk_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(TOKENIZER),
        limits.tokens,
        1,
    )
    packed_df = pack(chunks_df, ["doc_id", "start"], limits)
    packed_rows = packed_df.collect()
    restored = defaultdict(list)
    expected = {
        doc_id: _reference_token_ids(tokenizer, text)
        for doc_id, text in get_text_by_id(rows).items()
    }
    for row in sorted(packed_rows, key=lambda row: row.start):
        assert (row.start, row.length) == (len(restored[row.doc_id]), len(row.ids))
        assert row.doc_tokens == len(expected[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        restored[row.doc_id] += row.ids
    assert restored == expected

    sequences = _collect_sequences(packed_rows, limits)
    assert sum(map(len, expected.values())) > 0.98 * limits.tokens * len(sequences)
    for sequence_id, ids, mask, lengths in assemble_sequences(
        packed_df, limits
    ).collect():
        unpadded_ids = [
            token for row in sequences.pop(sequence_id) for token in row.ids
        ]
        assert ids == unpadded_ids + [0] * (limits.tokens - len(unpadded_ids)) and sum(
            mask
        ) == sum(lengths) == len(unpadded_ids)
    assert not sequences


def test_enforces_each_limit_and_packs_edge_case_examples(spark):
    limits = SequenceLimits(100, 4, 30)
    schema = "pool long, length long, loss_tokens long, offset string"
    rows = [(n, *sizes) for n, sizes in enumerate(20 * [(2, 0), (30, 25), (60, 2)])]
    rows += [rows[0], (None, 5, None), (99, None, None)]
    packed_rows = pack(
        create_local_df(spark, [(*row, "other") for row in rows], schema),
        ["pool"],
        limits,
    ).collect()
    assert (
        len(packed_rows) == len(rows)
        and len(_collect_sequences(packed_rows, limits)) <= 22
    )
    with pytest.raises(ValueError, match="cut it into pieces"):
        pack(create_local_df(spark, [(1, 50, 31, None)], schema), ["pool"], limits)


def test_loss_mask_covers_only_assistant_turns(spark, tokenizer):
    # Synthetic chat turns.
    question = generate_text(1, 5)
    answer = generate_text(2, 20)
    turns = [
        (1, None, None, "rules"),
        (1, 0, "user", question),
        (1, 1, "assistant", answer),
        (1, 2, "user", None),
    ]
    turns_df = create_local_df(
        spark, [*turns[::-1], turns[1], (None, 0, "user", "lost")], TURNS_SCHEMA
    )
    chunks = sorted(
        chunk_conversations(turns_df, get_tokenizer_path(TOKENIZER), 16, 1).collect()
    )
    expected = [
        (token, role == "assistant")
        for _, _, role, text in turns
        for token in _reference_token_ids(tokenizer, text)
    ]
    assert [
        pair for row in chunks for pair in zip(row.ids, row.loss_mask, strict=True)
    ] == expected
    assert [row.start for row in chunks] == list(range(0, len(expected), 16))
    assert all(
        (row.length, row.loss_tokens) == (len(row.ids), sum(row.loss_mask))
        for row in chunks
    )


def test_empty_input_returns_no_sequences(spark):
    chunks_df = chunk_documents(
        create_documents_df(spark, []), get_tokenizer_path(TOKENIZER), 2048, 1
    )
    assert assemble_sequences(pack(chunks_df, ["doc_id", "start"])).collect() == []


def test_packs_all_chunks_in_one_shuffle_with_estimated_count(
    spark, monkeypatch, stored_plans
):
    monkeypatch.setattr("wardlens.llm.packing.POOL_EXAMPLES", 50)
    docs_df = create_documents_df(spark, [(n, generate_text(n, n)) for n in range(100)])
    limits = SequenceLimits(128, 8, 100)
    packed_df = pack_documents(docs_df, get_tokenizer_path(TOKENIZER), limits)
    chunks_df = chunk_documents(
        docs_df, get_tokenizer_path(TOKENIZER), limits.loss_tokens, 1
    )
    assert physical_plan(packed_df).count(
        "hashpartitioning(pool"
    ) == 1 and "Join" not in physical_plan(packed_df)
    packed_rows = packed_df.collect()
    assert sorted(row[:-2] for row in packed_rows) == sorted(
        map(tuple, chunks_df.collect())
    )
    assert _collect_sequences(packed_rows, limits) and not stored_plans


def test_rejects_oversized_example_with_estimated_count(spark):
    examples_df = create_local_df(
        spark, [(1, 101, 0)], "key long, length long, loss_tokens long"
    )
    with pytest.raises(PythonException, match="cut it into pieces"):
        pack(examples_df, ["key"], SequenceLimits(100, 4, 30), expected=1).collect()


def _reference_packing(items: list[tuple], capacity: tuple) -> list[tuple[int, int]]:
    """Return each item's bin and offset by evaluating every pending item at each step in exact arithmetic."""
    weights = [
        Fraction(sum(demands), limit**3)
        for demands, limit in zip(zip(*items), capacity, strict=True)
    ]
    placements, bin_id, remaining = {}, 0, list(capacity)
    while pending := [i for i in range(len(items)) if i not in placements]:
        if candidates := [
            i
            for i in pending
            if all(demand <= free for demand, free in zip(items[i], remaining))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    w * demand * free
                    for w, demand, free in zip(weights, items[i], remaining)
                ),
            )
            placements[best] = (bin_id, capacity[0] - remaining[0])
            remaining = [
                free - demand
                for demand, free in zip(items[best], remaining, strict=True)
            ]
        else:
            bin_id, remaining = bin_id + 1, list(capacity)
    return [placements[i] for i in range(len(items))]


@pytest.mark.parametrize("seed", range(5))
def test_dot_product_packing_matches_reference(seed):
    rng, capacity = random.Random(seed), (64, 4, 32)
    items = [
        (length, 1, rng.randint(0, min(length, 32)))
        for length in rng.choices(range(1, 65), k=60)
    ]
    items += items[:10]
    bins, offsets = dot_product_packing(np.array(items).T, np.array(capacity))
    assert list(zip(bins, offsets, strict=True)) == _reference_packing(items, capacity)
