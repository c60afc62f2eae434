"""Tests that verbatim and re-parameterised benchmark items are detected without flagging merely similar text."""

import itertools
import random
import re

import pytest

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows, record_calls, physical_plan
from wardlens.llm import decontamination
from wardlens.llm.decontamination import (
    NUMBER_WORDS,
    UNIT_WORDS,
    benchmark_leaks,
    get_too_short_items,
)
from wardlens.sources.small import create_local_df

# Synthetic benchmark items.
QUESTION_TEMPLATE = "{} walks {} {} to the market, and {} walks {} {} further than {} does. How far does {} have to walk in all?"
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3", "miles", "Bob", "2.5", "miles", "Alice", "Bob"
)
SHORT_QUESTION = "which of these rivers flows into the sea"
NUMERIC_QUESTION = "add 12 34 56 78 90 21 43 65 87 19 28 37 46"
PLAIN_TEXT = generate_text("item", 30)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_QUESTION),
    (4, None),
    (5, ""),
    (6, "far"),
    (None, PLAIN_TEXT),
]


def _find_leaks(spark, texts, items=BENCHMARK_ITEMS):
    docs = create_documents_df(
        spark, [*enumerate(texts), *make_edge_case_rows(1000)] if texts else []
    )
    return benchmark_leaks(
        docs, create_local_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_detects_verbatim_and_reparameterised_items(
    spark, monkeypatch, stored_plans, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    variant = QUESTION_TEMPLATE.format(
        "Émile", "1,200", "km", "Zoë", "seven", "km", "Émile", "Zoë"
    )
    texts = [
        f"{generate_text(1, 20_000)} {QUESTION} {generate_text(2, 10)}",
        QUESTION.upper(),
        re.sub("[,?]", " --\n", QUESTION.lower()),
        variant,
        f"{variant} {QUESTION_TEMPLATE.format('Ann', 4, 'feet', 'Tom', 9, 'feet', 'Ann', 'Tom')}",
        f"Now, {SHORT_QUESTION}? {NUMERIC_QUESTION}",
        " ".join(PLAIN_TEXT.split()[5:18]),
    ]
    leaks = _find_leaks(spark, texts)
    full_matches = [(doc_id, 1, 25, 25, 8 if doc_id > 2 else 0) for doc_id in range(5)]
    assert_rows(
        leaks, [*full_matches, (5, 2, 8, 8, 0), (5, 3, 14, 14, 0), (6, None, 13, 30, 0)]
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian",
        "".join([*stored_plans, physical_plan(leaks)]),
    )


def test_detects_title_case_copy(spark):
    leaks = _find_leaks(
        spark, [QUESTION.title(), SHORT_QUESTION.title(), generate_text(3, 200).title()]
    )
    assert_rows(leaks, [(0, 1, 25, 25, 0), (1, 2, 8, 8, 0)])


def test_superficially_similar_texts_are_not_flagged(spark):
    texts = [
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Tom", 2, "days", "Eve", "Joe"),
        QUESTION_TEMPLATE.format(7, "Ann", "km", 8, "Tom", "km", 7, 8),
        "add 1 2 3 4 5 6 7 8 9 10 11 12 13",
        " ".join(PLAIN_TEXT.split()[5:17]),
    ]
    assert _find_leaks(spark, texts).collect() == []


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        _find_leaks(spark, []).collect() == []
        and _find_leaks(spark, [QUESTION], []).collect() == []
    )


def test_detects_slot_heavy_questions_and_multi_token_values(spark):
    wages = "{0} earns ${2} per hour and {1} earns ${3} per hour. {0} works {4} hours, {1} works {5} hours."
    wages += " Who earns more?"
    units = "Convert {} {} {} {} to {} and {} {} {} {} to {}."
    items = [
        wages.format("Janet", "Mike", 12, 15, 8, 6),
        units.format(5, "km", 30, "m", "cm", 2, "kg", 50, "g", "mg"),
        QUESTION,
    ]
    texts = [
        wages.format("Olga", "Pedro", 20, 31, 4, 9),
        units.format(7, "miles", 11, "yards", "feet", 3, "tons", 9, "pounds", "ounces"),
        QUESTION_TEMPLATE.format(
            "Mary Ann",
            "twenty five",
            "km",
            "John Smith",
            4,
            "km",
            "Mary Ann",
            "John Smith",
        ),
    ]
    leaks = _find_leaks(spark, texts, list(enumerate(items)))
    assert_rows(
        leaks.selectExpr("doc_id", "item_id", "matched_tokens = item_tokens"),
        [(n, n, True) for n in range(3)],
    )


def test_detects_short_and_cjk_items_and_reports_too_short_items(spark, caplog):
    capital = "What is the capital of {}?"
    apples = "小明有{}个苹果，他吃了{}个，还剩几个苹果？"
    items = [
        (1, capital.format("Burkina Faso")),
        (2, apples.format(5, 2)),
        (3, "far away"),
        (4, None),
    ]
    texts = [
        f"Quiz: {items[0][1]} Tell me.",
        f"请回答{items[1][1]}谢谢",
        apples.format(12, 7),
        capital.format("Peru"),
    ]
    assert_rows(
        _find_leaks(spark, texts, items),
        [(0, 1, 7, 7, 0), (1, 2, 18, 18, 0), (2, 2, 18, 18, 2)],
    )
    assert "2 benchmark items" in caplog.text
    assert_rows(
        get_too_short_items(create_local_df(spark, items, "item_id long, text string")),
        items[2:],
    )


@pytest.mark.parametrize(
    "question",
    [lambda n: generate_text(n, 3 + n % 20).capitalize(), lambda n: f"Is {n} a prime?"],
)
def test_boilerplate_instruction_is_not_flagged_or_joined(spark, monkeypatch, question):
    instruction = "Read the following question with care and then give only the final answer in your reply."
    items = [(n, f"{instruction} {question(n)}") for n in range(200)]
    texts = [
        items[40][1],
        *[f"{instruction} {generate_text(-n, 20)}" for n in range(1, 200)],
    ]
    alignment_calls = record_calls(monkeypatch, decontamination, "_alignments")
    leaks = _find_leaks(spark, texts, items).collect()
    assert {row.doc_id for row in leaks} == {0} and [
        row.item_id for row in leaks if not row.changed_slots
    ] == [40]
    assert alignment_calls[0][0].where("doc_id != 0").isEmpty()


def test_item_contained_in_many_others_requires_full_match(spark):
    items = [
        (0, PLAIN_TEXT),
        *[(n, f"{PLAIN_TEXT} {generate_text(n, 15)}") for n in range(1, 6)],
    ]
    assert_rows(
        _find_leaks(spark, [PLAIN_TEXT, " ".join(PLAIN_TEXT.split()[:-1])], items),
        [(0, 0, 30, 30, 0)],
    )


def _build_template_cells(
    text: str, slot_types: tuple[str, ...]
) -> list[tuple[str, str, tuple[int, ...]]]:
    """Split text into ``(symbol, words, token positions)`` cells, merging adjacent tokens of the same slot type."""
    cells = []
    for position, token in enumerate(text.split()):
        word = token.lower()
        is_number = word in NUMBER_WORDS or word.isdigit()
        matches_type = {
            "<number>": is_number,
            "<unit>": word in UNIT_WORDS,
            "<name>": token != word,
        }
        symbol = next(
            (slot_type for slot_type in slot_types if matches_type[slot_type]), word
        )
        if symbol in slot_types and cells and cells[-1][0] == symbol:
            cells[-1] = (symbol, f"{cells[-1][1]} {word}", (*cells[-1][2], position))
        else:
            cells.append((symbol, word, (position,)))
    return cells


def _reference_leak(text: str, item: str) -> tuple[int, int, int] | None:
    """Detect a leak by aligning the item with the text at every offset, under each slot configuration."""
    matched_positions = set()
    exact_positions = set()
    slot_types = ("<number>", "<unit>", "<name>")
    for text_slots, item_slots in (
        ((), ()),
        (slot_types, slot_types),
        (slot_types, slot_types[:2]),
    ):
        text_cells, item_cells = _build_template_cells(
            text, text_slots
        ), _build_template_cells(item, item_slots)
        min_run_length = 8 if item_slots else min(8, len(item_cells))
        for offset in range(-len(item_cells), len(text_cells)):
            aligned = [
                (cell, text_cells[i + offset])
                for i, cell in enumerate(item_cells)
                if 0 <= i + offset < len(text_cells)
            ]
            runs = [
                list(run)
                for is_match, run in itertools.groupby(
                    aligned, lambda pair: pair[0][0] == pair[1][0]
                )
                if is_match
            ]
            pairs = [pair for run in runs if len(run) >= min_run_length for pair in run]
            substitutions = {
                (item_cell[1], text_cell[1])
                for item_cell, text_cell in pairs
                if item_cell[0] in slot_types
            }
            exact_cells = [
                item_cell
                for item_cell, text_cell in pairs
                if item_cell[1] == text_cell[1]
            ]
            is_distinctive = (
                len(exact_cells) == len(pairs)
                or len({cell[1] for cell in exact_cells}) >= 3
            )
            if is_distinctive and len(dict(substitutions)) >= 0.8 * len(substitutions):
                matched_positions.update(*[cell[2] for cell, _ in pairs])
                exact_positions.update(*[cell[2] for cell in exact_cells])
    n_tokens = len(item.split())
    return (
        (len(matched_positions), n_tokens, len(matched_positions - exact_positions))
        if len(matched_positions) >= min(13, n_tokens)
        else None
    )


def test_leaks_in_generated_questions_match_sliding_window_reference(spark):
    rng = random.Random(9)
    slot_values = [
        ["3", "17", "forty two", "nine"],
        ["km", "days", "miles hour"],
        ["Ann", "Tom Lee", "Eve", "Bo"],
    ]

    def perturb_question(parts: list[str]) -> str:
        swaps = {
            value: rng.choice(values) for values in slot_values for value in values
        }
        swap_rate = rng.choice([0, 0.5, 1, 1])
        drop_rate = rng.choice([0, 0, 0.08])
        parts = [
            swaps.get(part, part) if rng.random() < swap_rate else part
            for part in parts
        ]
        text = " ".join(part for part in parts if rng.random() >= drop_rate)
        return f"{generate_text(text, rng.randrange(4))} {rng.choice([text, text, text.lower()])}"

    questions = [
        [
            rng.choice(rng.choice(slot_values)) if rng.random() < 0.45 else word
            for word in generate_text(n, 4 + n).split()
        ]
        for n in range(30)
    ]
    texts = [perturb_question(parts) for parts in questions * 5]
    items = list(enumerate(map(" ".join, questions)))
    reference = [
        (doc_id, n, _reference_leak(text, item))
        for doc_id, text in enumerate(texts)
        for n, item in items
    ]
    expected = [(doc_id, n, *leak) for doc_id, n, leak in reference if leak]
    assert 60 < len(expected) < 140 and sum(row[4] > 0 for row in expected) > 20
    assert_rows(_find_leaks(spark, texts, items), expected)
