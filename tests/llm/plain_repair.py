"""Reference conversation repair with no lattice or cost tables, plus synthetic conversations for testing."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DEFAULT_LENGTHS = (1, 2, 3, 4, 5, 6, 9, 14) * 15
VALID_ROLES_PATTERN = re.compile(r"(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile(r"s?(ua)*u?")


def generate_conversation_rows(
    seed: int, first_id: int = 0, lengths: tuple[int, ...] = DEFAULT_LENGTHS
) -> list[tuple]:
    """Generate conversations with every fault type, invalid roles, nulls, and duplicate or skipped turn numbers."""
    rng, rows = random.Random(seed), []
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "User", "unknown", "😀", "", None]
    )
    for conv_id, length in enumerate(lengths, first_id):
        for index in range(length):
            texts = [
                f"Line {index}.",
                f"Why {index}?\n\x0b",
                f"Go {index}!",
                f"cut {index}",
                "Again.",
                "a. ",
            ]
            turn = rng.choice([index] * 6 + [index + 1, 3 * index, None])
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice(roles),
                    rng.choice(texts * 2 + ["", " \t", None]),
                )
            )
    return rows


def _detect_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(rows):
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        has_fault = {
            "blank": not non_space_chars,
            "duplicate": (role, text) in rows[:index],
        }
        has_fault["truncated"] = (
            bool(non_space_chars) and non_space_chars[-1] not in ".!?"
        )
        faults.append(next((fault for fault in has_fault if has_fault[fault]), None))
    return faults


def find_min_cost_repair(
    rows: list[tuple[str, str]], exhaustive: bool
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns of the minimum-cost edit script.

    Unless ``exhaustive`` is set, each step prunes the candidates to the best script ending in each role.
    """

    def get_role_initials(turns: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def extend_scripts(scripts: list, edits: list) -> list:
        candidates = [
            (cost + edit_cost, audit + edit, old + new)
            for cost, audit, old in scripts
            for edit_cost, edit, new in edits
        ]
        valid = [
            script
            for script in candidates
            if VALID_PREFIX_PATTERN.fullmatch(get_role_initials(script[2]))
        ]
        return (
            valid
            if exhaustive
            else list(
                {
                    get_role_initials(script[2])[-1:]: script
                    for script in sorted(valid)[::-1]
                }.values()
            )
        )

    roles = ("user", "assistant")
    placeholders = [
        turns
        for count in range(3)
        for turns in itertools.product([(role, "") for role in roles], repeat=count)
    ]
    insertions = [(5 * len(turns), "I" * len(turns), turns) for turns in placeholders]
    scripts = extend_scripts([(0, "", ())], insertions)
    for (role, text), fault in zip(rows, _detect_faults(rows), strict=True):
        edits, penalty = [(2, "D", ())], 5 * (fault == "truncated")
        if fault in (None, "truncated"):
            edits += [
                (penalty, "K", ((role, text),)),
                *[(penalty + 1, "R", ((new_role, text),)) for new_role in roles],
            ]
        scripts = extend_scripts(extend_scripts(scripts, edits), insertions)
    return min(
        script
        for script in scripts
        if VALID_ROLES_PATTERN.fullmatch(get_role_initials(script[2]))
    )


def _group_by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    rows_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            rows_by_conv_id[conv_id].append(
                (float("-inf") if turn is None else turn, role or "", text or "")
            )
    return {
        conv_id: sorted(conv_rows) for conv_id, conv_rows in rows_by_conv_id.items()
    }


def get_expected_turns(rows: list[tuple]) -> list[tuple]:
    """Return the expected ``(conv_id, turn, role, text)`` rows after repair."""
    return [
        (conv_id, index, *turn)
        for conv_id, conv_rows in _group_by_conversation(rows).items()
        for index, turn in enumerate(
            find_min_cost_repair([row[1:] for row in conv_rows], len(conv_rows) <= 4)[2]
        )
    ]


def get_expected_reports(rows: list[tuple]) -> list[tuple]:
    """Return the expected repair report row for each conversation."""
    reports = []
    for conv_id, conv_rows in _group_by_conversation(rows).items():
        messages, turn_numbers = [row[1:] for row in conv_rows], {
            row[0] for row in conv_rows
        } - {float("-inf")}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = list(
            map(_detect_faults(messages).count, ("blank", "duplicate", "truncated"))
        )
        n_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in itertools.pairwise(messages)
        )
        cost, audit, turns = find_min_cost_repair(messages, len(messages) <= 4)
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        reports.append(
            (conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, audit, digest)
        )
    return reports
