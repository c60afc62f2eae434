"""Minimum-cost conversation repair using the auction algorithm for shortest paths.

A valid conversation is empty, or has an optional system turn followed by alternating user and assistant turns, ending
with the assistant. Repairs are paths in a lattice whose nodes are (rows read, last speaker) and whose arcs are edits.
The auction (Bertsekas, 1991) extends and contracts one path and raises node prices until it reaches the goal. An arc is
*tight* if its cost equals the price drop along it. Following the tight arc with the smallest audit gives the repair.

Long conversations are split into chunks (``piece``). Auctions reduce each chunk to one arc per pair of boundary
speakers, further auctions over those arcs select the boundary states, and each chunk is then repaired independently.
"""

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    get,
    lit,
    posexplode_outer,
    right,
    row_number,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wardlens.llm.corpus import text_or_empty
from wardlens.operators.joins import lookup_join
from wardlens.operators.ordering import row_numbers
from wardlens.sources.scratch import drop_materialized, materialize

# Conversations with more rows than this are split into chunks of this size.
PIECE_ROWS = 1024
# Auction runtime is quadratic in lattice size, so longer lattices are first merged in batches of this many steps.
AUCTION_STEPS = 10

# Lattice states: the last speaker.
NOBODY, SYSTEM, USER, ASSISTANT = SPEAKERS = range(4)

_DUE_AFTER = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL_PAIRS = ("su", "ua", "au")
_FAULTS = ("blank", "duplicate", "truncated")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_REMEMBERED_SHAPES = 4096

_CROSSINGS = pa.list_(
    pa.list_(
        pa.struct({"cost": pa.int64(), "speaker": pa.int32(), "turns": pa.int64()})
    )
)
_EDIT = pa.struct({"edit": pa.string(), "source": pa.int32(), "role": pa.string()})
_PLAN = pa.struct({"audit": pa.string(), "cost": pa.int64(), "edits": pa.list_(_EDIT)})
_BORDERS = pa.schema(
    {
        "conv_id": pa.int64(),
        "piece": pa.int64(),
        "before": pa.int32(),
        "after": pa.int32(),
        "first_turn": pa.int64(),
    }
)
_REPORT = pa.schema(
    dict.fromkeys(("conv_id", "gaps", *_FAULTS, "illegal", "cost"), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class RepairResult(NamedTuple):
    """The repaired ``turns``, and a ``report`` with one row per conversation."""

    turns: DataFrame
    report: DataFrame


class _Arc(NamedTuple):
    """A lattice arc: its edit codes, their cost, the resulting last speaker, and whether it advances a step."""

    audit: str
    cost: int
    speaker: int
    advance: int = 1


# Outgoing arcs for each last speaker, sorted by audit string.
Step = Sequence[Sequence[_Arc]]
Node = tuple[int, int]
Lattice = dict[Node, list[tuple[_Arc, Node]]]


def _build_row_step(initial: str, fault: str, costs: EditCosts) -> Step:
    """Build the arcs for one row's allowed edits, including insertions before the row."""
    penalty = costs.truncated * (fault == "t")
    step = []
    for speaker, expected in _DUE_AFTER.items():
        arcs = [
            _Arc("D", costs.delete, speaker),
            _Arc("I", costs.insert, expected, advance=0),
        ]
        if fault not in "bd":
            if initial == "s" and speaker == NOBODY:
                arcs.append(_Arc("K", penalty, SYSTEM))
            arcs.append(
                _Arc("K", penalty, expected)
                if initial == _ROLES[expected][0]
                else _Arc("R", penalty + costs.rerole, expected)
            )
        step.append(arcs)
    return step


def _build_row_steps(shape: str, costs: EditCosts) -> list[Step]:
    """Build one step per row. ``shape`` encodes each row as its role and fault initials, with a dash for none."""
    return [
        _build_row_step(initial, fault, costs)
        for initial, fault in itertools.batched(shape, 2)
    ]


def _build_final_step(costs: EditCosts) -> Step:
    """Build the step for insertions after the last row. Valid end states transition to ``NOBODY``."""
    return [
        [
            (
                _Arc("", 0, NOBODY)
                if speaker in (NOBODY, ASSISTANT)
                else _Arc("I", costs.insert, expected, advance=0)
            )
        ]
        for speaker, expected in _DUE_AFTER.items()
    ]


def _build_lattice(steps: Sequence[Step], goal: Node) -> Lattice:
    """Build adjacency lists for the nodes that can reach the goal. Prices of other nodes would rise indefinitely."""
    lattice = {goal: []}
    for layer in reversed(range(len(steps))):
        # Insertions lead to a user or assistant node in the same layer, so resolve those first.
        for speaker in (USER, ASSISTANT, USER, SYSTEM, NOBODY):
            outgoing = [
                (arc, (layer + arc.advance, arc.speaker))
                for arc in steps[layer][speaker]
            ]
            if viable := [(arc, head) for arc, head in outgoing if head in lattice]:
                lattice[layer, speaker] = viable
    return lattice


def _run_auction(
    lattice: Lattice, prices: dict[Node, int], origin: Node, goal: Node
) -> None:
    """Raise ``prices`` in place until following each node's first tight arc leads from the origin to the goal.

    An arc never costs less than the price drop along it, so a path of tight arcs is a shortest path.
    """
    path = [origin]
    while path[-1] != goal:
        node = path[-1]
        bid, head = min(
            ((arc.cost + prices[head], head) for arc, head in lattice[node]),
            key=itemgetter(0),
        )
        if prices[node] == bid:
            path.append(head)
        else:
            prices[node] = bid
            if node != origin:
                path.pop()


def _trace_path(
    lattice: Lattice, prices: dict[Node, int], origin: Node, goal: Node
) -> _Arc:
    """Follow the first tight arc at each node and collapse the path into a single arc."""
    node, audits = origin, []
    while node != goal:
        arc, node = next(
            (arc, head)
            for arc, head in lattice[node]
            if prices[node] == arc.cost + prices[head]
        )
        audits.append(arc.audit)
    return _Arc("".join(audits), prices[origin] - prices[goal], goal[1])


def _merge_steps(
    steps: Sequence[Step],
    start_states: Iterable[int] = SPEAKERS,
    end_states: Iterable[int] = SPEAKERS,
) -> Step:
    """Merge steps into one with the shortest path per start and end state, breaking ties by smallest audit."""
    while len(steps) > AUCTION_STEPS:
        steps = [
            _merge_steps(batch) for batch in itertools.batched(steps, AUCTION_STEPS)
        ]
    # Every path pays at least each step's minimum arc cost, so initialize prices to that lower bound.
    min_costs = [
        min(arc.cost for arcs in step for arc in arcs if arc.advance) for step in steps
    ]
    merged = [[] for _ in SPEAKERS]
    for after in end_states:
        goal = (len(steps), after)
        lattice = _build_lattice(steps, goal)
        prices = {node: sum(min_costs[node[0] :]) for node in lattice}
        for origin in [
            (0, before) for before in start_states if (0, before) in lattice
        ]:
            _run_auction(lattice, prices, origin, goal)
            merged[origin[1]].append(_trace_path(lattice, prices, origin, goal))
    return [sorted(arcs) for arcs in merged]


def _plan_repair(
    shape: str, before: int, after: int | None, costs: EditCosts
) -> tuple[str, int, list]:
    """Return a chunk's audit, cost and per-turn (edit, source row, new role). ``after=None`` marks the last chunk."""
    steps = _build_row_steps(shape, costs)
    if after is None:
        steps, after = [*steps, _build_final_step(costs)], NOBODY
    (path,) = _merge_steps(steps, [before], [after])[before]
    row_index, speaker, edits = 0, before, []
    for edit in path.audit:
        arc = next(arc for arc in steps[row_index][speaker] if arc.audit == edit)
        if edit != "D":
            edits.append(
                (
                    edit,
                    None if edit == "I" else row_index,
                    None if edit == "K" else _ROLES[arc.speaker],
                )
            )
        row_index, speaker = row_index + arc.advance, arc.speaker
    return path.audit, path.cost, edits


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair each conversation at minimum cost, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gets the first fault that applies: *blank*; *duplicate* of an earlier role and text; or *truncated*,
    meaning it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows must be deleted (D). Other rows may be
    kept (K), assigned a new role (R) or deleted, and empty turns may be inserted (I). The ``audit`` is the sequence of
    these edit codes. Cost ties are broken by the lexicographically smallest audit.

    ``turns`` has ``conv_id``, a new zero-based ``turn``, ``role``, ``text``, ``edit`` and ``source_turn``.
    ``report`` counts ``gaps`` in the turn numbers, each fault, and ``illegal`` role transitions. It also has the
    ``cost``, the ``audit`` and the ``repaired_sha256`` of the ``role:text`` lines. SHA-256 must be computed
    sequentially, so the report streams all chunks of a conversation through one task.

    Rows are ordered by turn (nulls first), then role and text; a repeated row counts as a duplicate. Null roles and
    texts are treated as empty, texts are processed in full regardless of length, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored. Empty input produces empty output.
    """
    if costs.insert <= 0 or min(costs) < 0:
        raise ValueError(
            "Insertions must cost something, and no edit less than nothing"
        )
    rows = conversations.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    row_counts = rows.groupBy("conv_id").agg(count("*").alias("n"))
    long_conversations = row_counts.where(col("n") > PIECE_ROWS).withColumn(
        "is_long", lit(True)
    )
    if long_conversations.isEmpty():
        repaired_short = _repair_chunks(_chunk_short_conversations(rows), costs)
        return RepairResult(
            _explode_turns(repaired_short), _build_report(repaired_short)
        )
    flagged = lookup_join(rows, long_conversations, ["conv_id"], "is_long")
    repaired_short = _repair_chunks(
        _chunk_short_conversations(
            flagged.where(col("is_long").isNull()).drop("is_long")
        ),
        costs,
    )
    repaired_long = _repair_chunks(
        _add_boundary_states(
            _chunk_long_conversations(flagged.where("is_long").drop("is_long")), costs
        ),
        costs,
    )
    sorted_long = repaired_long.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    return RepairResult(
        _explode_turns(repaired_short.unionByName(repaired_long)),
        _build_report(repaired_short).unionByName(_build_report(sorted_long)),
    )


def _chunk_short_conversations(rows: DataFrame) -> DataFrame:
    """Aggregate each short conversation into a single chunk, using one shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    chunks = _aggregate_chunk_rows(
        rows.repartition("conv_id").withColumns(
            {"is_seen": is_duplicate, "piece": lit(0).cast("long")}
        )
    )
    boundary_cols = {
        "before": lit(NOBODY),
        "after": lit(None).cast("int"),
        "first_turn": lit(0).cast("long"),
    }
    return chunks.withColumns(boundary_cols)


def _chunk_long_conversations(rows: DataFrame) -> DataFrame:
    """Split long conversations into materialized chunks, numbering rows and flagging duplicates across tasks."""
    numbered = row_numbers(rows, ["conv_id"], ["turn", "role", "text"]).drop(
        "group_size"
    )
    numbered = materialize(numbered.withColumn("digest", unhex(sha2("text", 256))))
    dedup_keys = ["conv_id", "role", "digest"]
    occurrences = numbered.groupBy(*dedup_keys).agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    chunk_cols = {
        "is_seen": col("position") > coalesce("first", "position"),
        "piece": floor((col("position") - 1) / PIECE_ROWS),
    }
    chunks = materialize(
        _aggregate_chunk_rows(
            lookup_join(
                numbered, occurrences.where(col("n") > 1), dedup_keys, "first"
            ).withColumns(chunk_cols)
        )
    )
    drop_materialized(numbered)
    return chunks


def _aggregate_chunk_rows(rows: DataFrame) -> DataFrame:
    """Group by ``conv_id`` and ``piece``, collecting the sorted ``rows`` and their ``shape``."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "b")
        .when(col("is_seen"), "d")
        .when(~last_char.isin(*_SENTENCE_ENDS), "t")
        .otherwise("-")
    )
    row = struct(
        "turn",
        "role",
        "text",
        "is_seen",
        concat(rpad("role", 1, "-"), fault).alias("letters"),
    )
    chunks = rows.groupBy("conv_id", "piece").agg(
        sort_array(collect_list(row)).alias("rows")
    )
    return chunks.withColumn("shape", array_join("rows.letters", ""))


def _add_boundary_states(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the last speaker ``before`` and ``after`` each chunk in the optimal repair, and the chunk's ``first_turn``.

    The task that selects them receives only a few numbers per chunk, which is less data than the conversation's audit.
    """

    def compute_transitions(shapes: pa.Array) -> pa.Array:
        steps = (
            _merge_steps(_build_row_steps(shape, costs)) for shape in shapes.to_pylist()
        )
        transitions = [
            [
                [
                    (arc.cost, arc.speaker, len(arc.audit.replace("D", "")))
                    for arc in arcs
                ]
                for arcs in step
            ]
            for step in steps
        ]
        return pa.array(transitions, _CROSSINGS)

    def select_boundaries(conversation: pa.Table) -> pa.Table:
        conv_id = conversation["conv_id"][0].as_py()
        transitions = conversation.sort_by("piece")["crossings"].to_pylist()
        # No audit of a chunk is a prefix of another, so ranks sort full paths in the same order as the audits.
        steps = [
            [
                [
                    _Arc(str(rank), arc["cost"], arc["speaker"])
                    for rank, arc in enumerate(arcs)
                ]
                for arcs in chunk_arcs
            ]
            for chunk_arcs in transitions
        ]
        (path,) = _merge_steps([*steps, _build_final_step(costs)], [NOBODY], [NOBODY])[
            NOBODY
        ]
        speaker, turn_offset, boundaries = NOBODY, 0, []
        for chunk_index, chunk_arcs in enumerate(transitions):
            arc = chunk_arcs[speaker][int(path.audit[chunk_index])]
            boundaries.append(
                (
                    conv_id,
                    chunk_index,
                    speaker,
                    arc["speaker"] if chunk_index + 1 < len(transitions) else None,
                    turn_offset,
                )
            )
            speaker = arc["speaker"]
            turn_offset = turn_offset + arc["turns"]
        return pa.table(list(zip(*boundaries, strict=True)), _BORDERS)

    transitions_col = arrow_udf(compute_transitions, from_arrow_type(_CROSSINGS))(
        "shape"
    ).alias("crossings")
    by_conversation = pieces.select("conv_id", "piece", transitions_col).groupBy(
        "conv_id"
    )
    return pieces.join(
        by_conversation.applyInArrow(select_boundaries, from_arrow_schema(_BORDERS)),
        ["conv_id", "piece"],
    )


def _repair_chunks(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's ``audit``, ``cost`` and repaired ``turns``. Plans are computed from shapes and cached."""

    def plan_repairs(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_plan = lru_cache(_REMEMBERED_SHAPES)(_plan_repair)
        for columns in batches:
            inputs = zip(*[column.to_pylist() for column in columns], strict=True)
            yield pa.array(
                [
                    cached_plan(shape, before, after, costs)
                    for shape, before, after in inputs
                ],
                _PLAN,
            )

    def apply_edit(edit: Column) -> Column:
        source = get("rows", edit["source"])
        return struct(
            coalesce(edit["role"], source["role"]).alias("role"),
            text_or_empty(source["text"]).alias("text"),
            edit["edit"].alias("edit"),
            source["turn"].alias("source_turn"),
        )

    planned = pieces.withColumn(
        "plan",
        arrow_udf(plan_repairs, from_arrow_type(_PLAN))("shape", "before", "after"),
    )
    return planned.select(
        *pieces.columns,
        "plan.audit",
        "plan.cost",
        transform("plan.edits", apply_edit).alias("turns"),
    )


def _explode_turns(pieces: DataFrame) -> DataFrame:
    exploded = pieces.select(
        "conv_id", "first_turn", posexplode_outer("turns").alias("place", "repaired")
    )
    turn = (col("first_turn") + col("place")).alias("turn")
    return exploded.where(col("place").isNotNull()).select(
        "conv_id", turn, "repaired.*"
    )


def _build_report(pieces: DataFrame) -> DataFrame:
    """Build the repair report. Each conversation's chunks must be contiguous and sorted within one partition."""

    def report_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk.as_py() for batch in batches for chunk in batch.to_struct_array()
        )
        rows = itertools.starmap(
            _build_conversation_report, itertools.groupby(chunks, itemgetter("conv_id"))
        )
        for row_batch in itertools.batched(rows, PIECE_ROWS):
            yield pa.RecordBatch.from_pylist(row_batch, _REPORT)

    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    transcript = when(size("turns") > 0, array_join(lines, "\n").cast("binary")).alias(
        "transcript"
    )
    projected = pieces.select(
        "conv_id",
        "shape",
        "audit",
        "cost",
        col("rows.turn").alias("numbers"),
        transcript,
    )
    return projected.mapInArrow(report_partition, from_arrow_schema(_REPORT))


def _build_conversation_report(conv_id: int, pieces: Iterable[dict]) -> dict:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    role_initials, turn_numbers, separator = "", [], b""
    for chunk in pieces:
        # Carry over the previous role and turn number to check pairs that span a chunk boundary.
        role_initials = role_initials[-1:] + chunk["shape"][::2]
        turn_numbers = turn_numbers[-1:] + [
            number for number in chunk["numbers"] if number is not None
        ]
        totals.update(
            {fault: chunk["shape"][1::2].count(fault[0]) for fault in _FAULTS},
            gaps=sum(
                max(curr - prev - 1, 0)
                for prev, curr in itertools.pairwise(turn_numbers)
            ),
            illegal=sum(
                prev + curr not in _LEGAL_PAIRS
                for prev, curr in itertools.pairwise(role_initials)
            ),
            cost=chunk["cost"],
        )
        audits.append(chunk["audit"])
        if chunk["transcript"] is not None:
            digest.update(separator + chunk["transcript"])
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def repaired_conversations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair conversations with minimal edits to match the turn order that a chat template expects.

    Returns the report from :func:`repair_conversations` and writes the repaired turns to ``out_dir``, if given.
    """
    result = repair_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    if out_dir:
        result.turns.write.parquet(out_dir)
    return result.report
