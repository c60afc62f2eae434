"""Build equal-sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013. Every step is
a DataFrame join or aggregation; only counts per shard pair are collected to the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, count, pairwise, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.corpus import get_document_texts
from wardlens.operators.ordering import SLICE, row_numbers, slice_count
from wardlens.sources.scratch import drop_materialized, materialize

SHARDS = 24
HEADER_BYTES = 8

# Document counts keyed by (source shard, target shard).
Flows = Mapping[tuple[int, int], int]


def build_links_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Link each document to the lowest ``doc_id`` with the same key, connecting them without generating all pairs.

    Null keys produce no links.
    """
    keyed = docs.select("doc_id", key.alias("key")).filter(col("key").isNotNull())
    min_ids = (
        keyed.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return (
        keyed.join(materialize(min_ids), "key")
        .filter(col("doc_id") != col("first"))
        .select("doc_id", "first")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, rounds: int = 8
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a consecutive ``slot`` in it. Shard row counts differ by at most one.

    ``links`` has two columns of document ids. Linked documents are first assigned round-robin. In each round they
    move to the shard holding most of their neighbours, subject to quotas; ties between target shards go to the
    lowest id. Unlinked documents then fill the remaining slots. A connected component larger than a shard is
    split. When capacity is limited, moves are prioritised by gain, and neighbours of a hub too large for any shard
    lose ties, so that one huge component does not fragment the small ones.

    Ids and links are deduplicated. Null ids, links to unknown documents and self-links are ignored. No other
    column is read. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    nodes = materialize(docs.select(col("doc_id").cast("long")).dropna().distinct())
    edges = materialize(_build_edges(links, nodes))
    n_docs = nodes.count()
    capacities = [
        n_docs // n_shards + (shard < n_docs % n_shards) for shard in range(n_shards)
    ]

    linked = _add_row_number(
        edges.groupBy("doc_id").agg((F.count("*") - 1).alias("degree"))
    )
    initial_assignments = linked.select(
        "doc_id", "degree", (col("number") % n_shards).cast("int").alias("shard")
    )
    gains = materialize(
        _compute_move_gains(edges, initial_assignments, follow_smaller_ids=True)
    )
    for iteration in count(1):
        loads, requested, eligible = [0] * n_shards, Counter(), Counter()
        for source, target, is_eligible, n in (
            gains.groupBy("shard", "target", "has_turn").count().collect()
        ):
            loads[source] += n
            if target != source:
                requested[source, target] += n
                eligible[source, target] += n * is_eligible
        free_slots = [
            capacity - load for capacity, load in zip(capacities, loads, strict=True)
        ]
        if iteration > rounds or not compute_move_quotas(requested, free_slots):
            break
        assignments = _apply_moves(
            gains, eligible, compute_move_quotas(eligible, free_slots), capacities
        )
        previous_gains = gains
        gains = materialize(
            _compute_move_gains(
                edges, assignments, follow_smaller_ids=iteration % 2 == 0
            )
        )
        drop_materialized(previous_gains)
    drop_materialized(edges)

    linked_slots = _add_row_number(gains, ["shard"]).select(
        "doc_id", "shard", col("number").alias("slot")
    )
    return linked_slots.unionByName(
        _fill_free_slots(nodes.join(gains, "doc_id", "anti"), loads, free_slots)
    )


def compute_move_quotas(requested: Flows, free_slots: Sequence[int]) -> Flows:
    """Compute how many requested moves to allow per shard pair without exceeding any shard's capacity.

    Opposite moves cancel out and need no capacity. Each shard's free slots are allocated to source shards in
    proportion to demand. Remaining moves that form a cycle also need no capacity and are allowed.
    """
    quotas = Counter(
        {(a, b): min(n, requested.get((b, a), 0)) for (a, b), n in requested.items()}
    )
    pending, available = Counter(), list(free_slots)
    for move, n in requested.items():
        pending[move[1]] += n - quotas[move]
    for move, n in sorted(requested.items()):
        if remaining := n - quotas[move]:
            target = move[1]
            granted = min(remaining, available[target] * remaining // pending[target])
            quotas[move] += granted
            available[target] -= granted
            pending[target] -= remaining
    return quotas + _find_move_cycles(Counter(requested) - quotas)


def _find_move_cycles(pending: Flows) -> Counter:
    """Use depth-first search to find moves that form cycles and therefore leave shard sizes unchanged."""
    remaining = Counter(pending)
    granted = Counter()
    adjacency = defaultdict(list)
    for source, target in sorted(pending):
        adjacency[source].append(target)
    for start in list(adjacency):
        path = [start]
        while adjacency[start]:
            current = path[-1]
            if not adjacency[current]:
                path.pop()
                adjacency[path[-1]].pop()
            elif not remaining[current, (successor := adjacency[current][-1])]:
                adjacency[current].pop()
            elif successor not in path:
                path.append(successor)
            else:
                cycle_start = path.index(successor)
                cycle = list(pairwise([*path[cycle_start:], successor]))
                flow = dict.fromkeys(cycle, min(remaining[move] for move in cycle))
                remaining.subtract(flow)
                granted.update(flow)
                del path[cycle_start + 1 :]
    return granted


def _build_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build deduplicated, bidirectional edges between distinct known documents, plus a self-loop per endpoint.

    The self-loop lets a single join look up both a document's own shard and those of its neighbours.
    """
    a, b = col("a"), col("b")
    pairs = links.toDF("a", "b").select(a.cast("long"), b.cast("long")).filter(a != b)
    valid_pairs = pairs.join(nodes.toDF("a"), "a", "semi").join(
        nodes.toDF("b"), "b", "semi"
    )
    return valid_pairs.select(
        stack(lit(4), a, b, b, a, a, a, b, b).alias("doc_id", "neighbour")
    ).distinct()


def _add_row_number(
    df: DataFrame, partition_by: Sequence[str] = (), first: Sequence[Column] = ()
) -> DataFrame:
    """Add a zero-based row ``number`` within each group, ordered by ``first`` and then by a hash of the id."""
    hash_bucket = pmod(xxhash64("doc_id", lit(len(partition_by))), lit(slice_count(df)))
    sliced = df.withColumn(SLICE, struct(*first, hash_bucket.alias("scatter")))
    return row_numbers(sliced, partition_by, ["doc_id"]).select(
        *df.columns, (col("position") - 1).alias("number")
    )


def _compute_move_gains(
    edges: DataFrame, assignments: DataFrame, follow_smaller_ids: bool
) -> DataFrame:
    """Return each linked document's current ``shard``, best ``target`` shard and ``gain`` in co-located neighbours.

    The target is the current shard if no other holds more neighbours. Two neighbours moving at once would only swap
    shards, so a document is eligible to move (``has_turn``) only if the target holds a neighbour with a smaller id,
    or a larger id in alternate rounds. ``hub_degree`` is the minimum degree among its neighbours in the target.
    """
    doc_id = col("doc_id")
    neighbour = col("neighbour")
    neighbour_counts = (
        edges.join(assignments.withColumnRenamed("doc_id", "neighbour"), "neighbour")
        .groupBy("doc_id", "shard")
        .agg(
            count_if(neighbour != doc_id).alias("n"),
            F.max(neighbour == doc_id).alias("is_home"),
            F.max(
                neighbour < doc_id if follow_smaller_ids else neighbour > doc_id
            ).alias("leads"),
            F.min("degree").alias("hub_degree"),
        )
    )
    ranking_key = struct(
        "n", "is_home", (-col("shard")).alias("order"), "shard", "leads", "hub_degree"
    )
    best_shards = neighbour_counts.groupBy("doc_id").agg(
        F.sum("n").alias("degree"),
        F.max(ranking_key).alias("best"),
        F.max(when(col("is_home"), struct("n", "shard"))).alias("home"),
    )
    return best_shards.select(
        "doc_id",
        "degree",
        "home.shard",
        col("best.shard").alias("target"),
        (col("best.n") - col("home.n")).alias("gain"),
        (col("best.leads") & ~col("best.is_home")).alias("has_turn"),
        "best.hub_degree",
    )


def _long_array(values: Sequence[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call, whereas ``lit`` makes one call per element."""
    return from_json(lit(str(list(values))), "array<long>")


def _apply_moves(
    gains: DataFrame, eligible: Flows, quotas: Flows, capacities: Sequence[int]
) -> DataFrame:
    """Apply moves up to their quotas and return the new assignments. Only oversubscribed moves need ranking."""
    n_shards = len(capacities)
    moves = list(product(range(n_shards), repeat=2))
    move_index = col("shard") * n_shards + col("target")
    quota = _long_array([quotas.get(move, 0) for move in moves])[move_index]
    demand = _long_array([eligible.get(move, 0) for move in moves])[move_index]
    candidates = gains.withColumn("number", lit(0))
    if any(n < eligible[move] for move, n in quotas.items()):
        needs_ranking = col("has_turn") & quota.between(1, demand - 1)
        priority = [
            (-col("gain")).alias("loss"),
            (col("hub_degree") >= max(capacities)).alias("is_oversized"),
        ]
        ranked = _add_row_number(
            gains.filter(needs_ranking), ["shard", "target"], priority
        )
        candidates = candidates.filter(~needs_ranking).unionByName(ranked)
    shard = when(col("has_turn") & (col("number") < quota), col("target")).otherwise(
        col("shard")
    )
    return candidates.select("doc_id", "degree", shard.alias("shard"))


def _fill_free_slots(
    unlinked: DataFrame, loads: Sequence[int], free_slots: Sequence[int]
) -> DataFrame:
    """Assign unlinked documents to the remaining slots: shard ``i`` has ``free_slots[i]``, starting at ``loads[i]``."""
    end_offsets = list(accumulate(free_slots))
    shard = size(F.filter(_long_array(end_offsets), lambda end: end <= col("number")))
    slot_offsets = _long_array(
        [
            load + free - end
            for load, free, end in zip(loads, free_slots, end_offsets, strict=True)
        ]
    )
    assignments = _add_row_number(unlinked).withColumn("shard", shard)
    return assignments.select(
        "doc_id", "shard", (col("number") + slot_offsets[col("shard")]).alias("slot")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by row count, co-locating duplicate texts.

    ``size`` is the document's size in a shard: its UTF-8 bytes plus an 8-byte header. ``law`` names the balancing
    criterion. ``grown_shard`` is null because assignments depend on the links, not just the id. If ``out_dir`` is
    set, the texts are written there, partitioned by shard and sorted by slot.
    """
    texts = get_document_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    fingerprints = materialize(
        texts.select(
            "doc_id",
            (octet_length("text").cast("long") + HEADER_BYTES).alias("size"),
            crc32("text").alias("text_crc32"),
            xxhash64("text").alias("text_hash"),
        )
    )
    assignments = assign_shards(
        fingerprints,
        build_links_by_key(fingerprints, struct("size", "text_crc32", "text_hash")),
        SHARDS,
    )
    if out_dir:
        # Range-partition by shard and slot so that multiple tasks can write each shard.
        sorted_texts = (
            texts.join(assignments, "doc_id")
            .repartitionByRange("shard", "slot")
            .sortWithinPartitions("shard", "slot")
        )
        sorted_texts.write.partitionBy("shard").parquet(f"{out_dir}/shards.parquet")
    return fingerprints.join(assignments, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
