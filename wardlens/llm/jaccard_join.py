"""Near-duplicate detection using an exact Jaccard self-join on word shingles (grouped prefix join).

With each set sorted by ascending document frequency, two similar sets must share a shingle in their short
*prefixes*. Sets with the same size and prefix pass or fail every filter together, so they form one *group*:
pairs of groups are filtered, and only the remaining candidates are expanded into member pairs and verified
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

A cluster of a million near duplicates has half a trillion links, but a million are enough to connect it, so the
join runs in two phases. The first compares each group only with the hubs of its prefix shingles. The second checks
all remaining pairs that are not already connected. The connected components match those of the full link graph.

Texts generated from one template share prefix shingles without being similar. Each set therefore has a bitmap
*signature*, in which every shingle flips one bit. The Hamming distance between two signatures is a lower bound on
the size of the sets' symmetric difference, which prunes such pairs before their sets are shuffled
(Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlens.llm import parcels
from wardlens.llm.corpus import (
    lengths_to_offsets,
    hash_strings,
    split_batches,
    ranges,
    split_words,
    get_document_texts,
)
from wardlens.operators.joins import HotKeys
from wardlens.session import get_shuffle_partitions
from wardlens.sources.scratch import drop_materialized, materialize
from wardlens.sources.tables import repartition_if_needed

# Signature length in 64-bit words. Selective for sets of up to about 2,000 shingles; no false negatives at any size.
SIGNATURE_WORDS = 16
# Approximate number of components per self-join tile, so that a frequent prefix shingle is spread over many tasks.
TILE_PARTS = 1000
CELLS_PER_TASK = 4

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# ``holders`` is the number of documents containing the shingle, and ``doc_id`` is any one of them.
_HOLDINGS = parcels.RecordSchema(shingle=np.int64, holders=np.int64, doc_id=np.int64)

_STARS = "node long, root long"


class NearDuplicates(NamedTuple):
    """Result of the near-duplicate join.

    ``classes`` contains each ``doc_id`` with its ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``representative_id`` (the minimum id with an identical set). ``links`` contains verified pairs of
    representatives, ``doc_a`` and ``doc_b`` with their ``similarity``, enough to connect every component.
    """

    classes: DataFrame
    links: DataFrame


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, percent: int = 80
) -> NearDuplicates:
    """Link and cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hashes. A text
    with too few words yields one shingle. A null or blank text yields none and is never linked. Texts are never
    truncated. Rows are handled as in :func:`~wardlens.llm.corpus.get_document_texts`; empty input gives empty output.
    """
    if not 0 < percent <= 100 or words_per_shingle < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle needs at least one word"
        )
    texts = get_document_texts(docs)
    shingle_counts = materialize(count_shingles(texts, words_per_shingle))
    sets = materialize(
        _build_candidate_sets(
            texts.join(get_unique_shingle_counts(shingle_counts), "doc_id", "left"),
            words_per_shingle,
            percent,
        )
    )
    by_digest = sets.where(col("digest").isNotNull()).groupBy("digest")
    representatives = materialize(
        by_digest.agg(F.min("doc_id").alias("representative_id"), count("*").alias("n"))
    )
    distinct_sets = sets.join(
        representatives.select(col("representative_id").alias("doc_id")),
        "doc_id",
        "semi",
    )
    members = materialize(
        _group_by_prefix(distinct_sets, get_shared_shingles(shingle_counts), percent)
    )
    # Documents that cannot link have a null digest; use their id as the join key to avoid skew.
    keyed = sets.select(
        "doc_id",
        "size",
        coalesce("digest", col("doc_id").cast("string")).alias("digest"),
    )
    doc_representatives = materialize(
        HotKeys(representatives, "digest")
        .join(keyed, representatives, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            coalesce("representative_id", "doc_id").alias("representative_id"),
        )
    )
    drop_materialized(shingle_counts, sets, representatives)

    hub_links = _find_hub_links(members, percent)
    hub_roots = connected_components(hub_links.select("doc_a", "doc_b"))
    labelled = materialize(
        relabel(
            members.drop("shared").withColumn("part", col("doc_id")), "part", hub_roots
        )
    )
    cross_component_links = _find_cross_component_links(labelled, members, percent)
    final_roots = connected_components(cross_component_links.select("part_a", "part_b"))
    drop_materialized(members, labelled)

    classes = doc_representatives.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("representative_id").alias("component_id"),
        "representative_id",
    )
    classes = relabel(
        relabel(classes, "component_id", hub_roots), "component_id", final_roots
    )
    return NearDuplicates(
        classes, hub_links.unionByName(cross_component_links.drop("part_a", "part_b"))
    )


def _build_candidate_sets(
    texts: DataFrame, words_per_shingle: int, percent: int
) -> DataFrame:
    """Return each document's set ``size``, plus ``shingles`` and ``digest`` if enough shingles occur elsewhere."""

    def shingle_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, bounds = shingle_sets(batch["text"], words_per_shingle)
            sizes = np.diff(bounds)
            is_candidate = (sizes > 0) & (
                100 * (sizes - batch["n_own"].fill_null(0).to_numpy())
                >= percent * sizes
            )
            candidate_sets = [
                shingles[a:b] if keep else None
                for (a, b), keep in zip(pairwise(bounds), is_candidate, strict=True)
            ]
            digests = [
                (
                    None
                    if shingle_set is None
                    else xxhash.xxh3_128_hexdigest(shingle_set.tobytes())
                )
                for shingle_set in candidate_sets
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    sizes,
                    pa.array(candidate_sets, pa.list_(pa.int64())),
                    pa.array(digests, pa.string()),
                ],
                ["doc_id", "size", "shingles", "digest"],
            )

    return texts.mapInArrow(
        shingle_partition, "doc_id long, size long, shingles array<long>, digest string"
    )


def _group_by_prefix(
    sets: DataFrame, frequencies: DataFrame, percent: int
) -> DataFrame:
    """Compute each set's ``shared`` shingles (rarest first), ``signature``, ``prefix`` and ``group`` key.

    Shingles unique to a document would sort first in its prefix but can never match, so only their count matters.
    """
    rarest_first = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    min_overlap = ceil(percent * col("size") / 100)
    doc_shingles = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    return (
        HotKeys(frequencies, "shingle", "holders")
        .join(doc_shingles, frequencies, "doc_id")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(
            rarest_first.alias("shared"),
            count("*").alias("n_shared"),
            _bitmap_signature().alias("signature"),
        )
        .withColumn(
            "prefix",
            F.slice("shared", 1, (col("n_shared") - min_overlap + 1).cast("int")),
        )
        .withColumn("group", xxhash64("size", "n_shared", "prefix"))
    )


def _bitmap_signature() -> Column:
    """Return an XOR bitmap aggregate in which each ``shingle`` flips the bit selected by its hash."""
    word_index = pmod(shiftright("shingle", 6), SIGNATURE_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("shingle", 64).cast("int")
    )
    return array(
        *[
            bit_xor(when(word_index == i, bit_mask).otherwise(0))
            for i in range(SIGNATURE_WORDS)
        ]
    )


def _build_postings(members: DataFrame, *keys: str) -> DataFrame:
    """Return one row per group and prefix shingle; ``rest`` counts the set's shingles from that position onward."""
    groups = members.groupBy(*keys, "size", "n_shared", "prefix").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n_members")
    )
    exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    remaining = (col("n_shared") - col("place")).alias("rest")
    return exploded.select(*keys, "shingle", "size", "leader", "n_members", remaining)


def _add_column_suffix(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.toDF(
        *[name if name in join_keys else f"{name}_{suffix}" for name in df.columns]
    )


def _meets_threshold(overlap: Column, percent: int) -> Column:
    """Check whether sets of ``size_a`` and ``size_b`` sharing ``overlap`` shingles meet the Jaccard threshold."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        col("size_a") + col("size_b")
    )


def _passes_size_and_position_filters(percent: int) -> Column:
    """Check that both sets have enough shingles left, from their first common one, to meet the threshold."""
    return _meets_threshold(least("rest_a", "rest_b"), percent)


def _passes_bitmap_filter(percent: int) -> Column:
    """Check the bitmap upper bound on overlap: each differing signature bit implies a shingle in only one set."""
    signature_a = col("signature_a")
    signature_b = col("signature_b")
    hamming_distance = sum(
        bit_count(signature_a[i].bitwiseXOR(signature_b[i]))
        for i in range(SIGNATURE_WORDS)
    )
    return _meets_threshold(
        floor((col("n_shared_a") + col("n_shared_b") - hamming_distance) / 2), percent
    )


def _apply_bitmap_filter(
    pairs: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return the candidate pairs that pass the bitmap filter."""
    signatures = members.select(
        col("doc_id").alias("doc"), "size", "n_shared", "signature"
    ).hint("merge")
    joined = pairs.join(_add_column_suffix(signatures, "a"), "doc_a").join(
        _add_column_suffix(signatures, "b"), "doc_b"
    )
    return joined.where(_passes_bitmap_filter(percent)).select(*pairs.columns)


def _find_hub_links(members: DataFrame, percent: int) -> DataFrame:
    """Compare each set with two hubs per prefix shingle: the set in which it ranks earliest and a pseudorandom one."""
    postings = _build_postings(members, "group")

    def select_hub(sort_key: Column) -> Column:
        return F.min(struct(sort_key.alias("order"), "leader", "size", "rest"))

    both_hubs = array(
        select_hub(col("size") - col("rest")), select_hub(xxhash64("leader"))
    ).alias("hubs")
    hubs = materialize(
        postings.groupBy("shingle")
        .agg(both_hubs, F.sum("n_members").alias("n"))
        .where(col("n") > 1)
    )
    candidates = HotKeys(hubs, "shingle").join(
        _add_column_suffix(postings, "a", "shingle"), hubs, "group_a"
    )
    candidates = candidates.select("group_a", "size_a", "rest_a", inline("hubs"))
    candidates = candidates.withColumnsRenamed(
        {"leader": "doc_b", "size": "size_b", "rest": "rest_b"}
    )
    group_pairs = materialize(
        candidates.where(_passes_size_and_position_filters(percent))
        .select(col("group_a").alias("group"), "doc_b")
        .distinct()
    )
    drop_materialized(hubs)
    pairs = (
        members.select("group", col("doc_id").alias("doc_a"))
        .join(group_pairs, "group")
        .where(col("doc_a") != col("doc_b"))
        .select(
            least("doc_a", "doc_b").alias("doc_a"),
            greatest("doc_a", "doc_b").alias("doc_b"),
        )
        .distinct()
    )
    links = materialize(
        _verified(_apply_bitmap_filter(pairs, members, percent), members, percent)
    )
    drop_materialized(group_pairs)
    return links


def _find_component_pairs(
    postings: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return a materialized table of candidate component pairs for each prefix ``shingle``.

    If only one set in a component has the shingle, its signature is also used to filter pairs within the join.
    """
    bound_aggs = F.min("size").alias("size"), F.max("rest").alias("rest")
    singleton_aggs = F.min("leader").alias("doc_id"), (F.sum("n_members") == 1).alias(
        "is_single"
    )
    component_postings = materialize(
        postings.groupBy("shingle", "part").agg(*bound_aggs, *singleton_aggs)
    )
    component_counts = materialize(
        component_postings.groupBy("shingle").count().where(col("count") > 1)
    )
    components = materialize(
        component_postings.join(
            component_counts.select(
                "shingle", ceil(col("count") / TILE_PARTS).alias("tiles")
            ),
            "shingle",
        )
        .join(members.select("doc_id", "n_shared", "signature").hint("merge"), "doc_id")
        .withColumn("signature", when(col("is_single"), col("signature")))
        .drop("doc_id", "is_single")
    )
    tiled = components.withColumn("tile", pmod(xxhash64("part"), "tiles"))
    tiled = tiled.withColumn("meets", explode(sequence(lit(0), col("tiles") - 1))).hint(
        "merge"
    )
    # Side a holds the smaller set of each pair, which must match within an even shorter prefix.
    indexed = tiled.where((100 + percent) * col("rest") >= 2 * percent * col("size"))
    left = _add_column_suffix(indexed, "a", "shingle").withColumnRenamed(
        "meets_a", "tile_b"
    )
    right = _add_column_suffix(tiled, "b", "shingle").withColumnRenamed(
        "meets_b", "tile_a"
    )
    component_pairs = materialize(
        left.join(right, ["shingle", "tile_a", "tile_b"])
        .where(
            (col("part_a") != col("part_b"))
            & _passes_size_and_position_filters(percent)
        )
        .where(coalesce(_passes_bitmap_filter(percent), lit(True)))
        .select("shingle", "part_a", "part_b")
    )
    drop_materialized(component_postings, component_counts, components)
    return component_pairs


def _find_cross_component_links(
    labelled: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Find all links between sets in different components, as given by the ``part`` column of ``labelled``.

    Components sharing a shingle are paired before their groups are, so a component is never joined with itself.
    """
    postings = _build_postings(labelled, "part", "group")
    component_pairs = _find_component_pairs(postings, labelled, percent)
    size_a, size_b = col("size_a"), col("size_b")
    a_is_first = (size_a < size_b) | (
        (size_a == size_b) & (col("part_a") < col("part_b"))
    )
    group_pairs = materialize(
        component_pairs.join(
            _add_column_suffix(postings, "a", "shingle"), ["shingle", "part_a"]
        )
        .join(_add_column_suffix(postings, "b", "shingle"), ["shingle", "part_b"])
        .where(a_is_first & _passes_size_and_position_filters(percent))
        .select("part_a", "group_a", "part_b", "group_b")
        .distinct()
    )
    drop_materialized(component_pairs)
    memberships = labelled.select("part", "group", col("doc_id").alias("doc"))
    pairs = group_pairs.join(
        _add_column_suffix(memberships, "a"), ["part_a", "group_a"]
    ).join(_add_column_suffix(memberships, "b"), ["part_b", "group_b"])
    pairs = _apply_bitmap_filter(
        pairs.select("doc_a", "doc_b", "part_a", "part_b"), members, percent
    )
    links = materialize(_verified(pairs, members, percent))
    drop_materialized(group_pairs)
    return links


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the threshold, with their exact Jaccard ``similarity``."""
    sets = members.select(col("doc_id").alias("doc"), "size", "shared").hint("merge")
    joined = pairs.join(_add_column_suffix(sets, "a"), "doc_a").join(
        _add_column_suffix(sets, "b"), "doc_b"
    )
    with_overlap = joined.withColumn(
        "overlap", size(array_intersect("shared_a", "shared_b"))
    )
    similarity = col("overlap") / (col("size_a") + col("size_b") - col("overlap"))
    return with_overlap.where(_meets_threshold(col("overlap"), percent)).select(
        *pairs.columns, similarity.alias("similarity")
    )


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus the per-text offsets.

    A-Z are lowercased. A text with too few words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    padding = np.maximum(words_per_shingle - word_counts, 0)
    padded = np.insert(
        hash_strings(words.distinct)[words.codes],
        np.repeat(words.bounds[1:], padding),
        0,
    )
    n_windows = len(padded) - words_per_shingle + 1
    window_hashes = padded[:n_windows].copy()
    for shift in range(1, words_per_shingle):
        window_hashes *= _MULTIPLIER
        window_hashes += padded[shift : shift + n_windows]
    sizes = np.where(word_counts > 0, word_counts + padding - words_per_shingle + 1, 0)
    shingles = window_hashes[
        ranges(lengths_to_offsets(word_counts + padding)[:-1], sizes)
    ].view(np.int64)
    bounds = lengths_to_offsets(sizes)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, bounds
    )
    return np.delete(shingles, duplicate_indices), bounds - np.searchsorted(
        duplicate_indices, bounds
    )


def _sum_shingle_counts(holdings: parcels.Records) -> parcels.Records:
    codes, shingles = pd.factorize(holdings["shingle"])
    doc_ids = np.empty(len(shingles), np.int64)
    doc_ids[codes] = holdings["doc_id"]
    return {
        "shingle": shingles,
        "holders": np.bincount(codes, holdings["holders"]).astype(np.int64),
        "doc_id": doc_ids,
    }


def _summarize_shingle_bucket(cell: pa.Table) -> pa.Table:
    totals = _sum_shingle_counts(_HOLDINGS.unpack(cell))
    is_shared = totals["holders"] > 1
    doc_ids, unique_counts = np.unique(totals["doc_id"][~is_shared], return_counts=True)
    return pa.table(
        {
            "is_shingle": np.repeat([True, False], [is_shared.sum(), len(doc_ids)]),
            "key": np.concatenate([totals["shingle"][is_shared], doc_ids]),
            "n": np.concatenate([totals["holders"][is_shared], unique_counts]),
        }
    )


def count_shingles(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """Count all shingles in one pass, for use by :func:`get_shared_shingles` and :func:`get_unique_shingle_counts`."""
    n_buckets = parcels.estimate_bucket_count(texts)

    def emit_shingle_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[parcels.Records]:
        for batch in split_batches(batches):
            shingles, bounds = shingle_sets(batch["text"], words_per_shingle)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))
            yield {
                "shingle": shingles,
                "holders": np.ones(len(shingles)),
                "doc_id": doc_ids,
            }

    bucketed = parcels.ShuffleRoute(
        _HOLDINGS,
        lambda records: records["shingle"] % n_buckets,
        n_buckets,
        _sum_shingle_counts,
    ).send(texts, emit_shingle_records)
    bucketed = bucketed.repartition(
        max(get_shuffle_partitions(texts.sparkSession), n_buckets // CELLS_PER_TASK),
        "cell",
    )
    partial_counts = bucketed.groupBy("cell").applyInArrow(
        _summarize_shingle_bucket, "is_shingle boolean, key long, n long"
    )
    return partial_counts.groupBy("is_shingle", "key").agg(F.sum("n").alias("n"))


def get_shared_shingles(shingle_counts: DataFrame) -> DataFrame:
    """Return each ``shingle`` that occurs in multiple documents, with its document frequency as ``holders``."""
    return shingle_counts.where(col("is_shingle")).select(
        col("key").alias("shingle"), col("n").alias("holders")
    )


def get_unique_shingle_counts(shingle_counts: DataFrame) -> DataFrame:
    """Return the number of shingles unique to each ``doc_id`` as ``n_own``, omitting documents that have none."""
    return shingle_counts.where(~col("is_shingle")).select(
        col("key").alias("doc_id"), col("n").alias("n_own")
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs rooted at the minimum node of each local component."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[endpoints], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _checksum(stars: DataFrame) -> tuple:
    return tuple(
        stars.agg(
            count("*"), F.sum(xxhash64("node", "root").cast("decimal(38)"))
        ).first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each non-root ``node`` to its ``root``, the minimum id in its component.

    ``edges`` has two columns of long ids. Each iteration contracts every partition, co-locates a node's roots,
    and points the node at its root's root (pointer jumping). A node has at most one root from each partition,
    so no task ever holds all neighbours of a high-degree node.
    """
    stars = materialize(edges.toDF("node", "root").mapInArrow(_contract_edges, _STARS))
    previous_checksum = (0, None)
    checksum = _checksum(stars)
    while previous_checksum != checksum:
        grandparents = stars.select(
            col("node").alias("root"), col("root").alias("higher")
        )
        compressed = HotKeys(stars.groupBy("root").count(), "root", "count").join(
            stars, grandparents, "node", "left"
        )
        compressed = compressed.select("node", coalesce("higher", "root").alias("root"))
        previous_stars = stars
        stars = materialize(
            compressed.repartition("node").mapInArrow(_contract_edges, _STARS)
        )
        drop_materialized(previous_stars)
        previous_checksum = checksum
        checksum = _checksum(stars)
    return stars


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their roots from :func:`connected_components`."""
    joined = df.join(roots.select(col("node").alias(column), "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(*df.columns)


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8.

    If ``out_dir`` is given, the clusters and the links that connect them are written there.
    """
    docs = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    classes, links = near_duplicates(docs, words_per_shingle=5, percent=80)
    if out_dir:
        classes.write.parquet(f"{out_dir}/classes.parquet")
        links.write.parquet(f"{out_dir}/links.parquet")
    return classes


# DuckDB SQL equivalent of ``near_duplicate_classes``.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_sort(list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))
    ])) AS shingles
    FROM worded
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) > 0, min(doc_id) OVER (PARTITION BY shingles), doc_id) AS representative_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""
