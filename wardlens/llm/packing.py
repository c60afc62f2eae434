"""Pack examples into training sequences under three simultaneous limits using vector bin packing.

Documents and conversations are tokenized and split into chunks that fit in a sequence. Each chunk is one example.

An example's demand vector is its token count, one segment and its loss token count. The dot-product heuristic fills
one sequence at a time, always picking the example whose demand has the largest dot product with the remaining capacity
(Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011). Examples are hash-partitioned into
pools that are packed in parallel. Each pool is a representative sample of sizes, so this is nearly as efficient as
packing globally.
"""

import math
import os
import string
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wardlens.llm.corpus import (
    lengths_to_offsets,
    split_batches,
    ranges,
    release_unused_memory,
    split_words,
    text_or_empty,
    get_document_texts,
)
from wardlens.operators.ordering import running_totals
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import repartition_if_needed

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
POOL_EXAMPLES = 2048
TYPICAL_TOKEN_BYTES = 4

_PLACE = ("sequence_id", "offset")

# The encoded-word cache is reset once it exceeds this many entries (about 30 MB).
REMEMBERED_WORDS = 1 << 18
ENCODED_AT_ONCE = 32
JOINED_WORDS = 256

# Latin-1 letters, which are unaffected by normalisation and lowercased consistently across libraries.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE = f" It's  One\ttext,\r\nof 12 words\x0b.\x0c{_LETTERS} " + "".join(
    f"End{mark} " for mark in string.punctuation
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments (examples) and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be positive")


DOCUMENT_LIMITS = SequenceLimits(tokens=2048, segments=64, loss_tokens=2048)
CONVERSATION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)


def dot_product_packing(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one item per column of ``demands`` and return each item's bin and offset along the first dimension.

    Each dimension is normalised by bin capacity and weighted by its total demand. Ties go to the first item.
    """
    normalised = demands / capacity[:, None]
    weighted = normalised * (normalised.sum(axis=1) / capacity)[:, None]
    bins, offsets = np.full((2, demands.shape[1]), -1)
    bin_id = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = capacity.copy()
        while len(candidates):
            best = candidates[(remaining @ weighted.take(candidates, axis=1)).argmax()]
            bins[best], offsets[best] = bin_id, capacity[0] - remaining[0]
            remaining -= demands[:, best]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        bin_id += 1
    return bins, offsets


def pack(
    examples: DataFrame,
    keys: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    expected: int | None = None,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and a token ``offset``, laying examples out contiguously from 0.

    Examples need ``length`` and ``loss_tokens`` columns (null is treated as 0) and are uniquely identified by ``keys``,
    which also break ties. Each row is returned once with all its columns, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. An example that exceeds the limits raises an error. Empty input gives empty output.

    ``expected`` is the estimated example count, used to size the pools. If omitted, the examples are materialized
    and counted.
    """
    error_message = f"An example exceeds {limits}; cut it into pieces first"
    examples = examples.drop(*_PLACE)
    if expected is None:
        examples = materialize(examples)
        is_too_large = (col("length") > limits.tokens) | (
            col("loss_tokens") > limits.loss_tokens
        )
        expected, n_too_large = examples.agg(count("*"), count_if(is_too_large)).first()
        if n_too_large:
            raise ValueError(error_message)
    n_pools = max(1, math.ceil(expected / POOL_EXAMPLES))
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            pool, [(pc.field("example", name), "ascending") for name in keys]
        ).to_numpy()
        lengths = pool["length"].to_numpy()[order]
        loss_tokens = pool["loss_tokens"].to_numpy()[order]
        demands = np.stack([lengths, np.ones_like(lengths), loss_tokens])
        if (demands > capacity[:, None]).any():
            raise ValueError(error_message)
        bins, offsets = np.empty((2, len(order)), np.int64)
        bins[order], offsets[order] = dot_product_packing(demands, capacity)
        return pa.table(
            {
                "example": pool["example"],
                "sequence_id": bins * n_pools + key[0].as_py(),
                "offset": offsets,
            }
        )

    pooled = examples.select(
        pmod(xxhash64(*keys), lit(n_pools)).alias("pool"),
        coalesce("length", lit(0)).alias("length"),
        coalesce("loss_tokens", lit(0)).alias("loss_tokens"),
        struct("*").alias("example"),
    )
    schema = (
        StructType()
        .add("example", examples.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("example.*", *_PLACE)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = DOCUMENT_LIMITS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Run :func:`chunk_documents` and then :func:`pack`, shuffling the chunks once without materializing them."""
    n_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    estimated_chunks = n_docs + (total_bytes or 0) // (
        TYPICAL_TOKEN_BYTES * limits.tokens
    )
    chunks = chunk_documents(
        docs, tokenizer_path, min(limits.tokens, limits.loss_tokens), end_id, with_ids
    )
    return pack(chunks, ["doc_id", "start"], limits, estimated_chunks)


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed examples into one row per sequence, padded to the token limit.

    ``segment_lengths`` gives the attention boundaries. ``loss_mask`` marks the tokens that contribute to the loss:
    those marked by the examples' own ``loss_mask`` if present, otherwise all non-padding tokens.
    """
    mask = (
        col("loss_mask")
        if "loss_mask" in packed.columns
        else array_repeat(lit(True), size("ids"))
    )
    segments = sort_array(
        collect_list(struct("offset", "length", "ids", mask.alias("mask")))
    )
    sequences = packed.groupBy("sequence_id").agg(
        segments.alias("segments"), F.sum("length").alias("used")
    )
    pad_length = (limits.tokens - col("used")).cast("int")
    return sequences.select(
        "sequence_id",
        concat(flatten("segments.ids"), array_repeat(lit(pad_id), pad_length)).alias(
            "ids"
        ),
        concat(flatten("segments.mask"), array_repeat(lit(False), pad_length)).alias(
            "loss_mask"
        ),
        col("segments.length").alias("segment_lengths"),
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


class CachingEncoder:
    """Tokenizer wrapper that caches per-word encodings when doing so produces identical output.

    Caching is safe if the tokenizer ignores whitespace and case, and splits trailing punctuation from words.
    This is checked with a probe string; tokenizers that fail the check fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ],
            np.int32,
        )
        self._known: dict[str, bytes] = {"": b""}
        probe = split_words(pa.array([_PROBE]))
        word_encodings = self._encode_words(probe.distinct).take(probe.codes)
        self._is_by_word = [b"".join(word_encodings.to_pylist())] == self._encode(
            [_PROBE]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` after each text, and the text boundary offsets."""
        if self._is_by_word:
            words = split_words(texts)
            encoded = self._encode_words(words.distinct).take(words.codes)
            bounds = words.bounds
        else:
            encoded = pa.array(self._encode(texts.to_pylist()), pa.large_binary())
            bounds = np.arange(len(texts) + 1)
        _, offsets, data = encoded.buffers()
        bounds = np.frombuffer(offsets, np.int64)[bounds] // 4
        ids = np.frombuffer(data, np.int32, bounds[-1])
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode(self, texts: Iterable[str]) -> list[bytes]:
        """Return each text's token ids, serialized as four bytes per id."""
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, ENCODED_AT_ONCE)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic stems and trailing punctuation separately, so word variants share cache entries."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_splittable = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        stem_ids = self._recall(
            pc.if_else(is_splittable, pc.utf8_lower(stems), ""), self._encode_stems
        )
        remainder_ids = self._recall(
            pc.if_else(is_splittable, suffixes, words), self._encode
        )
        return pc.binary_join_element_wise(
            stem_ids, remainder_ids, pa.scalar(b"", pa.large_binary())
        )

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        """Encode stems as joined text and split at end-of-word tokens, to amortize the tokenizer's call overhead."""
        data = b"".join(
            self._encode(" ".join(batch) for batch in batched(stems, JOINED_WORDS))
        )
        end_offsets = (
            4 * np.flatnonzero(np.isin(np.frombuffer(data, np.int32), self._word_ends))
            + 4
        )
        if len(end_offsets) != len(stems):
            return self._encode(stems)
        return [data[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]

    def _recall(
        self, parts: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {"": b""}
        dict_array = parts.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [part for part in distinct if part not in self._known]
        self._known.update(zip(cache_misses, encode(cache_misses), strict=True))
        return pa.array(list(map(self._known.get, distinct)), pa.large_binary()).take(
            dict_array.indices
        )


def _make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable:
    """Return an executor-side function that splits batches and yields each with its token ids and text boundaries."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        encoder = None
        for batch in split_batches(batches):
            if encoder is None:
                encoder = CachingEncoder(tokenizer_broadcast.value)
                # Parsing a tokenizer uses three times as much memory as the tokenizer retains.
                release_unused_memory()
            yield batch, *encoder.encode(batch["text"], end_id)
        del encoder
        release_unused_memory()

    return encode_batches


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and split it into chunks of at most ``max_tokens``.

    Each chunk has a ``doc_id``, the document's token count (``doc_tokens``), a ``start`` offset, a ``length``,
    ``loss_tokens`` (equal to the length), the CRC-32 of its ids as little-endian 32-bit integers, and the ``ids`` if
    ``with_ids`` is set. A null or empty text produces only ``end_id``. Input rows are handled as in
    :func:`~wardlens.llm.corpus.get_document_texts`. The tokenizer file is only needed on the driver.
    """
    encode_batches = _make_batch_encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, bounds in encode_batches(batches):
            doc_tokens = np.diff(bounds)
            chunk_counts = -(-doc_tokens // max_tokens)
            starts = ranges(np.zeros_like(chunk_counts), chunk_counts, max_tokens)
            lengths = np.minimum(
                np.repeat(doc_tokens, chunk_counts) - starts, max_tokens
            )
            offsets = lengths_to_offsets(lengths)
            chunks = {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                "doc_tokens": np.repeat(doc_tokens, chunk_counts),
                "start": starts,
                "length": lengths,
                "loss_tokens": lengths,
                "ids_crc32": [
                    zlib.crc32(chunk.astype("<u4"))
                    for chunk in np.split(ids, offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                chunks
                | ({"ids": pa.ListArray.from_arrays(offsets, ids)} if with_ids else {})
            )

    schema = "doc_id long, doc_tokens long, start long, length long, loss_tokens long, ids_crc32 long"
    return get_document_texts(docs).mapInArrow(
        chunk_partition, schema + (", ids array<int>" if with_ids else "")
    )


def chunk_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    loss_role: str = "assistant",
) -> DataFrame:
    """Tokenize each turn, append ``end_id``, and split each conversation into chunks of at most ``max_tokens``.

    Each chunk has a ``conv_id``, a ``start`` offset, a ``length``, ``ids``, a ``loss_mask`` that is true for tokens
    from ``loss_role`` turns, and the count of those tokens (``loss_tokens``). Rows are deduplicated after
    tokenization, and rows with a null ``conv_id`` are dropped. Turns are ordered by ``turn`` (nulls first), then by
    role and a hash of the ids. Null text is treated as empty.
    """
    encode_batches = _make_batch_encoder(turns.sparkSession, tokenizer_path, end_id)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, bounds in encode_batches(batches):
            yield batch.drop_columns("text").append_column(
                "ids", pa.ListArray.from_arrays(bounds, ids)
            )

    valid_turns = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        "role",
        text_or_empty().alias("text"),
    )
    encoded = valid_turns.mapInArrow(
        encode_partition, "conv_id long, turn long, role string, ids array<int>"
    ).distinct()
    order_by = ["turn", "role", "digest"]
    with_lengths = encoded.withColumns({"n": size("ids"), "digest": xxhash64("ids")})
    with_offsets = running_totals(
        with_lengths, ["conv_id"], order_by, ["n"]
    ).withColumn("first", col("running_n") - col("n"))
    turn_start = col("first")
    chunk_start = col("start")
    chunk_starts = explode(
        sequence(
            turn_start - turn_start % max_tokens, col("running_n") - 1, lit(max_tokens)
        )
    )
    slice_start = greatest(chunk_start, turn_start)
    sliced_ids = F.slice(
        "ids",
        (slice_start - turn_start + 1).cast("int"),
        (chunk_start + max_tokens - slice_start).cast("int"),
    )
    turn_slices = with_offsets.withColumn("start", chunk_starts).withColumn(
        "ids", sliced_ids
    )
    mask = array_repeat(col("role").eqNullSafe(loss_role), size("ids")).alias("mask")
    sorted_slices = sort_array(collect_list(struct("first", "ids", mask))).alias(
        "parts"
    )
    return (
        turn_slices.groupBy("conv_id", "start")
        .agg(sorted_slices, F.sum(size("ids")).alias("length"))
        .withColumns({"ids": flatten("parts.ids"), "loss_mask": flatten("parts.mask")})
        .drop("parts")
        .withColumn("loss_tokens", size(array_remove("loss_mask", False)).cast("long"))
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's sequence id and offset.

    If ``out_dir`` is set, the padded sequences are written there.
    """
    docs = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    packed = pack_documents(
        docs, get_tokenizer_path(TOKENIZER, tokenizer_dir), with_ids=bool(out_dir)
    )
    if out_dir:
        packed = materialize(packed)
        assemble_sequences(packed, DOCUMENT_LIMITS).write.parquet(
            f"{out_dir}/sequences.parquet"
        )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack conversations into padded sequences with at most 16 segments and 1,536 assistant (loss) tokens each.

    If ``out_dir`` is set, the sequences are written there.
    """
    turns = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), "conv_id"
    )
    tokenizer_path = get_tokenizer_path(TOKENIZER, tokenizer_dir)
    chunks = chunk_conversations(
        turns, tokenizer_path, CONVERSATION_LIMITS.loss_tokens, END_ID
    )
    sequences = assemble_sequences(
        pack(chunks, ["conv_id", "start"], CONVERSATION_LIMITS), CONVERSATION_LIMITS
    )
    if out_dir:
        sequences.write.parquet(f"{out_dir}/conversation_sequences.parquet")
        sequences = spark.read.parquet(f"{out_dir}/conversation_sequences.parquet")
    return sequences
