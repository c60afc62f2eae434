"""Tests that splitting Arrow batches and packing records for a shuffle are lossless."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from wardlens.llm.corpus import split_batches, split_words
from wardlens.llm.parcels import RecordSchema, ShuffleRoute, make_hash_partitioner


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aé \n\x0b\x1c\u00a0", max_size=12), max_size=12),
    st.integers(1, 30),
)
def test_split_batches_preserves_all_words(texts, max_batch_bytes):
    actual = []
    for batch in split_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], max_batch_bytes
    ):
        words = split_words(batch["text"])
        actual += [
            words.distinct.take(words.codes[start:end]).to_pylist()
            for start, end in pairwise(words.bounds)
        ]
    assert actual == list(map(words_of, texts))


def test_strided_ids_are_partitioned_evenly_and_round_trip():
    schema = RecordSchema(doc_id=np.int64, score=np.float64)
    ids = 64 * np.arange(-4000, 4000)
    packed = ShuffleRoute(schema, make_hash_partitioner("doc_id", 8), 8).dispatch(
        {"doc_id": ids, "score": ids / 3}
    )
    partitions = [schema.unpack(packed.slice(row, 1)) for row in range(packed.num_rows)]
    assert all(
        900 < len(part["doc_id"]) < 1100 and (part["score"] == part["doc_id"] / 3).all()
        for part in partitions
    )
    assert sorted(schema.unpack(packed)["doc_id"]) == list(ids)
