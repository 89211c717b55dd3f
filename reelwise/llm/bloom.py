"""Duplicate key detection with a pair of blocked Bloom filters.

Each key sets a few bits in one 64-bit word. `once` holds the bits set by at least one row, and `twice` those
set by at least two rows. Filter pairs can therefore be merged in any order, with no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.hashing import hash_fraction
from reelwise.llm.words import splitmix64

BITS_PER_ROW = 12
MIN_BITS_PER_ROW = 3
BITS_PER_KEY = 4
SEGMENT_WORDS = 2**13
ROWS_PER_BUILDER = 4_000_000


def find_duplicate_candidates(
    rows: DataFrame, key: Column, max_filter_bytes: int
) -> DataFrame:
    """Return all rows of a materialized table that have a duplicate key, with a false positive rate under 1%.

    The filters grow with the table up to `max_filter_bytes` each, which bounds the data built, collected and
    broadcast. Beyond that size the false positive rate rises. To avoid saturation, the filters then cover only
    the fraction of keys they have capacity for, and all other rows are candidates. No duplicate is ever missed.
    """
    n_rows = rows.count()
    n_words = max(1, min(math.ceil(n_rows * BITS_PER_ROW / 64), max_filter_bytes // 8))
    n_covered = min(n_rows, 64 * n_words // MIN_BITS_PER_ROW)
    is_covered = hash_fraction(key, purpose="bloom filter") * n_rows < n_covered
    hashes = rows.filter(is_covered).select(F.xxhash64(key).alias("hash"))
    n_partitions = n_covered // ROWS_PER_BUILDER + 2
    # Coalesce only if the table fits the filters: a few tasks cannot scan an arbitrarily large table.
    hashes = (
        hashes.coalesce(n_partitions)
        if n_covered == n_rows
        else hashes.repartition(n_partitions)
    )
    partial_filters = hashes.mapInArrow(
        partial(_build_filters, n_words=n_words),
        "start long, once binary, twice binary",
    )
    twice = np.zeros(n_words, np.uint64)
    for start, segment in (
        partial_filters.groupBy("start")
        .applyInArrow(_merge_filters, "start long, twice binary")
        .collect()
    ):
        twice[start : start + SEGMENT_WORDS] = np.frombuffer(segment, np.uint64)
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(twice)

    @F.arrow_udf("boolean")
    def might_be_duplicate(key_hashes: pa.Array) -> pa.Array:
        word_indices, masks = _get_bit_positions(key_hashes, n_words)
        return pa.array(broadcast_filter.value[word_indices] & masks == masks)

    return rows.filter(~is_covered | might_be_duplicate(F.xxhash64(key)))


def _get_bit_positions(hashes: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in the filter and its bit mask within that word."""
    hashes = hashes.to_numpy().view(np.uint64)
    bits = (
        splitmix64(hashes)[:, None] >> 6 * np.arange(BITS_PER_KEY, dtype=np.uint64) & 63
    )
    return (hashes % n_words).astype(np.int64), np.bitwise_or.reduce(
        np.uint64(1) << bits, axis=1
    )


def _build_filters(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    once = np.zeros(n_words, np.uint64)
    twice = np.zeros(n_words, np.uint64)
    for batch in batches:
        hash_counts = batch["hash"].value_counts()
        word_indices, masks = _get_bit_positions(hash_counts.field("values"), n_words)
        is_duplicate = hash_counts.field("counts").to_numpy() > 1
        np.bitwise_or.at(twice, word_indices[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(twice, word_indices, once[word_indices] & masks)
        np.bitwise_or.at(once, word_indices, masks)
    for start in range(0, n_words, SEGMENT_WORDS):
        segment = slice(start, start + SEGMENT_WORDS)
        filters = {
            "once": [once[segment].tobytes()],
            "twice": [twice[segment].tobytes()],
        }
        yield pa.record_batch({"start": [start], **filters})


def _merge_filters(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    once = twice = np.uint64(0)
    for batch in batches:
        for row in batch.to_pylist():
            partial_once = np.frombuffer(row["once"], np.uint64)
            twice = twice | np.frombuffer(row["twice"], np.uint64) | once & partial_once
            once = once | partial_once
    yield pa.record_batch({"start": [key[0].as_py()], "twice": [twice.tobytes()]})
