"""Per-document word shingle sets, ordered by document frequency across the corpus.

Documents are hash-partitioned into blocks. A block sends each of its distinct shingles once, as five bytes, to the
bucket that aggregates its count, and gets one byte back. So even a shingle that occurs in a third of the corpus costs
only one entry per block, and shingles are never joined with their documents.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelwise.llm.frames import sanitize_text
from reelwise.llm.words import (
    ASCII_LOWER,
    WordBatch,
    to_binary_column,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64,
    rolling_hashes,
)
from reelwise.operators.tiles import group_balanced
from reelwise.runtime import get_shuffle_parallelism

ROW_BYTES = 200
MAX_BLOCKS_PER_TASK = 32
# Blocks grow beyond their target size if each (block, bucket) report would otherwise cover fewer bytes of text than this.
MIN_BYTES_PER_REPORT = 64
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_rows": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "shared": pa.list_(pa.int64()),
    }
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, with A-Z lowercased.

    A text shorter than `width` has one shingle of all its words, and a text without words has none.
    """
    words = WordBatch(texts)
    word_ids, vocabulary = words.encode(ASCII_LOWER)
    vocab_bytes = vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]
    shingle_hashes = splitmix64(rolling_hashes(word_hashes, width))
    return [
        (
            _deduplicate_hashes(shingle_hashes[start : start + count - width + 1])
            if count >= width
            else splitmix64(rolling_hashes(word_hashes[start : start + count], count))
        )
        for start, count in zip(words.offsets.tolist(), words.counts.tolist())
    ]


def build_shingle_profiles(
    docs: DataFrame, width: int, min_shared_percent: int, block_bytes: int
) -> DataFrame:
    """Return one `PROFILE_SCHEMA` row per non-null doc_id, whose shingle set is the union over its `n_rows` rows.

    Identical sets have the same fingerprint. `shared` lists the shingles that may also occur in another document,
    rarest first, in a globally consistent order. It is null if they make up less than `min_shared_percent` of
    the set, and for all but one of the identical sets within a block.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    total_bytes = rows.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = min(
        math.ceil(total_bytes / block_bytes),
        math.isqrt(2 * total_bytes // MIN_BYTES_PER_REPORT),
    )
    n_blocks = max(n_blocks, 2 * spark.sparkContext.defaultParallelism)
    n_buckets = n_blocks // 2
    n_tasks = max(get_shuffle_parallelism(spark), n_blocks // MAX_BLOCKS_PER_TASK)
    make_block = partial(_Block, width=width, n_buckets=n_buckets)

    def count_shingles(block: pa.Table) -> pa.Table:
        return make_block(block).report()

    def build_profiles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return make_block(block).profiles(frequencies, min_shared_percent)

    def group_by_key(df: DataFrame, key_col: str) -> GroupedData:
        return group_balanced(df, [key_col], F.col(key_col), n_tasks)

    blocks = group_by_key(
        rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))), "block"
    )
    reports = blocks.applyInArrow(
        count_shingles, "block long, bucket long, codes binary, counts binary"
    )
    frequencies = group_by_key(reports, "bucket").applyInArrow(
        _aggregate_document_frequencies, "block long, bucket long, commonness binary"
    )
    return blocks.cogroup(group_by_key(frequencies, "block")).applyInArrow(
        build_profiles, from_arrow_schema(PROFILE_SCHEMA)
    )


class _Block:
    """The shingle sets of one block of documents. A shingle's slot is its bucket plus 32 more bits of its hash.

    Slot collisions overestimate a shingle's frequency, but equally for every block, so no matches are lost.
    """

    def __init__(self, rows: pa.Table, width: int, n_buckets: int):
        self.number = rows["block"][0].as_py()
        self.doc_ids, first_rows, self.n_rows = np.unique(
            np.sort(rows["doc_id"]), return_index=True, return_counts=True
        )
        row_sets = compute_shingle_sets(
            rows.sort_by("doc_id")["text"].combine_chunks(), width
        )
        self.sets = [
            (
                row_sets[row]
                if n == 1
                else _deduplicate_hashes(np.concatenate(row_sets[row : row + n]))
            )
            for row, n in zip(first_rows, self.n_rows)
        ]
        self.fingerprints = list(map(xxh3_128_digest, self.sets))
        self.unlike = list(
            {
                fingerprint: doc for doc, fingerprint in enumerate(self.fingerprints)
            }.values()
        )
        self.hashes = np.concatenate([self.sets[doc] for doc in self.unlike])
        self.slots = (self.hashes >> 32) % n_buckets << 32 | self.hashes & 0xFFFFFFFF

    def report(self) -> pa.Table:
        slots, counts = np.unique(self.slots, return_counts=True)
        bucket_ids = (slots >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        offsets = np.append(starts, len(slots))
        return pa.table(
            {
                "block": np.full(len(starts), self.number),
                "bucket": bucket_ids[starts],
                "codes": to_binary_column(slots.astype(np.uint32), 4 * offsets).cast(
                    pa.binary()
                ),
                "counts": to_binary_column(
                    counts.clip(max=255).astype(np.uint8), offsets
                ).cast(pa.binary()),
            }
        )

    def profiles(self, frequencies: pa.Table, min_shared_percent: int) -> pa.Table:
        slot_log_freqs, _ = flatten_bytes(
            frequencies.sort_by("bucket")["commonness"].combine_chunks()
        )
        log_freqs = slot_log_freqs[np.unique(self.slots, return_inverse=True)[1]]
        sizes = np.array(list(map(len, self.sets)))
        shared = [None] * len(sizes)
        for doc, set_log_freqs in zip(
            self.unlike,
            np.split(log_freqs, lengths_to_offsets(sizes[self.unlike])[1:-1]),
        ):
            n_shared = np.count_nonzero(set_log_freqs)
            if n_shared and 100 * n_shared >= min_shared_percent * len(set_log_freqs):
                shared[doc] = self.sets[doc][
                    set_log_freqs.argsort(kind="stable")[-n_shared:]
                ].view(np.int64)
        return pa.table(
            [self.doc_ids, self.n_rows, sizes, self.fingerprints, shared],
            schema=PROFILE_SCHEMA,
        )


def _aggregate_document_frequencies(reports: pa.Table) -> pa.Table:
    """Return the log-scaled document frequency of every reported code, where 0 means a single document."""
    (codes, _), (counts, offsets) = (
        flatten_bytes(reports[name].combine_chunks()) for name in ("codes", "counts")
    )
    code_indices = pc.dictionary_encode(codes.view(np.uint32)).indices.to_numpy()
    log_freqs = np.ceil(4 * np.log2(np.bincount(code_indices, counts))).astype(
        np.uint8
    )[code_indices]
    packed_log_freqs = to_binary_column(log_freqs, offsets).cast(pa.binary())
    return reports.select(["block", "bucket"]).append_column(
        "commonness", packed_log_freqs
    )


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    duplicate_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    return (
        np.delete(sorted_hashes, duplicate_indices)
        if len(duplicate_indices)
        else sorted_hashes
    )
