"""Token alignment between two vocabularies over a corpus, for cross-tokenizer distillation.

1. Deduplicate documents by full text. Duplicates are counted map-side, so each task shuffles a text only once.
2. Tokenize and align each distinct text once, and materialize its distinct token id pairs.
3. Count pairs, weighted by each text's number of occurrences, with partial aggregation inside each task.
4. Compute each text's link metrics from those counts, and join the metrics back to the documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import (
    slice_by_bytes,
    sanitize_text,
    join_lookup,
    store,
    make_struct_array,
)
from reelwise.llm.token_groups import Aligner, unpack_links
from reelwise.llm.words import sum_runs
from reelwise.runtime import broadcast_value

MAX_BROADCAST_PAIRS = 2_000_000
COUNTING_BYTES = 2**23
LINK_COLUMNS = ["pairs", "times", "large_times"]
PARTIAL_MEASURES = "key binary, n_best long, count_sum long, unlisted array<struct<pair: long, times: long>>"


@dataclass(frozen=True)
class CorpusAlignment:
    """Per-document metrics in `documents`, and linked token `pairs` as rows (a_id, b_id, n_documents, is_best)."""

    documents: DataFrame
    pairs: DataFrame


def align_corpus(
    docs: DataFrame,
    aligner: Aligner,
    keep_of_groups: Callable[[Column], Column] = lambda groups: groups,
) -> CorpusAlignment:
    """Align every row (doc_id, text), and compute the document frequency of each linked pair of token ids.

    A pair is best if it has the highest document frequency for its A id, ties included. Each output document has
    doc_id, the counts from `Aligner.align`, `n_best` (its number of links with a best pair), `count_sum` (the sum of
    its links' document frequencies) and `groups`. `groups` is several times the size of the text; pass
    `keep_of_groups` to reduce it.

    Null or empty texts, and texts that a tokenizer alters, get zero counts and empty `groups`. Texts are never
    truncated. Every row counts as a document, including duplicates and rows with a null id. Other columns are
    ignored. Empty input produces no documents and no pairs.
    """
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text"))
    text_hash = F.unhex(F.sha2("text", 256)).alias("key")
    distinct_df = texts_df.groupBy("text").agg(F.count("*").alias("weight"))
    aligned_df = distinct_df.select(
        text_hash, "weight", aligner.align("text").alias("found")
    ).select("key", "weight", "found.*")
    aligned_df = store(aligned_df.withColumn("groups", keep_of_groups(F.col("groups"))))

    pairs = _count_pairs(aligned_df, aligner)
    metric_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    metrics_df = aligned_df.join(
        _compute_link_metrics(aligned_df, pairs, aligner.code_type), "key"
    )
    lookup_df = metrics_df.withColumn("value", F.struct(*metric_cols))
    documents = join_lookup(
        texts_df.select("doc_id", text_hash),
        "found",
        F.col("key"),
        lookup_df,
        spread_by=F.col("doc_id"),
    )
    return CorpusAlignment(documents.select("doc_id", "found.*"), pairs.drop("pair"))


def _count_pairs(aligned_df: DataFrame, aligner: Aligner) -> DataFrame:
    """Materialize the pair counts, with the encoded pair in `pair`. Rows per A id are bounded by B's vocabulary size."""
    sum_weights = partial(_sum_pair_weights, code_type=aligner.code_type)
    partial_sums = aligned_df.select("weight", *LINK_COLUMNS).mapInArrow(
        sum_weights, "pair long, n long"
    )
    counts = partial_sums.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    id_cols = F.expr(f"pair DIV {aligner.n_b_ids}").alias("a_id"), (
        F.col("pair") % aligner.n_b_ids
    ).alias("b_id")
    is_best = F.expr("n_documents = max(n_documents) OVER (PARTITION BY a_id)")
    return store(
        counts.select("pair", *id_cols, "n_documents").withColumn("is_best", is_best)
    )


def _compute_link_metrics(
    aligned_df: DataFrame, pairs: DataFrame, code_type: np.dtype
) -> DataFrame:
    """Return key, n_best and count_sum for each distinct text.

    Up to `MAX_BROADCAST_PAIRS` pairs are broadcast in full. Above that, only pairs with more than
    1 / `MAX_BROADCAST_PAIRS` of the total count are broadcast, which keeps the broadcast within the same limit.
    The remaining pairs are rare, so joining their links hits no hot keys.
    """
    n_pairs, total_count = pairs.agg(F.count("*"), F.sum("n_documents")).first()
    fits_broadcast = n_pairs <= MAX_BROADCAST_PAIRS
    hot_pairs = (
        pairs
        if fits_broadcast
        else pairs.filter(F.col("n_documents") > total_count / MAX_BROADCAST_PAIRS)
    )
    lookup_table = (
        hot_pairs.select("pair", "n_documents", "is_best").toArrow().sort_by("pair")
    )
    # Append a zero-count sentinel entry for pairs that are missing from the broadcast table.
    columns = [np.append(column.to_numpy(), 0) for column in lookup_table.columns]
    sum_counts = partial(
        _sum_broadcast_pair_counts,
        listed=broadcast_value(pairs.sparkSession, columns),
        code_type=code_type,
    )
    metrics_df = aligned_df.select("key", *LINK_COLUMNS).mapInArrow(
        sum_counts, PARTIAL_MEASURES
    )
    if fits_broadcast:
        return metrics_df.drop("unlisted")

    metrics_df = store(metrics_df)
    link_count = F.col("times")
    rare_df = metrics_df.select("key", F.inline("unlisted")).join(pairs, "pair")
    rare_df = rare_df.select(
        "key",
        link_count * F.col("is_best").cast("long"),
        link_count * F.col("n_documents"),
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("n_best", "count_sum"))
    return metrics_df.drop("unlisted").union(rare_df).groupBy("key").agg(*agg_exprs)


def _split_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["pairs"], COUNTING_BYTES)
    )


def _sum_pair_weights(
    batches: Iterator[pa.RecordBatch], code_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in _split_link_batches(batches):
        codes, _, offsets = unpack_links(batch, code_type)
        encoded = pc.dictionary_encode(codes)
        sums = np.bincount(
            encoded.indices.to_numpy(),
            np.repeat(batch["weight"].to_numpy(), np.diff(offsets)),
        )
        yield pa.record_batch(
            {"pair": encoded.dictionary.cast(pa.int64()), "n": sums.astype(np.int64)}
        )


def _sum_broadcast_pair_counts(
    batches: Iterator[pa.RecordBatch], listed: Broadcast, code_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    lookup_codes, n_documents, is_best = listed.value
    for batch in _split_link_batches(batches):
        codes, link_counts, offsets = unpack_links(batch, code_type)
        encoded = pc.dictionary_encode(codes)
        distinct_codes = encoded.dictionary.to_numpy().astype(np.int64)
        indices = lookup_codes[:-1].searchsorted(distinct_codes)
        indices = np.where(
            lookup_codes[indices] == distinct_codes, indices, len(lookup_codes) - 1
        )[encoded.indices.to_numpy()]
        misses = np.flatnonzero(indices == len(lookup_codes) - 1)
        unmatched_links = make_struct_array(
            pair=codes[misses].astype(np.int64), times=link_counts[misses]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_best": sum_runs(link_counts * is_best[indices], offsets),
                "count_sum": sum_runs(link_counts * n_documents[indices], offsets),
                "unlisted": pa.ListArray.from_arrays(
                    misses.searchsorted(offsets), unmatched_links
                ),
            }
        )
