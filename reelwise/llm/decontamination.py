"""Benchmark contamination detection, to keep evaluation data out of a training corpus.

The benchmark's word n-grams are compiled into Wu-Manber tables and broadcast, so documents are searched map-side.
A benchmark too large for one index is split into shards of bounded size, with one pass over the corpus per shard.
Only match results are shuffled, never document texts.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import (
    sanitize_text,
    apply_batched_udf,
    store,
    make_struct_array,
)
from reelwise.llm.words import (
    ASCII_LOWER,
    WordBatch,
    to_binary_column,
    expand_ranges,
    flatten_bytes,
)
from reelwise.llm.wu_manber import WuManber
from reelwise.operators.relational import union_all
from reelwise.runtime import broadcast_value

SHARD_BYTES = 2**23
ITEM_BYTES = 32
# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in ASCII_LOWER
)
CONTAMINATION_SCHEMA = """n_words long, item_ids array<string>,
    spans array<struct<first_word: long, end_word: long, start: long, end: long>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the matched `item_ids` (sorted as strings) and `spans` for each row of `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is `ngram_size`
    consecutive words of a `benchmark` row (item_id, text), or all the words of a shorter row. A word is a hit if it
    lies inside any n-gram match. Spans are the maximal runs of hits, in order, given as word indices
    (first_word, end_word) and as code point offsets (start, end), with exclusive ends.

    A null text counts as having no words in either input. Texts are never truncated. An n-gram shared by several items
    matches all of them. Rows with the same item_id form one item; an item with a null id produces hits but is left out
    of `item_ids`. Duplicate documents and those with a null id are reported like any other. Other columns are ignored.
    An empty benchmark produces no hits, and empty `docs` no rows. Each pass searches for about `shard_bytes` of items.
    """
    if ngram_size < 1:
        raise ValueError("A window needs a word.")
    items = store(
        benchmark.select(
            F.col("item_id").cast("string"), sanitize_text("text").alias("text")
        ).distinct()
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + ITEM_BYTES)).first()[0] or 1)
        / shard_bytes
    )
    row_key = F.unhex(
        F.sha2(F.concat_ws(":", F.xxhash64("doc_id"), sanitize_text("text")), 256)
    ).alias("key")

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        index = broadcast_value(
            docs.sparkSession, _ItemIndex(shard_items.toArrow(), ngram_size)
        )
        matches = apply_batched_udf(
            lambda texts: index.value.search(texts),
            CONTAMINATION_SCHEMA,
            sanitize_text("text"),
        )
        return docs.select("doc_id", row_key, matches.alias("found")).select(
            "doc_id", "key", "found.*"
        )

    results_df = search_shard(0)
    if n_shards > 1:
        shard_hits = (
            search_shard(shard).filter("size(spans) > 0").dropDuplicates(["key"])
            for shard in range(1, n_shards)
        )
        results_df = _merge_shard_hits(
            results_df, union_all(list(map(store, shard_hits)))
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return results_df.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def _merge_shard_hits(results_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge each row's item ids and spans with those of the other shards, each of which has at most one row per key."""
    array_cols = ["item_ids", "spans"]
    hits_by_key = hits_df.groupBy("key").agg(
        *(F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_cols)
    )
    combined_df = results_df.join(hits_by_key, "key", "left").withColumns(
        {
            name: F.sort_array(
                F.array_distinct(F.concat(name, F.coalesce(f"more_{name}", F.array())))
            )
            for name in array_cols
        }
    )
    span_ends = F.transform(
        "spans",
        lambda span: F.struct(span["end_word"].alias("word"), span["end"].alias("end")),
    )

    def is_gap_before(i: Column) -> Column:
        """Check whether start `i` lies past the previous end. With starts and ends sorted separately, that is a gap."""
        return F.coalesce(
            F.get("spans", i)["first_word"] > F.get("closings", i - 1)["word"],
            F.lit(True),
        )

    merged_spans = F.zip_with(
        F.filter("spans", lambda _, i: is_gap_before(i)),
        F.filter("closings", lambda _, i: is_gap_before(i + 1)),
        lambda span, span_end: span.withField("end_word", span_end["word"]).withField(
            "end", span_end["end"]
        ),
    )
    return combined_df.withColumn("closings", F.sort_array(span_ends)).withColumn(
        "spans", merged_spans
    )


class _Windows(NamedTuple):
    """The distinct n-grams of one length. N-grams found in the same items share one posting list of item indices."""

    matcher: WuManber
    list_of: np.ndarray
    list_starts: np.ndarray
    listed_items: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, items: np.ndarray) -> "_Windows":
        encoded = to_binary_column(
            ngrams, np.arange(len(ngrams) + 1) * ngrams[0].nbytes
        ).dictionary_encode()
        patterns = (
            flatten_bytes(encoded.dictionary)[0]
            .view(ngrams.dtype)
            .reshape(-1, ngrams.shape[1])
        )
        pattern_ids, items = _distinct_pairs(
            encoded.indices.to_numpy()[items >= 0], items[items >= 0]
        )
        offsets = pattern_ids.searchsorted(np.arange(len(patterns) + 1))
        posting_lists = to_binary_column(
            items, offsets * items.itemsize
        ).dictionary_encode()
        postings, starts = flatten_bytes(posting_lists.dictionary)
        return cls(
            WuManber(patterns),
            posting_lists.indices.to_numpy(),
            starts // items.itemsize,
            postings.view(items.dtype),
        )

    def items_in(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Expand (text, pattern) matches into stacked arrays of text indices and item indices."""
        text_indices, list_ids = _distinct_pairs(
            text_indices, self.list_of[pattern_ids]
        )
        starts = self.list_starts[list_ids]
        lengths = self.list_starts[list_ids + 1] - self.list_starts[list_ids]
        return np.stack(
            [
                np.repeat(text_indices, lengths),
                self.listed_items[expand_ranges(starts, lengths)],
            ]
        )


class _ItemIndex:
    """N-gram index over benchmark items. Each length has its own tables, so a short item does not limit every shift."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self.item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        )
        words = _tokenize_normalised(items["text"].combine_chunks())
        word_ids, self.vocabulary = words.encode()
        lengths = words.counts.clip(max=ngram_size)
        self.by_length = []
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            n_ngrams = words.counts[rows] - length + 1
            ngrams = word_ids[
                expand_ranges(words.offsets[rows], n_ngrams)[:, None]
                + np.arange(length)
            ]
            self.by_length.append(
                _Windows.of(ngrams, item_indices[rows].repeat(n_ngrams))
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Search a batch of texts and return one `CONTAMINATION_SCHEMA` struct per text."""
        words = _tokenize_normalised(texts)
        word_ids = (
            pc.index_in(words.spellings(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(word_ids), bool)
        matches = [np.empty((2, 0), np.int64)]
        for ngrams in self.by_length:
            length, (starts, pattern_ids) = (
                ngrams.matcher.length,
                ngrams.matcher.search(word_ids),
            )
            in_same_text = words.text_of[starts] == words.text_of[starts + length - 1]
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            is_hit[starts[:, None] + np.arange(length)] = True
            matches.append(ngrams.items_in(words.text_of[starts], pattern_ids))

        text_indices, item_indices = _distinct_pairs(*np.hstack(matches))
        item_ids = pa.ListArray.from_arrays(
            text_indices.searchsorted(np.arange(len(texts) + 1)),
            self.item_ids.take(item_indices),
        )
        return make_struct_array(
            n_words=words.counts,
            item_ids=item_ids,
            spans=_build_hit_spans(words, np.flatnonzero(is_hit)),
        )


def _tokenize_normalised(texts: pa.Array) -> WordBatch:
    data, offsets = flatten_bytes(texts)
    return WordBatch(
        to_binary_column(data.tobytes().translate(NORMALISATION_TABLE), offsets)
    )


def _build_hit_spans(words: WordBatch, hits: np.ndarray) -> pa.ListArray:
    is_span_start = np.diff(hits + words.text_of[hits], prepend=-2) > 1
    first_words = hits[is_span_start]
    last_words = hits[np.roll(is_span_start, -1)]
    text_indices = words.text_of[first_words]
    spans = make_struct_array(
        first_word=first_words - words.offsets[text_indices],
        end_word=last_words + 1 - words.offsets[text_indices],
        start=words.code_point_offsets(words.starts[first_words], text_indices),
        end=words.code_point_offsets(words.ends[last_words], text_indices),
    )
    return pa.ListArray.from_arrays(first_words.searchsorted(words.offsets), spans)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the (left, right) pairs of two arrays of 32-bit integers."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 2**32)
