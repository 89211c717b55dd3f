"""Detect and collapse periodic runs of words, the repetition loops common in generated and badly scraped text.

The search uses internal pattern matching (Kociumaka et al. 2015). A run with period q that repeats three times
contains a dyadic block of b words, with b <= q < 2b, and a copy of that block q words later. For each block, a
wavelet tree over the suffix array is queried for occurrences in the following window of start positions. Occurrences
this close together form an arithmetic progression, which yields at most four candidate periods regardless of its
length. Each candidate is verified by extending it in both directions. The result is exact and does not rely on hashing.

Texts are processed independently, in a single pass with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import sanitize_text, apply_batched_udf, make_struct_array
from reelwise.llm.suffix_index import SuffixArray, WaveletTree
from reelwise.llm.words import WordBatch, lengths_to_offsets

RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
BATCH_BYTES = 2**19


def detect_periodic_runs(
    text: Column | str, min_length: int = 24, min_exponent: int = 3
) -> Column:
    """Return a struct of `n_words`, all `runs` sorted by start and then period, and the `collapsed` text.

    Words are delimited by ASCII whitespace and indexed from 0. A run is a maximal periodic span of words, and
    `period` is its smallest period. It has at least `min_length` words and at least `min_exponent` periods;
    both thresholds are inclusive. Runs may overlap and nest. The collapsed text drops every word that falls
    after the first period of any run and joins the remaining words with single spaces.

    A null, empty or blank text has no words and no runs, and collapses to an empty string. Long texts are not
    truncated, and memory use is O(n_words * log(longest repeat)). This is a column expression, so duplicate
    rows, empty tables and other columns do not affect it.
    """
    if min_length < 1 or min_exponent < 3:
        raise ValueError(
            "A run needs a word, and must repeat its period at least three times."
        )
    analyse_batch = partial(
        _analyse_texts, min_length=min_length, min_exponent=min_exponent
    )
    return apply_batched_udf(
        analyse_batch, RUNS_SCHEMA, sanitize_text(text), BATCH_BYTES
    )


def summarise_runs(
    docs: DataFrame, min_length: int = 24, min_exponent: int = 3
) -> DataFrame:
    """Return each row's doc_id, n_runs, highest-exponent run, and SHA-256 hashes of all runs and the collapsed text.

    The run's start, length, period and exponent_milli (1000 * length / period, rounded down) are null if there are no
    runs. Ties are broken by smallest start and then period. Runs are hashed as lines of `start,length,period`.
    Duplicate rows and rows with a null id are included. Other columns are ignored. Empty input returns no rows.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    runs_df = docs.select(
        "doc_id", detect_periodic_runs("text", min_length, min_exponent).alias("found")
    )
    return runs_df.withColumn(
        "best", F.aggregate("found.runs", F.get("found.runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("found.runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Return a sequence's runs as a 3 x n array of starts, ends and periods, sorted by start and then period."""
    suffix_array = SuffixArray(symbols)
    # Even the shortest run contains a block of this level and its copy, so lower levels can be skipped.
    block_starts, copy_starts = _find_candidates(
        suffix_array, lowest_level=((min_length + 2) // 3).bit_length() - 1
    )
    starts = block_starts - suffix_array.common_before(block_starts, copy_starts)
    ends = copy_starts + suffix_array.common_after(block_starts, copy_starts)
    runs = np.stack([starts, ends, copy_starts - block_starts])
    runs = runs[:, ends - starts >= np.maximum(min_length, min_exponent * runs[2])]
    # Deduplicate, keeping the smallest period: many blocks find the same run, some with a multiple of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _analyse_texts(
    texts: pa.Array, min_length: int, min_exponent: int
) -> pa.StructArray:
    words = WordBatch(texts)
    word_ids, vocabulary = words.encode()
    # Give each text a disjoint symbol range so that runs cannot cross text boundaries.
    starts, ends, periods = find_runs(
        words.text_of * len(vocabulary) + word_ids, min_length, min_exponent
    )
    text_indices = words.text_of[starts]
    runs = make_struct_array(
        start=starts - words.offsets[text_indices], length=ends - starts, period=periods
    )

    repeat_start_counts, repeat_end_counts = (
        np.bincount(positions, minlength=len(word_ids) + 1)[:-1]
        for positions in (starts + periods, ends)
    )
    keep_mask = np.cumsum(repeat_start_counts - repeat_end_counts) == 0
    retained_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.offsets],
        vocabulary.take(word_ids[keep_mask]),
    )
    return make_struct_array(
        n_words=words.counts,
        runs=pa.ListArray.from_arrays(
            text_indices.searchsorted(np.arange(len(texts) + 1)), runs
        ),
        collapsed=pc.binary_join(retained_words, pa.scalar(" ", vocabulary.type)).cast(
            pa.string()
        ),
    )


def _find_candidates(
    suffix_array: SuffixArray, lowest_level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of blocks and of their candidate copies one period later."""
    n_symbols = len(suffix_array.order)
    repeated_suffixes = suffix_array.repeated(lowest_level)
    tree = WaveletTree(repeated_suffixes, n_symbols)
    queries = _build_block_queries(suffix_array, repeated_suffixes, lowest_level)
    first_match = tree.successor(queries[3:], queries[1])
    has_match = first_match < queries[2]
    (block_starts, window_starts, window_ends), suffix_ranges, first_match = (
        queries[:3, has_match],
        queries[3:, has_match],
        first_match[has_match],
    )
    second_match = tree.successor(suffix_ranges, first_match + 1)

    # Multiple matches in the window imply that the block itself is periodic. A run with a longer period must align
    # the block's periodic region with the progression's, either at their ends or at their starts.
    periodic_indices = np.flatnonzero(second_match < window_ends)
    block_pairs = (
        block_starts[periodic_indices],
        block_starts[periodic_indices]
        + second_match[periodic_indices]
        - first_match[periodic_indices],
    )
    window_pairs = (first_match[periodic_indices], second_match[periodic_indices])
    end_aligned = (
        first_match[periodic_indices]
        + suffix_array.common_after(*window_pairs)
        - suffix_array.common_after(*block_pairs)
    )
    start_aligned = (
        first_match[periodic_indices]
        - suffix_array.common_before(*window_pairs)
        + suffix_array.common_before(*block_pairs)
    )
    extra_candidates = np.concatenate(
        [second_match[periodic_indices], end_aligned, start_aligned]
    )
    periodic_indices = np.tile(periodic_indices, 3)
    is_in_window = (window_starts[periodic_indices] <= extra_candidates) & (
        extra_candidates < window_ends[periodic_indices]
    )
    return np.concatenate(
        [block_starts, block_starts[periodic_indices[is_in_window]]]
    ), np.concatenate([first_match, extra_candidates[is_in_window]])


def _build_block_queries(
    suffix_array: SuffixArray, repeated_suffixes: np.ndarray, lowest_level: int
) -> np.ndarray:
    """Return one column per query: a dyadic block's start, its search window bounds, and its range in `repeated_suffixes`.

    Blocks that occur only once in their text are skipped.
    """
    queries = [np.empty((5, 0), np.int64)]
    for level in range(lowest_level, len(suffix_array.ranks)):
        block_size, ranks = 2**level, suffix_array.ranks[level][repeated_suffixes]
        aligned_indices = np.flatnonzero(repeated_suffixes % block_size == 0)
        range_starts, range_ends = (
            ranks.searchsorted(ranks[aligned_indices], side)
            for side in ("left", "right")
        )
        block_starts = repeated_suffixes[aligned_indices]
        for start_offset, end_offset in (
            [(1, block_size), (block_size, 2 * block_size)]
            if level == lowest_level
            else [(block_size, 2 * block_size)]
        ):
            window_ends = (block_starts + end_offset).clip(max=len(suffix_array.order))
            queries.append(
                np.stack(
                    [
                        block_starts,
                        block_starts + start_offset,
                        window_ends,
                        range_starts,
                        range_ends,
                    ]
                )[:, range_ends - range_starts > 1]
            )
    return np.hstack(queries)
