"""Deduplicate lines across documents, such as headers, notices and copied paragraphs.

Each line is normalised and hashed to a 128-bit digest. Two Bloom filters select the candidate duplicates,
and only those are shuffled to get exact document counts and choose the document that keeps each line.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.bloom import find_duplicate_candidates
from reelwise.llm.frames import (
    slice_by_bytes,
    sanitize_text,
    join_lookup,
    apply_batched_udf,
    store,
    make_struct_array,
    unique_column_name,
)

MIN_LINE_LENGTH = 20
MAX_BROADCAST_DIGESTS = 500_000


def drop_repeated_lines(
    docs: DataFrame,
    output_col: str = "deduplicated",
    min_length: int = MIN_LINE_LENGTH,
    min_documents: int = 3,
    keeper: Literal["smallest", "largest"] = "smallest",
    max_filter_bytes: int = 2**27,
) -> DataFrame:
    """Add `output_col`, a struct of the deduplicated `text`, the original line count `n_lines`, and `n_dropped`.

    Text is split on line feeds. A line's key is the line with surrounding ASCII whitespace trimmed and A-Z
    lower-cased. If a key has at least `min_length` code points and occurs in at least `min_documents` documents, its
    lines are removed from every document except the one with the smallest or largest doc_id, as set by `keeper`.

    A null or empty text counts as one empty line, and a text with no lines to remove is unchanged. Rows with the same
    doc_id count as one document. Rows with a null doc_id are neither counted nor modified. An existing `output_col` is
    replaced and all other columns are preserved. Texts and lines are never truncated. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents.")
    digests = apply_batched_udf(
        partial(_hash_distinct_lines, min_length=min_length),
        "array<binary>",
        sanitize_text("text"),
    )
    doc_digests = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", digests.alias("digests")
    )
    lines = store(doc_digests.select("doc_id", F.explode("digests").alias("key")))

    candidates = store(
        find_duplicate_candidates(lines, F.col("key"), max_filter_bytes).distinct()
    )
    keeper_agg = {"smallest": F.min, "largest": F.max}[keeper]
    key_stats = candidates.groupBy("key").agg(
        F.count("*").alias("weight"), keeper_agg("doc_id").alias("value")
    )
    duplicate_keys = key_stats.filter(F.col("weight") >= min_documents)
    removals = join_lookup(
        candidates, "keeper", F.col("key"), duplicate_keys, spread_by=F.col("doc_id")
    ).filter("doc_id != keeper")
    return _apply_line_removals(
        docs,
        store(removals.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))),
        output_col,
    )


def _apply_line_removals(
    docs: DataFrame, removals: DataFrame, output_col: str
) -> DataFrame:
    n_digests = removals.agg(F.sum(F.size("keys"))).first()[0] or 0
    id_col, keys_col, result_col = (
        unique_column_name(docs, f"{output_col}_{suffix}")
        for suffix in ("id", "keys", "result")
    )
    removals = removals.toDF(id_col, keys_col)
    removals = F.broadcast(removals) if n_digests <= MAX_BROADCAST_DIGESTS else removals
    joined = docs.join(removals, F.col("doc_id") == F.col(id_col), "left")

    # Only send texts with lines to remove to Python. Mark the UDF nondeterministic so it runs once, even if the result is filtered on.
    has_removals = F.col(keys_col).isNotNull()
    remove_lines_udf = F.arrow_udf(
        _remove_lines, "text string, n_dropped long"
    ).asNondeterministic()
    joined = joined.withColumn(
        result_col,
        remove_lines_udf(sanitize_text(F.when(has_removals, F.col("text"))), keys_col),
    )
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    output_struct = F.struct(
        F.when(has_removals, F.col(result_col)["text"])
        .otherwise(F.col("text"))
        .alias("text"),
        (F.coalesce(n_newlines, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.col(result_col)["n_dropped"].alias("n_dropped"),
    )
    return joined.withColumn(output_col, output_struct).drop(
        id_col, keys_col, result_col
    )


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def _hash_line(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def _hash_distinct_lines(texts: pa.Array, min_length: int) -> pa.Array:
    def meets_min_length(key: bytes) -> bool:
        return len(key) >= 4 * min_length or len(key.decode()) >= min_length

    keys_per_text = (
        set(map(_key, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(
        [
            [_hash_line(key) for key in keys if meets_min_length(key)]
            for keys in keys_per_text
        ],
        pa.list_(pa.binary()),
    )


def _remove_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, removals in batches:
        for row_slice in slice_by_bytes(texts):
            cleaned_texts, n_dropped = [], []
            for text, digests in zip(
                texts[row_slice].cast(pa.binary()).to_pylist(),
                removals[row_slice].to_pylist(),
            ):
                lines, digests_to_drop = text.split(b"\n"), set(digests or ())
                kept_lines = [
                    line
                    for line in lines
                    if _hash_line(_key(line)) not in digests_to_drop
                ]
                cleaned_texts.append(b"\n".join(kept_lines))
                n_dropped.append(len(lines) - len(kept_lines))
            yield make_struct_array(
                text=pa.array(cleaned_texts, pa.string()),
                n_dropped=pa.array(n_dropped, pa.int64()),
            )
