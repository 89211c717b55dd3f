"""Pack documents into training sequences by concatenating them and splitting into fixed-length windows.

The first pass concatenates each partition's documents and materializes them as blocks with partition-local
offsets. Prefix sums over the partition totals convert those to global offsets. The second pass splits
each block at multiples of the window length. Only the head and tail of a block, which share a window with
adjacent blocks, are shuffled. Totals are computed from the materialized blocks, so task retries cannot change them.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.bpe import ENCODING_BATCH_BYTES, ID_TYPE, ids_to_binary_array
from reelwise.llm.frames import slice_by_bytes, sanitize_text, store, make_struct_array
from reelwise.llm.words import flatten_bytes, lengths_to_offsets
from reelwise.operators.ranking import with_running_totals

BLOCK_BYTES = 2**18
# Enough for 128 TB of input at 128 MB per partition.
MAX_BROADCAST_PARTS = 1_000_000
BLOCKS = """part int, offset long, n_tokens long, id_bytes long, ids binary, ends binary,
    doc_ids array<long>, doc_tokens array<long>"""
BOUNDARY = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
WINDOWS = f"sequence_id long, ids binary, boundaries array<{BOUNDARY}>"


def pack_sequences(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], pa.Array],
    sequence_length: int = 1024,
    end_id: int = 0,
    padding_id: int = 0,
) -> DataFrame:
    """Pack (doc_id, text) rows into (sequence_id, n_tokens, ids, boundaries) rows, numbered from 0.

    `tokenize` encodes a batch of texts as binary token ids, as `load_tokenizer` and `ByteBpe.encode_batch` do.
    `end_id` is appended to every document. Each boundary record describes a document segment: its doc_id,
    the `start` in the document, its `length`, the document's `doc_tokens` and the `offset` in the sequence.
    Only the last sequence can be short. It is padded unless its length is a power of two.

    All rows are packed, including duplicates and rows with a null id. A null or empty text produces only
    `end_id`, and a long text can span multiple sequences. Other columns are ignored. Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs room for at least one token.")
    sanitized_docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    build_blocks = partial(
        _tokenize_into_blocks, tokenize=tokenize, end_id=end_id, length=sequence_length
    )
    blocks = store(sanitized_docs.mapInArrow(build_blocks, BLOCKS))
    blocks_with_offsets = blocks.join(_compute_partition_offsets(blocks), "part")
    metadata_cols = (
        (F.col("part_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "id_bytes",
        "doc_ids",
        "doc_tokens",
    )
    full_windows = blocks_with_offsets.select(*metadata_cols, "ids").mapInArrow(
        partial(_extract_full_windows, length=sequence_length), WINDOWS
    )
    partial_windows = blocks_with_offsets.select(*metadata_cols, "ends").mapInArrow(
        partial(_extract_partial_windows, length=sequence_length), WINDOWS
    )

    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    padded_ids = F.rpad(
        "ids",
        sequence_length * ID_TYPE.itemsize,
        F.lit(np.array(padding_id, ID_TYPE).tobytes()),
    )
    final_ids = F.when(F.bit_count(n_tokens) == 1, F.col("ids")).otherwise(padded_ids)
    sequences = full_windows.unionByName(_merge_partial_windows(partial_windows))
    return sequences.select(
        "sequence_id", n_tokens.alias("n_tokens"), final_ids.alias("ids"), "boundaries"
    )


def _tokenize_into_blocks(
    texts: Iterator[pa.RecordBatch],
    tokenize: Callable[[pa.Array], pa.Array],
    end_id: int,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of complete documents, each using the smallest integer type that fits its token ids.

    `ends` duplicates a block's first and last `length` ids so they can be read without loading `ids`.
    """
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    offset = 0
    for batch in (
        input_batch[chunk]
        for input_batch in texts
        for chunk in slice_by_bytes(input_batch["text"], ENCODING_BATCH_BYTES)
    ):
        tokens = tokenize(batch["text"])
        for row_slice in slice_by_bytes(tokens, BLOCK_BYTES):
            data, offsets = flatten_bytes(tokens[row_slice])
            offsets = offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
            ids = ids.astype(np.min_scalar_type(ids.max()).newbyteorder("<"))
            yield pa.record_batch(
                {
                    "part": partition_id,
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "id_bytes": [ids.itemsize],
                    "ids": [ids.tobytes()],
                    "ends": [ids[:length].tobytes() + ids[-length:].tobytes()],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(offsets) - 1], batch["doc_id"][row_slice]
                    ),
                    "doc_tokens": [np.diff(offsets) + 1],
                }
            )
            offset += len(ids)


def _compute_partition_offsets(blocks: DataFrame) -> DataFrame:
    """Return one row per first-pass partition with the total token count of all preceding partitions.

    Up to `MAX_BROADCAST_PARTS` rows are summed on the driver and broadcast. Above that, the sum and join are distributed.
    """
    partition_totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    collected_totals = (
        partition_totals.limit(MAX_BROADCAST_PARTS + 1).toArrow().sort_by("part")
    )
    if collected_totals.num_rows > MAX_BROADCAST_PARTS:
        running_totals = with_running_totals(partition_totals, [], ["part"], ["tokens"])
        return running_totals.select("part", F.col("tokens_before").alias("part_start"))
    partition_offsets = pa.table(
        {
            "part": collected_totals["part"],
            "part_start": lengths_to_offsets(collected_totals["tokens"].to_numpy())[
                :-1
            ],
        }
    )
    return F.broadcast(
        blocks.sparkSession.createDataFrame(
            partition_offsets, "part int, part_start long"
        )
    )


def _extract_full_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that are fully contained in a single block."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        start, end = _get_full_window_bounds(block, length)
        yield _split_into_windows(
            block, _read_block_ids(block, "ids")[start:end], start, length
        )


def _extract_partial_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partial windows at the head and tail of each block."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        start, end = _get_full_window_bounds(block, length)
        edge_ids = _read_block_ids(block, "ends")
        tail_length = block["n_tokens"][0].as_py() - end
        yield _split_into_windows(block, edge_ids[:start], 0, length)
        yield _split_into_windows(
            block, edge_ids[len(edge_ids) - tail_length :], end, length
        )


def _read_block_ids(block: pa.RecordBatch, column: str) -> np.ndarray:
    return np.frombuffer(
        block[column][0].as_buffer(), f"<u{block['id_bytes'][0].as_py()}"
    )


def _get_full_window_bounds(block: pa.RecordBatch, length: int) -> tuple[int, int]:
    """Return the block-relative start and end offsets of the block's full windows."""
    n_tokens = block["n_tokens"][0].as_py()
    start = min(-block["start"][0].as_py() % length, n_tokens)
    return start, n_tokens - (n_tokens - start) % length


def _split_into_windows(
    block: pa.RecordBatch, ids: np.ndarray, start_offset: int, length: int
) -> pa.RecordBatch:
    """Split `ids`, located at `start_offset` in the block, into windows with a boundary record per document segment."""
    doc_tokens = block["doc_tokens"].flatten().to_numpy()
    doc_offsets = lengths_to_offsets(doc_tokens) - start_offset
    window_offsets = np.append(np.arange(0, len(ids), length), len(ids))
    segment_offsets = np.union1d(window_offsets, doc_offsets.clip(0, len(ids)))
    segment_starts = segment_offsets[:-1]
    doc_indices = doc_offsets.searchsorted(segment_starts, "right") - 1
    global_positions = block["start"][0].as_py() + start_offset + segment_starts
    segments = make_struct_array(
        doc_id=block["doc_ids"].flatten().take(doc_indices),
        start=segment_starts - doc_offsets[doc_indices],
        length=np.diff(segment_offsets),
        doc_tokens=doc_tokens[doc_indices],
        offset=global_positions % length,
    )
    first_segment_indices = segment_offsets.searchsorted(window_offsets)
    return pa.record_batch(
        {
            "sequence_id": global_positions[first_segment_indices[:-1]] // length,
            "ids": ids_to_binary_array(ids, window_offsets).cast(pa.binary()),
            "boundaries": pa.ListArray.from_arrays(first_segment_indices, segments),
        }
    )


def _merge_partial_windows(partial_windows: DataFrame) -> DataFrame:
    fragment = F.struct(
        F.col("boundaries")[0]["offset"].alias("offset"), "ids", "boundaries"
    )
    grouped = partial_windows.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(fragment)).alias("fragments")
    )
    ids = F.aggregate("fragments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        F.flatten("fragments.boundaries").alias("boundaries"),
    )
