"""Byte-level BPE encoding and decoding of text columns, producing the same token ids as tiktoken.

Each text's ids are packed into one binary value of little-endian unsigned 32-bit integers. Null or empty text
encodes to no ids, and null or empty ids decode to empty bytes. There are no special tokens, and texts are never
truncated. These are column expressions, so duplicate rows, empty tables and other columns do not affect them.
"""

import base64
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.llm.frames import sanitize_text, apply_batched_udf, make_struct_array
from reelwise.llm.pre_tokens import PreTokenizer
from reelwise.llm.rank_queue import PairMerger
from reelwise.llm.words import (
    to_binary_column,
    concatenate_runs,
    flatten_bytes,
    is_whitespace,
)

ID_TYPE = np.dtype("<u4")
# Each distinct word is encoded once per batch, so larger batches are more efficient.
ENCODING_BATCH_BYTES = 10 * 2**20


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [
            token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)
        ]
        self.tokens = pa.array(tokens, pa.large_binary())
        self.pre_tokenizer = PreTokenizer()
        self.merger = PairMerger(tokens)

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a vocabulary file with a base64-encoded token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    def encode(self, text: Column | str) -> Column:
        """Encode each text to packed token ids."""
        return apply_batched_udf(
            self.encode_batch, "binary", sanitize_text(text), ENCODING_BATCH_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. An out-of-vocabulary id raises an error."""
        return apply_batched_udf(
            self.decode_batch, "binary", F.coalesce(ids, F.lit(b""))
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text in a single UDF call, returning a struct of `ids` and `decoded` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return make_struct_array(ids=ids, decoded=self.decode_batch(ids))

        return apply_batched_udf(
            encode_and_decode,
            "ids binary, decoded binary",
            sanitize_text(text),
            ENCODING_BATCH_BYTES,
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Like `encode`, for an Arrow array without nulls."""
        return encode_distinct_segments(texts, self._encode_segments)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Like `decode`, for an Arrow array without nulls."""
        data, offsets = flatten_bytes(ids)
        return concatenate_runs(
            self.tokens.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        ).cast(pa.binary())

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        pre_tokens, segment_offsets = self.pre_tokenizer.split(segments)
        ids, offsets = self.merger.merge(*flatten_bytes(pre_tokens.dictionary))
        # A pre-token that exactly matches a vocabulary token gets that id, even if no merge sequence produces it.
        vocab_ids = ids_to_binary_array(
            np.arange(len(self.tokens)), np.arange(len(self.tokens) + 1)
        )
        exact_ids = vocab_ids.take(pc.index_in(pre_tokens.dictionary, self.tokens))
        return concatenate_runs(
            pc.coalesce(exact_ids, ids_to_binary_array(ids, offsets)).take(
                pre_tokens.indices
            ),
            segment_offsets,
        )


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ids delimited by `offsets` into one binary value."""
    return to_binary_column(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize)


def encode_distinct_segments(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split texts into words with their leading whitespace, and `encode` each distinct segment only once.

    Splits fall between a printable ASCII character and whitespace, a boundary that no pre-token crosses.
    """
    data, text_starts = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[:-1] > 0x20) & (data[:-1] < 0x7F) & is_whitespace(data[1:])
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_column(data, boundaries).dictionary_encode()
    ids = encode(segments.dictionary.view(pa.large_string()))
    return concatenate_runs(
        ids.take(segments.indices), boundaries.searchsorted(text_starts)
    ).cast(pa.binary())
