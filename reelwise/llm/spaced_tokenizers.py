"""A common interface for byte-level and SentencePiece tokenizers that take space-prefixed text and expose token bytes."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reelwise.llm.bpe import ID_TYPE, ids_to_binary_array
from reelwise.llm.tokenizer_files import load_token_bytes, load_tokenizer
from reelwise.llm.words import (
    to_binary_column,
    concatenate_runs,
    flatten_bytes,
    lengths_to_offsets,
)
from reelwise.matrices import row_slices

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
WORDS_PER_CALL = 512


@dataclass(frozen=True)
class PrefixSpaceTokenizer:
    """A tokenizer whose `encode` maps space-prefixed texts to ids of `ID_TYPE`. `tokens` holds each id's bytes."""

    encode: Callable[[pa.Array], pa.Array]
    tokens: pa.Array

    def decode(self, ids: pa.Array) -> pa.Array:
        """Return the concatenated bytes of each text's tokens."""
        data, offsets = flatten_bytes(ids)
        return concatenate_runs(
            self.tokens.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        )


def load_byte_level_tokenizer(path: str) -> PrefixSpaceTokenizer:
    """Load a JSON file from the `tokenizers` library. Special token strings are encoded as ordinary text."""
    return PrefixSpaceTokenizer(
        load_tokenizer(path), pa.array(load_token_bytes(path), pa.large_binary())
    )


def load_sentencepiece_tokenizer(path: str) -> PrefixSpaceTokenizer:
    """Load a SentencePiece model that adds the prefix space itself. Byte-fallback pieces like <0x0A> map to their byte."""
    model = SentencePieceProcessor(model_file=path)
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    tokens = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(piece_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for piece_id, piece in enumerate(pieces)
    ]
    by_words = not any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces)
    return PrefixSpaceTokenizer(
        partial(_encode_pieces, model, by_words), pa.array(tokens, pa.large_binary())
    )


def _encode_pieces(
    model: SentencePieceProcessor, by_words: bool, texts: pa.Array
) -> pa.Array:
    """Encode texts. With `by_words` (no piece spans two words), split at single spaces and encode each distinct word once."""
    data, text_starts = flatten_bytes(texts)
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_words:
        is_boundary[1:-2] = ~is_space[:-2] & is_space[1:-1] & ~is_space[2:]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_column(data, boundaries).dictionary_encode()
    stripped_words = pc.binary_replace_slice(words.dictionary, 0, 1, "").view(
        pa.large_string()
    )

    def encode_batch(batch_slice: slice) -> pa.Array:
        ids = model.encode(
            stripped_words[batch_slice].to_numpy(zero_copy_only=False).tolist(),
            num_threads=1,
        )
        return ids_to_binary_array(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    encoded_words = pa.concat_arrays(
        list(map(encode_batch, row_slices(len(stripped_words), WORDS_PER_CALL)))
    )
    return concatenate_runs(
        encoded_words.take(words.indices), boundaries.searchsorted(text_starts)
    )
