"""Load a batch tokenizer from a Hugging Face `tokenizers` JSON file."""

import json
from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from reelwise.llm.bpe import (
    ID_TYPE,
    ByteBpe,
    encode_distinct_segments,
    ids_to_binary_array,
)
from reelwise.llm.pre_tokens import SPLIT_PATTERN
from reelwise.llm.words import flatten_bytes, lengths_to_offsets

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
LONG_SEGMENT_BYTES = 2**16
# Matches words each preceded by one whitespace character. Such segments split the same way when concatenated, and
# never need the split pattern's lookahead, which forces tiktoken to use a backtracking regex engine.
SPACED_WORDS_PATTERN = r"^(?:[\t-\r ][^\t-\r\x{85}\pZ]+)+$"
SPACED_WORDS_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")


def load_tokenizer(path: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes non-null texts, without truncation, as little-endian uint32 token ids.

    No special tokens are added, and any in the input are treated as ordinary text. Plain byte-level BPE uses
    tiktoken, which produces the same ids several times faster, with a `ByteBpe` fallback for very long pre-tokens.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file) | {"truncation": None, "padding": None}
    ranks = _extract_mergeable_ranks(config)
    if ranks is None:
        return partial(_encode_with_tokenizer, Tokenizer.from_str(json.dumps(config)))
    return partial(encode_distinct_segments, encode=_RankEncoder(ranks).encode)


def load_token_bytes(path: str) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level vocabulary, indexed by token id."""
    with open(path, encoding="utf-8") as file:
        id_to_token = {
            token_id: token
            for token, token_id in json.load(file)["model"]["vocab"].items()
        }
    byte_decoder = _build_byte_decoder()
    if not set(map(ord, "".join(id_to_token.values()))) <= byte_decoder.keys():
        raise ValueError(f"{path} does not hold a byte-level vocabulary.")
    return [
        id_to_token.get(token_id, "").translate(byte_decoder).encode("latin-1")
        for token_id in range(max(id_to_token) + 1)
    ]


def _build_byte_decoder() -> dict[int, int]:
    """Map code points to bytes. Tokenizer files store printable bytes as is and the rest as U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


class _RankEncoder:
    """Encodes segments using BPE merge ranks, choosing the cheapest of three equivalent strategies for each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.for_any_text, self.for_spaced_words = (
            tiktoken.Encoding(
                "ranked", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, SPACED_WORDS_SPLIT_PATTERN)
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, segments: pa.Array) -> pa.Array:
        is_long = pc.binary_length(segments).to_numpy() > LONG_SEGMENT_BYTES
        is_spaced = pc.match_substring_regex(segments, SPACED_WORDS_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoder_masks = {
            self._in_one_call: is_spaced & ~is_long,
            self._one_by_one: ~is_spaced & ~is_long,
        }
        if is_long.any():
            encoder_masks[ByteBpe(self.ranks).encode_batch] = is_long
        ids = pa.concat_arrays(
            [
                encoder(segments.filter(mask)).cast(pa.large_binary())
                for encoder, mask in encoder_masks.items()
            ]
        )
        return ids.take(
            np.concatenate(list(map(np.flatnonzero, encoder_masks.values()))).argsort(
                kind="stable"
            )
        )

    def _in_one_call(self, segments: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(segments)
        ids = self.for_spaced_words.encode_to_numpy(data.tobytes().decode())
        return ids_to_binary_array(
            ids, lengths_to_offsets(self.token_bytes[ids]).searchsorted(offsets)
        )

    def _one_by_one(self, segments: pa.Array) -> pa.Array:
        ids, offsets = array("I"), array("q", [0])
        for segment_ids in map(
            self.for_any_text.encode_ordinary, segments.to_numpy(zero_copy_only=False)
        ):
            ids.fromlist(segment_ids)
            offsets.append(len(ids))
        return ids_to_binary_array(np.asarray(ids), np.asarray(offsets))


def _extract_mergeable_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the vocabulary as merge ranks, or None unless it is plain byte-level BPE with merges in token id order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [not token["special"] for token in config.get("added_tokens", [])]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("ignore_merges")
        or any(unsupported)
    ):
        return None
    byte_decoder = _build_byte_decoder()
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if any(token not in vocab for token in tokens) or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
