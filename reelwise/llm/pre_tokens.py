"""Split texts into pre-tokens for byte-level vocabularies, matching tiktoken's boundaries exactly."""

import re
import sys
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken

from reelwise.llm.words import lengths_to_offsets

# Pre-tokenization regex for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SURROGATES = slice(0xD800, 0xE000)


class PreTokenizer:
    """Applies `SPLIT_PATTERN` with its character classes expanded from tiktoken's Unicode tables.

    Each Unicode version adds letters and digits, so regex engines on different versions would split some texts differently.
    """

    def __init__(self):
        all_characters = (
            np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
            .tobytes()
            .decode("utf-32-le")
        )
        letters, digits, spaces = (
            _expand_character_class(character_class, all_characters)
            for character_class in (r"\p{L}", r"\p{N}", r"\s")
        )
        self.pattern = re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
            f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded bytes of all pre-tokens and each text's offset. `texts` must have no nulls."""
        matches = list(map(self.pattern.findall, texts.to_numpy(zero_copy_only=False)))
        pre_tokens = pa.array(
            list(chain.from_iterable(matches)), pa.large_string()
        ).view(pa.large_binary())
        return pre_tokens.dictionary_encode(), lengths_to_offsets(
            list(map(len, matches))
        )


def _expand_character_class(character_class: str, characters: str) -> str:
    """Return the `characters` that tiktoken matches to the class, as regex ranges. `characters` must be ascending."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    filter_encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.frombuffer(
        bytes(filter_encoding.encode_ordinary(characters)).decode().encode("utf-32-le"),
        "<u4",
    )
    contiguous_runs = np.split(
        code_points, np.flatnonzero(np.diff(code_points) > 1) + 1
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in contiguous_runs)
