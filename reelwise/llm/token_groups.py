"""Token alignment between two tokenizations, A and B, of the same text.

Tokens are split into groups at the byte offsets where both tokenizations have a token boundary. Within a group, every
A token is linked to every B token. Each pair of ids is encoded as one integer: `a_id * b_vocab_size + b_id`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelwise.llm.bpe import ID_TYPE
from reelwise.llm.frames import (
    slice_by_bytes,
    sanitize_text,
    apply_batched_udf,
    make_struct_array,
)
from reelwise.llm.spaced_tokenizers import PrefixSpaceTokenizer
from reelwise.llm.words import (
    to_binary_column,
    concatenate_runs,
    expand_ranges,
    flatten_bytes,
    lengths_to_offsets,
    sum_runs,
)

ALIGNMENT_SCHEMA = """n_a long, n_b long, n_groups long, n_links long, groups string,
    pairs binary, times binary, large_times binary"""
# Encode in large batches, since each word is encoded once per batch. Group in small ones so link arrays fit in CPU cache.
ENCODING_BYTES = 2**22
GROUPING_BYTES = 2**18
# Delimiters after an id in the `groups` string: within a side, after side A, after a group, and at the end of a text.
SEPARATORS = (",", "|", ";", "")
LINK_COUNT_OVERFLOW = 255


class Aligner:
    """Aligns the tokens produced by two tokenizers."""

    def __init__(self, a: PrefixSpaceTokenizer, b: PrefixSpaceTokenizer):
        self.sides, self.n_b_ids = (a, b), len(b.tokens)
        self.n_codes = len(a.tokens) * len(b.tokens)
        self.code_type = np.min_scalar_type(self.n_codes)
        self.token_lengths = [
            pc.binary_length(tokenizer.tokens).to_numpy() for tokenizer in self.sides
        ]
        token_ids = range(max(len(a.tokens), len(b.tokens)))
        self.entries = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in token_ids
                for separator in SEPARATORS
            ]
        )

    def align(self, text: Column | str) -> Column:
        """Return a struct of token, group and link counts, the `groups` string, and packed links for `unpack_links`.

        Groups are serialized in order as token ids, e.g. `a1,a2|b1;a3|b2,b3`. A space is prepended to the text for both
        tokenizers. A text yields no tokens if it is null, empty, or does not round-trip byte for byte through both.
        Very long texts are aligned without splitting, and links in very large groups are counted, not enumerated.
        """
        return apply_batched_udf(
            self._align, ALIGNMENT_SCHEMA, sanitize_text(text), ENCODING_BYTES
        )

    def _align(self, texts: pa.Array) -> pa.StructArray:
        prefixed_texts = pc.binary_replace_slice(
            texts.cast(pa.large_binary()), 0, 0, " "
        )
        ids = [
            tokenizer.encode(prefixed_texts.view(pa.large_string()))
            for tokenizer in self.sides
        ]
        chunks = slice_by_bytes(prefixed_texts, GROUPING_BYTES)
        return pa.concat_arrays(
            [
                self._group(
                    prefixed_texts[chunk], [side_ids[chunk] for side_ids in ids]
                )
                for chunk in chunks
            ]
        )

    def _group(self, prefixed_texts: pa.Array, ids: list[pa.Array]) -> pa.StructArray:
        is_valid = pc.greater(pc.binary_length(prefixed_texts), 1)
        for tokenizer, side_ids in zip(self.sides, ids):
            is_valid = pc.and_(
                is_valid, pc.equal(tokenizer.decode(side_ids), prefixed_texts)
            )
        a, b = (
            _Tokens(pc.if_else(is_valid, side_ids, b""), lengths)
            for side_ids, lengths in zip(ids, self.token_lengths)
        )
        a.cut_at(b.ends)
        b.cut_at(a.ends)

        group_offsets = a.group_starts.searchsorted(a.text_starts)
        keys, counts = self._links(
            a, b, np.repeat(np.arange(len(prefixed_texts)), np.diff(group_offsets))
        )
        offsets = keys.searchsorted(np.arange(len(prefixed_texts) + 1) * self.n_codes)
        return make_struct_array(
            n_a=np.diff(a.text_starts),
            n_b=np.diff(b.text_starts),
            n_groups=np.diff(group_offsets),
            n_links=sum_runs(counts, offsets),
            groups=self._listing(a, b),
            **_pack_links(
                (keys % self.n_codes).astype(self.code_type), counts, offsets
            ),
        )

    def _links(
        self, a: "_Tokens", b: "_Tokens", group_to_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, pair) keys in ascending order and the link count for each."""
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            a.distinct_in_groups(),
            b.distinct_in_groups(),
        )
        b_sizes = np.bincount(b_groups)
        n_matches = b_sizes[a_groups]
        b_indices = expand_ranges(lengths_to_offsets(b_sizes)[a_groups], n_matches)
        keys = (
            np.repeat(
                group_to_text[a_groups] * self.n_codes + a_ids * self.n_b_ids, n_matches
            )
            + b_ids[b_indices]
        )
        weights = np.repeat(a_counts, n_matches) * b_counts[b_indices]

        unique_keys, counts = np.unique(keys, return_counts=True)
        repeated_indices = np.flatnonzero(weights > 1)
        np.add.at(
            counts,
            unique_keys.searchsorted(keys[repeated_indices]),
            weights[repeated_indices] - 1,
        )
        return unique_keys, counts

    def _listing(self, a: "_Tokens", b: "_Tokens") -> pa.Array:
        entry_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
        entry_indices[np.arange(len(a.ids)) + b.group_starts[a.group_of]] = a.ids * len(
            SEPARATORS
        )
        entry_indices[np.arange(len(b.ids)) + a.group_starts[b.group_of + 1]] = (
            b.ids * len(SEPARATORS)
        )
        text_starts = a.text_starts + b.text_starts
        entry_indices[a.group_starts[1:] + b.group_starts[:-1] - 1] += SEPARATORS.index(
            "|"
        )
        entry_indices[a.group_starts[1:] + b.group_starts[1:] - 1] += SEPARATORS.index(
            ";"
        )
        entry_indices[np.unique(text_starts)[1:] - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")
        return (
            concatenate_runs(self.entries.take(entry_indices), text_starts)
            .view(pa.large_string())
            .cast(pa.string())
        )


def unpack_links(
    alignments: pa.RecordBatch, code_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of each text's distinct pair codes and their link counts, plus per-text offsets."""
    (codes, _), (counts, offsets), (overflow_counts, _) = (
        flatten_bytes(alignments[name]) for name in ("pairs", "times", "large_times")
    )
    counts = counts.astype(np.int64)
    counts[counts == LINK_COUNT_OVERFLOW] = overflow_counts.view(np.int64)
    return codes.view(code_type), counts, offsets


def _pack_links(
    codes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack links into binary columns. Most counts are small, so each takes one byte and overflows are stored separately."""
    overflow_indices = np.flatnonzero(counts >= LINK_COUNT_OVERFLOW)
    columns = {
        "pairs": to_binary_column(codes, offsets * codes.itemsize),
        "times": to_binary_column(
            counts.clip(max=LINK_COUNT_OVERFLOW).astype(np.uint8), offsets
        ),
        "large_times": to_binary_column(
            counts[overflow_indices],
            overflow_indices.searchsorted(offsets) * counts.itemsize,
        ),
    }
    return {name: column.cast(pa.binary()) for name, column in columns.items()}


class _Tokens:
    """Token ids and end byte offsets from one tokenizer for a batch of texts."""

    def __init__(self, ids: pa.Array, token_lengths: np.ndarray):
        data, offsets = flatten_bytes(ids)
        self.ids = data.view(ID_TYPE).astype(np.int64)
        self.text_starts = offsets // ID_TYPE.itemsize
        self.ends = token_lengths[self.ids].cumsum()

    def cut_at(self, other_ends: np.ndarray) -> None:
        """Split the tokens into groups at boundaries shared with the other tokenization."""
        is_other_end = np.zeros(other_ends.max(initial=0) + 1, bool)
        is_other_end[other_ends] = True
        is_group_end = is_other_end[self.ends]
        self.group_starts, self.group_of = (
            np.append(0, np.flatnonzero(is_group_end) + 1),
            is_group_end.cumsum() - is_group_end,
        )

    def distinct_in_groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count of each distinct (group, id) pair, in sorted order."""
        keys, counts = np.unique(self.group_of << 32 | self.ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts
