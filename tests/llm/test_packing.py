"""Test token ids against the tokenizers library, and that documents round-trip through sequence packing."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from reelwise.llm import jobs, packing
from reelwise.llm.inputs import PACKING_TOKENIZER, resolve_tokenizer_path
from reelwise.llm.packing import pack_sequences
from reelwise.llm.tokenizer_files import load_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import read_input


def reference_token_ids(tokenizer_name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def collect_packed_sequences(spark, rows: list[tuple], length: int) -> list:
    def parse_token_ids(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.array(text.split(), "<u4").tobytes() for text in texts.to_pylist()]
        )

    text_rows = [
        (doc_id, None if ids is None else " ".join(map(str, ids)))
        for doc_id, ids in rows
    ]
    docs = with_clashing_columns(documents(spark, text_rows))
    return sorted(
        pack_sequences(docs, parse_token_ids, length, end_id=1, padding_id=2).collect()
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(1, 20_000),
        "a" * 5000,
        "".join(map(chr, range(0x370))),
    ]
    tokenize = cloudpickle.loads(
        cloudpickle.dumps(load_tokenizer(resolve_tokenizer_path(name)))
    )
    actual = tokenize(pa.array(texts)).to_pylist()
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in actual
    ] == reference_token_ids(name, texts)


def test_token_ids_match_tokenizers_library_on_long_whitespace_runs():
    texts = [
        "before",
        "a" + " " * 1_100_000 + "b it's",
        "",
        "x" + "\n" * 1_100_001,
        "é" * 40_000 + " after",
    ]
    actual = load_tokenizer(resolve_tokenizer_path(PACKING_TOKENIZER))(
        pa.array(texts)
    ).to_pylist()
    assert actual == [
        np.array(ids, "<u4").tobytes()
        for ids in reference_token_ids(PACKING_TOKENIZER, texts)
    ]


def test_token_ids_match_tokenizers_library_on_mixed_whitespace():
    spaces = [character for character in map(chr, range(0x3001)) if character.isspace()]
    parts = [
        *spaces,
        *" \n" * 10,
        *["word", "'", "s", "'ll", "é", "7", ".", "語", "\u200b", "\u180e", "\ufeff"]
        * 4,
    ]
    rng = np.random.default_rng(2)
    tokenize = load_tokenizer(resolve_tokenizer_path(PACKING_TOKENIZER))
    mixed = ["".join(rng.choice(parts, size)) for size in rng.integers(30, size=5000)]
    for texts in (mixed, [" spaced words only"], ["unspaced"], [""]):
        actual = tokenize(pa.array(texts)).to_pylist()
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in actual
        ] == reference_token_ids(PACKING_TOKENIZER, texts)


def test_offsets_are_unchanged_when_partition_count_exceeds_broadcast_limit(
    spark, monkeypatch, many_partitions
):
    rows = [(n, list(range(3, 3 + n % 11))) for n in range(50)]
    expected = collect_packed_sequences(spark, rows, 7)
    monkeypatch.setattr(packing, "MAX_BROADCAST_PARTS", 0)
    assert collect_packed_sequences(spark, rows, 7) == expected


@pytest.mark.parametrize("length", [1, 7, 64])
def test_documents_round_trip_through_full_contiguous_sequences(
    spark, monkeypatch, many_partitions, length
):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 200)
    rng = np.random.default_rng(1)
    sizes = [*rng.integers(20, size=60), 6, 63, 3000]
    rows = [(n, rng.integers(3, 2**32, size).tolist()) for n, size in enumerate(sizes)]
    rows += [(100, None), (101, []), (None, [7, 8]), rows[5], rows[5]]
    sequences = collect_packed_sequences(spark, rows, length)
    rebuilt = []
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(sequence.n_tokens == length for sequence in sequences[:-1])
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.boundaries:
            if piece.start == 0:
                rebuilt.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.offset, piece.doc_id, piece.start) == (
                offset,
                rebuilt[-1][0],
                len(rebuilt[-1][2]),
            )
            rebuilt[-1][2].extend(ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == sequence.n_tokens
    assert sorted(rebuilt, key=str) == sorted(
        ((n, len(ids or []) + 1, [*(ids or []), 1]) for n, ids in rows), key=str
    )


@pytest.mark.parametrize(
    ("ids", "expected"), [([5, 6], [5, 6, 1, 2, 2, 2, 2, 2]), ([5, 6, 7], [5, 6, 7, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, ids, expected):
    (sequence,) = collect_packed_sequences(spark, [(1, ids)], 8)
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist() == expected
        and sequence.n_tokens == len(ids) + 1
    )


def test_packs_blocks_with_different_integer_widths_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 1)
    rows = list(
        enumerate([3, max_id] * 6 for max_id in (255, 256, 2**16 - 1, 2**16, 2**32 - 1))
    )
    sequences = collect_packed_sequences(spark, rows, 8)
    doc_order = [
        piece.doc_id
        for sequence in sequences
        for piece in sequence.boundaries
        if piece.start == 0
    ]
    ids = np.concatenate(
        [
            np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens]
            for sequence in sequences
        ]
    )
    assert sorted(doc_order) == list(range(len(rows)))
    assert ids.tolist() == [
        token for doc_id in doc_order for token in [*rows[doc_id][1], 1]
    ]


def test_empty_input_returns_no_sequences(spark):
    assert collect_packed_sequences(spark, [], 8) == []


def test_job_covers_each_token_exactly_once(spark, small_dir):
    docs = read_input(small_dir, "documents").to_pydict()
    tokens_by_doc = {
        doc_id: [*tokens, 0]
        for doc_id, tokens in zip(
            docs["doc_id"], reference_token_ids(PACKING_TOKENIZER, docs["text"])
        )
    }
    pieces = (
        jobs.packed_pieces(spark, small_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert (
        1024 * pieces.sequence_id + pieces.offset
        == pieces.length.cumsum() - pieces.length
    ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for piece in pieces.itertuples():
        tokens = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(tokens),
            zlib.crc32(tokens[piece.start :][: piece.length]),
        )
