"""Tests for the rank queue and for BPE encoding, with tiktoken as the reference."""

import base64
import hashlib
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.llm import jobs
from reelwise.llm.bpe import ByteBpe
from reelwise.llm.inputs import RANK_FILE, resolve_tokenizer_path
from reelwise.llm.pre_tokens import SPLIT_PATTERN
from reelwise.llm.rank_queue import RankQueue
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import read_input, collect_sorted_rows

CHARACTERS = st.sampled_from("ab's 1\n\t\u00a0\u2003\x85\x1c!é") | st.characters(
    exclude_categories=["Cs"]
)


def reference_token_ids(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def assert_same_ids(
    bpe: ByteBpe, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    ids = bpe.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(reference, text) for text in texts]
    assert bpe.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def own() -> ByteBpe:
    return ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_rank_queue_pops_lowest_rank_across_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64, 300_000]), np.arange(5))
    assert len(queue.levels) == 4 and sorted(queue.pop()[1]) == [1, 3]
    queue.push(np.array([63, 0]), np.arange(2))
    assert [queue.pop()[0] for _ in range(4)] == [0, 63, 4096, 299_999] and not queue


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_matches_tiktoken_on_arbitrary_text(own, library, texts):
    assert_same_ids(own, library, texts)


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(own, library):
    # After a letter or digit, 's is its own pre-token. Otherwise, the apostrophe attaches to the preceding character.
    code_points = [*range(0xD800), *range(0xE000, 0x40000, 3)]
    assert_same_ids(
        own, library, [f"{chr(code_point)}'s" for code_point in code_points]
    )


def test_matches_tiktoken_on_very_long_pre_tokens(own, library):
    letters = "".join(random.Random(1).choices("etaoinäя", k=200_000))
    runs = [
        "a" * 100_001,
        " " * 20_001 + "x",
        "ab" * 30_000,
        "=" * 9_999,
        "日本" * 9_000,
    ]
    assert_same_ids(own, library, [letters, *runs])


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_non_monotonic_merge_ranks(seed):
    rng = random.Random(seed)
    candidate_tokens = [
        "".join(letters).encode()
        for n in range(2, 6)
        for letters in product("ab", repeat=n)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(candidate_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert_same_ids(
        ByteBpe(ranks),
        reference,
        ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(60)],
    )


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, own, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)]),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    actual = docs.select(
        "text",
        own.encode("text"),
        own.decode(own.encode("text")),
        own.decode(F.lit(None)),
    ).collect()
    assert len(actual) == len(rows)
    for text, *results in actual:
        assert results == [
            reference_token_ids(library, text),
            (text or "").encode(),
            b"",
        ]
    assert docs.limit(0).select(own.round_trip("text")).isEmpty()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_job_reports_token_counts_and_digests(spark, small_dir, library):
    expected = []
    for row in read_input(small_dir, "documents").sort_by("doc_id").to_pylist():
        ids = reference_token_ids(library, row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids) // 4, *digests))
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, small_dir)) == expected
