"""Test token alignment against a reference that tokenizes full texts with both libraries and enumerates all links."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwise.llm import alignment, jobs
from reelwise.llm.alignment import align_corpus
from reelwise.llm.inputs import (
    PACKING_TOKENIZER,
    SENTENCEPIECE_MODEL,
    resolve_tokenizer_path,
)
from reelwise.llm.spaced_tokenizers import (
    PrefixSpaceTokenizer,
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)
from reelwise.llm.token_groups import Aligner
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import read_input, collect_sorted_rows


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    byte_tokenizer = load_byte_level_tokenizer(
        resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return Aligner(
        byte_tokenizer,
        load_sentencepiece_tokenizer(resolve_tokenizer_path(SENTENCEPIECE_MODEL)),
    )


def reference_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int]]]]:
    byte_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    byte_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )

    def piece_bytes(token_id: int) -> bytes:
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str) -> list[tuple[list[int], list[int]]]:
        a = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        b = sp_tokenizer.encode(text)
        if b"".join(map(piece_bytes, b)) != f" {text}".encode():
            return []
        end_offsets = list(accumulate(map(len, a.tokens))), list(
            accumulate(len(piece_bytes(token_id)) for token_id in b)
        )
        shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
        sides = []
        for ids, offsets in zip([a.ids, b], end_offsets):
            boundaries = [
                0,
                *(
                    index + 1
                    for index, end in enumerate(offsets)
                    if end in shared_offsets
                ),
            ]
            sides.append(
                [ids[start:end] for start, end in zip(boundaries, boundaries[1:])]
            )
        return list(zip(*sides))

    return [align_text(text or "") for text in texts]


def reference_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    doc_groups = reference_groups([text for _, text in rows])
    doc_links = [
        Counter(link for a, b in groups for link in product(a, b))
        for groups in doc_groups
    ]
    doc_freqs = Counter(link for links in doc_links for link in links)
    max_freqs = Counter()
    for (a, _), n in doc_freqs.items():
        max_freqs[a] = max(max_freqs[a], n)
    metrics = [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
            sum(
                count
                for link, count in links.items()
                if doc_freqs[link] == max_freqs[link[0]]
            ),
            sum(count * doc_freqs[link] for link, count in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links)
    ]
    return sorted(metrics, key=str), sorted(
        (a, b, n, n == max_freqs[a]) for (a, b), n in doc_freqs.items()
    )


@pytest.mark.parametrize(
    "max_pairs", [alignment.MAX_BROADCAST_PAIRS, 300], ids=["broadcast", "joined"]
)
def test_matches_reference_on_edge_cases_duplicates_ties_and_long_texts(
    spark, request, monkeypatch, aligner, max_pairs
):
    if max_pairs == 300:
        request.getfixturevalue("beyond_broadcast")
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", max_pairs)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        " a  b   c",
        "mark ▁ inside",
        "<s> </s> <unk> <0x41>",
        "x;\r\n y \r\n",
        "ﬁ �",
    ]
    texts += [
        *map(prose, range(20)),
        *[prose(1)] * 30,
        prose(2, 60_000),
        "the " * 255,
        "of " * 700,
        " " * 300,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, prose(3))]
    aligned = align_corpus(with_clashing_columns(documents(spark, rows)), aligner)
    expected_metrics, expected_pairs = reference_alignment(rows)
    assert sorted(map(tuple, aligned.documents.collect()), key=str) == expected_metrics
    assert collect_sorted_rows(aligned.pairs) == expected_pairs
    assert (
        max(Counter(a for a, _, _, is_best in expected_pairs if is_best).values()) > 1
    )


def test_counts_links_in_large_group_without_materializing_them(spark, aligner):
    patterns = [
        prefix + "".join(letters) * 40
        for prefix in ("", "x")
        for letters in product("aeinorst", repeat=2)
    ]
    _, pattern = max(
        zip(
            (
                max(len(a) * len(b) for a, b in groups)
                for groups in reference_groups(patterns)
            ),
            patterns,
        )
    )
    text = pattern + pattern[-2:] * 100_000
    (groups,) = reference_groups([text])
    actual = align_corpus(
        documents(spark, [(1, text), (2, text)]), aligner
    ).documents.first()
    n_links = sum(len(a) * len(b) for a, b in groups)
    assert (actual.n_links, actual.n_best, actual.count_sum) == (
        n_links,
        n_links,
        2 * n_links,
    ) and n_links > 10**9


def test_each_distinct_text_is_tokenized_once(spark, aligner):
    n_texts, (a, b) = spark.sparkContext.accumulator(0), aligner.sides
    counting_tokenizer = PrefixSpaceTokenizer(
        lambda texts: n_texts.add(len(texts)) or a.encode(texts), a.tokens
    )
    aligned = align_corpus(
        documents(spark, [(n, prose(n % 3)) for n in range(60)]),
        Aligner(counting_tokenizer, b),
    )
    assert len(aligned.documents.collect()) == 60 and n_texts.value == 3


def test_handles_empty_input_and_null_text(spark, aligner):
    assert align_corpus(documents(spark, []), aligner).documents.isEmpty()
    aligned = align_corpus(documents(spark, [(1, None)]), aligner)
    assert (
        collect_sorted_rows(aligned.documents) == [(1, 0, 0, 0, 0, 0, 0, "")]
        and aligned.pairs.isEmpty()
    )


def test_job_hashes_token_groups_per_document(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_input(small_dir, "documents").to_pylist()
    ]
    expected = [
        (*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest())
        for row in reference_alignment(rows)[0]
    ]
    assert collect_sorted_rows(jobs.tokenizer_alignment(spark, small_dir)) == sorted(
        expected
    )
