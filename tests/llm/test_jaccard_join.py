"""Test DivideSkip, connected components and the Jaccard join against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import jaccard_join, shard_search
from reelwise.llm.components import connected_components
from reelwise.llm.divide_skip import InvertedIndex, merge_skip
from reelwise.llm.jaccard_join import (
    JoinSettings,
    jaccard_components,
    deduplicate_by_component,
)
from reelwise.llm.shard_search import search_shards
from reelwise.runtime import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SMALL_JOIN_SETTINGS = JoinSettings(
    min_percent=60,
    block_bytes=4000,
    shard_shingles=300,
    wave_visitors=10,
    widespread_shards=3,
    part_lists=2,
)
SMALL_SETS = st.sets(st.integers(0, 20), min_size=1).map(sorted)


def brute_force_jaccard_join(
    texts: dict[int, str | None], min_percent: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    neighbors = {
        a: [
            b
            for b, y in shingles.items()
            if a != b and x and 100 * len(x & y) >= min_percent * len(x | y)
        ]
        for a, x in shingles.items()
    }
    component = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = root
                stack += neighbors[node]
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(shingles)
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@settings(deadline=None, database=None)
@given(st.lists(SMALL_SETS | st.just([])), st.integers(1, 6))
def test_merge_skip_matches_naive_counting(lists, threshold):
    counts = Counter(value for values in lists for value in values)
    assert merge_skip(lists, threshold) == {
        value: n for value, n in counts.items() if n >= threshold
    }


@settings(deadline=None, database=None)
@given(st.lists(SMALL_SETS, min_size=3), SMALL_SETS, st.integers(1, 6))
def test_divide_skip_finds_sets_meeting_overlap_threshold(sets, query, threshold):
    candidate_ids = np.arange(1, len(sets) - 1, 1 + threshold % 2)
    matches = InvertedIndex(list(map(np.array, sets))).search(
        np.array(query), threshold, candidate_ids
    )
    overlaps = [
        (set_id, len(set(query) & set(sets[set_id]))) for set_id in candidate_ids
    ]
    assert list(zip(*matches)) == [
        (set_id, n) for set_id, n in overlaps if n >= threshold
    ]


def test_connected_components_on_long_path_and_star_centered_on_max_node(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (900, 100),
        (100, 900),
        (1000, 1000),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 900]
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_literal_df(spark, edges, "a long, b long"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "join", [JoinSettings(), SMALL_JOIN_SETTINGS], ids=["usual", "scaled down"]
)
def test_handles_duplicate_clusters_chains_and_shared_passages(spark, request, join):
    if join is SMALL_JOIN_SETTINGS:
        request.getfixturevalue("beyond_broadcast")
    rng = random.Random(2)

    def perturb(text: str) -> str:
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
        return " ".join(words)

    texts = [
        perturb(prose(cluster, 20 + 15 * cluster))
        for cluster in range(12)
        for _ in range(8)
    ]
    texts += [perturb(prose(50, 70)) for _ in range(90)] + [prose(51)] * 60
    texts += [make_numbered_words(4 * step, 4 * step + 50) for step in range(8)]
    texts += [f"{prose(52, 72)}\n{prose(100 + n, n)}" for n in range(30)]
    by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = jaccard_components(documents(spark, list(by_id.items())), join).drop(
        "n_rows"
    )
    expected = brute_force_jaccard_join(by_id, join.min_percent)
    assert collect_sorted_rows(result) == expected
    without_counts = jaccard_components(
        documents(spark, list(by_id.items())), join, count_links=False
    ).drop("n_rows")
    assert collect_sorted_rows(without_counts) == [row[:3] for row in expected]


def test_large_cluster_needs_few_shard_probes_and_includes_single_link_members(
    spark, monkeypatch
):
    probe_counts = []

    def search_shards_spy(sets, visits, *args, **kwargs):
        probe_counts.append(visits.count())
        return search_shards(sets, visits, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "search_shards", search_shards_spy)
    texts = [f"{make_numbered_words(0, 104)} own{n}" for n in range(400)]
    # A document with a 20-word suffix matches the cluster. With 40 words it matches only that document; with 80, none.
    suffixes = [
        make_numbered_words(start, start + length)
        for start in (1000, 2000, 3000)
        for length in (20, 40, 80)
    ]
    by_id = dict(
        enumerate(
            [f"{make_numbered_words(0, 104)} {suffix}" for suffix in suffixes] + texts
        )
    )
    small_shards = JoinSettings(shard_shingles=1000, wave_visitors=200)
    result = jaccard_components(
        documents(spark, list(by_id.items())), small_shards, count_links=False
    )
    assert collect_sorted_rows(result.drop("n_rows")) == [
        row[:3] for row in brute_force_jaccard_join(by_id)
    ]
    assert len(probe_counts) == 2 and sum(probe_counts) < 2 * len(by_id)


@pytest.mark.parametrize("n_copies", [2_000, 4_000])
def test_probe_count_scales_linearly_with_cluster_size(monkeypatch, n_copies):
    probe_sizes, search = [], InvertedIndex.search
    monkeypatch.setattr(
        InvertedIndex,
        "search",
        lambda *args: probe_sizes.append(len(args[-1])) or search(*args),
    )
    sets = (
        shard_search._ShingleSet(0, 0, n >= n_copies / 2, n, 101, 1, np.arange(100))
        for n in range(n_copies)
    )
    links = [
        neighbors
        for _, _, neighbors in shard_search._search_probe_batch(
            sets, 80, count_links=False
        )
        if neighbors
    ]
    assert (
        links == [[0]] * (n_copies - 1)
        and sum(probe_sizes) <= shard_search.INITIAL_PROBE_SIZE * n_copies
    )


def test_handles_edge_cases_threshold_boundary_and_long_texts(spark):
    long_text = prose(3, 120_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        "One",
        "one two",
        "ÉCOLE",
        "école",
        "a b c d e",
        "A\tB c d\ne ",
        "a a a a a",
        "a " * 50,
    ]
    texts += [make_numbered_words(0, n + 4) for n in (100, 80)] + [
        make_numbered_words(500, n + 504) for n in (100, 79)
    ]
    by_id = dict(
        enumerate(
            [
                *texts,
                long_text,
                long_text + " more",
                long_text[: len(long_text) // 2] + prose(4, 60_000),
            ]
        )
    )
    assert collect_sorted_rows(
        jaccard_components(documents(spark, list(by_id.items()))).drop("n_rows")
    ) == brute_force_jaccard_join(by_id)


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, prose(1)),
        (2, prose(1) + " end"),
        (2, prose(1) + " end"),
        (None, prose(1)),
        (4, None),
        (5, None),
    ]
    rows += [(6, prose(2), lang, "web") for lang in ("fr", "es", "de", "en")]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = deduplicate_by_component(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "lang")) == [
        (None, None),
        (2, None),
        (4, None),
        (5, None),
        (6, "de"),
    ]
    assert_clashing_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
