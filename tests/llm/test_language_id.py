"""Test Viterbi decoding against exhaustive search, mixed-language spans and held-out accuracy."""

import random
import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest

from reelwise.llm import jobs, language_id
from reelwise.llm.language_id import LanguageModel, viterbi_decode
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import read_input

# Synthetic languages. The last two share a script.
SYLLABLES = {
    "cy": ["да", "но", "ми", "ру"],
    "ka": ["ka", "zu", "ki", "wok"],
    "le": ["le", "mé", "tre", "son"],
}


def generate_text(language: str, n_words: int, seed: int = 99) -> str:
    return prose(seed, n_words, SYLLABLES[language])


def unspaced(n_characters: int, seed: int = 99) -> str:
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5A00), k=n_characters))
    )


def letter_fraction(part: str, text: str) -> float:
    return sum(map(str.isalpha, part)) / sum(map(str.isalpha, text))


def predict_languages(spark, model: LanguageModel, texts: list, **options) -> list:
    docs = with_clashing_columns(documents(spark, list(enumerate(texts)))).coalesce(1)
    return [
        prediction
        for _, prediction in sorted(
            docs.select("doc_id", model.predict("text", **options)).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (None, generate_text(language, 200, seed), language, None)
        for language in SYLLABLES
        for seed in (1, 2, 2)
    ]
    rows += [
        (1, None, "blank", None),
        (2, "123", "blank", None),
        (3, "unlabelled words", None, None),
    ]
    return LanguageModel.fit(with_clashing_columns(documents(spark, rows)))


@pytest.mark.parametrize("lane_words", [language_id.LANE_WORDS, 2, 1])
def test_viterbi_matches_exhaustive_search(monkeypatch, lane_words):
    monkeypatch.setattr(language_id, "LANE_WORDS", lane_words)
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 7, 1, 7, 2])
    scores, expected = rng.normal(size=(3, 21)), []
    scores[0, ::5] = -np.inf
    for doc_scores in np.split(scores, lengths.cumsum()[:-1], axis=1):
        paths = product(range(3), repeat=doc_scores.shape[1])
        totals = {
            path: doc_scores[path, range(len(path))].sum()
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in paths
        }
        expected += max(totals, key=totals.get)
    assert viterbi_decode(scores, lengths, 0.8).tolist() == expected


def test_viterbi_propagates_initial_state_across_all_lanes(monkeypatch):
    monkeypatch.setattr(language_id, "LANE_WORDS", 4)
    scores = np.zeros((2, 100))
    scores[1, 0], scores[0, 1:] = 2, 0.01
    assert viterbi_decode(scores, np.array([100]), 30.0).tolist() == [1] * 100


def test_viterbi_decodes_million_words_in_two_passes(monkeypatch):
    calls, advance = [], language_id._advance
    monkeypatch.setattr(
        language_id, "_advance", lambda *args: calls.append(1) or advance(*args)
    )
    labels = np.arange(1_000_000) // 50 % 3
    scores = np.eye(3, dtype=np.float32)[:, labels] * 4
    assert (
        np.array_equal(viterbi_decode(scores, np.array([len(labels)]), 30.0), labels)
        and len(calls) == 2
    )


def test_unspaced_scripts_are_weighted_by_letter_count_and_can_switch_mid_word(spark):
    rows = [
        (1, unspaced(3_000, seed=1), "zh", None),
        (2, generate_text("le", 500), "le", None),
    ]
    footer = generate_text("le", 3)
    texts = [
        unspaced(5_000),
        f"{unspaced(500)}\n{footer}",
        f"«Leméson{unspaced(40)}。tre»",
    ]
    long_doc, with_footer, mixed_script = predict_languages(
        spark, LanguageModel.fit(documents(spark, rows)), texts
    )
    assert (long_doc.lang, long_doc.score, long_doc.spans) == (
        "zh",
        1,
        [("zh", 0, 5_000)],
    )
    assert (with_footer.lang, with_footer.score) == (
        "zh",
        pytest.approx(1 - letter_fraction(footer, texts[1])),
    )
    assert (mixed_script.lang, mixed_script.spans) == (
        "zh",
        [("le", 0, 8), ("zh", 8, 49), ("le", 49, 53)],
    )


def test_spans_match_language_boundaries_in_mixed_text(spark, model):
    parts = [
        ("le", generate_text("le", 18)),
        ("cy", generate_text("cy", 1)),
        ("ka", generate_text("ka", 45)),
    ]
    text = " 12 ".join(part for _, part in parts)
    (prediction,) = predict_languages(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert (prediction.lang, prediction.score) == (
        "ka",
        pytest.approx(letter_fraction(parts[2][1], text)),
    )


def test_single_foreign_word_gets_own_span_only_with_low_switch_penalty(spark, model):
    text = f"{generate_text('le', 18)} kazu {generate_text('le', 18)}"
    assert [
        len(predict_languages(spark, model, [text], switch_penalty=penalty)[0].spans)
        for penalty in (30.0, 1.0)
    ] == [1, 3]


def test_ties_resolve_to_first_language_and_long_texts_are_not_truncated(spark, model):
    suffix = generate_text("ka", 30_000)
    texts = ["kazu дано", f"{generate_text('le', 20_000)} {suffix}"]
    tie, long_doc = predict_languages(spark, model, texts)
    assert (tie.lang, long_doc.lang) == ("cy", "ka")
    assert (tie.score, long_doc.score) == pytest.approx(
        (0.5, letter_fraction(suffix, texts[1]))
    )


def test_word_predictions_match_reference_ngram_model(spark, model):
    def hash_ngrams(text: str) -> list[int]:
        """Return hash buckets for each letter's unigram, bigram (adding the previous letter) and trigram (adding the next)."""
        code_points = [
            0,
            *(ord(letter) * letter.isalpha() for letter in text.lower()),
            0,
        ]
        buckets = []
        for before, letter, after in zip(code_points, code_points[1:], code_points[2:]):
            states = accumulate(
                (letter, before, after),
                lambda state, x: (state + x + 1) * 0x9E3779B1,
                initial=0,
            )
            buckets += [
                state % 2**32 >> 32 - language_id.GRAM_BITS
                for state in states
                if letter
            ][1:]
        return buckets

    def compute_likelihood(word: str, language: str) -> float:
        counts = Counter(
            ngram
            for seed in (1, 2, 2)
            for ngram in hash_ngrams(generate_text(language, 200, seed))
        )
        frequencies = (
            np.array([counts[ngram] for ngram in hash_ngrams(word)]) / counts.total()
        )
        return np.prod(
            (1 - language_id.SMOOTHING) * frequencies
            + language_id.SMOOTHING / language_id.N_GRAMS
        ) ** (1 / 3)

    words = ["kale", "sonki", "wokmé", "o", "trezu", "kizule"]
    for word, prediction in zip(words, predict_languages(spark, model, words)):
        likelihoods = {
            language: compute_likelihood(word, language) for language in ("ka", "le")
        }
        assert prediction.lang == max(likelihoods, key=likelihoods.get)
        assert prediction.score == pytest.approx(
            likelihoods[prediction.lang] / sum(likelihoods.values()), rel=1e-4
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == tuple(SYLLABLES)
    for text, prediction in zip(
        EDGE_CASE_TEXTS * 2,
        predict_languages(spark, model, EDGE_CASE_TEXTS * 2),
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, [])
    assert [
        tuple(prediction) for prediction in predict_languages(spark, model, [None])
    ] == [("und", 0, [])]


def test_fit_and_predict_handle_empty_input(spark, model):
    assert (
        predict_languages(
            spark, LanguageModel.fit(documents(spark, [])), ["some words"]
        )[0].lang
        == "und"
    )
    assert predict_languages(spark, model, []) == []


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = read_input(medium_dir, "documents").to_pandas()
    result = jobs.language_predictions(spark, medium_dir).toPandas().merge(docs)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.97 and result.score.between(0, 1).all()
