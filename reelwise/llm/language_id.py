"""Span-level language identification for mixed-language text.

Words are split at script boundaries. A word's candidates are restricted to the languages seen in its script
during training. Each candidate scores the word by its character n-grams. Viterbi decoding then finds the best
label sequence for a text's words, with a penalty for every language switch. A text's main language is the one with
the most letters, so scripts written without spaces carry the same weight as those written with spaces.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import (
    slice_by_bytes,
    sanitize_text,
    apply_batched_udf,
    make_struct_array,
)
from reelwise.llm.scripts import NO_LETTER, split_by_script
from reelwise.llm.words import (
    WordBatch,
    flatten_code_points,
    expand_ranges,
    lengths_to_offsets,
)
from reelwise.runtime import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 256
GRAM_BITS = 15
N_GRAMS = 2**GRAM_BITS
N_FEATURES = N_GRAMS + NO_LETTER + 1
MIN_SCRIPT_SHARE = 0.01
SMOOTHING = 0.02
LANE_WORDS = 2_048
SCORE_BYTES = 2**23
PREDICTION = "lang string, score double, spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities indexed by (language, hashed n-gram), and a candidate mask indexed by (language, script)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit the model by counting n-grams and scripts over all rows with non-null text and lang, including duplicates.

        Counts are pre-aggregated per partition. The model has a fixed size per language and at most `MAX_LANGUAGES` languages.
        """
        labelled = docs.filter("lang IS NOT NULL").select(
            F.col("lang").cast("string"), sanitize_text("text").alias("text")
        )
        language_rows = collect_at_most(
            labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        names = sorted(name for (name,) in language_rows)
        partial_counts = labelled.mapInArrow(
            partial(_count_features, languages=names), "cell long, n double"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(names), N_FEATURES))
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

        has_words = counts[:, N_GRAMS:].any(axis=1)
        count_blocks = np.split(counts[has_words], [N_GRAMS], axis=1)
        ngram_freqs, script_freqs = (
            block / block.sum(axis=1, keepdims=True) for block in count_blocks
        )
        candidates = script_freqs >= MIN_SCRIPT_SHARE
        return cls(
            tuple(name for name, is_trained in zip(names, has_words) if is_trained),
            np.log((1 - SMOOTHING) * ngram_freqs + SMOOTHING / N_GRAMS).astype(
                np.float32
            ),
            candidates | ~candidates.any(axis=0),
        )

    def predict(self, text: Column | str, switch_penalty: float = 30.0) -> Column:
        """Return a struct of the main `lang`, its `score`, and `spans` of (lang, start, end) in code points.

        The score, from 0 to 1, is the language's share of the letters times its probability over the words assigned to it.
        Ties go to the language that sorts first. If no language uses a word's script, all languages are candidates.
        A text that is null or has no letters gets `und`, a score of 0 and no spans, as does every text if the model has
        no languages. Texts are never truncated. Duplicate rows and other columns do not affect the result.
        """
        batch_bytes = SCORE_BYTES // max(4, len(self.languages))
        return apply_batched_udf(
            partial(self._label, penalty=switch_penalty),
            PREDICTION,
            sanitize_text(text),
            batch_bytes,
        )

    def _label(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        words = _ScriptWords(texts)
        text_idx = words.text_of
        scores = self._word_scores(words).take(words.ids, axis=1)
        labels = viterbi_decode(
            scores, np.bincount(text_idx, minlength=len(texts)), penalty
        )

        text_lang_idx = text_idx * len(scores) + labels
        letter_counts = np.bincount(
            text_lang_idx, words.n_letters[words.ids], len(texts) * len(scores)
        ).reshape(len(texts), -1)
        main_lang = letter_counts.argmax(axis=1)
        n_letters = letter_counts.sum(axis=1)
        main_word_idx = np.flatnonzero(labels == main_lang[text_idx])
        log_likelihoods = np.column_stack(
            [
                np.bincount(text_idx[main_word_idx], row[main_word_idx], len(texts))
                for row in scores
            ]
        )
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        probability = likelihoods[np.arange(len(texts)), main_lang] / likelihoods.sum(
            axis=1
        )

        is_span_start = np.diff(text_lang_idx, prepend=-1) != 0
        names = pa.array([*self.languages, UNDETERMINED])
        spans = make_struct_array(
            lang=names.take(labels[is_span_start]),
            start=words.edges(is_span_start)[0],
            end=words.edges(np.roll(is_span_start, -1))[1],
        )
        return make_struct_array(
            lang=names.take(np.where(n_letters > 0, main_lang, len(self.languages))),
            score=probability * letter_counts.max(axis=1) / n_letters.clip(min=1),
            spans=pa.ListArray.from_arrays(
                text_idx[is_span_start].searchsorted(np.arange(len(texts) + 1)), spans
            ),
        )

    def _word_scores(self, words: "_ScriptWords") -> np.ndarray:
        """Return log-likelihoods by (language, vocabulary entry), averaged over the overlapping n-grams so each letter counts once."""
        scores = np.zeros((max(1, len(self.languages)), len(words.scripts)), np.float32)
        for row, log_probs, candidates in zip(
            scores, self.log_probabilities, self.candidates
        ):
            letter_scores = (
                sum(log_probs.take(ngrams) for ngrams in words.grams)
                * words.counts
                / len(words.grams)
            )
            row[:] = np.where(
                candidates[words.scripts],
                np.add.reduceat(letter_scores, words.offsets[:-1]),
                -np.inf,
            )
        return scores


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode concatenated texts, returning the labels that maximise the sum of (label, word) scores minus switch penalties.

    Texts are split into chunks (lanes) that are decoded in lockstep. A lane is recomputed whenever the previous lane's final
    scores differ from its initial scores, so the result is exact. Paths converge quickly, so one extra pass is usually enough.
    """
    text_starts = lengths_to_offsets(lengths)
    n_lanes = -(-lengths // LANE_WORDS)
    lane_in_text = expand_ranges(np.zeros_like(n_lanes), n_lanes)
    lane_starts = np.repeat(text_starts[:-1], n_lanes) + lane_in_text * LANE_WORDS
    lane_lengths = np.diff(lane_starts, append=text_starts[-1])
    trellis = np.empty_like(scores)
    initial_scores = np.zeros((len(scores), len(lane_starts)), scores.dtype)
    stale_lanes = np.arange(len(lane_starts))
    while len(stale_lanes):
        word_idx, path_scores = _advance(
            scores,
            lane_starts[stale_lanes],
            lane_lengths[stale_lanes],
            initial_scores[:, stale_lanes],
            penalty,
        )
        trellis[:, word_idx] = path_scores
        carried_scores = np.where(
            lane_in_text > 0, np.maximum(trellis[:, lane_starts - 1], -penalty), 0
        )
        stale_lanes = np.flatnonzero((carried_scores != initial_scores).any(axis=0))
        initial_scores = carried_scores
    return _backtrack(trellis, text_starts[1:][lengths > 0] - 1, penalty)


def _advance(
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    entering: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass over the given lanes. Return word indices and each label's path score relative to the best at each word.

    The switch penalty is uniform, so each step is linear in the number of labels.
    """
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    word_idx = starts[order][
        expand_ranges(np.zeros_like(n_active), n_active)
    ] + np.repeat(np.arange(len(n_active)), n_active)
    path_scores = scores.take(word_idx, axis=1)
    prev_scores = entering[:, order]
    for step in np.split(path_scores, n_active.cumsum()[:-1], axis=1):
        step += prev_scores[:, : step.shape[1]]
        step -= np.maximum.reduce(step)
        prev_scores = np.maximum(step, -penalty)
    return word_idx, path_scores


def _backtrack(
    trellis: np.ndarray, last_word_idx: np.ndarray, penalty: float
) -> np.ndarray:
    """Recover the best path. Each span takes the best label at its last word and extends back until that label trails by more than `penalty`."""
    best_labels = trellis.argmax(axis=0)
    is_boundary = trellis < -penalty
    is_boundary[:, last_word_idx] = True
    prev_span_end = np.full(len(best_labels), -1)
    for label, boundary_mask in enumerate(is_boundary):
        last_boundary = np.maximum.accumulate(
            np.where(boundary_mask, np.arange(len(boundary_mask)), -1)
        )
        np.copyto(prev_span_end[1:], last_boundary[:-1], where=best_labels[1:] == label)
    span_ends = [len(best_labels) - 1]
    while span_ends[-1] >= 0:
        span_ends.append(prev_span_end.item(span_ends[-1]))
    span_ends = np.array(span_ends[::-1])
    return np.repeat(best_labels[span_ends[1:]], np.diff(span_ends))


class _ScriptWords:
    """A batch's words that contain a letter, split at script boundaries, with text indices (`text_of`) and vocabulary `ids`.

    Each vocabulary entry has a script, a letter count (`n_letters`) and, per character, the hashed 1- to 3-grams around it.
    """

    def __init__(self, texts: pa.Array):
        self._spaced = WordBatch(texts)
        self._spaced_ids, vocabulary = self._spaced.encode()
        code_points, self._spaced_offsets = flatten_code_points(
            pc.utf8_lower(vocabulary)
        )
        self.offsets, self.n_letters, self.scripts = split_by_script(
            code_points, self._spaced_offsets
        )
        first_segments = self.offsets.searchsorted(self._spaced_offsets)
        n_segments = (
            np.diff(first_segments) * (self.n_letters[first_segments[:-1]] > 0)
        )[self._spaced_ids]
        self._spaced_of = np.repeat(np.arange(len(n_segments)), n_segments)
        self.ids = expand_ranges(first_segments[self._spaced_ids], n_segments)
        self.text_of = self._spaced.text_of[self._spaced_of]

        # ASCII digits and punctuation carry no language signal, so treat them as word boundaries.
        self.counts = (code_points >= 0x80) | (
            (code_points >= ord("a")) & (code_points <= ord("z"))
        )
        code_points = code_points * self.counts
        prev_chars = np.roll(code_points, 1)
        next_chars = np.roll(code_points, -1)
        prev_chars[self.offsets[:-1]] = next_chars[self.offsets[1:] - 1] = 0
        self.grams = []
        hash_state = np.zeros_like(code_points)
        for chars in (code_points, prev_chars, next_chars):
            hash_state = (hash_state + chars + 1) * np.uint32(0x9E3779B1)
            self.grams.append((hash_state >> (32 - GRAM_BITS)).astype(np.intp))

    def edges(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the selected words, in code points from the start of their texts."""
        parent_idx = self._spaced_of[mask]
        ids = self.ids[mask]
        starts = self._spaced.code_point_offsets(
            self._spaced.starts[parent_idx], self.text_of[mask]
        )
        base_offsets = starts - self._spaced_offsets[self._spaced_ids[parent_idx]]
        return base_offsets + self.offsets[ids], base_offsets + self.offsets[ids + 1]


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), N_FEATURES))
    for batch in batches:
        for language in batch["lang"].unique():
            language_counts = counts[languages.index(language.as_py())]
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_by_bytes(texts, SCORE_BYTES // 4):
                words = _ScriptWords(texts[row_slice])
                word_counts = np.bincount(words.ids, minlength=len(words.scripts))
                weights = np.repeat(word_counts, np.diff(words.offsets)) * words.counts
                language_counts[:N_GRAMS] += sum(
                    np.bincount(ngrams, weights, N_GRAMS) for ngrams in words.grams
                )
                language_counts[N_GRAMS:] += np.bincount(
                    words.scripts, word_counts * words.n_letters, NO_LETTER + 1
                )
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "n": counts.flat[nonzero_idx]})
