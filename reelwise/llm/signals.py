"""Text quality signals: counts and ratios computed over each full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.llm.frames import sanitize_text, apply_batched_udf, make_struct_array
from reelwise.llm.words import (
    WordBatch,
    flatten_code_points,
    sum_runs,
    splitmix64,
    rolling_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_top_word",
    "n_stutters",
)


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of `COUNT_FIELDS`, all 0 for a null or empty text. Words are split on ASCII whitespace.

    - word_chars, n_symbols, n_letters, n_capitals: code points in words, in total and per character class.
    - n_dup_lines: non-blank lines that duplicate an earlier line.
    - n_repeat_words: words covered by an 8-gram that occurs more than once in the text.
    - n_top_word: occurrences of the most frequent word. n_stutters: words equal to the previous word.
    """
    return apply_batched_udf(
        _count_batch,
        ", ".join(f"{name} long" for name in COUNT_FIELDS),
        sanitize_text(text),
    )


def compute_ratios(counts: Column) -> dict[str, Column]:
    """Return the length-normalized signals by name. All are 0 for a text without words."""
    n_words = F.greatest(counts["n_words"], F.lit(1))
    n_chars = F.greatest(counts["word_chars"], F.lit(1))
    return {
        "word_length": counts["word_chars"] / n_words,
        "symbols_per_word": counts["n_symbols"] / n_words,
        "duplicate_lines_per_word": counts["n_dup_lines"] / n_words,
        "repeated_share": counts["n_repeat_words"] / n_words,
        "non_letter_share": (counts["word_chars"] - counts["n_letters"]) / n_chars,
        "capital_share": counts["n_capitals"] / n_chars,
        "top_word_share": F.greatest(counts["n_top_word"] - 1, F.lit(0)) / n_words,
        "stutter_share": counts["n_stutters"] / n_words,
    }


def _count_batch(texts: pa.Array) -> pa.StructArray:
    words = WordBatch(texts)
    word_ids, vocabulary = words.encode()
    code_points, word_offsets = flatten_code_points(vocabulary)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return sum_runs(sum_runs(mask, word_offsets)[word_ids], words.offsets)

    text_word_keys = words.text_of << 32 | word_ids
    distinct_keys, occurrences = np.unique(text_word_keys, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_keys >> 32, occurrences)
    return make_struct_array(
        n_words=words.counts,
        word_chars=count_per_text(np.ones(len(code_points), bool)),
        n_symbols=count_per_text(
            np.isin(code_points, [ord(symbol) for symbol in SYMBOLS])
        ),
        n_dup_lines=np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ),
        n_repeat_words=sum_runs(
            _repeated_ngram_mask(word_ids, words.text_of), words.offsets
        ),
        n_letters=count_per_text(np.strings.isalpha(code_points.view("U1"))),
        n_capitals=count_per_text(np.strings.isupper(code_points.view("U1"))),
        n_top_word=top_word_counts,
        n_stutters=sum_runs(np.diff(text_word_keys, prepend=-1) == 0, words.offsets),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    hashes = rolling_hashes(splitmix64(word_ids), REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_keys = hashes[starts] + text_indices[starts].astype(np.uint64)
    sorted_keys = np.sort(ngram_keys)
    repeated_keys = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    mask = np.zeros(len(word_ids), bool)
    if len(repeated_keys):
        starts = starts[
            repeated_keys.take(repeated_keys.searchsorted(ngram_keys), mode="clip")
            == ngram_keys
        ]
        mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
