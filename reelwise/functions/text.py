"""Unicode-aware text cleaning and tokenisation, evaluated entirely in the JVM."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.lists import array_literal

WORD_PATTERN = r"\P{IsWhite_Space}+"
LIST_WORD_PATTERN = r"[^\p{IsWhite_Space}-]+"
ALPHA_WORD_PATTERN = r"\p{L}{2,}"
# Matches a word without its leading and trailing punctuation.
TRIMMED_WORD_PATTERN = r"[\p{L}\p{N}](?:\P{IsWhite_Space}*[\p{L}\p{N}])?"
# Matches tokens delimited by spaces, tabs, line feeds and ASCII punctuation other than the apostrophe.
SEQUENCE_WORD_PATTERN = r"[^\t\n -&(-/:-@\[-`{-~]+"


def tokens(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern` in order. By default, tokenise on whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the tokens in `text`. Returns 0 for blank text and null for null input."""
    return F.regexp_count(text, F.lit(pattern))


def normalise(text: Column) -> Column:
    """Lowercase the text, keep words of three or more characters, then replace each run of digits with a space."""
    long_words = tokens(F.lower(text), r"[\p{L}\p{N}_]{3,}")
    return F.regexp_replace(F.array_join(long_words, " "), r"\p{Nd}+", " ")


def remove_stop_words(text: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from space-separated text, preserving the order and duplicates of the remaining words."""
    excluded_words = sorted({"", *stop_words})
    return F.array_join(
        F.filter(F.split(text, " "), lambda word: ~word.isin(excluded_words)), " "
    )


def fold_characters(text: Column, folds: Mapping[str, str]) -> Column:
    """Replace characters using the `folds` mapping. Replacements are not applied recursively."""
    if any(
        source.isascii() or not replacement.isascii()
        for source, replacement in folds.items()
    ):
        fold_map = F.map_from_arrays(
            array_literal(folds, "string"), array_literal(folds.values(), "string")
        )
        folded_chars = F.transform(
            tokens(text, "(?s)."),
            lambda char: F.coalesce(F.try_element_at(fold_map, char), char),
        )
        return F.array_join(folded_chars, "")

    # Fast path: non-ASCII to ASCII replacements cannot cascade, and ASCII-only words can be skipped.
    single_char_folds = {
        source: replacement
        for source, replacement in folds.items()
        if len(replacement) == 1
    }

    def fold_word(word: Column) -> Column:
        folded = F.translate(
            word, "".join(single_char_folds), "".join(single_char_folds.values())
        )
        for source in sorted(folds.keys() - single_char_folds.keys()):
            folded = F.replace(folded, F.lit(source), F.lit(folds[source]))
        return F.when(F.octet_length(word) == F.length(word), word).otherwise(folded)

    return F.array_join(F.transform(F.split(text, " "), fold_word), " ")
