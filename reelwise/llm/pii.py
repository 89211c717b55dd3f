"""Detect and redact PII using regex patterns and a conditional random field (CRF) over word shapes.

The patterns match standard formats. The CRF uses the shapes of each word and its neighbours, such as
(ddd) ddd-dddd, and a few context keywords. It covers what the patterns miss: national phone numbers, obfuscated
addresses, account numbers, credentials and names with titles. A CRF span is kept if it passes validation for its kind
and overlaps no pattern match. A credential is also kept on a partial overlap, since its digits may match by chance.
Key-value pairs such as key=value and "key":"value" are tokenized as three words.

A null or empty text has no spans and is unchanged by redaction. Long texts are not truncated.
Ties between label paths go to the lower labels, compared from the end backwards. The non-PII label is the lowest.
These are column expressions, so duplicate rows, empty tables and other columns do not affect them.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.crf import ChainCrf, TokenSequences
from reelwise.llm.frames import sanitize_text, apply_batched_udf
from reelwise.llm.pii_patterns import (
    PATTERNS,
    PREFILTER_PATTERN,
    is_valid_match,
    find_pattern_spans,
)
from reelwise.llm.words import WordBatch

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"d" * 10 + b"x" * (26 + 128),
)
# Keywords that precede PII or appear in obfuscated PII, grouped by category.
CONTEXT_KEYWORDS = {
    "at": ["[at]", "(at)"],
    "dot": ["[dot]", "(dot)"],
    "phone": ["phone", "tel", "fax", "mobile", "telefon", "teléfono", "téléphone"],
    "identity": ["ssn"],
    "account": ["iban"],
    "secret": ["token", "secret", "password", "passwd", "api_key", "apikey", "bearer"],
    "issued_key": [],
    "title": ["mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sr", "sra"],
}
# Suffixes of config keys that hold credentials, such as DB_PASSWORD or accessToken.
SECRET_NAME_PATTERN = (
    "(token|secret|passw(or)?d|pwd|(api|access|private|secret)[_-]?key)'?:?$"
)
KEY_VALUE_DELIMITERS = b"=&"
# Documented API key prefixes of widely used services.
API_KEY_PATTERN = (
    r"^\W?(A[KS]IA[A-Z0-9]{16}\b|(gh[opsu]_|xox[abp]-|AIza|[rs]k_live_)[\w-]{16})"
)
MIN_API_KEY_LENGTH = 20
OPENING_MARKS, CLOSING_MARKS = "'`<[{*", "'`>)]}*#$%.,;:!?"


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger with BIO labels: 2k + 1 begins a span of the k-th kind, and 2k + 2 continues it."""

    kinds: tuple[str, ...]
    field: ChainCrf

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_rows: int = 5000) -> "PiiTagger":
        """Train on a hash sample of up to `max_rows` sentence-length rows of text and (kind, start, end) spans."""
        non_blank_df = labelled_df.filter(F.col("text").rlike(r"\S")).select(
            sanitize_text("text").alias("text"), "spans"
        )
        examples = non_blank_df.orderBy(F.xxhash64("text"), "text").take(max_rows)
        labelled_kinds = {span["kind"] for _, spans in examples for span in spans or []}
        if not labelled_kinds:
            raise ValueError("The labelled table marks no personal data.")
        kinds = (*PATTERNS, *sorted(labelled_kinds - set(PATTERNS)))
        words = _tokenize(pa.array([text for text, _ in examples]))
        starts, ends = (
            words.code_point_offsets(byte_offsets, words.text_of)
            for byte_offsets in (words.starts, words.ends)
        )
        labels = np.zeros(len(starts), np.int64)
        for (_, spans), word_start, word_end in zip(
            examples, words.offsets, words.offsets[1:]
        ):
            for span in spans or []:
                word_indices = word_start + np.flatnonzero(
                    (starts[word_start:word_end] < span["end"])
                    & (ends[word_start:word_end] > span["start"])
                )
                labels[word_indices] = 2 * kinds.index(span["kind"]) + 2
                labels[word_indices[:1]] -= 1
        return cls(
            kinds,
            ChainCrf.fit(_build_token_sequences(words), labels, 2 * len(kinds) + 1),
        )

    def spans(self, text: Column | str) -> Column:
        """Return (kind, start, end, by_pattern) spans in code points, end exclusive, sorted by start and then `kinds`."""
        return apply_batched_udf(
            lambda texts: pa.array(self.find(texts), pa.list_(SPAN_TYPE)),
            SPANS_SCHEMA,
            sanitize_text(text),
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each span with a placeholder such as [EMAIL]. Overlapping spans share the first span's placeholder."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            indexed_spans = enumerate(self.find(texts))
            redacted = [
                _mask_spans(texts[row].as_py(), spans) if spans else None
                for row, spans in indexed_spans
            ]
            return pa.array(redacted, pa.string())

        return F.coalesce(
            apply_batched_udf(redact_batch, "string", sanitize_text(text)), text
        )

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return the same result as `spans` for an Arrow array with no nulls."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
            spans_by_row[row] = [
                (*span, True) for span in find_pattern_spans(texts[row].as_py())
            ]
        coverage_masks: dict[int, np.ndarray] = {}
        for row, kind, start, end in self._field_spans(_tokenize(texts)):
            if row not in coverage_masks:
                coverage_masks[row] = _build_coverage_mask(spans_by_row[row])
            overlap_length = coverage_masks[row][start:end].sum()
            if overlap_length == 0 or (
                kind == "secret" and overlap_length < end - start
            ):
                spans_by_row[row].append((kind, start, end, False))
        return [
            sorted(spans, key=lambda span: (span[1], self.kinds.index(span[0])))
            for spans in spans_by_row
        ]

    def _field_spans(self, words: WordBatch) -> Iterator[tuple[int, str, int, int]]:
        labels = self.field.decode(_build_token_sequences(words))
        tagged_indices = np.flatnonzero(labels)
        kind_ids = (labels[tagged_indices] - 1) // 2
        rows = words.text_of[tagged_indices]
        is_continuation = labels[tagged_indices] % 2 == 0
        is_continuation &= (np.diff(tagged_indices + rows, prepend=-2) == 1) & (
            np.diff(kind_ids, prepend=-1) == 0
        )
        is_span_start = ~is_continuation
        is_span_end = ~np.roll(is_continuation, -1)
        byte_starts = words.starts[tagged_indices[is_span_start]]
        byte_ends = words.ends[tagged_indices[is_span_end]]
        starts = words.code_point_offsets(byte_starts, rows[is_span_start])
        spans = np.column_stack(
            [
                rows[is_span_start],
                kind_ids[is_span_start],
                starts,
                byte_starts,
                byte_ends,
            ]
        )
        for row, kind_id, start, byte_start, byte_end in spans.tolist():
            span_text = (
                words.data[byte_start:byte_end].tobytes().decode().rstrip(CLOSING_MARKS)
            )
            value = span_text.lstrip(OPENING_MARKS)
            if value and is_valid_match(self.kinds[kind_id], value):
                yield row, self.kinds[kind_id], start + len(span_text) - len(
                    value
                ), start + len(span_text)


def _tokenize(texts: pa.Array) -> WordBatch:
    """Split texts into words, replacing double quotes with spaces so that offsets are preserved."""
    return WordBatch(pc.replace_substring(texts, '"', " "), KEY_VALUE_DELIMITERS)


def _build_token_sequences(words: WordBatch) -> TokenSequences:
    """Build one sequence per text. Words with the same shape and keyword category share a token type."""
    shape_ids, shapes = words.encode(WORD_SHAPE_TABLE)
    token_types = pc.dictionary_encode(
        shape_ids * np.int64(len(CONTEXT_KEYWORDS) + 1) + _match_context_keywords(words)
    )
    shapes, categories = shapes.to_pylist(), [*CONTEXT_KEYWORDS, None]
    id_pairs = (
        divmod(code, len(CONTEXT_KEYWORDS) + 1)
        for code in token_types.dictionary.to_pylist()
    )
    return TokenSequences(
        token_types.indices.to_numpy(),
        words.counts,
        [
            _extract_features(shapes[shape_id], categories[category_id])
            for shape_id, category_id in id_pairs
        ],
    )


def _match_context_keywords(words: WordBatch) -> np.ndarray:
    """Return each word's category index in `CONTEXT_KEYWORDS`, or `len(CONTEXT_KEYWORDS)` if it has no match."""
    keyword_to_category = {
        keyword + suffix: category_id
        for category_id, keywords in enumerate(CONTEXT_KEYWORDS.values())
        for keyword in keywords
        for suffix in ("", ".", ":")
    }
    tokens = words.spellings()
    byte_lengths = words.ends - words.starts
    lowercase_tokens = pc.ascii_lower(tokens)
    keyword_indices = pc.index_in(
        lowercase_tokens, pa.array(list(keyword_to_category), pa.large_string())
    )
    category_ids = np.array([*keyword_to_category.values(), len(CONTEXT_KEYWORDS)])[
        keyword_indices.fill_null(len(keyword_to_category)).to_numpy()
    ]

    assignment_indices = np.flatnonzero(
        np.isin(words.data[words.ends - 1], list(b"=:"))
    )
    is_standalone_delimiter = byte_lengths[assignment_indices] == 1
    key_indices = np.maximum(
        assignment_indices - is_standalone_delimiter,
        words.offsets[words.text_of[assignment_indices]],
    )
    is_secret = pc.match_substring_regex(
        lowercase_tokens.take(key_indices), SECRET_NAME_PATTERN
    ).to_numpy(zero_copy_only=False)
    category_ids[key_indices[is_secret]] = list(CONTEXT_KEYWORDS).index("secret")

    long_token_indices = np.flatnonzero(byte_lengths >= MIN_API_KEY_LENGTH)
    is_api_key = pc.match_substring_regex(
        tokens.take(long_token_indices), API_KEY_PATTERN
    ).to_numpy(zero_copy_only=False)
    category_ids[long_token_indices[is_api_key]] = list(CONTEXT_KEYWORDS).index(
        "issued_key"
    )
    return category_ids


def _extract_features(shape: str, keyword_category: str | None) -> list[str]:
    if keyword_category:
        return ["word", f"cue={keyword_category}"]
    stripped_shape = shape.lstrip(OPENING_MARKS).rstrip(CLOSING_MARKS)
    short_shape = re.sub(r"(.)\1++", r"\1", stripped_shape)
    char_classes = "".join(sorted(set(stripped_shape)))
    length_bucket = min(len(stripped_shape).bit_length(), 6)
    looks_random = len(short_shape) > 12 or (
        len(short_shape) > 3 and len(stripped_shape) >= 16 and stripped_shape.isalpha()
    )
    return [
        "word",
        f"brief={'jumble' if looks_random else short_shape}",
        f"exact={stripped_shape if len(stripped_shape) <= min(24, 2 * stripped_shape.count('d')) else 'word'}",
        f"classes={char_classes}",
        f"size={char_classes}{length_bucket}",
        f"marks={re.sub('[Xxd]', '', char_classes)}{length_bucket}",
        f"ending={shape[-1] if shape[-1] in CLOSING_MARKS else ''}",
    ]


def _build_coverage_mask(spans: list[tuple]) -> np.ndarray:
    covered = np.zeros(max((end for _, _, end, _ in spans), default=0), bool)
    for _, start, end, _ in spans:
        covered[start:end] = True
    return covered


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
