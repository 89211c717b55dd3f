"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.runtime import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = ("ta", "re", "mon", "li", "sa", "ver", "o", "nu")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "nul\x00byte \x1c\x1f\x85",
    "no\u00a0break\u00a0\n\n\u2003wide\u3000 ",
    "Straße İstanbul ÉCOLE e\u0301 日本語 😀👍🏽 ٣٤٥",
    "it's  they'LL   'd\r\n\r\n  <|endoftext|>  ",
    "#*$%&|<> 1234 !!!",
]
CLASHING_NAMES = [
    *[
        "key",
        "value",
        "weight",
        "salt",
        "counts",
        "Counts_",
        "verdict",
        "group",
        "fences_2",
        "fences_2_key",
        "kept",
    ],
    *[
        "lines",
        "lines_id",
        "lines__keys",
        "keeper",
        "is_copy",
        "is_copy_key",
        "block",
        "shard",
        "found",
        "ids",
        "part",
    ],
    *[
        "features",
        "payload",
        "original",
        "id",
        "vector",
        "score",
        "a.b",
        "back`tick",
        "*",
    ],
]


def prose(seed: int, n_words: int = 60, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate deterministic text from random pseudo-words, with nine words per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (doc_id, text, *(rest or [None, None]), text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns. Each contains its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns added by `with_clashing_columns` are present, in order and unchanged."""
    row = result_df.first()
    assert [
        value for name, value in zip(result_df.columns, row) if name in CLASHING_NAMES
    ] == CLASHING_NAMES
