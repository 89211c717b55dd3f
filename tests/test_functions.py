"""Unit tests for column expressions."""

import math
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.functions import distributions, lists, scalars, text, voting
from reelwise.runtime import create_literal_df

NAN = float("nan")


def evaluate(spark, function, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_strict_date_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2019-02-30",
        "2011-6-7",
        " 1987-04-12",
        "1987-04-12\n",
        "2008-10-21 00:00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(spark, scalars.strict_date, ["2020-02-29", *invalid_dates]) == [
        date(2020, 2, 29),
        *[None] * 8,
    ]


def test_bins_are_right_closed(spark):
    votes = [0.0, 6.5, 6.6, 10.0, 11.0, -1.0, NAN, None]
    labels = evaluate(
        spark,
        lambda vote: scalars.bin_with_labels(vote, [0, 6.5, 10], ["bad", "good"]),
        votes,
        "double",
    )
    assert labels == ["bad", "bad", "good", "good", None, None, None, None]


def test_label_encoding_is_alphabetical_and_round_trips(spark):
    labels = ["Malo", "Buena"]
    assert evaluate(
        spark, lambda label: scalars.encode_label(label, labels), [*labels, "other"]
    ) == [1, 0, None]
    assert evaluate(
        spark, lambda code: scalars.decode_label(code, labels), [1, 0, None], "int"
    ) == [*labels, None]


def test_binarize_maps_missing_values_to_zero(spark):
    assert evaluate(
        spark, lambda value: scalars.binarize(value, 7), [7.0, 8.0, NAN, None], "double"
    ) == [0, 1, 0, 0]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-1e15, 1e15)
        | st.floats(-1e308, 1e308)
        | st.integers(-(10**7), 10**7).map(lambda n: n / 20),
        min_size=50,
    )
)
def test_format_amount_matches_python_formatting(spark, amounts):
    amounts = [
        *amounts,
        1234.25,
        2.999,
        0.05,
        0.15,
        0.25,
        -0.05,
        -0.04,
        -0.0,
        1e23,
        2.0**62,
        -(2.0**1023) * 1.999,
    ]
    expected = [
        f"{amount + 0.0:,.{0 if amount.is_integer() else 1}f}" for amount in amounts
    ]
    assert evaluate(spark, scalars.format_amount, amounts, "double") == expected


def test_format_amount_text_formats_only_plain_numbers(spark):
    titles = ["1984", "-1234.25", "1e3", "1,500", "12 ", "abc", None]
    assert evaluate(spark, scalars.format_amount_text, titles) == [
        "1,984",
        "-1,234.2",
        *titles[2:],
    ]
    assert evaluate(spark, scalars.format_amount_text, ["-01" + "234" * 133]) == [
        "-1" + ",234" * 133
    ]


def test_word_count_splits_on_unicode_whitespace(spark):
    assert evaluate(
        spark, text.word_count, ["", " a  b ", "a\u00a0b\u3000c\n-", None]
    ) == [0, 2, 4, None]


def test_normalise_removes_digits_after_dropping_short_words(spark):
    raw = ["The Café, at 9!", "R2D2 won't stop", "to be", None]
    assert evaluate(spark, text.normalise, raw) == [
        "the café",
        "r d  won stop",
        "",
        None,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aB_9٣²éßЖ日🎬\u0301\u00a0 \n-'."), min_size=30))
def test_normalise_matches_python_regex(spark, texts):
    expected = [
        re.sub(r"\d+", " ", " ".join(re.findall(r"\w{3,}", raw.lower())))
        for raw in texts
    ]
    assert evaluate(spark, text.normalise, texts) == expected


def test_remove_stop_words_preserves_order_and_duplicates(spark):
    cleaned = evaluate(
        spark,
        lambda value: text.remove_stop_words(value, ["the"]),
        ["b the  a b", "the", None],
    )
    assert cleaned == ["b a b", "", None]


@pytest.mark.parametrize(
    ("folds", "raw", "plain"),
    [
        ({"ß": "ss", "ñ": "n", "ú": "u"}, " straße  ñandú Ñ", " strasse  nandu Ñ"),
        ({"🎬": "*", "—": ""}, "a🎬—😀", "a*😀"),
        ({"a": "b", "b": "éa", "é": "e", " ": "_"}, "ab é\n", "béa_e\n"),
        ({}, "é", "é"),
    ],
)
def test_fold_characters_does_not_chain_replacements(spark, folds, raw, plain):
    assert evaluate(
        spark, lambda value: text.fold_characters(value, folds), [raw, "", None]
    ) == [plain, "", None]


def test_sequence_tokens_split_on_punctuation_except_apostrophes(spark):
    words = evaluate(
        spark,
        lambda value: text.tokens(value, text.SEQUENCE_WORD_PATTERN),
        ["l'été-a_b [c]&d\u00a0e\\f"],
    )
    assert words == [["l'été", "a", "b", "c", "d\u00a0e", "f"]]


def test_replace_unknown_categories_preserves_positions(spark):
    replaced = evaluate(
        spark,
        lambda value: lists.replace_unknown_categories(value, ["A"]),
        ["A-x--A", ""],
    )
    assert replaced == ["A-OTROS-OTROS-A", "OTROS"]


def test_pad_left_pads_and_truncates_at_start(spark):
    padded = evaluate(
        spark,
        lambda ids: lists.pad_left(ids, 3),
        [[2, 1], [1, 2, 3, 4], []],
        "array<int>",
    )
    assert padded == [[0, 2, 1], [2, 3, 4], [0, 0, 0]]


def test_majority_vote_returns_class_zero_on_tie(spark):
    predictions = [[0, 1, 1], [0, 1, None], [None, 1, None], [None, None, None]]
    votes = evaluate(
        spark,
        lambda row: voting.majority_vote(row[0], row[1], row[2]),
        predictions,
        "array<int>",
    )
    assert votes == [1, 0, 1, None]


@pytest.mark.parametrize(
    ("statistic", "dof"),
    [(3.841458821, 1), (5.991464547, 2), (11.070497694, 5), (18.307038053, 10)],
)
def test_chi_square_sf_matches_published_tables(spark, statistic, dof):
    p_values = evaluate(
        spark,
        lambda value: distributions.chi_square_sf(value, F.lit(dof)),
        [statistic, 0.0, None],
        "double",
    )
    assert p_values == [pytest.approx(0.05, abs=1e-9), 1.0, None]


@pytest.mark.parametrize(
    ("groups", "dof", "critical", "tolerance"),
    [
        (3, 1, 26.98, 5e-3),
        (3, 6, 4.339, 5e-4),
        (10, 20, 5.008, 5e-4),
        (3, 10**10, 3.314493, 1e-6),
        # For two groups, the studentized range equals Student's t times sqrt(2).
        (2, 1, 12.706204736 * math.sqrt(2), 1e-6),
        (2, 10, 2.228138852 * math.sqrt(2), 1e-8),
        (2, 1000, 1.962339081 * math.sqrt(2), 1e-8),
    ],
)
def test_studentized_range_matches_published_tables(
    spark, groups, dof, critical, tolerance
):
    actual = evaluate(
        spark,
        lambda k: distributions.studentized_range_isf(0.05, k, F.lit(dof)),
        [groups],
        "int",
    )
    assert actual == [pytest.approx(critical, abs=tolerance)]
