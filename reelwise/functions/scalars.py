"""Column expressions for missing values, dates, binning and number formatting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.lists import pad_left

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Number of three-digit groups in the largest double.
MAX_DIGIT_GROUPS = 103


def nan_to_null(value: Column) -> Column:
    """Convert NaN to null. Spark would otherwise treat NaN as greater than every number."""
    return F.when(~F.isnan(value), value)


def strict_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd, returning null if it is invalid."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def to_string_or_default(value: Column, missing: str) -> Column:
    """Cast `value` to string, replacing null with `missing`."""
    return F.coalesce(value.cast("string"), F.lit(missing))


def binarize(value: Column, threshold: float) -> Column:
    """Return 1 if `value` exceeds the threshold and 0 otherwise, including for null and NaN."""
    return F.when(nan_to_null(value) > threshold, 1).otherwise(0)


def bin_with_labels(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the right-closed bin for `value`, or null if out of range. The lowest edge is inclusive."""
    bin_label = F.when(value < edges[0], None)
    for upper_edge, label in zip(edges[1:], labels, strict=True):
        bin_label = bin_label.when(value <= upper_edge, label)
    return bin_label


def encode_label(label: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of `label` in the sorted `labels`, or null if it is unknown."""
    return (F.nullifzero(F.array_position(F.lit(sorted(labels)), label)) - 1).cast(
        "int"
    )


def decode_label(label_index: Column, labels: Sequence[str]) -> Column:
    """Map an index produced by `encode_label` back to its label."""
    return F.get(F.lit(sorted(labels)), label_index)


def left_closed_bin(value: Column, lo: Column, hi: Column, num_bins: int) -> Column:
    """Return the zero-based index of the equal-width bin for `value`. The last bin also includes `hi`."""
    position = F.zeroifnull(F.try_divide(num_bins * (value - lo), hi - lo))
    return F.least(F.floor(position), F.lit(num_bins - 1)).cast("int")


def right_closed_bin(value: Column, lo: Column, hi: Column, num_bins: int) -> Column:
    """Return the zero-based index of the equal-width bin for `value`. The first bin also includes `lo`."""
    position = F.zeroifnull(F.try_divide(num_bins * (value - lo), hi - lo))
    return F.greatest(F.ceil(position) - 1, F.lit(0)).cast("int")


def format_amount(value: Column) -> Column:
    """Format a number with thousands separators: exact digits for integers, otherwise one decimal place."""
    number = nan_to_null(value)
    return (
        F.when(number != F.rint(number), F.format_number(number, 1))
        .when(F.abs(number) < 2.0**62, F.format_number(number.cast("long"), 0))
        .when(
            F.abs(number) < math.inf,
            F.concat(
                F.when(number < 0, "-").otherwise(""),
                _format_large_double(F.abs(number)),
            ),
        )
        .otherwise(number.cast("string"))
    )


def format_amount_text(text: Column) -> Column:
    """Apply `format_amount` to plain decimal strings, leaving other strings unchanged.

    Numbers that overflow a double keep the digits of their integer part.
    """
    number = text.try_cast("double")
    integer_part = F.regexp_replace(text, r"\A(-?)0*([0-9]+).*", "$1$2")
    grouped_digits = F.reverse(
        F.regexp_replace(F.reverse(integer_part), "([0-9]{3})(?=[0-9])", "$1,")
    )
    formatted = F.when(F.abs(number) < math.inf, format_amount(number)).otherwise(
        grouped_digits
    )
    return F.when(text.rlike(NUMBER_PATTERN), formatted).otherwise(text)


def _format_large_double(value: Column) -> Column:
    """Format a large double with its exact digits.

    Java prints only 17 significant digits, so divide by a power of two until the value fits in a long,
    then repeatedly double its three-digit groups to restore the magnitude.
    """

    def double_groups(groups: Column, _: Column) -> Column:
        def double_with_carry(group: Column, index: Column) -> Column:
            return group * 2 % 1000 + F.when(
                F.get(groups, index + 1) >= 500, 1
            ).otherwise(0)

        return F.transform(groups, double_with_carry)

    exponent = F.floor(F.log2(value)) - 60
    groups = F.split(
        F.format_number((value / F.pow(F.lit(2), exponent)).cast("long"), 0), ","
    ).cast("array<int>")
    exact_groups = F.aggregate(
        F.sequence(F.lit(1), exponent),
        pad_left(groups, MAX_DIGIT_GROUPS),
        double_groups,
    )
    formatted = F.array_join(
        F.transform(exact_groups, lambda group: F.lpad(group.cast("string"), 3, "0")),
        ",",
    )
    return F.ltrim(formatted, F.lit("0,"))
