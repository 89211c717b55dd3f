"""Column expressions for delimited lists and arrays."""

import json
import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "-"
OTHER_CATEGORY = "OTROS"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passing the values to the JVM in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def split_list(text: Column, delimiter: str = DELIMITER) -> Column:
    """Split a delimited string into an array, keeping duplicate and empty elements."""
    return F.split(text, re.escape(delimiter))


def replace_unknown_category(
    value: Column, categories: Collection[str], default: str = OTHER_CATEGORY
) -> Column:
    """Replace any value not in `categories`, including null, with `default`."""
    return F.when(value.isin(list(categories)), value).otherwise(default)


def replace_unknown_categories(
    text: Column,
    categories: Collection[str],
    default: str = OTHER_CATEGORY,
    delimiter: str = DELIMITER,
) -> Column:
    """Apply `replace_unknown_category` to each element of a delimited list, preserving order and duplicates."""
    elements = F.transform(
        split_list(text, delimiter),
        lambda element: replace_unknown_category(element, categories, default),
    )
    return F.array_join(elements, delimiter)


def count_occurrences(elements: Column, element: str | int) -> Column:
    """Count the occurrences of `element` in an array."""
    return F.array_size(elements) - F.array_size(F.array_remove(elements, element))


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer in [0, `count`). `count` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))


def pad_left(ids: Column, length: int) -> Column:
    """Left-pad an array with zeros to `length`, or truncate it to its last `length` ids."""
    return F.slice(F.concat(F.array_repeat(F.lit(0), length), ids), -length, length)
