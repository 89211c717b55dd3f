"""Categorical encoding and numeric feature scaling."""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwise.functions.lists import (
    OTHER_CATEGORY,
    array_literal,
    count_occurrences,
    split_list,
)
from reelwise.ml.stage import CountingModel, ResampleEstimator, Setting, Stage


class _CategorySettings(Stage):
    input_col = Setting("a category, or a delimited list of them")
    output_col = Setting("how often the row holds each category")
    delimiter = Setting("what separates a list's elements; None for a single category")

    def elements(self) -> Column:
        """Return each row's categories as an array column."""
        text = F.col(self.settings.input_col)
        delimiter = self.settings.delimiter
        return split_list(text, delimiter) if delimiter else F.array(text)


class CategoryEncoder(_CategorySettings, ResampleEstimator):
    """Learns the frequent categories. Infrequent categories and nulls are encoded as `OTHER_CATEGORY`."""

    min_share = Setting(
        "a kept category holds strictly more than this share of all elements", 0.05
    )
    count_missing = Setting("whether nulls count among all elements", False)

    def fit_resamples(
        self, df: DataFrame, n_resamples: int
    ) -> list["CategoryEncoderModel"]:
        params = self.settings
        exploded_df = df.select(
            "resample", "weight", F.explode(self.elements()).alias("category")
        )
        if not params.count_missing:
            exploded_df = exploded_df.dropna()
        grouped = exploded_df.groupingSets(
            [["resample", "category"], ["resample"]], "resample", "category"
        )
        counts = grouped.agg(
            F.grouping("category").alias("is_total"), F.sum("weight").alias("n")
        )
        # Regardless of cardinality, fewer than 1/min_share categories can exceed the threshold.
        order = [F.desc("is_total"), F.desc("n")]
        top_rows = self._leading(
            counts, order, math.ceil(1 / params.min_share) + 1, n_resamples
        )
        totals = {row.resample: row.n for row in top_rows if row.is_total}
        label_sets = [{OTHER_CATEGORY} for _ in range(n_resamples)]
        for row in top_rows:
            if (
                row.category is not None
                and row.n / totals[row.resample] > params.min_share
            ):
                label_sets[row.resample].add(row.category)
        model_kwargs = {
            "input_col": params.input_col,
            "output_col": params.output_col,
            "delimiter": params.delimiter,
        }
        return [
            CategoryEncoderModel(**model_kwargs, labels=sorted(labels))
            for labels in label_sets
        ]


class CategoryEncoderModel(_CategorySettings, CountingModel):
    """Counts each category's occurrences per row. Equivalent to one-hot encoding for single-category rows."""

    labels = Setting("the kept categories and OTHER, in code-point order")

    def counts(self) -> dict[str, Column]:
        """Return an integer count expression for each label, in label order."""
        elements = self.elements()
        labels = self.settings.labels
        label_counts = {
            label: count_occurrences(elements, label)
            for label in labels
            if label != OTHER_CATEGORY
        }
        other_count = F.array_size(elements) - sum(label_counts.values())
        return {label: label_counts.get(label, other_count) for label in labels}

    def on_counts(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        return partial(_add_other_counts, self.settings.labels.index(OTHER_CATEGORY))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.settings.output_col,
            F.array(*self.counts().values()).cast("array<double>"),
        )


def _add_other_counts(other: int, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return counts + np.outer(
        sizes - counts.sum(axis=1), np.arange(counts.shape[1]) == other
    )


class _ScalerSettings(Stage):
    input_cols = Setting(
        "numeric columns and arrays of numbers, which are joined in this order"
    )
    output_col = Setting("the scaled array", "features")

    def _scalars(self, dataset: DataFrame) -> list[str]:
        return [
            name
            for name in self.settings.input_cols
            if not isinstance(dataset.schema[name].dataType, ArrayType)
        ]

    def _joined(self, dataset: DataFrame) -> Column:
        scalar_cols = self._scalars(dataset)
        array_cols = (
            F.array(name) if name in scalar_cols else F.col(name)
            for name in self.settings.input_cols
        )
        return F.concat(*(column.cast("array<double>") for column in array_cols))


class RangeScaler(_ScalerSettings, ResampleEstimator):
    """Min-max scaler. Unlike MLlib's `MinMaxScaler`, it maps constant features to 0, so all-zero features stay zero."""

    def fit_resamples(
        self, df: DataFrame, n_resamples: int
    ) -> list["RangeScalerModel"]:
        scalar_cols = self._scalars(df)
        if scalar_cols == list(self.settings.input_cols):
            min_max = F.struct(
                *(
                    F.array(*map(agg_fn, scalar_cols)).cast("array<double>")
                    for agg_fn in (F.min, F.max)
                )
            )
        else:
            min_max = Summarizer.metrics("min", "max").summary(
                array_to_vector(self._joined(df))
            )
        bounds = dict(df.groupBy("resample").agg(min_max).collect())
        nulls = [None] * len(scalar_cols)
        return [
            self._model(*bounds.get(resample, (nulls, nulls)))
            for resample in range(n_resamples)
        ]

    def _model(
        self, lows: Sequence[float | None], highs: Sequence[float | None]
    ) -> "RangeScalerModel":
        params = self.settings
        spans = [1.0 if low == high else high - low for low, high in zip(lows, highs)]
        return RangeScalerModel(
            input_cols=params.input_cols,
            output_col=params.output_col,
            lows=list(lows),
            spans=spans,
        )


class RangeScalerModel(_ScalerSettings, Model):
    """Applies min-max scaling without clipping. Features with no values in the training data become null."""

    lows = Setting("each feature's least value")
    spans = Setting("each feature's range, with 0 read as 1")

    def scale(self, point: Sequence[float]) -> list[float]:
        """Scale a single point, such as a cluster centre."""
        params = self.settings
        return [
            (x - (low or 0.0)) / span
            for x, low, span in zip(point, params.lows, params.spans, strict=True)
        ]

    def unscale(self, point: Sequence[float]) -> list[float]:
        """Convert a scaled point back to its original units (the inverse of `scale`)."""
        params = self.settings
        return [
            x * span + (low or 0.0)
            for x, low, span in zip(point, params.lows, params.spans, strict=True)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.settings
        if self._scalars(dataset) == list(params.input_cols):
            # Scalar columns need no higher-order function, so they stay in whole-stage codegen.
            ranges = zip(params.input_cols, params.lows, params.spans)
            scaled = F.array(
                *(
                    (F.col(name).cast("double") - F.lit(low)) / span
                    for name, low, span in ranges
                )
            )
        else:
            lows = array_literal(params.lows, "double")
            spans = array_literal(params.spans, "double")
            scaled = F.transform(
                self._joined(dataset),
                lambda x, i: (x - F.get(lows, i)) / F.get(spans, i),
            )
        return dataset.withColumn(params.output_col, scaled)
