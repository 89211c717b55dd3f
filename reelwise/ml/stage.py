"""Base classes for pipeline stages, providing keyword construction from declared settings and persistence."""

from abc import abstractmethod
from collections.abc import Callable
from types import SimpleNamespace
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelwise.operators.ranking import Order, top_k


class Setting(Param):
    """A `Param` that takes its name from the class attribute and stores its default value."""

    def __init__(self, doc: str, default: Any = None) -> None:
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose settings and fitted state are small enough to be saved as JSON."""

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every setting, exposed as attributes."""
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )


class ColumnStage(Stage):
    """Base class for stages with one input column and one output column."""

    input_col = Setting("the column read")
    output_col = Setting("the column added")

    @property
    def _columns(self) -> dict[str, str]:
        return {
            "input_col": self.settings.input_col,
            "output_col": self.settings.output_col,
        }


class ResampleEstimator(Estimator):
    """Base class for estimators that can fit many weighted resamples in the same number of passes as a single fit."""

    @abstractmethod
    def fit_resamples(self, df: DataFrame, n_resamples: int) -> list[Model]:
        """Fit one model per zero-based index in the `resample` column, using `weight` as each row's frequency."""

    def _fit(self, dataset: DataFrame) -> Model:
        return self.fit_resamples(
            dataset.withColumns({"resample": F.lit(0), "weight": F.lit(1)}), 1
        )[0]

    @staticmethod
    def _leading(
        counts_df: DataFrame, order: Order, k: int, n_resamples: int
    ) -> list[Row]:
        """Collect the top `k` rows of each resample, avoiding an extra shuffle when there is only one resample."""
        return (
            top_k(counts_df, order, k, ["resample"]).collect()
            if n_resamples > 1
            else counts_df.orderBy(*order).take(k)
        )


class CountingModel(Model):
    """Base class for models that encode a row by its occurrence count for each of the model's `labels`."""

    @abstractmethod
    def elements(self) -> Column:
        """Return the array column of elements to count."""

    @abstractmethod
    def on_counts(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return an executor-side encoding function that takes a (row, label) count matrix and elements per row."""


class TableModel(Stage, Model):
    """Base class for models whose fitted state is a DataFrame, saved as Parquet alongside the settings."""

    def __init__(self, table: DataFrame | None = None, **settings: Any) -> None:
        super().__init__(**settings)
        self.table, self._fetched = table, None

    def _fetched_once[T](self, fetch: Callable[[], T]) -> T:
        """Return the result of `fetch`, such as a broadcast of the table, cached for later `transform` calls."""
        if self._fetched is None:
            self._fetched = fetch()
        return self._fetched

    def write(self) -> DefaultParamsWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _TableModelReader(cls)


class _TableModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.table.write.parquet(f"{path}/data", compression="zstd")
        super().saveImpl(path)


class _TableModelReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/data")
        return model
