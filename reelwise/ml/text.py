"""Text tokenization and encoding of tokens as TF-IDF vectors or ID sequences."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.lists import pad_left, split_list
from reelwise.functions.scalars import to_string_or_default
from reelwise.functions.text import (
    WORD_PATTERN,
    fold_characters,
    normalise,
    remove_stop_words,
    tokens,
)
from reelwise.matrices import lengths
from reelwise.ml.stage import ColumnStage, CountingModel, ResampleEstimator, Setting
from reelwise.operators.frequencies import count_rows
from reelwise.operators.relational import explode_elements


def cleaning_steps(
    stop_words: Collection[str], folds: Mapping[str, str]
) -> dict[str, Callable[[Column], Column]]:
    """Return the built-in cleaning steps, keyed by name."""
    return {
        "lower": F.lower,
        "normalise": normalise,
        "remove_stop_words": partial(remove_stop_words, stop_words=stop_words),
        "fold_accents": partial(fold_characters, folds=folds),
    }


class TextTokenizer(ColumnStage, Transformer):
    """Applies the configured cleaning steps to a text column and splits it into tokens."""

    missing = Setting("the text that stands in for null", "")
    steps = Setting("names of `cleaning_steps`, applied in this order", ())
    stop_words = Setting("the words that 'remove_stop_words' drops", ())
    folds = Setting("the plain spellings that 'fold_accents' uses", {})
    pattern = Setting("what a token looks like", WORD_PATTERN)
    delimiter = Setting(
        "if set, tokens are whatever lies between these, and `pattern` is ignored"
    )

    def expression(self) -> Column:
        """Return the column expression for the token array."""
        settings = self.settings
        steps_by_name = cleaning_steps(settings.stop_words, settings.folds)
        text = to_string_or_default(F.col(settings.input_col), settings.missing)
        for name in settings.steps:
            text = steps_by_name[name](text)
        return (
            split_list(text, settings.delimiter)
            if settings.delimiter
            else tokens(text, settings.pattern)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.settings.output_col, self.expression())


class TfIdf(ColumnStage, ResampleEstimator):
    """Learns the most frequent terms and their smoothed IDF, ln((1 + N) / (1 + df)) + 1, in one pass.

    MLlib's estimators break ties between terms arbitrarily and omit the final + 1.
    """

    max_terms = Setting("the size of the vocabulary", 100)

    def fit_resamples(self, df: DataFrame, n_resamples: int) -> list["TfIdfModel"]:
        terms = F.col(self.settings.input_col)
        # Each document emits a null sentinel (for the document count), then its distinct terms (for document
        # frequency), then all its terms (for term frequency).
        exploded_df = (
            df.withColumn(
                "once",
                F.array_prepend(F.array_distinct(terms), F.lit(None).cast("string")),
            )
            .withColumn("n_once", F.array_size("once"))
            .select(
                "resample",
                "weight",
                "n_once",
                F.posexplode(F.concat("once", terms)).alias("at", "term"),
            )
        )
        is_distinct = F.col("at") < F.col("n_once")
        weight = F.col("weight")
        aggs = F.sum(F.when(is_distinct, weight)).alias("documents"), F.sum(
            F.when(~is_distinct, weight)
        ).alias("n")
        counts = exploded_df.groupBy("resample", "term").agg(*aggs)
        order = [F.isnotnull("term"), F.desc("n"), "term"]
        doc_freqs_by_resample = [{} for _ in range(n_resamples)]
        for resample, term, doc_freq, *_ in self._leading(
            counts, order, self.settings.max_terms + 1, n_resamples
        ):
            doc_freqs_by_resample[resample][term] = doc_freq
        return list(map(self._model, doc_freqs_by_resample))

    def _model(self, doc_freqs: Mapping[str | None, int]) -> "TfIdfModel":
        vocabulary = sorted(doc_freqs.keys() - {None})
        idf = [
            float(np.log((1 + doc_freqs[None]) / (1 + doc_freqs[term])) + 1)
            for term in vocabulary
        ]
        return TfIdfModel(**self._columns, labels=vocabulary, idf=idf)


class TfIdfModel(ColumnStage, CountingModel):
    """Weights each row's term counts by IDF and L2-normalises the result."""

    labels = Setting("the vocabulary, in code-point order")
    idf = Setting("each term's inverse document frequency")

    def elements(self) -> Column:
        return F.col(self.settings.input_col)

    def on_counts(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        return partial(_normalised_tfidf, np.array(self.settings.idf))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        if not settings.labels:
            return dataset.withColumn(
                settings.output_col, F.array().cast("array<double>")
            )
        pipeline = PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    settings.labels, settings.input_col, "_counts"
                ),
                ElementwiseProduct(
                    scalingVec=settings.idf, inputCol="_counts", outputCol="_weights"
                ),
                Normalizer(inputCol="_weights", outputCol="_unit"),
            ]
        )
        tfidf_df = pipeline.transform(dataset).withColumn(
            settings.output_col, vector_to_array(F.col("_unit"))
        )
        return tfidf_df.drop("_counts", "_weights", "_unit")


class WordIndexer(ColumnStage, Estimator):
    """Assigns 1-based IDs to words by descending frequency, breaking ties in code-point order."""

    max_words = Setting("how many words get a number", 9_999)
    length = Setting("the length that sequences are cut or padded to", 100)

    def _fit(self, dataset: DataFrame) -> "WordIndexModel":
        words = _most_frequent_words(
            dataset, self.settings.input_col, self.settings.max_words
        )
        return WordIndexModel(**self._columns, words=words, length=self.settings.length)


class WordIndexModel(ColumnStage, Model):
    """Encodes tokens as a fixed-length ID sequence and adds the in-vocabulary token count as `<output>_n_known`."""

    words = Setting("the known words, commonest first")
    length = Setting("the length that sequences are cut or padded to")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        ids = F.col(settings.output_col)
        return dataset.withColumn(
            settings.output_col,
            _tokens_to_ids(F.col(settings.input_col), settings.words),
        ).withColumns(
            {
                f"{settings.output_col}_n_known": F.array_size(ids),
                settings.output_col: pad_left(ids, settings.length),
            }
        )


def _normalised_tfidf(idf: np.ndarray, counts: np.ndarray, _: np.ndarray) -> np.ndarray:
    weights = counts * idf
    norms = lengths(weights, 2)
    return weights / np.where(norms > 0, norms, 1)[:, None]


def _most_frequent_words(dataset: DataFrame, tokens_col: str, limit: int) -> list[str]:
    counts = count_rows(explode_elements(dataset, tokens_col, "word"), "word")
    return [row.word for row in counts.orderBy(F.desc("n"), "word").take(limit)]


def _tokens_to_ids(tokens_col: Column, words: Sequence[str]) -> Column:
    """Map each token to its 1-based index in `words`, dropping out-of-vocabulary tokens.

    Spark scans a map literal linearly, and a join would shuffle every token and then need a sort
    to restore their order. Arrow's hash lookup avoids both.
    """
    vocabulary = pa.array(words, pa.string())

    def encode_batch(documents: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(documents.flatten(), value_set=vocabulary)
        doc_indices = (
            pc.list_parent_indices(documents)
            .filter(vocab_indices.is_valid())
            .to_numpy()
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(documents) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, vocab_indices.drop_null().to_numpy() + 1
        )

    return F.arrow_udf(encode_batch, "array<int>")(tokens_col)
