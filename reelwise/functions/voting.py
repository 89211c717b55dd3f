"""Probability thresholding and majority voting for binary classifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.scalars import nan_to_null


def predicted_class(probability: Column) -> Column:
    """Return 1 if `probability` exceeds 0.5 and 0 otherwise. Null and NaN yield null."""
    return (nan_to_null(probability) > 0.5).cast("int")


def vote_count(*predictions: Column) -> Column:
    """Count the non-null predictions."""
    return sum(prediction.isNotNull().cast("int") for prediction in predictions)


def majority_vote(*predictions: Column) -> Column:
    """Return the majority class of binary predictions: 0 on a tie, null if all are null."""
    total_votes = vote_count(*predictions)
    positive_votes = sum(F.zeroifnull(prediction) for prediction in predictions)
    return F.when(total_votes > 0, (2 * positive_votes > total_votes).cast("int"))
