"""Quality filtering with thresholds that adapt to each language and source.

A quantile sketch is built per signal and group. A document is rejected when a signal lies many interquartile ranges
(IQRs) outside its group's quartiles, so long words are normal in German, symbols are normal in a source of code, and a
clean group loses nothing. A group with too few documents falls back to the merged sketch of its language, then of the
corpus, and a group with an IQR of 0 falls back to their IQR. If the corpus IQR is also 0, one occurrence in a document
of median length is used. A few stray characters affect a short document's ratios more, so documents shorter than the
median get proportionally wider bounds.

Every row is evaluated independently on its full text, however long, including duplicate rows and rows with a null id.
Bounds are inclusive. A null language or source forms its own group. A null or empty text has no words and fails the
base rule. Empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm import sketches
from reelwise.llm.frames import join_lookup, store, unique_column_name
from reelwise.llm.signals import compute_ratios, compute_text_counts
from reelwise.operators.summaries import QUARTILES


@dataclass(frozen=True)
class OutlierRule:
    """An upper bound on one signal, plus a lower bound if `two_sided` is set."""

    signal: str
    two_sided: bool = False


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the base rule and the adaptive outlier rules. `reach` is the IQR multiplier for their bounds."""

    min_words: int = 20
    max_repeated_percent: int = 30
    group_cols: Sequence[str] = ("lang", "source")
    min_group_documents: int = 30
    reach: float = 8.0
    rules: Sequence[OutlierRule] = (
        OutlierRule("word_length", two_sided=True),
        OutlierRule("symbols_per_word"),
        OutlierRule("duplicate_lines_per_word"),
        OutlierRule("non_letter_share"),
        OutlierRule("capital_share"),
        OutlierRule("top_word_share"),
        OutlierRule("stutter_share"),
    )


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return doc_id, the `compute_text_counts` fields, base_failed, kept and broken_rules per row, and no other columns."""
    counts_df = store(
        docs.select(
            "doc_id",
            _group(policy).alias("group"),
            compute_text_counts("text").alias("counts"),
        )
    )
    thresholds = _compute_thresholds(counts_df, policy)
    evaluated_df = _with_quality_result(
        counts_df, "verdict", F.col("group"), F.col("counts"), thresholds, policy
    )
    return evaluated_df.select("doc_id", "counts.*", "verdict.*")


def fit_thresholds(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return (scope, n_documents, quartiles) rows: the quartiles of the signals and n_words per group or group prefix."""
    return _compute_thresholds(
        docs.select(
            _group(policy).alias("group"), compute_text_counts("text").alias("counts")
        ),
        policy,
    )


def filter_documents(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return the rows that pass the quality rules, preserving all input columns regardless of their names.

    If `thresholds` is omitted, they are fitted on `docs`, and the counts are still computed only once per text.
    """
    counts_col = unique_column_name(docs, "counts")
    result_col = unique_column_name(docs, "verdict")
    counts_df = docs.withColumn(counts_col, compute_text_counts("text"))
    if thresholds is None:
        counts_df = store(counts_df)
        thresholds = _compute_thresholds(
            counts_df.select(
                _group(policy).alias("group"), F.col(counts_col).alias("counts")
            ),
            policy,
        )
    evaluated_df = _with_quality_result(
        counts_df, result_col, _group(policy), F.col(counts_col), thresholds, policy
    )
    return evaluated_df.filter(F.col(result_col)["kept"]).drop(counts_col, result_col)


def _group(policy: QualityPolicy) -> Column:
    return F.array(*(F.col(name).cast("string") for name in policy.group_cols)).cast(
        "array<string>"
    )


def _fails_base_rule(counts: Column, policy: QualityPolicy) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > policy.max_repeated_percent * counts["n_words"]
    )
    return (counts["n_words"] < policy.min_words) | too_repetitive


def _compute_thresholds(counts_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    signals = compute_ratios(F.col("counts")) | {
        "n_words": F.col("counts.n_words").cast("double")
    }
    signal_names = {"n_words", *(rule.signal for rule in policy.rules)}
    signal_structs = [
        F.struct(F.lit(name).alias("signal"), signals[name].alias("x"))
        for name in sorted(signal_names)
    ]
    values_df = counts_df.filter(~_fails_base_rule(F.col("counts"), policy)).select(
        "group", F.inline(F.array(*signal_structs))
    )
    group_sketches = sketches.sketch(values_df, ["group", "signal"], "x")
    scopes = F.array(
        *(F.slice("group", 1, depth) for depth in range(len(policy.group_cols) + 1))
    )
    scope_sketches = sketches.merge(
        group_sketches.withColumn("scope", F.explode(scopes)), ["scope", "signal"]
    )
    quartiles_df = sketches.estimate_quantiles(
        scope_sketches, ["scope", "signal"], QUARTILES
    )

    eligible_df = quartiles_df.filter(
        (F.col("n") >= policy.min_group_documents) | (F.size("scope") == 0)
    )
    quartiles = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct(*QUARTILES)))
    )
    return store(
        eligible_df.groupBy("scope").agg(
            F.max("n").alias("n_documents"), quartiles.alias("quartiles")
        )
    )


def _with_quality_result(
    df: DataFrame,
    output_col: str,
    group: Column,
    counts: Column,
    thresholds: DataFrame,
    policy: QualityPolicy,
) -> DataFrame:
    scope_cols = []
    for depth in range(len(policy.group_cols), -1, -1):
        depth_thresholds = thresholds.filter(F.size("scope") == depth)
        lookup_df = depth_thresholds.select(
            F.md5(F.to_json("scope")), "n_documents", "quartiles"
        ).toDF("key", "weight", "value")
        scope_cols.append(unique_column_name(df, f"fences_{depth}"))
        join_key = F.md5(F.to_json(F.slice(group, 1, depth)))
        df = join_lookup(
            df, scope_cols[-1], join_key, lookup_df, spread_by=F.col("doc_id")
        )

    scopes = list(map(F.col, scope_cols))
    violations = [
        F.when(~_is_within_bounds(rule, counts, scopes, policy.reach), rule.signal)
        for rule in policy.rules
    ]
    failed_rules = F.array_compact(F.array(*violations))
    base_failed = _fails_base_rule(counts, policy)
    passed = ~base_failed & (F.size(failed_rules) == 0)
    result = F.struct(
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        failed_rules.alias("broken_rules"),
    )
    return df.withColumn(output_col, result).drop(*scope_cols)


def _is_within_bounds(
    rule: OutlierRule, counts: Column, scopes: Sequence[Column], iqr_multiplier: float
) -> Column:
    """Check one rule. `scopes` holds the row's quartiles from narrowest to widest scope, null where a scope is too small."""
    scope_quartiles = [scope[rule.signal] for scope in scopes]
    quartiles = F.coalesce(*scope_quartiles)
    median_words = F.coalesce(*scopes)["n_words"]["median"]
    iqr = F.coalesce(
        *(F.nullifzero(stats["q3"] - stats["q1"]) for stats in scope_quartiles),
        1 / median_words,
    )
    margin = (
        iqr_multiplier
        * iqr
        * F.greatest(F.try_divide(median_words, counts["n_words"]), F.lit(1.0))
    )
    value = compute_ratios(counts)[rule.signal]
    excess = (
        F.greatest(value - quartiles["q3"], quartiles["q1"] - value)
        if rule.two_sided
        else value - quartiles["q3"]
    )
    return excess <= margin
