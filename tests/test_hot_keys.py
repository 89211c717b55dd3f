"""Check that skew joins return the same rows as regular joins and keep partitions balanced."""

import pytest
from pyspark.sql import functions as F

from reelwise.jobs import text, text_sql, users, users_sql
from reelwise.operators import entities, hot_keys
from reelwise.operators.hot_keys import JOIN_TYPES, skew_join
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def no_table_is_small(monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have join key 7 and a third have a null key."""
    return spark.range(6_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.fixture
def table(spark):
    """Return a lookup table with duplicate keys (including the hot key), missing keys and one null key."""
    return spark.range(410).selectExpr("nullif(id % 400, 20) AS key", "id AS value")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_join_matches_regular_join(no_table_is_small, rows, table, how):
    actual = skew_join(rows, table, "key", ["id"], how)
    expected = rows.join(table, "key", how)
    assert actual.columns == expected.columns
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_skew_join_spreads_hot_keys_across_partitions(
    spark, no_table_is_small, rows, table
):
    def get_max_partition_fraction(joined_df):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(partition_sizes) / sum(partition_sizes)

    with settings(spark, SHUFFLE_JOIN_CONF):
        assert dict(hot_keys.find_hot_keys(rows, "key").collect()) == {7: 22, None: 22}
        assert get_max_partition_fraction(rows.join(table, "key", "left")) > 0.45
        assert (
            get_max_partition_fraction(skew_join(rows, table, "key", ["id"], "left"))
            < 0.2
        )


def test_skew_join_broadcasts_small_table_without_shuffle(spark, rows, table):
    with settings(spark, SHUFFLE_JOIN_CONF):
        plan = get_physical_plan(skew_join(rows, table, "key", ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_skew_join_handles_empty_input_and_rejects_full_outer_join(
    no_table_is_small, rows, table
):
    assert skew_join(rows.limit(0), table, "key", ["id"]).isEmpty()
    with pytest.raises(ValueError, match="join type"):
        skew_join(rows, table, "key", ["id"], "full")


def test_medians_are_exact_when_hot_entities_exceed_broadcast_limit(
    monkeypatch, no_table_is_small, rows
):
    monkeypatch.setattr(entities, "MAX_LISTED_ENTITIES", 0)
    actual = entities.aggregate_entities(rows, "key", {"id": ["median"]}, hot_rows=100)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        rows.dropna().groupBy("key").agg(F.count("*"), F.median("id"))
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (users.user_profiles, users_sql.USER_PROFILES),
        (text.overview_sentiment, text_sql.OVERVIEW_SENTIMENT),
    ],
    ids=["user_profiles", "overview_sentiment"],
)
def test_jobs_match_sql_when_tables_exceed_broadcast_limit(
    spark, no_table_is_small, awkward_dir, job, sql
):
    assert_same_rows(job(spark, awkward_dir).toArrow(), run_sql(sql, awkward_dir))
