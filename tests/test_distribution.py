"""Tests that the skew-resistant ordering and join helpers return the same rows as their plain Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    shiftleft,
    spark_partition_id,
    zeroifnull,
)

from spanloom.operators import ordering
from spanloom.operators.distribution import (
    can_broadcast,
    join_lookup,
    salted_join,
    spread,
    cross_join_values,
)
from tests.helpers import as_tuples, assert_same_rows, get_physical_plan


def max_partition_fraction(df):
    """Return the fraction of all rows held by the largest partition."""
    sizes = [n for _, n in as_tuples(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("order_by", [["key"], ["section", "key"], ["name"]])
@pytest.mark.parametrize("group_by", [[], ["group"]])
@pytest.mark.parametrize("few_buckets", [10, 10_000])
def test_running_aggregates_match_plain_window(
    spark, monkeypatch, order_by, group_by, few_buckets
):
    monkeypatch.setattr(ordering, "_FEW_BUCKETS", few_buckets)
    rng = random.Random(0)
    keys = {
        -(2**63),
        2**63 - 1,
        *(
            rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, 62))
            for _ in range(400)
        ),
    }
    df = spark.createDataFrame(
        [
            (
                rng.choice([None, "a", "b"]),
                rng.choice("xy"),
                k,
                str(k),
                rng.choice([None, *range(90)]),
            )
            for k in keys
        ],
        "group string, section string, key long, name string, value int",
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        "sum": ordering.total("value"),
        "min": ordering.lowest("value"),
        "max": ordering.running_max("value"),
    }
    expected_cols = {
        "sum": zeroifnull(F.sum("value").over(preceding_window)),
        "min": F.min("value").over(preceding_window),
        "max": F.max("value").over(preceding_window),
    }
    assert_same_rows(
        ordering.with_running_aggregates(df, order_by, aggregates, group_by),
        df.withColumns(expected_cols),
    )


def test_row_numbering_splits_large_group_across_partitions(unfriendly_spark):
    df = unfriendly_spark.range(300_000).select(
        "id", (col("id") * 20).alias("step"), lit(1).alias("run")
    )
    numbered_df = ordering.with_running_aggregates(
        df, ["step"], {"index": ordering.position()}, ["run"]
    )
    correct_df = numbered_df.where("index = id")
    assert correct_df.count() == 300_000
    assert max_partition_fraction(correct_df) < 0.5


def test_window_partition_size_is_bounded_for_sparse_keys(
    unfriendly_spark, monkeypatch
):
    original_accumulate = ordering._accumulate
    max_window_sizes = []

    def spy_accumulate(df, window, aggregates):
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        max_window_sizes.append(
            df.select(count("*").over(full_window).alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        return original_accumulate(df, window, aggregates)

    monkeypatch.setattr(ordering, "_accumulate", spy_accumulate)
    df = unfriendly_spark.range(300_000).select("id", shiftleft("id", 42).alias("key"))
    assert (
        ordering.with_running_aggregates(df, ["key"], {"index": ordering.position()})
        .where("index = id")
        .count()
        == 300_000
    )
    assert max(max_window_sizes) <= 2**16 + 1


@pytest.mark.parametrize("partitions", [3, 40])
@pytest.mark.parametrize("max_candidates", [1, 1000])
def test_head_rows_is_unaffected_by_candidate_pruning(
    spark, partitions, max_candidates
):
    df = spark.range(0, 400, 1, partitions).select(F.hash("id").alias("key"), "id")
    assert (
        as_tuples(ordering.head_rows(df, 10, ["key"], max_candidates))
        == as_tuples(df)[:10]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(unfriendly_spark, how):
    df = unfriendly_spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = unfriendly_spark.range(500).selectExpr("id AS key", "-id AS value")
    salted_df = salted_join(df, lookup_df, "key", "id", how, rows_per_lane=100)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["7L", "CAST(NULL AS BIGINT)"])
def test_salted_join_distributes_hot_key_across_partitions(unfriendly_spark, hot_key):
    df = unfriendly_spark.range(9000).selectExpr(
        "id", f"if(id < 8500, {hot_key}, id) AS key"
    )
    lookup_df = unfriendly_spark.range(9000).selectExpr("id AS key", "-id AS value")
    assert (
        max_partition_fraction(
            salted_join(df, lookup_df, "key", "id", "left", rows_per_lane=100)
        )
        < 0.5
    )


@pytest.mark.parametrize(("limit", "small"), [(20_000, True), (5_000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(spark, limit, small):
    session = spark.newSession()
    session.conf.set("spark.spanloom.maxBroadcastBytes", limit)
    lookup_df = session.range(10).selectExpr("id AS key", "repeat('x', 1000) AS value")
    joined_df = join_lookup(
        session.range(9).selectExpr("id", "id AS key"), lookup_df, "key", "id"
    )
    assert can_broadcast(lookup_df) == small
    assert ("SortMergeJoin" not in get_physical_plan(joined_df)) == small


@pytest.mark.parametrize("inline_limit", [2, 100])
def test_cross_join_pairs_each_row_with_each_distinct_value_once(spark, inline_limit):
    values_df = spark.range(20).selectExpr("string(id % 5) AS model")
    joined_df = cross_join_values(spark.range(30), values_df, "id", inline_limit)
    assert as_tuples(joined_df.select("id", "model")) == [
        (i, str(m)) for i in range(30) for m in range(5)
    ]


def test_spread_repartitions_only_scans_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 99, 1, 1)).rdd.getNumPartitions() == cores
    assert "Exchange" not in get_physical_plan(spread(spark.range(0, 99, 1, cores + 1)))
