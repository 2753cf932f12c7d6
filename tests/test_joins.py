import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from wardledger.operators import joins
from wardledger.operators.joins import find_hot_keys, join_on, lookup_join
from wardledger.operators.ordering import number_rows


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows are duplicates on one hot key, and a third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(0, 3000, numPartitions=32).select(
        key.alias("key"), (row_id % 3).alias("kind")
    )


@pytest.fixture
def lookup(table):
    return table(
        "key long, fact string", *[(key, f"of {key}") for key in [None, *range(2000)]]
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    skewed, lookup, how, match_nulls, as_if_large
):
    expected_df = join_on(skewed, lookup, ["key"], how, match_nulls)
    assert_rows(
        lookup_join(skewed, lookup, "key", how, match_nulls), collect_rows(expected_df)
    )


def test_keys_beyond_hot_key_limit_are_still_joined(
    skewed, lookup, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    assert find_hot_keys(skewed, ["key"]).count() == 1
    expected_df = skewed.join(lookup, "key", "left")
    assert_rows(lookup_join(skewed, lookup, "key", "left"), collect_rows(expected_df))


def test_hot_key_detection_is_deterministic(skewed, as_if_large):
    expected = collect_rows(find_hot_keys(skewed, ["key"]))
    for _ in range(3):
        assert_rows(find_hot_keys(skewed, ["key"]), expected)


@pytest.mark.parametrize(
    "clustered", [False, True], ids=["scattered copies", "one partition"]
)
def test_hot_keys_are_spread_across_partitions(
    spark, skewed, lookup, as_if_large, settings, clustered
):
    if clustered:
        df = spark.range(0, 3000, numPartitions=1)
        skewed = df.withColumn(
            "key", F.when(F.col("id") < 1000, 0).otherwise(F.col("id"))
        )
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.shuffle.partitions", 16)

    def get_max_partition_size(joined_df) -> int:
        counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"), "fact")
            .groupBy("task")
            .count()
        )
        return max(count for _, count in counts_df.collect())

    assert get_max_partition_size(skewed.join(lookup, "key", "left")) >= 1000
    assert get_max_partition_size(lookup_join(skewed, lookup, "key", "left")) < 450


def test_only_small_lookups_are_broadcast(spark, lookup):
    assert joins.fits_broadcast(lookup)
    assert not joins.fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_input_prefilters_large_lookup_before_shuffle(spark, table, how, capsys):
    large_lookup_df = spark.range(2_000_000).toDF("key")
    joined_df = lookup_join(
        table("key long", (5,), (-1,), (None,)), large_lookup_df, "key", how
    )
    assert_rows(joined_df, [(-1,), (None,)] + ([(5,)] if how == "left" else []))
    joined_df.explain()
    plan = capsys.readouterr().out
    assert re.search(r"BroadcastHashJoin.*LeftSemi.*\n(.*Project.*\n)?.*Range", plan)


@pytest.mark.parametrize("within", [[], ["part"]])
def test_number_rows_matches_window_row_number_across_partitions(
    table, settings, within
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.shuffle.partitions", 7)
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(5), n) for n in range(500)
    ]
    input_df = table("part string, score int, id int", *rows)
    order_by = [F.desc("score"), "id"]
    window_row_number = F.row_number().over(
        Window.partitionBy(*within).orderBy(*order_by)
    )
    expected = collect_rows(input_df.withColumn("place", window_row_number))
    assert_rows(number_rows(input_df, order_by, "place", within), expected)
