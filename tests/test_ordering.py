import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwright.operators.ordering import count_and_sample_by_key, with_global_position
from feedwright.operators.timelines import BLOCK_COLUMN, Timeline
from tests.builders import at, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a hot key with a burst at one timestamp, many rare keys, and null keys, times and values."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(200)]),
            rng.choice(
                [at(), at(minutes=rng.randrange(300)), at(days=rng.randrange(50)), None]
            ),
            tiebreaker,
            rng.choice([None, 1, 2]),
        )
        for tiebreaker in rng.sample(range(10**6), 3000)
    ]
    burst_rows = [
        (0, at(), -tiebreaker, tiebreaker % 3) for tiebreaker in range(1, 1500)
    ]
    return make_df(
        spark, rows + burst_rows, "key int, time timestamp, tie bigint, value int"
    )


def test_timeline_matches_builtin_window_functions(events):
    timeline = Timeline(("key",), "time", "tie")
    value = F.col("value")
    result_df = timeline.with_next(
        timeline.with_previous(timeline.cut(events), "previous", value), "next", value
    )
    result_df = timeline.with_running_count(result_df, "ones", value == 1).drop(
        BLOCK_COLUMN
    )
    window = Window.partitionBy("key").orderBy("time", "tie")
    expected_df = events.select(
        "*",
        *(
            column.over(window)
            for column in (F.lag(value), F.lead(value), F.count_if(value == 1))
        ),
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_burst_is_split_into_balanced_blocks(events):
    block_counts_df = (
        Timeline(("key",), "time", "tie")
        .cut(events)
        .groupBy("key", BLOCK_COLUMN)
        .count()
    )
    assert max(collect_sorted_rows(block_counts_df, "count"))[0] < events.count() / 5


def test_positions_are_contiguous_across_partitions(spark):
    df = spark.range(200_000, numPartitions=5).select(
        "id", F.xxhash64("id").alias("noise")
    )
    numbered_df = with_global_position(
        df.withColumn("hot", F.when(F.col("id") >= 150_000, 1)), ["hot", "id"]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.filter(F.col("position") == F.col("id") + 1).count() == 200_000
    assert with_global_position(df.limit(0), ["id"]).count() == 0


def test_sample_contains_first_rows_of_each_sorted_group(events):
    input_df = events.drop("time").repartition(6)
    result_df = count_and_sample_by_key(
        input_df, "key", ["value", "tie"], 3, {"size": F.lit(True)}
    )
    rows_by_key = {}
    for key, value, tiebreaker in collect_sorted_rows(input_df, "key", "value", "tie"):
        rows_by_key.setdefault(key, []).append({"tie": tiebreaker, "value": value})
    assert collect_sorted_rows(result_df) == [
        (key, len(rows), rows[:3]) for key, rows in rows_by_key.items()
    ]
