import uuid

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.models.seasonality import imputed_quarters
from feedwright.operators import (
    joins,
    partitions,
    releases,
    series_quality,
    series_tables,
)
from feedwright.operators.observations import get_quarterly_points
from tests.builders import at, make_df, make_quarterly_observations, collect_sorted_rows

TASK_ROWS = 200


@pytest.fixture
def names(spark, monkeypatch) -> list[str]:
    """Lower ``ROWS_PER_TASK`` and return enough series IDs to require four tasks per core at 20 rows per series."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", TASK_ROWS)
    return [
        f"S{i:05d}"
        for i in range(4 * spark.sparkContext.defaultParallelism * TASK_ROWS // 20)
    ]


def max_partition_rows(df: DataFrame) -> int:
    return max(
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    )


def collect_rows_and_max_tasks(spark, build_df) -> tuple[list[tuple], int]:
    """Return the sorted rows of ``build_df()`` and the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        rows = collect_sorted_rows(build_df())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return rows, max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_imputation_parallelism_scales_with_series_count(spark, names):
    values = [None if i == 7 else float(i) for i in range(20)]
    points_df = get_quarterly_points(
        make_quarterly_observations(spark, dict.fromkeys(names, values))
    )
    result, max_tasks = collect_rows_and_max_tasks(
        spark, lambda: imputed_quarters(points_df, hold_out_every=None)
    )
    assert result == [(series_id, 2001, "Q04", None, 7.0) for series_id in names]
    assert (
        max_tasks >= 20 * len(names) / TASK_ROWS
        and max_partition_rows(points_df) <= 3 * TASK_ROWS
    )


def test_lookup_join_avoids_skew_when_catalog_is_too_large_to_broadcast(
    spark, names, monkeypatch
):
    rows = [(series_id, 2000, "Q01", 1.0) for series_id in names] + [
        ("HOT", 2000, "Q01", 2.0),
        (None, 2000, "Q02", 3.0),
    ] * 2000
    schema = "row_id bigint, series_id string, year int, period string, value double"
    observations_df = make_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )
    catalog_df = make_df(
        spark,
        [("HOT", "h"), *((series_id, "m") for series_id in names)],
        "series_id string, measure_code string",
    )
    expected_groups = [("h", 2000, 2.0), ("m", len(names), 1.0), ("unknown", 2000, 3.0)]
    for broadcast_threshold in (joins.BROADCAST_BYTES, 0):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_threshold)
        result = collect_sorted_rows(
            series_tables.estimate_value_quantiles(observations_df, catalog_df)
        )
        assert result == [
            (code, 2000, count, value, value, value)
            for code, count, value in expected_groups
        ]
    assert (
        max_partition_rows(joins.join_lookup(observations_df, catalog_df, "series_id"))
        <= 3 * TASK_ROWS
    )


def test_best_year_comparison_parallelism_scales_with_series_count(spark, names):
    stored_df = make_quarterly_observations(
        spark, dict.fromkeys(names, [1.0] * 16 + [2.0] * 4)
    )
    release_rows = [
        (1, at(days=2), names[0], 2001, "Q01", 9.0),
        (2, at(days=1), names[0], 2001, "Q01", 99.0),
        (3, at(days=1), names[1], 2004, "Q01", None),
        (4, at(days=1), "NEW", 2010, "Q05", 5.0),
    ]
    schema = "update_id bigint, published_at timestamp, series_id string, year int, period string, value double"
    result, max_tasks = collect_rows_and_max_tasks(
        spark,
        lambda: releases.compare_best_years(
            stored_df, make_df(spark, release_rows, schema)
        ),
    )
    assert result == [
        ("NEW", None, None, 2010, 5.0, True),
        (names[0], 2004, 8.0, 2001, 12.0, True),
        (names[1], 2004, 8.0, 2004, 6.0, False),
        *((series_id, 2004, 8.0, 2004, 8.0, False) for series_id in names[2:]),
    ]
    assert max_tasks >= 20 * len(names) / TASK_ROWS


def test_staged_aggregate_uses_requested_partitions_and_restores_config(spark):
    original_conf = spark.conf.getAll
    counts_df = spark.range(1000).groupBy(F.col("id") % 500).count()
    staged_df = partitions.stage_with_shuffle_partitions(
        counts_df.select(F.spark_partition_id().alias("task")), "counts", 13
    )
    assert collect_sorted_rows(staged_df.distinct()) == [
        (partition_id,) for partition_id in range(13)
    ]
    with pytest.raises(Exception, match="machine lost"):
        partitions.stage_with_shuffle_partitions(
            counts_df.filter(F.raise_error("machine lost").isNull()), "counts", 13
        )
    assert spark.conf.getAll == original_conf


def test_duplicate_detection_parallelism_scales_with_key_count(spark, names):
    base_df = make_quarterly_observations(
        spark, dict.fromkeys([*names, None], [0.0, 1.0, None, None] + [2.0] * 16)
    )
    duplicates_df = make_quarterly_observations(
        spark, dict.fromkeys([names[0], None], [-0.0, 3.0, None, 4.0])
    )
    input_df = (
        base_df.union(duplicates_df)
        .union(
            duplicates_df.withColumn("feed_id", F.lit(2)).filter(
                F.col("period") == "Q02"
            )
        )
        .coalesce(2)
    )
    result, max_tasks = collect_rows_and_max_tasks(
        spark, lambda: series_quality.find_duplicate_keys(input_df)
    )
    assert result == [
        (names[0], 2000, "Q01", 2, 1, 1, 0.0, 0.0, False),
        (names[0], 2000, "Q02", 3, 2, 2, 1.0, 3.0, True),
        (names[0], 2000, "Q03", 2, 1, 0, None, None, False),
        (names[0], 2000, "Q04", 2, 1, 1, 4.0, 4.0, False),
    ]
    assert max_tasks >= 20 * len(names) / TASK_ROWS
