"""Tests for physical plan properties that affect cluster performance but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from feedwright.operators.joins import join_summary
from feedwright.queries import (
    defaults,
    ingest_steps,
    inputs,
    report_steps,
    reports,
    series,
    storage,
    streams,
)
from feedwright.session import configure
from feedwright.sources.tables import read_table
from feedwright.streaming.refresh import compute_refresh_outcomes
from feedwright.streaming.report_inputs import TableInputs


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate planning for large tables."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(large, sample_dir, capsys):
    def explain(query_fn) -> str:
        query_fn(large, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def current_objects(spark, data_dir):
    return inputs.create_synced_store(spark, data_dir).objects.current()


@pytest.mark.parametrize(
    "run",
    [
        reports.report_best_year,
        reports.report_population_stats,
        reports.report_series_population,
        series.series_growth_rates,
        storage.store_daily_bytes,
        streams.parse_queue_messages,
    ],
)
def test_plan_avoids_python_udfs_single_partitions_and_nested_loop_joins(plan_of, run):
    assert not re.search(
        "Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan_of(run)
    )


def test_best_year_prunes_columns_and_reduces_before_each_shuffle(plan_of):
    plan = plan_of(reports.report_best_year)
    assert (
        "ReadSchema: struct<series_id:string,year:string,period:string,value:string>"
        in plan
    )
    assert "partial_sum" in plan and "row_number(), 1, Partial" in plan


def test_refresh_scans_each_input_once_and_aggregates_before_first_shuffle(
    large, sample_dir, capsys
):
    feeds_df = read_table(large, sample_dir, "feeds")
    report_inputs = TableInputs(large, sample_dir).load(F.col("feed_id") >= 0)
    outcomes_df = compute_refresh_outcomes(
        feeds_df, report_inputs, defaults.REPORT_OPTIONS
    )
    outcomes_df.collect()
    outcomes_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("series_rows.parquet") == plan.count("snapshot_docs.parquet") == 1
    assert (
        "partial_sum"
        in plan.partition("series_rows.parquet")[0].rpartition("Exchange")[2]
    )


def test_combined_report_sorts_without_rescanning_and_logs_counts(plan_of, caplog):
    with caplog.at_level("INFO", "feedwright"):
        assert "series_rows" not in plan_of(reports.report_series_population)
    total_count, matched_count = caplog.records[-1].args
    assert total_count > matched_count > 0


@pytest.mark.parametrize(
    "run", [ingest_steps.unrecorded_files, ingest_steps.vanished_files]
)
def test_new_and_deleted_files_are_detected_without_downloads(plan_of, run):
    assert "origin_files" not in plan_of(run)


@pytest.mark.parametrize("run", [ingest_steps.downloaded_files, current_objects])
def test_payload_columns_are_not_shuffled(plan_of, run):
    exchanges = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan_of(run))
    assert exchanges and not any(
        re.search("content#|html#|doc#", columns) for columns in exchanges
    )


def test_join_summary_splits_skewed_partitions(spark, capsys):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(50_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1000))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_reports_are_sorted(spark, sample_dir):
    series_ids = [
        row.series_id or ""
        for row in reports.report_best_year(spark, sample_dir).collect()
    ]
    feed_years = [
        (row.feed_id, row.year or 0)
        for row in reports.report_series_population(spark, sample_dir).collect()
    ]
    assert series_ids == sorted(series_ids) and feed_years == sorted(feed_years)


def test_observations_are_sorted_by_key(spark, sample_dir):
    rows = report_steps.sorted_observations(spark, sample_dir).toArrow().to_pylist()
    keys = [
        (row["series_id"] or "", row["year"] or 0, row["period"] or "") for row in rows
    ]
    assert keys == sorted(keys)
