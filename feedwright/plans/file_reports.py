"""Build the three reports directly from a data file and a snapshot file, without a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import reports
from feedwright.operators.cleaning import trim_headers
from feedwright.operators.observations import clean_cells
from feedwright.sources.plain_files import scan_delimited, scan_json_documents
from feedwright.sources.snapshots import parse_snapshots


def build_reports_from_files(
    spark: SparkSession,
    series_path: str,
    snapshot_path: str,
    options: reports.ReportOptions,
) -> dict[str, DataFrame]:
    """Return ``population_stats``, ``best_years``, ``combined_report`` and its ``coverage``, in display order.

    ``series_path`` is a tab-separated file or a directory of them. If ``snapshot_path`` contains several
    snapshots, the last by name is used. This is the latest one because file names include a timestamp.
    """
    placeholder_feed_id = {"feed_id": F.lit(0)}
    raw_rows = trim_headers(scan_delimited(spark, series_path))
    observations = clean_cells(
        raw_rows.withColumns(placeholder_feed_id | {"footnote_codes": F.lit("")})
    )
    latest_doc = (
        scan_json_documents(spark, snapshot_path).orderBy(F.desc("path")).limit(1)
    )
    snapshot = parse_snapshots(latest_doc.withColumns(placeholder_feed_id))

    stats = reports.population_stats(
        snapshot, options.first_year, options.last_year, "feed_id"
    )
    combined, *counts = reports.combined_report(
        observations, snapshot, options.series_id, options.period
    )
    return {
        "population_stats": stats.drop("feed_id"),
        "best_years": reports.get_best_years(
            observations, options.period_prefix
        ).orderBy("series_id"),
        "combined_report": combined.drop("feed_id"),
        "coverage": spark.createDataFrame(
            [counts], "total_records bigint, records_with_population bigint"
        ),
    }
