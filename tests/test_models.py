"""Tests for models and approximate queries, validated against brute-force results or held-out data."""

import numpy as np
import pandas as pd
import pytest

from feedwright.models import (
    breaks,
    file_changes,
    forecasts,
    neighbours,
    seasonality,
    shapes,
    trends,
)
from feedwright.operators.observations import (
    get_quarterly_points,
    collect_quarterly_values,
)
from feedwright.queries import defaults, inputs, modelling, series, storage, streams
from feedwright.queries.inputs_sql import OBSERVATIONS, QUARTERLY, HAS_COMPLETE_KEY
from feedwright.queries.streams_sql import MESSAGE_RECORDS
from feedwright.sources.tables import read_table
from tests.builders import make_df, make_quarterly_observations, collect_sorted_rows
from tests.comparison import duckdb_result

SEASONAL_PATTERN = np.array([3.0, -1.0, -4.0, 2.0])


@pytest.fixture(scope="module")
def points(spark, sample_dir) -> pd.DataFrame:
    """Return the sample data pivoted to one row per series and one column per quarter index."""
    pivoted = (
        inputs.points(spark, sample_dir)
        .toPandas()
        .pivot(index="series_id", columns="quarter", values="value")
    )
    return pivoted.reindex(
        columns=range(pivoted.columns.min() - 20, pivoted.columns.max() + 9)
    )


@pytest.fixture(scope="module")
def standardised(points) -> pd.DataFrame:
    recent = points.loc[:, 2015 * 4 : 2022 * 4 + 3].dropna()
    recent = recent[recent.nunique(axis=1) > 1]
    return recent.sub(recent.mean(axis=1), axis=0).div(
        recent.std(axis=1, ddof=0), axis=0
    )


def index_by_quarter(df) -> pd.DataFrame:
    pdf = df.toPandas()
    pdf["quarter"] = 4 * pdf["year"] + pdf["period"].str[1:].astype(int) - 1
    return pdf.set_index(["series_id", "quarter"]).sort_index()


def test_hp_filter_trend_matches_dense_solution(spark):
    rng = np.random.default_rng(7)
    segments = [rng.normal(size=length).cumsum() * 1e4 for length in (12, 11, 57, 12)]
    values = [value for segment in segments for value in (*segment, None)]
    result = index_by_quarter(
        trends.trend_and_cycle(
            get_quarterly_points(make_quarterly_observations(spark, {"A": values}))
        )
    )

    def solve_dense(segment):
        second_diff = np.diff(np.eye(len(segment)), 2, axis=0)
        return np.linalg.solve(
            np.eye(len(segment)) + 1600 * second_diff.T @ second_diff, segment
        )

    np.testing.assert_allclose(
        result["trend"],
        np.concatenate(
            [solve_dense(segment) for segment in segments if len(segment) >= 12]
        ),
        atol=1e-5,
    )
    np.testing.assert_allclose(result["trend"] + result["cycle"], result["value"])


def test_forecasts_outperform_seasonal_naive_baseline(spark, sample_dir, points):
    result = index_by_quarter(modelling.forecast_series_quarters(spark, sample_dir))
    has_history = points.T.rolling(20).count().eq(20).T.stack()
    targets = [
        (series_id, origin + step)
        for series_id, origin in has_history.index[has_history]
        if origin % 4 == 3
        for step in range(1, 5)
    ]
    assert list(result.index) == targets
    np.testing.assert_array_equal(
        result["actual"], points.stack().reindex(result.index)
    )
    np.testing.assert_array_equal(
        result["naive"], points.shift(4, axis=1).stack().reindex(result.index)
    )
    assert np.isfinite(result["forecast"]).all()

    errors = result[["forecast", "naive"]].sub(result["actual"], axis=0).abs()
    totals = (
        errors.groupby(["series_id", result["year"]])
        .sum(min_count=4)
        .query("naive > 0")
    )
    assert len(totals) > 1000 and (totals["forecast"] / totals["naive"]).median() < 0.9


def test_forecasts_have_no_leakage_from_target_year(spark):
    history = list(np.tile(SEASONAL_PATTERN, 5) + 100)
    observations_df = make_quarterly_observations(
        spark, {"A": history + [0.0] * 4, "B": history + [1e9] * 4, "FLAT": [0.0] * 20}
    )
    result = index_by_quarter(
        forecasts.backtest(collect_quarterly_values(observations_df)).where(
            "year = 2005"
        )
    )["forecast"]
    np.testing.assert_allclose(
        result.unstack(), [SEASONAL_PATTERN + 100, SEASONAL_PATTERN + 100, [0] * 4]
    )


def test_imputation_outperforms_forward_fill(spark, sample_dir, points):
    result = index_by_quarter(modelling.impute_missing_quarters(spark, sample_dir))
    eligible = points[points.count(axis=1) >= 12]
    is_interior = (
        eligible.ffill(axis=1).shift(1, axis=1).notna()
        & eligible.bfill(axis=1).shift(-1, axis=1).notna()
    )
    impute_mask = is_interior & (eligible.isna() | ((eligible.columns + 1) % 13 == 0))
    assert list(result.index) == list(impute_mask.stack().loc[lambda mask: mask].index)
    np.testing.assert_array_equal(
        result["actual"], eligible.stack().reindex(result.index)
    )
    assert np.isfinite(result["estimate"]).all()

    result["baseline"] = eligible.mask(impute_mask).ffill(axis=1).stack()
    errors = result[["estimate", "baseline"]].sub(result["actual"], axis=0).abs()
    totals = errors.groupby("series_id").sum().query("baseline > 0")
    assert (
        len(totals) > 100 and (totals["estimate"] / totals["baseline"]).median() < 0.8
    )


def test_imputation_ignores_held_out_values(spark):
    true_values = np.tile(SEASONAL_PATTERN, 10) + np.arange(40)
    values = [
        1e9 if (8000 + i + 1) % 13 == 0 else value
        for i, value in enumerate(true_values)
    ]
    values[15:18] = [None] * 3
    result = index_by_quarter(
        seasonality.imputed_quarters(
            get_quarterly_points(make_quarterly_observations(spark, {"A": values}))
        )
    ).loc["A"]
    assert len(result) == 6
    np.testing.assert_allclose(result["estimate"], true_values[result.index - 8000])


def test_detects_injected_breaks_without_false_positives(spark):
    rng = np.random.default_rng(8)
    time = np.arange(80)

    def make_baseline():
        return np.tile(SEASONAL_PATTERN, 20) + rng.normal(0, 0.3, 80).cumsum() + 100

    values_by_series = {f"CALM{i}": make_baseline() for i in range(20)} | {
        "LEVEL": make_baseline() + 10 * (time >= 40),
        "TREND": make_baseline() + 2 * np.maximum(time - 39, 0),
        "SPIKE": make_baseline() * np.where(time == 40, 10, 1),
        "GAP": [
            None if 30 <= i < 37 else value
            for i, value in enumerate(make_baseline() + time)
        ],
        "FLAT": [5.0] * 80,
        "COARSE": np.rint(30 + np.sin(time / 9)),
        "STEP": [-5.0] * 40 + [-7.0] * 40,
    }
    result = index_by_quarter(
        breaks.detect_structural_breaks(
            get_quarterly_points(make_quarterly_observations(spark, values_by_series))
        )
    ).reset_index()
    assert list(zip(result["series_id"], result["kind"])) == [
        ("LEVEL", "level"),
        ("STEP", "level"),
        ("TREND", "trend"),
    ]
    assert (result["quarter"] - 8040).abs().le([0, 0, 1]).all()
    np.testing.assert_allclose(result["size"], [10, -2, 2], rtol=0.25)


def test_sample_breaks_match_per_series_detection(spark, sample_dir, points):
    expected = set()
    for series_id, series_points in points.iterrows():
        if len(observed := series_points.dropna()) >= 16:
            [detected] = breaks.find_breaks(
                observed.index.to_numpy()[None], observed.to_numpy()[None], 4.5
            )
            expected |= {
                (series_id, record["quarter"], record["kind"]) for record in detected
            }
    detected = index_by_quarter(
        modelling.detect_series_breaks(spark, sample_dir)
    ).set_index("kind", append=True)
    assert (
        expected
        and set(detected.index) == expected
        and (detected["score"] >= 4.5).all()
    )


def test_trend_plus_cycle_equals_value_and_cycle_sums_to_zero(
    spark, sample_dir, points
):
    result = index_by_quarter(modelling.series_trend_cycle(spark, sample_dir))
    np.testing.assert_allclose(
        result["trend"] + result["cycle"], points.stack().loc[result.index], atol=1e-6
    )
    sums = (
        result.assign(size=result["value"].abs())
        .groupby("series_id")[["cycle", "size"]]
        .sum()
    )
    assert len(sums) > 100 and (sums["cycle"].abs() <= 1e-8 * sums["size"] + 1e-9).all()


def test_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, sample_dir, standardised
):
    result = (
        modelling.cluster_series_shapes(spark, sample_dir)
        .toPandas()
        .set_index("series_id")
        .sort_index()
    )
    assert list(result.index) == list(standardised.index) and set(
        result["cluster"]
    ) == set(range(6))
    centred = standardised - standardised.groupby(result["cluster"]).transform("mean")
    np.testing.assert_allclose(
        result["distance"], np.linalg.norm(centred, axis=1), atol=1e-9
    )

    def compute_kmeans_inertia(seed):
        centroids = standardised.sample(6, random_state=seed).to_numpy()
        for _ in range(50):
            squared_distances = np.square(
                standardised.to_numpy()[:, None] - centroids
            ).sum(axis=2)
            centroids = (
                standardised.groupby(squared_distances.argmin(axis=1)).mean().to_numpy()
            )
        return squared_distances.min(axis=1).sum()

    assert np.square(result["distance"]).sum() < 1.1 * min(
        map(compute_kmeans_inertia, range(10))
    )


def assert_near_optimal(result_df, vectors: pd.DataFrame) -> None:
    result = result_df.toPandas().sort_values(["series_id", "place"])
    correlations = pd.DataFrame(
        np.corrcoef(vectors) - 3 * np.eye(len(vectors)), vectors.index, vectors.index
    )
    assert list(result["place"]) == [1, 2, 3, 4, 5] * len(vectors)
    assert not result.duplicated(["series_id", "neighbour_id"]).any()
    pair_indices = tuple(
        vectors.index.get_indexer(result[column])
        for column in ("series_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        result["correlation"], correlations.to_numpy()[pair_indices], atol=1e-7
    )
    optimal_means = pd.Series(
        np.sort(correlations, axis=1)[:, -5:].mean(axis=1), vectors.index
    )
    assert (
        optimal_means - result.groupby("series_id")["correlation"].mean() <= 0.02
    ).mean() > 0.93


def test_similarity_search_is_near_optimal_on_sample_data(
    spark, sample_dir, standardised
):
    assert_near_optimal(
        modelling.approx_similar_series(spark, sample_dir), standardised
    )


@pytest.mark.parametrize("rows_per_lane", [200, 100_000])
def test_similarity_search_is_near_optimal_on_noise_with_duplicates(
    spark, rows_per_lane, monkeypatch
):
    monkeypatch.setattr(neighbours, "_ROWS_PER_LANE", rows_per_lane)
    vectors = pd.DataFrame(np.random.default_rng(9).normal(size=(1500, 32))).rename(
        index=str
    )
    vectors.iloc[:500] = vectors.iloc[0].to_numpy()
    vectors = vectors.sub(vectors.mean(axis=1), axis=0)
    shapes_df = make_df(
        spark,
        [(series_id, list(row)) for series_id, row in vectors.iterrows()],
        "series_id string, shape array<double>",
    )
    assert_near_optimal(neighbours.find_similar_series(shapes_df), vectors)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_shape_models_handle_empty_and_small_inputs(spark, size):
    values_by_series = {f"S{i}": np.arange(8.0) ** (i + 1) for i in range(size)}
    values_by_series |= {"FLAT": [0.1] * 8, "GAP": [*range(7), None]}
    shapes_df = shapes.series_shapes(
        collect_quarterly_values(make_quarterly_observations(spark, values_by_series)),
        2000,
        2001,
    )
    assert neighbours.find_similar_series(shapes_df).count() == size * (size - 1)
    assert (
        collect_sorted_rows(shapes.cluster_shapes(shapes_df), "distance")
        == [(0.0,)] * size
    )


def test_change_probabilities_outperform_constant_baseline_without_leakage(
    spark, sample_dir
):
    key_columns = ["feed_id", "object_key"]
    result = (
        storage.predict_file_changes(spark, sample_dir)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    query = """
        WITH last AS (
            SELECT * FROM object_versions WHERE written_at < TIMESTAMPTZ '2024-02-23 00:00:00+00'
                AND object_key LIKE 'bls-data/%' AND object_key <> 'bls-data/sync_metadata.json'
            QUALIFY row_number() OVER (PARTITION BY feed_id, object_key ORDER BY written_at DESC, version_id DESC) = 1)
        SELECT feed_id, object_key, EXISTS (
            SELECT 1 FROM object_versions later
            WHERE later.feed_id = last.feed_id AND later.object_key = last.object_key AND later.etag <> last.etag
                AND NOT later.is_delete_marker AND later.written_at >= TIMESTAMPTZ '2024-02-23 00:00:00+00'
                AND later.written_at < TIMESTAMPTZ '2024-03-01 00:00:00+00') AS changed
        FROM last WHERE NOT is_delete_marker"""
    labels = (
        duckdb_result(sample_dir, query)
        .to_pandas()
        .set_index(key_columns)
        .sort_index()["changed"]
    )
    assert (
        result["changed"].equals(labels) and result["probability"].between(0, 1).all()
    )
    assert np.square(result["probability"] - labels).mean() < 0.8 * labels.var(ddof=0)

    versions_df = read_table(spark, sample_dir, "object_versions")
    pre_cutoff_df = versions_df.where(
        versions_df["written_at"] < defaults.PREDICTION_CUTOFF
    )
    leakage_free_df = file_changes.change_probabilities(
        pre_cutoff_df, defaults.PREDICTION_CUTOFF, defaults.PREDICTION_HORIZON
    )
    np.testing.assert_allclose(
        leakage_free_df.toPandas().set_index(key_columns).sort_index()["probability"],
        result["probability"],
    )


def test_approx_distinct_series_counts_are_within_tolerance(spark, sample_dir):
    query = f"""
        WITH {OBSERVATIONS}
        SELECT period[1] AS frequency, year, count(*) AS row_count, count(DISTINCT series_id) AS exact
        FROM observations WHERE {HAS_COMPLETE_KEY} AND value IS NOT NULL GROUP BY frequency, ROLLUP (year)"""
    expected = duckdb_result(sample_dir, query).to_pandas()
    joined = expected.merge(
        series.approx_distinct_series(spark, sample_dir).toPandas(), how="outer"
    )
    assert (
        (joined["series_estimate"] - joined["exact"]).abs()
        <= np.maximum(2, 0.05 * joined["exact"])
    ).all()


def assert_quantiles(
    result_df,
    groups,
    count_column: str,
    quantiles: dict[str, float],
    rank_tolerance: float,
) -> None:
    joined = groups.to_pandas().merge(result_df.toPandas(), how="outer")
    for row in joined.to_dict("records"):
        values = np.sort(row["sample"])
        assert row[count_column] == len(values)
        for column, quantile in quantiles.items():
            ranks = np.flatnonzero(values == row[column]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min()
                <= rank_tolerance * len(values) + 1
            )


def test_value_quantiles_are_within_rank_tolerance(spark, sample_dir):
    query = f"""
        WITH {OBSERVATIONS}
        SELECT coalesce(measure_code, 'unknown') AS measure_code, year, list(value) AS sample
        FROM observations LEFT JOIN series_catalog USING (series_id)
        WHERE {QUARTERLY} AND year IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2"""
    result_df = series.approx_value_quantiles(spark, sample_dir)
    groups = duckdb_result(sample_dir, query)
    assert_quantiles(
        result_df, groups, "value_count", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, 0.01
    )


def test_notice_delay_quantiles_are_within_rank_tolerance(spark, sample_dir):
    query = f"""
        WITH {MESSAGE_RECORDS}
        SELECT sent_at::DATE AS day, list((epoch_us(sent_at) - epoch_us(event_time)) / 1e6) AS sample
        FROM message_records WHERE kind = 'notice' AND event_time IS NOT NULL GROUP BY 1"""
    result_df = streams.approx_notice_delays(spark, sample_dir)
    groups = duckdb_result(sample_dir, query)
    assert_quantiles(
        result_df, groups, "notices", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, 0.002
    )
