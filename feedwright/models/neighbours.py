"""Approximate nearest-neighbour search for correlated series, avoiding an all-pairs comparison.

A sample of shapes serves as pivots, and every shape is assigned to the Voronoi cell of its nearest pivot.
Each query series probes only its nearest cells. The number of probes needed depends on the data, so it is
calibrated: one scan finds the exact neighbours of a trial sample, and the probe count is increased until
the approximate results are within tolerance for nearly all of that sample.

Nearby cells are grouped into regions, so a series is shuffled once per probed region instead of once per cell.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.joins import join_summary
from feedwright.operators.ordering import top_n_per_key
from feedwright.scratch import stage, stage_with_metrics

# Only the trial series and the pivots are collected and broadcast. For n series there are at most 4 * sqrt(n) pivots,
# which at 32 quarters take 1 MB for a million series and 32 MB for a billion.
TRIAL_SERIES = 400

_MIN_PIVOTS = 16
_MEMBERS_PER_CELL = 256
_ROWS_PER_LANE = 100_000
_SCORES_PER_CHUNK = 4_000_000


def find_similar_series(
    shapes: DataFrame, count: int = 5, tolerance: float = 0.02, coverage: float = 0.98
) -> DataFrame:
    """Return ``count`` neighbours per series as ``series_id, place, neighbour_id`` and their exact ``correlation``.

    For roughly a ``coverage`` fraction of the series, the mean correlation of the results is within
    ``tolerance`` of that of the exact nearest neighbours.
    """
    shape_hash = F.md5(
        F.to_json(F.transform("shape", lambda value: F.floor(value * 1e8 + 0.5)))
    )
    hashed = stage(shapes.withColumn("form", shape_hash), "shapes")
    # Cap duplicate shapes to avoid skewed cells. Any count + 1 of them provide exact matches for all the rest.
    capped = top_n_per_key(hashed, ["form"], [F.asc("series_id")], count + 1)
    candidates, metrics = stage_with_metrics(capped, "shapes", size=F.count("*"))
    exact_matches = candidates.where(F.col("place") <= count).select(
        "form",
        "place",
        F.col("series_id").alias("neighbour_id"),
        F.lit(1.0).alias("correlation"),
    )
    duplicate_matches = hashed.join(candidates, "series_id", "left_anti").join(
        exact_matches, "form"
    )

    columns = ["series_id", "place", "neighbour_id", "correlation"]
    if metrics["size"] == 0:
        return duplicate_matches.select(columns)
    matches = _search_cells(
        candidates.select("series_id", "shape"),
        metrics["size"],
        count,
        tolerance,
        coverage,
    )
    top_matches = top_n_per_key(
        matches, ["series_id"], [F.desc("correlation"), F.asc("neighbour_id")], count
    )
    return top_matches.select(columns).unionByName(duplicate_matches.select(columns))


def _search_cells(
    shapes: DataFrame, size: int, count: int, tolerance: float, coverage: float
) -> DataFrame:
    """Return each series' top candidate matches from the cells it probes."""
    num_cells = min(
        size,
        max(_MIN_PIVOTS, count + 1, min(size // _MEMBERS_PER_CELL, 4 * isqrt(size))),
    )
    sample = _sample_shapes(shapes, size, num_cells + TRIAL_SERIES)
    pivots = shapes.sparkSession.sparkContext.broadcast(
        _to_unit_vectors(sample["shape"][:num_cells])
    )
    # Each cell contains at least its pivot, so probing count + 1 cells guarantees count neighbours.
    num_probes = min(
        num_cells,
        max(
            count + 1,
            _calibrate_probe_count(
                shapes, pivots, sample[num_cells:], count, tolerance, coverage
            ),
        ),
    )
    region_centres = pivots.value[: max(isqrt(num_cells), 2 * size // _ROWS_PER_LANE)]
    regions = shapes.sparkSession.sparkContext.broadcast(
        _top_k_correlations(pivots.value, region_centres, 1)[0][:, 0]
    )

    @F.pandas_udf("array<struct<region: long, cells: array<long>, is_home: boolean>>")
    def assign_probes_udf(batch: pd.Series) -> pd.Series:
        nearest_cells = _top_k_correlations(
            _to_unit_vectors(batch), pivots.value, num_probes
        )[0]
        return pd.Series(
            [
                _group_probes_by_region(cells, regions.value[cells])
                for cells in nearest_cells
            ],
            dtype=object,
        )

    # Salt both sides to bound the group size: a region's queries are hashed by "lane" and its members by "part".
    # Each side is replicated across the other's salt values, so every query-member pair shares a group.
    probes = stage(
        shapes.select("series_id", "shape", F.inline(assign_probes_udf("shape"))),
        "stops",
    )
    row_counts = {"lanes": F.count("*"), "parts": F.count_if("is_home")}
    salt_counts = probes.groupBy("region").agg(
        *(
            F.ceil(expr / _ROWS_PER_LANE).alias(name)
            for name, expr in row_counts.items()
        )
    )
    joined = join_summary(probes, salt_counts.where(F.col("parts") > 0), "region")
    queries = joined.withColumns(
        {
            "is_member": F.lit(False),
            "lane": _own("lanes"),
            "part": _explode_range("parts"),
        }
    )
    members = joined.withColumns(
        {
            "is_member": F.lit(True),
            "lane": _explode_range("lanes"),
            "part": _own("parts"),
        }
    )
    grouped = queries.unionByName(members.where("is_home")).groupBy(
        "region", "lane", "part"
    )
    schema = "series_id string, neighbour_id string, correlation double"
    return grouped.applyInPandas(lambda group: _match_region(group, count), schema)


def _sample_shapes(shapes: DataFrame, size: int, wanted: int) -> pd.DataFrame:
    """Sample ``wanted`` shapes in hash order, pre-filtering to about twice that many regardless of partition count."""
    sample_key = F.pmod(F.xxhash64("series_id"), F.lit(2**52)) / 2**52
    rows = (
        shapes.where(sample_key < 2 * wanted / size)
        .orderBy(sample_key, "series_id")
        .take(wanted)
    )
    return pd.DataFrame(rows, columns=shapes.columns)


def _group_probes_by_region(cells: np.ndarray, regions: np.ndarray) -> list[dict]:
    """Group a series' probed cells by region, preserving their nearest-first order."""
    return [
        {
            "region": region,
            "cells": cells[regions == region],
            "is_home": region == regions[0],
        }
        for region in set(regions)
    ]


def _own(count: str) -> Column:
    return F.pmod(F.hash("series_id"), F.col(count))


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _match_region(group: pd.DataFrame, count: int) -> pd.DataFrame:
    """Return each query's top ``count`` matches among the members of the cells it probes."""
    members = group[group["is_member"]]
    probes = group[~group["is_member"]].explode("cells")
    member_cells = np.array([cells[0] for cells in members["cells"]])
    matches = [
        _find_candidate_matches(queries, members[member_cells == cell], count)
        for cell, queries in probes.groupby("cells")
    ]
    matches = pd.concat(
        [pdf for pdf in matches if len(pdf)]
        or [_find_candidate_matches(probes[:0], members, count)]
    )
    top_matches = (
        matches.sort_values("correlation", ascending=False, kind="stable")
        .groupby("series_id")
        .head(count)
    )
    return top_matches.drop(columns=["visitor", "member"])


def _calibrate_probe_count(
    shapes: DataFrame,
    pivots: Broadcast,
    trial: pd.DataFrame,
    count: int,
    tolerance: float,
    coverage: float,
) -> int:
    """Return the minimum probe count that brings a ``coverage`` fraction of the trial series within ``tolerance``."""
    if trial.empty:
        return len(pivots.value)
    depth = 4 * count
    scan = partial(_trial_matches, pivots, trial, depth)
    matches = shapes.mapInPandas(
        scan, "series_id string, correlation double, probes long"
    )
    ground_truth = top_n_per_key(
        matches, ["series_id"], [F.desc("correlation")], depth
    ).toPandas()

    def find_min_probes(candidates: pd.DataFrame) -> int:
        correlations = candidates["correlation"].to_numpy()
        probe_ranks = candidates["probes"].to_numpy()
        exact = correlations[:count]
        results = (
            (num_probes, correlations[probe_ranks <= num_probes][:count])
            for num_probes in np.unique(probe_ranks)
        )
        return next(
            num_probes
            for num_probes, approx in results
            if len(approx) == len(exact) and approx.mean() >= exact.mean() - tolerance
        )

    min_probes = [
        find_min_probes(candidates)
        for _, candidates in ground_truth.sort_values("place").groupby("series_id")
    ]
    return int(np.quantile(min_probes, coverage, method="higher"))


def _trial_matches(
    pivots: Broadcast, trial: pd.DataFrame, depth: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each trial series' top matches per batch, with the number of probes needed to find each match."""
    probe_ranks = (
        np.argsort(np.argsort(-_to_unit_vectors(trial["shape"]) @ pivots.value.T)) + 1
    )
    for batch in batches:
        member_cells = _top_k_correlations(
            _to_unit_vectors(batch["shape"]), pivots.value, 1
        )[0][:, 0]
        matches = _find_candidate_matches(trial, batch, depth)
        yield matches[["series_id", "correlation"]].assign(
            probes=probe_ranks[matches["visitor"], member_cells[matches["member"]]]
        )


def _find_candidate_matches(
    queries: pd.DataFrame, members: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return at least the top ``count`` members for each query, excluding self-matches.

    The ``visitor`` and ``member`` columns are row positions in ``queries`` and ``members``.
    """
    if queries.empty or members.empty:
        return pd.DataFrame(
            columns=["series_id", "neighbour_id", "correlation", "visitor", "member"]
        )
    indices, correlations = _top_k_correlations(
        _to_unit_vectors(queries["shape"]),
        _to_unit_vectors(members["shape"]),
        count + 1,
    )
    query_idx = np.repeat(np.arange(len(queries)), indices.shape[1])
    member_idx = indices.ravel()
    matches = pd.DataFrame(
        {
            "series_id": queries["series_id"].to_numpy()[query_idx],
            "neighbour_id": members["series_id"].to_numpy()[member_idx],
            "correlation": correlations.ravel().clip(-1, 1),
            "visitor": query_idx,
            "member": member_idx,
        }
    )
    return matches[matches["series_id"] != matches["neighbour_id"]]


def _top_k_correlations(
    queries: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and correlations of each query's top ``count`` targets, highest correlation first."""
    count = min(count, len(targets))
    indices, correlations = [], []
    for chunk in np.array_split(
        queries, ceil(len(queries) * len(targets) / _SCORES_PER_CHUNK)
    ):
        scores = chunk @ targets.T
        top_idx = np.argpartition(scores, -count, axis=1)[:, -count:]
        top_idx = np.take_along_axis(
            top_idx,
            np.argsort(-np.take_along_axis(scores, top_idx, axis=1), axis=1),
            axis=1,
        )
        indices.append(top_idx)
        correlations.append(np.take_along_axis(scores, top_idx, axis=1))
    return np.concatenate(indices), np.concatenate(correlations)


def _to_unit_vectors(shapes: pd.Series) -> np.ndarray:
    """Return shapes as L2-normalised rows, whose dot products are Pearson correlations."""
    vectors = np.array(shapes.to_list())
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
