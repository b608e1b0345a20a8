"""Approximate maximum inner product search (MIPS) with an inverted multi-index.

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell
(Babenko and Lempitsky, "The Inverted Multi-Index", 2012). A query pops cells from a heap in order of summed subspace
distance until it has enough candidates, which are then reranked on the original vectors. Vectors are first augmented
with an extra coordinate that puts them on a sphere, where the nearest neighbour has the largest inner product.

The rerank budget is calibrated against brute-force results for a bounded sample of trial queries.

Consecutive cells are packed into shards of bounded size, and an oversized cell is split across several. A query is
shuffled once to each shard that it probes, and a shard is replicated for each block of queries that probes it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from itertools import islice, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import run_bounds
from feedwright.llm.frames import limit_arrow_batch_size
from feedwright.operators.ordering import top_n_per_key
from feedwright.scratch import stage, stage_with_metrics
from feedwright.session import get_shuffle_partitions

_PAIRS_PER_BATCH = 32_768
_KMEANS_ITERATIONS = 12
_TRAVERSALS_PER_TASK = 512


@dataclass(frozen=True)
class IndexSettings:
    """Index sizing options. Codebooks are trained on at most ``sample_size`` vectors, but every vector is indexed.

    The centroid count targets ``cell_size`` entries per cell and is capped at ``max_centroids`` per codebook, which
    bounds the broadcast table of cell sizes. Each task reranks about ``shard_size`` entries for about
    ``block_size`` queries.
    """

    sample_size: int = 32_768
    cell_size: int = 32
    max_centroids: int = 2_048
    shard_size: int = 16_384
    block_size: int = 4_096


@dataclass(frozen=True)
class MultiIndex:
    """A built index. ``entries`` has ``id``, ``vector`` and ``cell``; ``layout`` broadcasts the ``Grid`` arguments."""

    entries: DataFrame
    layout: Broadcast
    settings: IndexSettings


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``budget`` of entries reranked per query, and the recall of the trial queries."""

    neighbours: DataFrame
    budget: int
    trial_recall: float


class Grid:
    """The cell layout of an index: the sphere's ``radius``, the two codebooks and, once computed, the cell sizes."""

    def __init__(
        self,
        radius: float,
        codebooks: list[np.ndarray],
        sizes: np.ndarray | None = None,
    ):
        self.radius = radius
        self.codebooks = codebooks
        self.sizes = sizes
        self.width = len(codebooks[1])
        self.dimension = sum(codebook.shape[1] for codebook in codebooks) - 1

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each indexed vector."""
        rows, columns = map(
            _nearest_centroids,
            _split_into_subspaces(vectors / self.radius),
            self.codebooks,
        )
        return rows * self.width + columns

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(cell, entries in earlier cells)`` for non-empty cells, ordered by summed distance to the query."""
        subvectors = _split_into_subspaces(query[None] / (np.linalg.norm(query) or 1))
        distances = [
            _distances(subvector, codebook)[0]
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        depth = 0
        sizes = memoryview(self.sizes)
        while frontier:
            _, row, column = heappop(frontier)
            if size := sizes[cell := rows[row] * self.width + columns[column]]:
                yield cell, depth
                depth += size
            if column + 1 < len(column_dists):
                heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(row_dists):
                heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def depths(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return the number of entries a query scans before reaching each of the given non-empty cells."""
        targets = set(cells)
        depth_by_cell = dict(
            islice(
                (probe for probe in self.traverse(query) if probe[0] in targets),
                len(targets),
            )
        )
        return [depth_by_cell[cell] for cell in cells]

    def shards(self, shard_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's first shard and the number of shards it spans."""
        spans = np.maximum(self.sizes // shard_size, 1)
        return (np.cumsum(self.sizes) - self.sizes) // shard_size, spans


class TopKAccumulator:
    """Tracks the top ``count`` entries for each query. Ties go to the smaller id.

    A matrix product prefilters all pairs. Its rounding error depends on a pair's position in the matrix, so pairs that
    reach a query's threshold within that error are rescored in a fixed summation order. Equal vectors then tie exactly.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, count: int):
        self._query_ids = query_ids
        self._queries = queries
        self._count = count
        self._rounding = (
            2 * queries.shape[1] * np.finfo(float).eps * np.abs(queries).sum(axis=1)
        )
        self._floors = np.full(len(queries), -np.inf)
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unsettled = 0

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidate entries against the queries at the indices ``query_idx``."""
        queries = self._queries[query_idx]
        batch_size = _PAIRS_PER_BATCH // max(len(query_idx), 1) + 1
        for start in range(0, len(ids), batch_size):
            batch_ids = ids[start : start + batch_size]
            batch = vectors[start : start + batch_size]
            thresholds = (
                self._floors[query_idx]
                - self._rounding[query_idx] * np.abs(batch).max()
            )
            rows, cols = np.divmod(
                np.flatnonzero(queries @ batch.T >= thresholds[:, None]), len(batch)
            )
            not_self = self._query_ids[query_idx[rows]] != batch_ids[cols]
            rows, cols = rows[not_self], cols[not_self]
            self._found.append(
                (
                    query_idx[rows],
                    batch_ids[cols],
                    np.einsum("pd,pd->p", queries[rows], batch[cols]),
                )
            )
            self._unsettled += len(rows)
            if self._unsettled >= self._count * len(self._queries):
                self._settle()

    def table(self) -> pa.Table:
        """Return the top-k results as a table of ``query_id``, ``id`` and ``score``."""
        self._settle()
        [(query_idx, ids, scores)] = self._found
        return pa.table(
            {"query_id": self._query_ids[query_idx], "id": ids, "score": scores}
        )

    def _settle(self) -> None:
        """Prune to the top k per query. Once a query has k candidates, raise its threshold to the k-th score."""
        query_idx, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self._count]
        kth = order[ranks == self._count - 1]
        self._floors[query_idx[kth]] = scores[kth]
        self._found, self._unsettled = [
            (query_idx[top_k], ids[top_k], scores[top_k])
        ], 0


def filter_valid_vectors(
    df: DataFrame, key: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector`` for the rows that are valid for search.

    Drops null keys, and vectors that are null, empty, all zero or have a null or non-finite component. Rows are
    deduplicated by key, keeping the lexicographically greatest vector.
    """
    typed = df.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = typed.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid.groupBy("id").agg(F.max("vector").alias("vector"))


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> MultiIndex:
    """Index the output of ``filter_valid_vectors``. Shorter vectors are treated as zero-padded to the longest."""
    sc = vectors.sparkSession.sparkContext
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    vectors, metrics = stage_with_metrics(
        vectors,
        "vectors",
        rows=F.count("*"),
        radius=F.max(norm),
        dimension=F.max(F.size("vector")),
    )
    radius = metrics["radius"] or 1.0
    dimension = metrics["dimension"] or 1
    sample = _to_matrix(
        _sample_vectors(vectors, metrics["rows"], settings.sample_size)["vector"],
        dimension,
    )
    num_centroids = min(
        math.ceil(math.sqrt(metrics["rows"] / settings.cell_size)),
        settings.max_centroids,
    )
    codebooks = [
        _kmeans(subvectors, num_centroids)
        for subvectors in _split_into_subspaces(sample / radius)
    ]
    quantiser = sc.broadcast((radius, codebooks))

    @F.arrow_udf("bigint")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(Grid(*quantiser.value).cells(_to_matrix(batch, dimension)))

    entries = stage(
        limit_arrow_batch_size(vectors).withColumn("cell", assign_cells("vector")),
        "index-entries",
    )
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(entries, sc.broadcast((radius, codebooks, sizes)), settings)


def search(
    index: MultiIndex,
    queries: DataFrame,
    count: int,
    recall: float = 0.95,
    trial_size: int = 256,
) -> SearchResult:
    """Find ``count`` approximate neighbours per query from ``filter_valid_vectors``, or all if there are fewer.

    The neighbours have ``query_id``, a 1-based ``rank``, ``id`` and ``score``, the double-precision inner product.
    Ties go to the smaller id, and the entry with the query's own id is excluded. The rerank budget is calibrated to
    reach ``recall`` on at most ``trial_size`` sampled queries. An empty index or query set yields no rows.
    """
    queries, metrics = stage_with_metrics(
        queries.select("id", "vector"), "queries", rows=F.count("*")
    )
    budget, trial_recall = _calibrate_rerank_budget(
        index, _sample_vectors(queries, metrics["rows"], trial_size), count, recall
    )
    layout = index.layout
    shard_size = index.settings.shard_size
    block_size = index.settings.block_size

    partitioned = limit_arrow_batch_size(queries).repartition(
        metrics["rows"] // _TRAVERSALS_PER_TASK + 1, "id"
    )
    probe_schema = "shard bigint, id bigint, vector array<double>, cells array<int>"
    probes = stage(
        partitioned.mapInArrow(
            partial(_plan_probes, layout, shard_size, budget), probe_schema
        ),
        "visits",
    )
    salt_counts = stage(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / block_size).alias("lanes")),
        "lanes",
    )

    @F.arrow_udf("bigint")
    def assign_shards(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        first_shards, spans = (
            lookup[cells.to_numpy()]
            for lookup in Grid(*layout.value).shards(shard_size)
        )
        return pa.array(first_shards + id_hashes.to_numpy() % spans)

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return _rerank(entries, probes, Grid(*layout.value).dimension, count)

    sharded = index.entries.withColumn(
        "shard", assign_shards("cell", F.xxhash64("id"))
    ).join(salt_counts, "shard")
    replicated = sharded.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    ).drop("lanes")
    salted = (
        probes.join(salt_counts, "shard")
        .withColumn("lane", F.pmod(F.xxhash64("id"), "lanes"))
        .drop("lanes")
    )
    cogrouped = replicated.groupBy("shard", "lane").cogroup(
        salted.groupBy("shard", "lane")
    )
    candidates = cogrouped.applyInArrow(
        rerank, "query_id bigint, id bigint, score double"
    )
    return SearchResult(_rank_neighbours(candidates, count), budget, trial_recall)


def exact_neighbours(index: MultiIndex, queries: pa.Table, count: int) -> DataFrame:
    """Return exact neighbours by brute force, in the format of ``search``. Queries are broadcast, so must be few."""
    dimension = Grid(*index.layout.value).dimension
    query_data = queries["id"].to_numpy(), _to_matrix(queries["vector"], dimension)
    queries_bc = index.entries.sparkSession.sparkContext.broadcast(query_data)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKAccumulator(*queries_bc.value, count)
        query_idx = np.arange(len(queries_bc.value[0]))
        for batch in batches:
            top_k.offer(
                query_idx,
                batch["id"].to_numpy(),
                _to_matrix(batch["vector"], dimension),
            )
        yield from top_k.table().to_batches()

    return _rank_neighbours(
        index.entries.mapInArrow(
            scan_partition, "query_id bigint, id bigint, score double"
        ),
        count,
    )


def _rank_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    top_k = top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), F.asc("id")], count
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "id", "score")


def _calibrate_rerank_budget(
    index: MultiIndex, sample: pa.Table, count: int, recall: float
) -> tuple[int, float]:
    """Return the smallest rerank budget that reaches ``recall`` on the sampled queries, and the recall achieved."""
    layout = index.layout
    spark = index.entries.sparkSession
    queries = dict(
        zip(
            sample["id"].to_pylist(),
            _to_matrix(sample["vector"], Grid(*layout.value).dimension),
        )
    )

    @F.arrow_udf("array<bigint>")
    def compute_depths(query_ids: pa.Array, cells: pa.Array) -> pa.Array:
        query_depths = map(
            Grid(*layout.value).depths,
            map(queries.get, query_ids.to_pylist()),
            cells.to_pylist(),
        )
        return pa.array(query_depths, pa.list_(pa.int64()))

    ground_truth = F.broadcast(exact_neighbours(index, sample, count)).join(
        index.entries.select("id", "cell"), "id"
    )
    grouped = ground_truth.repartition(
        get_shuffle_partitions(spark), "query_id"
    ).groupBy("query_id")
    true_cells = grouped.agg(F.collect_list("cell").alias("cells"))
    depths = [
        depth
        for (values,) in true_cells.select(
            compute_depths("query_id", "cells")
        ).collect()
        for depth in values
    ]
    if not depths:
        return count + 1, 1.0
    budget = max(int(np.quantile(depths, recall, method="higher")), count) + 1
    return budget, float(np.mean(np.array(depths) < budget))


def _plan_probes(
    layout: Broadcast, shard_size: int, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, listing the cells to probe."""
    grid = Grid(*layout.value)
    first_shards, spans = grid.shards(shard_size)
    for batch in batches:
        for row, query in enumerate(_to_matrix(batch["vector"], grid.dimension)):
            within_budget = takewhile(
                lambda probe: probe[1] < budget, grid.traverse(query)
            )
            cells = np.sort(np.array([cell for cell, _ in within_budget], np.int32))
            # A cell that spans several shards is listed once per shard.
            cells = np.repeat(cells, spans[cells])
            shards = (
                first_shards[cells]
                + np.arange(len(cells))
                - np.searchsorted(cells, cells)
            )
            bounds = run_bounds(shards)
            probes = batch.take(np.full(len(bounds) - 1, row)).add_column(
                0, "shard", pa.array(shards[bounds[:-1]])
            )
            yield probes.append_column("cells", pa.ListArray.from_arrays(bounds, cells))


def _rerank(
    entries: pa.Table, probes: pa.Table, dimension: int, count: int
) -> pa.Table:
    """Score each cell of a shard against only the queries that probe it."""
    entries = entries.sort_by("cell")
    probed = probes["cells"].combine_chunks()
    entry_cells = entries["cell"].to_numpy()
    ids = entries["id"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimension)
    order = np.argsort(probed.flatten().to_numpy())
    cells = probed.flatten().to_numpy()[order]
    query_idx = probed.value_parent_indices().to_numpy()[order]
    top_k = TopKAccumulator(
        probes["id"].to_numpy(), _to_matrix(probes["vector"], dimension), count
    )
    for start, end in pairwise(run_bounds(cells)):
        cell_slice = slice(
            *np.searchsorted(entry_cells, [cells[start], cells[start] + 1])
        )
        top_k.offer(query_idx[start:end], ids[cell_slice], vectors[cell_slice])
    return top_k.table()


def _sample_vectors(vectors: DataFrame, num_rows: int, size: int) -> pa.Table:
    """Sample at most ``size`` rows by hash, prefiltering to about that many across all partitions before sorting."""
    unit_hash = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 52)) / (1 << 52)
    return (
        vectors.filter(unit_hash < 1.25 * size / max(num_rows, 1))
        .orderBy(unit_hash, "id")
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each row to ``dimension``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dimension])


def _split_into_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    """Augment vectors of norm at most 1 to unit norm with an extra coordinate, then split them into two halves."""
    extra_coord = np.sqrt(
        np.maximum(1 - np.square(vectors).sum(axis=1, keepdims=True), 0)
    )
    return np.split(
        np.hstack((vectors, extra_coord)), [(vectors.shape[1] + 1) // 2], axis=1
    )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, len(points) // 4096 + 1)
    return np.concatenate(
        [_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit 1 to ``count`` centroids. The points are in random order, so the first distinct ones are the seeds."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:count]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
