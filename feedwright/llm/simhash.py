"""SimHash near-duplicate detection, with candidate pairs pruned by the pigeonring principle.

Split the 64 bits into m segments on a ring. If two fingerprints differ in at most d bits, there is a segment from
which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", 2018). The shortest chains must match exactly, so their bits
serve as the bucket key. Within a bucket, longer chains prune pairs before the full Hamming distance is computed.

Fingerprints are deduplicated first. Members of a bucket that is still oversized share their key bits and can only
differ in the remaining bits. Those bits form a smaller ring, which is used to split the bucket recursively.
Connectivity is preserved, and each bucket emits only the edges of a spanning forest.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from feedwright.operators.graphs import connected_components
from feedwright.operators.joins import join_summary, stage_for_join
from feedwright.operators.ordering import first_row_per_key
from feedwright.scratch import stage, stage_with_metrics

HASH_SEED = 42

_ALL_BITS = -1
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. Text shorter than ``shingle_words`` is treated as a single shingle,
    and text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted = (
            words[start + offset : start + offset + _SHINGLES_PER_BATCH]
            for offset in range(width)
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def with_fingerprints(
    documents: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full text. Null text is treated as empty."""

    @F.arrow_udf("bigint")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return with_struct_fields(
        documents,
        F.struct(
            hash_texts(sanitize_text(text_col).cast("binary")).alias("fingerprint")
        ),
    )


def near_duplicate_groups(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively. Null text and text with no
    words have fingerprint zero and are matched normally. Rows with null keys are also matched but never supply the
    component ID, which is null if all keys in the group are null. Duplicate rows are preserved, and other columns
    are dropped.
    """
    fingerprints = with_fingerprints(
        documents.select(key_col, text_col), text_col, shingle_words
    ).select(key_col, "fingerprint")
    return _with_component_ids(
        stage(fingerprints, "fingerprints"), key_col, "component_id", max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep only the row with the smallest key in each ``near_duplicate_groups`` group, preserving all columns.

    Null keys sort last. Ties are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    identity = F.struct(
        F.col(key_col).isNull().alias("unnamed"),
        F.col(key_col).alias("name"),
        F.xxhash64(text_col).alias("hash"),
    )
    fingerprints = with_fingerprints(
        documents.select(key_col, text_col), text_col, shingle_words
    )
    fingerprints = stage(
        fingerprints.select(identity.alias("identity"), "fingerprint"), "fingerprints"
    )
    grouped = _with_component_ids(
        fingerprints, "identity", "keeper", max_distance
    ).groupBy("identity")
    canonical_counts = grouped.agg(
        F.count_if(F.col("identity") == F.col("keeper")).alias("keepers")
    )
    duplicates, metrics = stage_for_join(
        canonical_counts.filter(F.col("keepers") != 1),
        "duplicates",
        repeated=F.count_if(F.col("keepers") > 1),
    )
    join_key = unique_column_name(documents, "identity")
    keyed = documents.withColumn(join_key, identity)
    duplicates = duplicates.withColumnRenamed("identity", join_key)
    unique_rows = keyed.join(duplicates, join_key, "left_anti").drop(join_key)
    if not metrics["repeated"]:
        return unique_rows
    tied_rows = keyed.join(
        duplicates.filter(F.col("keepers") > 1), join_key, "left_semi"
    )
    packed = tied_rows.select(
        F.col(join_key).alias("identity"), F.struct("*").alias("row")
    )
    return unique_rows.union(
        first_row_per_key(packed, ["identity"], [F.xxhash64(F.to_json("row"))])
        .select("row.*")
        .drop(join_key)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 1024
) -> DataFrame:
    """Return ``(node, other)`` edges that span each near-duplicate group of distinct ``fingerprint`` values.

    The edges produce the same connected components as all pairs within ``max_distance`` would. ``bucket_size``
    controls how many fingerprints are compared in one bucket and does not affect the components.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be from 0 to 7.")
    # A bucket with too few free bits to segment has at most 4**max_distance values, so it never needs splitting.
    is_oversized = F.col("members") > max(bucket_size, 4**max_distance)
    pending = fingerprints.select("fingerprint", F.lit(_ALL_BITS).alias("ring"))
    rings = [_ALL_BITS]
    bucket_dfs = []
    while rings:
        bucketed = _assign_buckets(pending, rings, max_distance)
        bucket_cols = ["ring", "start", "free", "key"]
        sizes = (
            bucketed.groupBy(*bucket_cols)
            .agg(F.count("*").alias("members"))
            .filter(F.col("members") > 1)
        )
        candidates, metrics = stage_with_metrics(
            join_summary(bucketed, sizes, bucket_cols),
            "buckets",
            rings=F.collect_set(F.when(is_oversized, F.col("free"))),
        )
        bucket_dfs.append(
            candidates.filter(~is_oversized)
            .groupBy(*bucket_cols)
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        # Different split sequences can fix the same bits, so deduplicate the equivalent buckets.
        pending = (
            candidates.filter(is_oversized)
            .select("fingerprint", F.col("free").alias("ring"))
            .distinct()
        )
        rings = metrics["rings"]
    buckets = limit_arrow_batch_size(reduce(DataFrame.union, bucket_dfs))
    return buckets.mapInArrow(
        partial(_find_bucket_edges, max_distance), "node bigint, other bigint"
    )


def build_chain_masks(ring: int, start: int, max_distance: int) -> list[int]:
    """Return the bitmask of the longest chain from ``start`` for each distance threshold from 0 to ``max_distance``.

    The bits of ``ring`` are split into 2 * max_distance + 1 segments. Shorter chains with the same threshold
    need no separate check. The last mask covers the whole ring.
    """
    n_segments = 2 * max_distance + 1
    bits = [
        (1 << bit) - (1 << 64) * (bit == 63) for bit in range(64) if ring >> bit & 1
    ]
    masks, chain_mask = [0] * (max_distance + 1), 0
    for length in range(1, n_segments + 1):
        segment = (start + length - 1) % n_segments
        chain_mask += sum(
            bits[
                len(bits)
                * segment
                // n_segments : len(bits)
                * (segment + 1)
                // n_segments
            ]
        )
        masks[length * max_distance // n_segments] = chain_mask
    return masks


def _with_component_ids(
    fingerprints: DataFrame, key_col: str, output_col: str, max_distance: int
) -> DataFrame:
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias(output_col)),
        "distinct-fingerprints",
    )
    edges = stage(find_spanning_edges(distinct, max_distance), "fingerprint-links")
    components = distinct.join(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    components = stage(
        components.withColumn("component", F.coalesce("component", "fingerprint")),
        "fingerprint-groups",
    )
    min_keys = components.groupBy("component").agg(F.min(output_col).alias(output_col))
    groups = join_summary(components.drop(output_col), min_keys, "component")
    return with_lookup(
        fingerprints, groups, {"fingerprint": F.col("fingerprint")}, [output_col]
    )


def _assign_buckets(
    fingerprints: DataFrame, rings: list[int], max_distance: int
) -> DataFrame:
    """Explode each fingerprint into one row per start segment of its ring, with bucket ``key`` and ``free`` bits."""

    def build_key_masks(ring: int) -> Column:
        masks = [
            build_chain_masks(ring, start, max_distance)[0]
            for start in range(2 * max_distance + 1)
        ]
        return F.lit(masks).cast("array<bigint>")

    masks_by_ring = F.create_map(
        *(
            expr
            for ring in rings
            for expr in (F.lit(ring).cast("bigint"), build_key_masks(ring))
        )
    )
    ring = F.col("ring").cast("bigint")
    mask = F.col("mask")
    exploded = fingerprints.select(
        "fingerprint",
        ring.alias("ring"),
        F.posexplode(masks_by_ring[ring]).alias("start", "mask"),
    )
    free_bits = ring.bitwiseXOR(mask)
    return exploded.withColumns(
        {
            "free": free_bits,
            "key": F.col("fingerprint").bitwiseAND(F.bitwise_not(free_bits)),
        }
    ).drop("mask")


def _find_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges by comparing bucket members at increasing offsets, vectorized across buckets."""
    for batch in batches:
        layouts = list(zip(batch["ring"].to_pylist(), batch["start"].to_pylist()))
        masks_by_layout = {
            layout: build_chain_masks(*layout, max_distance) for layout in set(layouts)
        }
        masks = np.array(
            [masks_by_layout[layout] for layout in layouts], np.int64
        ).view(np.uint64)
        values = batch["members"].flatten().to_numpy()
        bucket_ids = np.append(batch["members"].value_parent_indices().to_numpy(), -1)
        distinct, nodes = np.unique(values, return_inverse=True)
        parents = np.arange(len(distinct))
        left_indices, offset = np.arange(len(values)), 1
        while len(
            left_indices := left_indices[
                bucket_ids[left_indices] == bucket_ids[left_indices + offset]
            ]
        ):
            candidates = left_indices
            diff_bits = (values[left_indices] ^ values[left_indices + offset]).view(
                np.uint64
            )
            for threshold in range(1, max_distance):
                within_threshold = (
                    np.bitwise_count(
                        diff_bits & masks[bucket_ids[candidates], threshold]
                    )
                    <= threshold
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
            _union_components(parents, nodes[candidates], nodes[candidates + offset])
            offset += 1
        non_roots = np.flatnonzero(parents != np.arange(len(parents)))
        yield pa.record_batch(
            {
                "node": distinct[non_roots],
                "other": distinct[_find_roots(parents, non_roots)],
            }
        )


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parents[nodes], parents[ancestors]):
        parents[nodes] = parents[ancestors]
    return ancestors
