import random
import re

import numpy as np
import pytest
import xxhash

from feedwright.llm import queries, simhash
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def components(nodes: list[int], edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(values: np.ndarray, distance: int) -> list[list[int]]:
    return np.argwhere(
        np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64))
        <= distance
    ).tolist()


@pytest.mark.parametrize("distance", range(5))
def test_at_least_one_start_satisfies_all_chain_distance_limits(distance):
    rng = random.Random(distance)
    for _ in range(300):
        bits = rng.sample(range(64), rng.randint(2 * distance + 1, 64))
        ring_mask, diff_mask = sum(1 << bit for bit in bits), sum(
            1 << bit for bit in bits[:distance]
        )
        chains = [
            simhash.build_chain_masks(ring_mask, start, distance)
            for start in range(2 * distance + 1)
        ]
        assert any(
            all(
                (diff_mask & mask).bit_count() <= limit
                for limit, mask in enumerate(chain)
            )
            for chain in chains
        )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 1024), (2, 40), (1, 100), (3, 1024)]
)
def test_spanning_edges_give_same_components_as_brute_force(
    spark, distance, bucket_size
):
    rng = random.Random(7)
    values = {0, 1 << 63, 2**64 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(30):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    values |= {
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(500)
    }
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    fingerprints_df = make_df(
        spark, [(value,) for value in signed.tolist()], "fingerprint bigint"
    )
    actual = collect_sorted_rows(
        simhash.find_spanning_edges(fingerprints_df, distance, bucket_size)
    )
    expected = signed[find_pairs_within_distance(signed, distance)].tolist()
    assert components(signed.tolist(), actual) == components(signed.tolist(), expected)


def test_near_duplicate_groups_match_brute_force(spark, tmp_path, sample_documents):
    long_text = generate_text(1, 120_000)
    texts = [
        *(document["text"] for document in sample_documents),
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        "ONE",
    ]
    texts += [generate_text(2, n_words) for n_words in range(300, 400)]
    fingerprints = [reference_fingerprint(text) for text in texts] + [
        reference_fingerprint("a third are copies")
    ] * 500
    texts += ["a third are copies"] * 500
    groups = components(
        list(range(len(texts))),
        find_pairs_within_distance(np.array(fingerprints, np.uint64), 2),
    )
    result_df = queries.near_duplicates(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in groups.items()
    ]
    assert any(
        fingerprints[doc_id] != fingerprints[group] for doc_id, group in groups.items()
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, a, "x"),
        (5, a, "x"),
        (None, a, "y"),
        (7, a.upper(), "z"),
        (None, b, "p"),
        (None, b, "p"),
    ]
    rows += [(5, c, "q"), (3, None, "r"), (4, "", "s"), (9, d, None)]
    documents_df = make_df(spark, rows, "doc_id bigint, text string, identity string")
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(documents_df), "identity", "doc_id"
    ) == [(None, 9), ("p", None), ("q", 5), ("r", 3), ("x", 5)]
