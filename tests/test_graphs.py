import random
from itertools import pairwise

from feedwright import schemas
from feedwright.operators.crawl import directory_tree
from feedwright.operators.graphs import resolve_forest, connected_components
from tests.builders import (
    feed,
    make_df,
    index_url,
    make_index_page,
    collect_sorted_rows,
)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(500, leaf) for leaf in range(400, 600)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, edges * 2, "node bigint, other bigint"))
        )
        == expected
    )


def test_resolve_forest_handles_deep_chains_and_cycles(spark):
    rng = random.Random(5)
    parents = {0: None} | {node: node - 1 for node in range(1, 70)}
    for length in (1, 2, 3, 8, 21):
        cycle = rng.sample(range(len(parents), len(parents) + length), length)
        parents |= dict(pairwise([*cycle, cycle[0]]))
    for node in range(len(parents), 400):
        parents[node] = rng.choice(
            [None, node - 1, node - 1, rng.randrange(node), rng.randrange(node)]
        )

    def get_ancestor_path(node):
        visited = []
        while node is not None and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited

    ancestor_paths = {node: get_ancestor_path(node) for node in sorted(parents)}
    expected = []
    for node, path in ancestor_paths.items():
        subtree = [
            candidate for candidate in parents if node in ancestor_paths[candidate]
        ]
        root_and_depth = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        expected.append(
            (node, *root_and_depth, len(subtree), sum(member % 7 for member in subtree))
        )
    nodes_df = make_df(
        spark,
        [(node, parent, node % 7) for node, parent in parents.items()],
        "node int, parent int, weight bigint",
    )
    assert collect_sorted_rows(resolve_forest(nodes_df)) == expected


def test_crawl_finds_shortest_paths_and_stays_under_feed_root(spark):
    root_url = index_url(1)
    pages = [
        make_index_page(root_url, ["a/", "./", "../", "?x/", "f", "f", "a/b/c/"]),
        make_index_page(f"{root_url}a/", ["b/", "../", "gone/"]),
        make_index_page(f"{root_url}a/b/", ["c/", "/pub/2/"]),
        (f"{root_url}a/b/c/", 403, '<a href="hidden/">'),
        make_index_page(f"{root_url}unlinked/", ["f"]),
    ]
    feeds_df = make_df(
        spark, [feed(1), feed(2), (3, f"{root_url}a/b/", "api")], schemas.FEEDS
    )
    assert collect_sorted_rows(
        directory_tree(feeds_df, make_df(spark, pages, schemas.INDEX_PAGES))
    ) == [
        (1, root_url, 0, True, 1),
        (1, f"{root_url}a/", 1, True, 0),
        (1, f"{root_url}a/b/", 2, True, 0),
        (1, f"{root_url}a/b/c/", 1, False, None),
        (1, f"{root_url}a/gone/", 2, False, None),
        (2, index_url(2), 0, False, None),
        (3, f"{root_url}a/b/", 0, True, 0),
        (3, f"{root_url}a/b/c/", 1, False, None),
    ]
