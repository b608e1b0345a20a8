import json
from hashlib import md5

import pytest

from feedwright import schemas
from feedwright.plans import repair
from feedwright.sinks.store import Store
from feedwright.sources.origin import RecordedOrigin
from tests.builders import (
    NEW_OBJECTS,
    at,
    feed,
    make_df,
    index_url,
    write_tables,
    make_index_page,
    collect_sorted_rows,
)

INDEX_URL = index_url(1)
ABC, ABD, EMPTY = (md5(body).hexdigest() for body in (b"abc", b"abd", b""))
MANIFEST_HASHES = {
    "same": ABC,
    "edit": ABC,
    "nohash": None,
    "gone": ABC,
    "flaky": ABC,
    "/same": ABC,
}
SERVED_FILES = {
    "same": b"abc",
    "edit": b"abd",
    "nohash": b"abc",
    "copy": b"abc",
    "_empty": b"",
}
STORED_OBJECTS = [
    (f"bls-data/{name}", SERVED_FILES[name])
    for name in ("_empty", "copy", "edit", "nohash")
]


def make_manifest(hashes: dict) -> str:
    files = {
        href: {"url": "stale", "last_modified": "then", "file_hash": value}
        for href, value in hashes.items()
    }
    return json.dumps({"files": files, "last_sync": "before"})


# Feed 2 lists no files, feed 3 has a deliberately truncated manifest, and feed 4 has no index page.
MANIFESTS = [
    (1, make_manifest(MANIFEST_HASHES)),
    (2, make_manifest({"kept": ABC})),
    (3, '{"files": {'),
]


@pytest.fixture
def world(spark, store, tmp_path) -> tuple:
    listing = make_index_page(INDEX_URL, [*SERVED_FILES, "flaky", "newbad", "../up"])
    files = [(INDEX_URL + name, 200, body) for name, body in SERVED_FILES.items()]
    files += [
        (INDEX_URL + "flaky", 500, b"error"),
        ("https://files.example.org/pub/up", 200, b"x"),
    ]
    pages = [
        listing,
        make_index_page(index_url(2), ["sub/"]),
        make_index_page(index_url(3), [INDEX_URL + "copy"]),
    ]
    store.manifests.write(make_df(spark, MANIFESTS, schemas.MANIFEST_DOCS))
    origin = RecordedOrigin(
        spark, write_tables(tmp_path / "data", index_pages=pages, origin_files=files)
    )
    return (
        make_df(spark, [feed(feed_id) for feed_id in (1, 2, 3, 4)], schemas.FEEDS),
        origin,
        store,
    )


def assert_synced(store: Store) -> None:
    assert (
        collect_sorted_rows(store.objects.current(), "object_key", "content")
        == STORED_OBJECTS
    )
    assert collect_sorted_rows(
        store.objects.table.read().filter("is_delete_marker"), "object_key"
    ) == [("bls-data/gone",)]
    assert store.objects.table.read().count() == len(STORED_OBJECTS) + 1
    [(_, manifest_json), *skipped_manifests] = collect_sorted_rows(
        store.manifests.read()
    )
    assert skipped_manifests == MANIFESTS[1:]
    files = json.loads(manifest_json)["files"]
    expected_hashes = {
        "same": ABC,
        "edit": ABD,
        "nohash": ABC,
        "flaky": ABC,
        "copy": ABC,
        "_empty": EMPTY,
    }
    assert {
        href: entry["file_hash"] for href, entry in files.items()
    } == expected_hashes
    assert files["edit"] == {"url": "stale", "last_modified": "then", "file_hash": ABD}
    assert files["copy"] == {
        "url": INDEX_URL + "copy",
        "last_modified": "N/A",
        "file_hash": ABC,
    }


def test_repair_fixes_recoverable_objects_and_skips_valid_objects(spark, world, store):
    feeds, origin, _ = world
    existing_objects = {"same": b"abc", "edit": b"wrong", "stray": b"x"}
    rows = [
        (1, f"bls-data/{name}", body, 0, at())
        for name, body in existing_objects.items()
    ]
    store.objects.put(make_df(spark, rows, NEW_OBJECTS))
    repairs = repair.repair_mirrors(feeds.filter("feed_id <> 2"), origin, store, at())
    assert collect_sorted_rows(repairs, "href", "problem", "action", "file_hash") == [
        (None, "orphan", "removed", None),
        ("edit", "hash_mismatch", "restored", ABD),
        ("flaky", "missing", "failed", None),
        ("gone", "missing", "failed", None),
        ("nohash", "missing", "restored", ABC),
    ]
    assert collect_sorted_rows(repair.audit_store(feeds, store), "href") == [
        ("flaky",),
        ("gone",),
        ("kept",),
    ]
    assert store.objects.table.read().count() == len(existing_objects) + 3
    assert (
        json.loads(collect_sorted_rows(store.manifests.read())[0][1])["last_sync"]
        == "before"
    )
