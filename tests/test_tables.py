from pathlib import Path

import pytest
from pyspark.sql import functions as F
from feedwright.plans.retention import expire_objects
from feedwright.sinks import commits
from feedwright.sinks.commits import Commit, CommitLog
from feedwright.sinks.tables import Table
from tests.builders import NEW_OBJECTS, at, make_df, collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(CommitLog(spark, str(tmp_path / "a table")), SCHEMA, ["key"])


def test_write_replaces_rows_for_matching_keys_only(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.write(
        make_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], SCHEMA)
    )
    table.write(
        make_df(spark, [("a", 6), (None, 7)], SCHEMA),
        clearing=make_df(spark, [("c",)], SCHEMA),
    )
    assert collect_sorted_rows(table.read()) == [(None, 7), ("a", 6), ("b", 3)]

    table.compact()
    assert len(table.folder.live_commits()) == 1
    assert collect_sorted_rows(table.read()) == [(None, 7), ("a", 6), ("b", 3)]


def test_interrupted_write_preserves_existing_rows(spark, table):
    table.write(make_df(spark, [("a", 1)], SCHEMA), label="first")
    failing_df = spark.range(4, numPartitions=4).select(
        F.lit("a").alias("key"),
        F.when(F.col("id") < 3, 2).otherwise(F.raise_error("stopped")).alias("value"),
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, label="second")
    # Simulate a node failure mid-commit, which leaves data files without a _SUCCESS marker.
    uncommitted_dir = Path(table.folder.location(Commit(9, True, "third")))
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off")

    assert [commit.label for commit in table.folder.commits()] == ["first"]
    table.write(make_df(spark, [("b", 3)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]


def test_recent_commits_are_found_without_listing_old_blocks(spark, table, monkeypatch):
    for number in (1, 999, 1000, 1999, 2000):
        commit_dir = Path(
            table.folder.location(Commit(number, number == 1999, f"job.{number}"))
        )
        commit_dir.mkdir(parents=True)
        (commit_dir / "_SUCCESS").touch()
    listed_dirs = set()
    original_names_in = commits.names_in
    monkeypatch.setattr(
        commits,
        "names_in",
        lambda *args: listed_dirs.add(Path(args[1]).name) or original_names_in(*args),
    )
    table.write(make_df(spark, [("a", 1)], SCHEMA), label="other.1")
    assert table.folder.has("job.2000") and not table.folder.has("job.2001")
    assert listed_dirs == {"a table", "block=000000002"}
    assert [commit.number for commit in table.folder.live_commits()] == [
        1999,
        2000,
        2001,
    ]
    assert (
        collect_sorted_rows(table.read()) == [("a", 1)]
        and "block=000000000" not in listed_dirs
    )


def test_objects_expire_thirty_days_after_they_were_superseded(spark, store):
    history = [("a", b"1", -60), ("b", b"2", -60), ("a", b"3", -30), ("a", b"4", -29)]
    for key, body, day in history:
        store.objects.put(
            make_df(spark, [(1, key, body, 0, at(days=day))], NEW_OBJECTS)
        )
    for _ in range(2):
        expire_objects(store, at())
    assert len(store.objects.table.folder.commits()) == len(history) + 1
    assert collect_sorted_rows(store.objects.table.read(), "content") == [
        (b"2",),
        (b"3",),
        (b"4",),
    ]
    assert collect_sorted_rows(store.objects.current(), "content") == [(b"2",), (b"4",)]
