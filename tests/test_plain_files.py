from pyspark.sql import functions as F
from feedwright.sources import plain_files as sources
from tests.builders import collect_sorted_rows


def test_json_scan_lists_files_on_executors_and_matches_spark_reader(spark, tmp_path):
    root = tmp_path / "my docs"
    included_files = ["top.json", "a/1.json", "a/b/c/deep.json", "_day=1/é 50%#+.json"]
    for name in [
        *included_files,
        "a/notes.txt",
        "a/.draft.json",
        "_tmp/1.json",
        "a/_own.json",
        "a/empty.json",
    ]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        # Synthetic content with a byte order mark and a deliberately invalid UTF-8 byte.
        (root / name).write_bytes(
            b""
            if "empty" in name
            else f'\ufeff{{\r\n"name": "{name}"}}\n'.encode() + b"\xff"
        )
    reference_df = spark.read.text(
        str(root), wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    expected = collect_sorted_rows(
        reference_df.select("_metadata.file_path", F.col("value").cast("binary"))
    )
    scanned_df = sources.scan_json_documents(spark, str(root))
    assert collect_sorted_rows(
        scanned_df.select("path", F.col("doc").cast("binary"))
    ) == expected and len(expected) == len(included_files)
    assert not any(name.endswith(".json") for name in scanned_df.inputFiles())
    (root / "bare").mkdir()
    counts = [
        sources.scan_json_documents(spark, f"{root}/{name}").count()
        for name in ("top.json", "a/b*", "bare")
    ]
    assert counts == [1, 1, 0]
