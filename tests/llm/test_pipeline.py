import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from feedwright.llm import queries
from feedwright.llm.__main__ import main
from feedwright.llm.tables import CORPUS_SCHEMAS
from feedwright.scratch import stage
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import write_corpus, generate_text

# Fake credential for testing only.
SECRET = 'token = "0123456789abcdef0123456789abcdef"'


def test_applies_each_stage_and_preserves_clean_rows(spark, library):
    clean_rows = [
        (n, generate_text(n, 60), "aa", "big" if n < 50 else "small", 1, "own", "own")
        for n in range(60)
    ]
    edge_case_rows = [
        (60, None, "aa", "big"),
        (61, "123 456", "aa", "big"),
        (62, clean_rows[0][1].upper(), "aa", "big"),
        (63, f"{generate_text(63, 60)} {SECRET}", "aa", "small", 1),
        (65, "The committee will publish its findings next week.", None, "big"),
        (None, generate_text(64, 20_000), None, None),
        clean_rows[1],
    ]
    documents_df = make_df(
        spark,
        clean_rows + edge_case_rows,
        f"{CORPUS_SCHEMAS['documents']}, score string, row string",
    )
    input_dtypes, results = documents_df.dtypes, []
    for name, transform in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = stage(transform(spark, documents_df, "unused"), name)
        results.append(collect_sorted_rows(documents_df))
    identified, deduplicated, redacted, mixed, encoded = results

    assert [row[0] for row in identified] == [
        None,
        0,
        1,
        *range(1, 60),
        62,
        63,
    ] and identified[0][2] == "aa"
    assert [row[0] for row in deduplicated] == [None, *range(60), 63]
    redacted_text = f'{generate_text(63, 60)} token = "[REDACTED]"'
    assert redacted[1:] == [
        *clean_rows,
        (63, redacted_text, "aa", "small", len(redacted_text), None, None),
    ]
    copy_counts = Counter(row[0] for row in mixed)
    assert set(mixed) <= set(redacted) and {
        copy_counts[n] for n in (*range(50, 60), 63)
    } == {3}
    assert {copy_counts[n] for n in range(50)} == {1, 2}
    assert [row[3] for row in encoded] == [
        library.encode(row[1], add_bos=True, add_eos=True) for row in mixed
    ]
    assert all(lossless for *_, lossless in encoded)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    documents_df = make_df(
        spark,
        [(1, "some words"), (2, "слова"), (3, "123"), (4, None)],
        CORPUS_SCHEMAS["documents"],
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_identified_languages(spark, documents_df, "unused")
        )
        == collect_sorted_rows(documents_df)[:2]
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(
                lambda query_fn: collect_sorted_rows(query_fn(spark, data_dir)),
                [corpus_pipeline.run, *queries.RUNS],
            )
        )
    assert results == [[]] * 11


def test_queries_handle_all_null_rows(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, **dict.fromkeys(CORPUS_SCHEMAS, [(None,), (None,)])
    )
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                queries.RUNS,
                pool.map(
                    lambda query_fn: collect_sorted_rows(query_fn(spark, data_dir)),
                    queries.RUNS,
                ),
            )
        )
    empty_digest, bos_eos_digest = (
        hashlib.sha256(content).hexdigest() for content in (b"", b"\1\0\0\0\2\0\0\0")
    )
    assert results == {
        queries.url_verdicts: [
            (None, "", "", None, "allow", 0.5, pytest.approx(0, abs=0.01))
        ]
        * 2,
        queries.document_token_counts: [(None, 0, 0, False, 0)] * 2,
        queries.page_texts: [(None, None, "", 0, 0)] * 2,
        queries.source_mix: [(None, 0, 0, 0.0, 0, None, 0.0, 0)] * 2,
        queries.token_round_trips: [(None, 2, bos_eos_digest, empty_digest)] * 2,
        queries.near_duplicates: [(None, "0" * 16, None)] * 2,
        queries.nearest_embeddings: [],
        queries.secret_findings: [(None, 0, 0, 0, empty_digest, "")] * 2,
        queries.predicted_languages: [(None, False, "und", 0.0)] * 2,
        queries.quality_verdicts: [(None, 0, 0, 0, 0, 0, True, False, None)] * 2,
    }


def test_cli_writes_query_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, SECRET)])
    output_path = str(tmp_path / "result")
    main(["secret_findings", "--data-dir", data_dir, "--output", output_path], spark)
    assert collect_sorted_rows(spark.read.parquet(output_path), "spans") == [
        ("assign:0:41,hex:9:41",)
    ]
