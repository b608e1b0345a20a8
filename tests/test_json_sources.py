"""Test parsing of snapshots, manifests, API responses and queue messages. The malformed documents are synthetic."""

import json
import random

import pytest

from feedwright import schemas
from feedwright.functions import json_values
from feedwright.operators import snapshot_history
from feedwright.queries import ingest, population, streams
from feedwright.sources.manifests import explode_manifests, parse_manifests
from feedwright.sources.messages import message_records, unpack_deliveries
from feedwright.sources.snapshots import parse_snapshots, population_records
from tests.builders import (
    make_api_body,
    at,
    documents,
    evaluate,
    make_df,
    write_tables,
    collect_sorted_rows,
)


def test_parse_requires_single_complete_json_value(spark):
    valid = ["{}", " null ", '"x"', "[1]\n", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}}",
        "{}]",
        "1, 2",
        "{'a': 1}",
        "[1,]",
        "NaN",
        '{"a": 1',
        "﻿{}",
    ]
    actual = evaluate(spark, json_values.parse("x").isNotNull(), valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_long_strings_long_numbers_and_deep_nesting_parse_without_data_loss(
    spark, tmp_path
):
    large_values = [f'"{"x" * 25_000_000}"', "0." + "1" * 5000, "[" * 2000 + "]" * 2000]
    texts = [
        f'{{"note": {value}, "data": [{{"Year": 2015, "Population": 7}}]}}'
        for value in large_values
    ]
    data_dir = write_tables(
        tmp_path,
        feeds=[(1, "index", "api")],
        snapshot_docs=[(n, 1, "k", at(), text) for n, text in enumerate(texts)],
        api_responses=[
            (n, 1, at(seconds=n), 200, text) for n, text in enumerate(texts)
        ],
        queue_messages=[(n, 1, at(), text) for n, text in enumerate(texts)],
    )
    assert (
        collect_sorted_rows(
            population.load_population_snapshots(spark, data_dir), "year", "population"
        )
        == [(2015, 7)] * 3
    )
    assert (
        collect_sorted_rows(ingest.ingest_api_snapshot(spark, data_dir), "record_count")
        == [(1,)] * 3
    )
    assert (
        collect_sorted_rows(streams.parse_queue_messages(spark, data_dir), "kind")
        == [("other",)] * 3
    )


@pytest.mark.parametrize(
    "text",
    ["[" * 100_000 + "]" * 100_000, f'{{"{"n" * 60_000}": 1}}'],
    ids=["deep", "long name"],
)
def test_json_exceeding_parser_limits_raises_if_valid_and_is_null_if_invalid(
    spark, text
):
    invalid = [
        text[:-1],
        f"{text},1",
        f'{text},"a":1',
        f"{text}]",
        f"{text}}}",
        text.replace("]", '"\\q"]', 1) + "x",
    ]
    assert (
        evaluate(spark, json_values.is_valid("x"), [text, None, *invalid])
        == [True] + [False] * 7
    )
    assert evaluate(spark, json_values.parse("x").isNull(), invalid) == [True] * 6
    with pytest.raises(Exception, match="Valid JSON cannot be read"):
        evaluate(spark, json_values.parse("x").isNull(), [text])


def test_all_snapshot_shapes_parse_to_same_records(spark):
    records = [{"Nation": "A", "Year": "2015", "Population": 3000.0}, {"Year": 2016}]
    shapes = [
        {"data": {"data": records}},
        {"data": records},
        records,
        {"Nation": ["A"], "Year": ["2015", 2016], "Population": [3000.0]},
        {"data": {"data": None}, "Year": [2015]},
    ]
    parsed_df = parse_snapshots(
        documents(spark, [json.dumps(shape, indent=2) for shape in shapes])
    )
    shape_names = ["envelope", "bare", "list", "columns", "unreadable"]
    assert collect_sorted_rows(parsed_df, "snapshot_id", "shape") == list(
        enumerate(shape_names)
    )
    expected = [
        row
        for doc_id in range(4)
        for row in [(doc_id, 1, "A", 2015, 3000), (doc_id, 2, None, 2016, None)]
    ]
    assert collect_sorted_rows(population_records(parsed_df, "snapshot_id")) == expected


def test_malformed_records_preserve_their_position(spark):
    records = [
        7,
        None,
        {"nation": "A", "year": 2015, "population": 1},
        {"Nation": 5, "Year": 10000, "Population": 2**63},
        {"Nation": " A ", "Year": True, "Population": 1.5},
        {"Year": " 0 ", "Population": 2**63 - 1},
    ]
    result_df = population_records(
        parse_snapshots(documents(spark, [json.dumps(records)]))
    )
    null_rows = [(position, None, None, None) for position in range(1, 5)]
    assert collect_sorted_rows(result_df) == [
        *null_rows,
        (5, " A ", None, None),
        (6, None, 0, 2**63 - 1),
    ]


def test_validation_counts_invalid_and_duplicate_records(spark):
    valid_record = {"Nation": "A", "Year": 2015, "Population": 1}
    docs = [
        {"metadata": {"record_count": 1}, "data": [valid_record]},
        {"metadata": {"record_count": 2}, "data": [valid_record]},
        {"metadata": {"record_count": 2.0}, "data": [valid_record]},
        [valid_record, valid_record, {}, {}, {"Nation": ""}],
        {"metadata": {"record_count": 0}},
    ]
    result_df = snapshot_history.validate_documents(
        documents(spark, [json.dumps(doc) for doc in docs])
    )
    assert collect_sorted_rows(result_df.drop("feed_id", "shape")) == [
        (0, 1, 1, 0, 0, True),
        (1, 1, 2, 0, 0, False),
        (2, 1, None, 0, 0, True),
        (3, 5, None, 3, 2, False),
        (4, 0, 0, 0, 0, False),
    ]


def test_editions_and_revisions_skip_malformed_documents(spark):
    original = make_api_body({1: 10, 2: 20})
    reordered = make_api_body({2: 20, 1: 10})
    revised = make_api_body({2: 21, 3: 30})
    docs_df = documents(spark, [original, "{", reordered, revised, original])
    editions = collect_sorted_rows(
        snapshot_history.editions(docs_df), "edition", "snapshot_id", "snapshots"
    )
    assert editions == [(1, 0, 2), (2, 3, 1), (3, 4, 1)]
    revisions_df = (
        snapshot_history.find_revisions(docs_df)
        .filter("snapshot_id < 4")
        .drop("nation", "feed_id")
    )
    assert collect_sorted_rows(revisions_df) == [
        (3, 1, "removed", 10, None),
        (3, 2, "revised", 20, 21),
        (3, 3, "added", None, 30),
    ]


def test_schema_drift_reports_every_json_type(spark):
    record = {"a": [1], "b": True, "n": 1e300, "o": {}, "s": "1", "z": None}
    drift_df = snapshot_history.detect_schema_drift(
        documents(spark, [json.dumps([record, record, 3])])
    )
    types = ["array", "boolean", "number", "object", "string", "null"]
    assert collect_sorted_rows(
        drift_df, "field", "json_type", "records", "snapshots"
    ) == [(*pair, 2, 1) for pair in zip(record, types)]


def test_distinguishes_corrupt_from_empty_manifests(spark):
    corrupt = [
        "",
        "null",
        "[]",
        '[{"files": {}}]',
        '{"files": null}',
        '{"files": []}',
        '{"files": "{}"}',
    ]
    corrupt += [
        '{"files": {"a": {}}',
        "{} x",
        "{}}",
        "{'files': {}}",
        '{"files": {}, "note": [1,,]}',
    ]
    corrupt += [
        '{"files":{"a":{"file_hash":"x"}}},"last_sync":"t"',
        '{"files": {}},{"end": "0"}',
    ]
    empty = ["{}", '{"files": {}, "last_sync": null}']
    docs_df = make_df(spark, list(enumerate(corrupt + empty)), schemas.MANIFEST_DOCS)
    expected = [
        (feed_id, None, feed_id < len(corrupt))
        for feed_id in range(len(corrupt + empty))
    ]
    assert (
        collect_sorted_rows(explode_manifests(docs_df), "feed_id", "href", "corrupt")
        == expected
    )


def test_corrupt_flag_matches_reference_parser_on_mutated_manifests(spark):
    rng = random.Random(11)
    valid_manifest = json.dumps(
        {
            "files": {"a": {"url": "u", "file_hash": None}, "b": {}},
            "last_sync": "t",
            "n": [1.5, True],
        }
    )
    fragments = [*'{}[]",:\\ 0e-', "", "null", ',"last_sync":"t"', "}]}", ",{}"]

    def mutate_manifest() -> str:
        text = valid_manifest
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice(
                [len(text), rng.randrange(len(text)), rng.randrange(len(text))]
            )
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(3) :]
            )
        return text

    def is_corrupt(text: str) -> bool:
        try:
            manifest = json.loads(text)
        except ValueError:
            return True
        return not isinstance(manifest, dict) or not isinstance(
            manifest.get("files", {}), dict
        )

    texts = [mutate_manifest() for _ in range(3000)]
    parsed_df = parse_manifests(
        make_df(spark, list(enumerate(texts)), schemas.MANIFEST_DOCS)
    )
    assert [
        texts[n]
        for n, corrupt in collect_sorted_rows(parsed_df, "feed_id", "corrupt")
        if corrupt != is_corrupt(texts[n])
    ] == []


def test_manifest_entries_ignore_non_string_values_and_keep_last_duplicate_key(spark):
    doc = r"""{"files": {"a": {"url": "old"}, " é": 5, "n": null,
        "a": {"url": "new", "last_modified": "N/A", "file_hash": 7}}, "last_sync": 3}"""
    assert collect_sorted_rows(
        explode_manifests(make_df(spark, [(1, doc)], schemas.MANIFEST_DOCS))
    ) == [
        (1, " é", None, None, None, None, False),
        (1, "a", "new", "N/A", None, None, False),
        (1, "n", None, None, None, None, False),
    ]


def test_message_fields_of_wrong_type_or_kind_are_null(spark):
    s3_event = {
        "eventTime": "2024-03-01T00:00:00Z",
        "s3": {"object": {"key": "a%20b", "eTag": 5}},
    }
    completion_event = {
        "type": "data_sync_complete",
        "bls_files": 3,
        "population_key": "k",
        "timestamp": "soon",
    }
    bodies = [
        json.dumps({"Records": [s3_event, 1], **completion_event}),
        json.dumps({"Records": [], **completion_event}),
        json.dumps({**completion_event, "bls_files": "3"}),
        json.dumps({**completion_event, "type": "else"}),
        None,
        "",
    ]
    messages_df = make_df(
        spark,
        [(n, 1, at(), body) for n, body in enumerate(bodies)],
        schemas.QUEUE_MESSAGES,
    )
    assert collect_sorted_rows(
        message_records(messages_df).drop("feed_id", "sent_at")
    ) == [
        (0, 1, "notice", "a%20b", None, None, at()),
        (0, 2, "notice", None, None, None, None),
        (1, 0, "completion", "k", None, 3, None),
        (2, 0, "completion", "k", None, None, None),
        (3, 0, "other", None, None, None, None),
        (4, 0, "other", None, None, None, None),
        (5, 0, "broken", None, None, None, None),
    ]


def test_delivery_without_records_array_yields_no_messages(spark):
    texts = ['{"Records": [{"body": "{}"}, {}]}', "{}", '{"Records": 1}']
    deliveries_df = make_df(
        spark,
        [(n, 1, at(), text) for n, text in enumerate(texts)],
        schemas.QUEUE_DELIVERIES,
    )
    assert collect_sorted_rows(
        unpack_deliveries(deliveries_df), "message_id", "part", "body"
    ) == [(0, 0, "{}"), (0, 1, None)]
