"""Test token counting, encoding and decoding against the SentencePiece library."""

import hashlib
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import queries, vocabulary
from feedwright.llm.batches import BoundedCache
from feedwright.llm.piece_codec import Decoder, Encoder, decode_ids, encode_texts
from feedwright.llm.token_counts import TokenCounter, count_tokens
from feedwright.llm.vocabulary import Vocabulary, default_model_path, read_model
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SCHEMA = "place int, text string, N_TOKENS string, ids string, record string"


@pytest.fixture(scope="module")
def proved(library) -> tuple[bytes, frozenset]:
    model = library.serialized_model_proto()
    return model, Vocabulary(model).whole_tokens()


@pytest.fixture(scope="module")
def hard_texts(library) -> list[str]:
    """Return concatenated pieces and small-alphabet strings on which greedy matching and BPE merging disagree."""
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(library))
    ]
    concatenated = [
        "".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    alphabets = [
        "ab",
        " a",
        " \n",
        "=-",
        "ein",
        ".*/ \r",
        "аое ",
        "a😀\u0e01\U000e0041",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 90)))
        for alphabet in alphabets
        for _ in range(150)
    ]
    return [
        *filter(None, EDGE_CASE_TEXTS),
        *concatenated,
        *random_texts,
        *(char * size for char in " a=" for size in range(70)),
    ]


def test_counts_and_ids_match_sentencepiece(library, proved, hard_texts):
    counter = TokenCounter(*proved)
    encoder = Encoder(*proved)
    for text in hard_texts:
        expected = library.encode(text)
        assert (
            np.frombuffer(encoder.encode(text, framed=False), np.int32).tolist()
            == expected
        ), repr(text)
        assert counter.count(text)[0] == len(expected), repr(text)


def test_long_texts_are_chunked_at_pre_token_boundaries(
    proved, hard_texts, monkeypatch
):
    text = " ".join(hard_texts[::10])
    vocab = Vocabulary(proved[0])
    [expected] = vocab.pre_tokens(text)
    monkeypatch.setattr(vocabulary, "_STRETCH_CHARS", 7)
    assert [
        pre_token for chunk in vocab.pre_tokens(text) for pre_token in chunk
    ] == expected


def test_decoding_random_ids_matches_sentencepiece(library, proved):
    rng = random.Random(2)
    decoder = Decoder(proved[0])
    edge_case_ids = [
        0,
        1,
        2,
        259,
        28705,
        *(3 + byte for byte in " é▁😀".encode() + b"\xed\xa0\xff"),
    ]
    for _ in range(5000):
        ids = [
            rng.choice([*edge_case_ids, rng.randrange(32000)])
            for _ in range(rng.randrange(7))
        ]
        assert decoder.decode(np.array(ids, np.int32)) == (
            library.decode(ids) or ""
        ), ids


def test_whole_tokens_exclude_pieces_unreachable_by_merging(proved):
    piece = b"\x0a\x05zqxjz\x15" + struct.pack("<f", -1.0)
    model = proved[0] + bytes([0x0A, len(piece)]) + piece
    whole_tokens = Vocabulary(model).whole_tokens()
    assert "zqxjz" in Vocabulary(model).ids and "zqxjz" not in whole_tokens
    assert TokenCounter(model, whole_tokens).count("\nzqxjz") == TokenCounter(
        *proved
    ).count("\nzqxjz")


def test_whole_tokens_skip_merging(proved):
    assert TokenCounter(*proved).count("the cat sat") == (3, 3)


def test_rejects_model_with_user_defined_pieces(proved):
    user_defined = b"\x0a\x03<x>\x18\x04"
    with pytest.raises(ValueError, match="user-defined"):
        Vocabulary(proved[0] + bytes([0x0A, len(user_defined)]) + user_defined)


def test_cache_size_is_bounded():
    cache = BoundedCache(len, capacity=3)
    assert [cache[key] for key in ("a", "bb", "a", "ccc", "dddd", "e" * 100)] == [
        1,
        2,
        1,
        3,
        4,
        100,
    ]
    assert list(cache) == ["dddd"]


def test_reads_model_from_uri(spark):
    assert read_model(spark, f"file://{default_model_path()}") == read_model(spark)


def test_handles_edge_case_rows_and_column_name_collisions(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "ab" * 40_000, "one", "one"]
    input_df = make_df(
        spark, [(n, text, "x", "y", "z") for n, text in enumerate(texts)], SCHEMA
    )
    result_df = decode_ids(encode_texts(count_tokens(input_df)))
    assert sorted(result_df.columns) == [
        "decoded",
        "ids",
        "n_tokens",
        "n_whole_tokens",
        "place",
        "record",
        "text",
    ]
    encoded_texts = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    expected = [
        (n, "z", len(ids) - 2, ids, library.decode(ids))
        for n, ids in enumerate(encoded_texts)
    ]
    assert (
        collect_sorted_rows(result_df, "place", "record", "n_tokens", "ids", "decoded")
        == expected
    )


def test_handles_invalid_utf8_and_unknown_ids(spark, library):
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert collect_sorted_rows(encode_texts(invalid_utf8_df, framed=False), "ids") == [
        (library.encode("a\ufffd"),)
    ]
    ids_df = make_df(
        spark,
        [(0, None), (1, []), (2, [None, 264, 32000, -5])],
        "place int, ids array<int>",
    )
    assert collect_sorted_rows(decode_ids(ids_df), "place", "decoded") == [
        (0, ""),
        (1, ""),
        (2, library.decode([0, 264, 0, 0])),
    ]


def test_sample_counts_and_digests_match_sentencepiece(
    spark, sample_dir, sample_documents, library
):
    counts, digests = [], []
    for document in sample_documents:
        ids = library.encode(document["text"], add_bos=True, add_eos=True)
        counts.append(
            (
                document["doc_id"],
                len(document["text"].encode()),
                len(ids) - 2,
                len(ids) - 2 > 4096,
            )
        )
        contents = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        digests.append(
            (
                document["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert (
        collect_sorted_rows(
            queries.document_token_counts(spark, sample_dir).drop("n_whole_tokens")
        )
        == counts
    )
    assert collect_sorted_rows(queries.token_round_trips(spark, sample_dir)) == digests
