"""Predefined queries that run the corpus operators on the full tables in a data directory."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from feedwright.llm.frames import sanitize_text, with_struct_fields
from feedwright.llm.hosts import url_path
from feedwright.llm.language_id import identify_languages, train_language_model
from feedwright.llm.main_text import extract_main_text
from feedwright.llm.mixing import cyclic_weights, mix_sources
from feedwright.llm.multi_index import build_index, search, filter_valid_vectors
from feedwright.llm.piece_codec import PieceCodec, id_arrays, sha256_digests
from feedwright.llm.quality import calibrate_cutoffs, apply_quality_rules
from feedwright.llm.simhash import near_duplicate_groups
from feedwright.llm.tables import read_corpus_table
from feedwright.llm.text_signals import with_text_signals
from feedwright.llm.token_counts import count_tokens
from feedwright.llm.url_filter import UrlRule, host_reputations, classify_urls
from feedwright.scratch import stage

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
TOKEN_LIMIT = 4096
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_EVERY, NEIGHBOURS = 20, 20
FOLDS, HELD_OUT_FOLD = 4, 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages are joined to labels on the document ID at the end of the URL path. Low-quality or toxic pages count as bad.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]++)(?:\.\w++|/)?\z", 1
    ).try_cast("bigint")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    url_labels = (
        pages.select("url", doc_id.alias("doc_id")).distinct().join(labels, "doc_id")
    )
    classified = classify_urls(pages, host_reputations(pages, url_labels), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging documents that exceed ``TOKEN_LIMIT``."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_whole_tokens",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_boilerplate_words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    mix = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix.decisions().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(round_trips: pa.Array) -> pa.Array:
        fields = {
            "n_tokens": round_trips.field("ids").value_lengths().cast(pa.int64()),
            "ids_sha256": sha256_digests(
                ids.astype("<u4") for ids in id_arrays(round_trips.field("ids"))
            ),
            "decoded_sha256": sha256_digests(
                round_trips.field("decoded").cast(pa.binary()).to_pylist()
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(
        documents, compute_digests(PieceCodec(spark).round_trip(sanitize_text("text")))
    ).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    index = build_index(
        filter_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    )
    result = search(
        index, index.entries.filter(F.col("id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return result.neighbours.withColumnRenamed("id", "vec_id").withColumn(
        "trial_recall", F.lit(result.trial_recall)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's strong credential findings, and list all findings as ``kind:start:end``."""

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda x: x.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_credentials(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings(pattern.name)
            for pattern in CREDENTIAL_PATTERNS
            if pattern.strong
        ),
        F.sha2(format_spans(F.filter("findings", lambda x: x.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes the quality cutoffs calibrated for its language."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    signals = stage(with_text_signals(documents).drop("text"), "text-signals")
    verdicts = apply_quality_rules(
        signals,
        calibrate_cutoffs(signals, read_corpus_table(spark, data_dir, "labels")),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


RUNS = (
    url_verdicts,
    document_token_counts,
    page_texts,
    source_mix,
    token_round_trips,
    near_duplicates,
    nearest_embeddings,
    secret_findings,
    predicted_languages,
    quality_verdicts,
)
