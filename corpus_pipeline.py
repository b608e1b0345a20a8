"""Convert raw documents to token IDs: identify languages, deduplicate, redact secrets, mix sources and tokenise.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the cluster's shared storage and read
back by the next stage, so losing an executor reruns only that executor's tasks. Every stage except the last
preserves its input columns, and all stages accept empty input.

    python corpus_pipeline.py --data-dir DATA --output TOKENS
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.credentials import redact_credentials
from feedwright.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from feedwright.llm.mixing import cyclic_weights, mix_sources
from feedwright.llm.piece_codec import encode_and_verify
from feedwright.llm.queries import SOURCE_WEIGHTS
from feedwright.llm.simhash import drop_near_duplicates
from feedwright.llm.tables import read_corpus_table
from feedwright.scratch import stage
from feedwright.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own labels. Texts that are null, contain no letters or match no labelled
    language are dropped, and a null ``lang`` is filled with the prediction. If no document is labelled, all
    documents containing a letter are returned unchanged.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_packed(docs), model)
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _project_via_struct(accepted, lang=F.coalesce("row.lang", "lang_pred"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster and one copy of identical rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return _project_via_struct(
        redact_credentials(_packed(docs)), text=F.col("text"), n_chars=n_chars
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of words follows its weight.

    Each document appears zero to three times. Documents with no words are dropped.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).mixed_documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ``ids`` and flag whether the round trip is lossless."""
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encode_and_verify(docs).select(
        "doc_id", "lang", "source", "ids", n_tokens, "lossless"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenised training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack all columns into a ``row`` struct to avoid name collisions with operator output."""
    return docs.select("text", F.struct("*").alias("row"))


def _project_via_struct(df: DataFrame, **updates: Column) -> DataFrame:
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds the documents"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
