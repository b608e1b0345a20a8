import pytest
import sentencepiece

from feedwright.llm.tables import read_corpus_table
from feedwright.llm.vocabulary import default_model_path


@pytest.fixture(scope="session")
def library() -> sentencepiece.SentencePieceProcessor:
    """Return the reference SentencePiece tokenizer whose output the operators must match."""
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir) -> list[dict]:
    return (
        read_corpus_table(spark, sample_dir, "documents")
        .orderBy("doc_id")
        .toArrow()
        .to_pylist()
    )
