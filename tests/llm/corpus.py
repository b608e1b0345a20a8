"""Test corpus builders. All words, hosts and labels are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from feedwright.llm.tables import CORPUS_SCHEMAS
from tests.builders import arrow_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "no\xa0break\u2003here \x1c\x85",
    "\x00",
    "İSTANBUL Straße ÉCOLE",
    "😀 𝒳 漢字かな\u0301",
    "<s>special</s> <unk> <0x41> ▁marked ▁",
    "a" + " " * 41 + "b  \r\n\r\n",
    "12345 67.89 ...!!!",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke di lo mu ra se ti vo nu pa ze"
) -> str:
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
