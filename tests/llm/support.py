"""Test helpers for reading sample data, generating text and adding clashing column names."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id row key size count score strength part group member fingerprint copies host path best "
    "target features cell vector _salt _range"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with clashing names, which an operator must neither read nor drop."""
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    """Read a sample table into a list of dicts without using Spark."""
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "etaoinshr"
) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    parts = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
        parts.append(
            word
            + (".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).strip().rstrip(".") + "."
