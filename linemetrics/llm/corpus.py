"""Read the input tables of a corpus directory and locate public tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: one row per document, with its declared language and source."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{corpus_dir}/documents.parquet"
    )


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the conversations table: one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{corpus_dir}/conversations.parquet"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
