"""Small test corpora. All text is synthetic, including text that looks corrupted."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemetrics.llm.corpus import DOCUMENTS_SCHEMA

SYLLABLES = {
    "xa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "xb": "bör för dör gel vel sel zum rum wum ach ech ich".split(),
    "xc": "да де до ра ре ро ша ше шо ля лю ли".split(),
}

# Names that operators use for output or temporary columns.
CONFLICTING_COLUMNS = (
    "row score size kept count key kind shard block start rank draw number fingerprint "
    "N_Words n_tokens limits group target copies lang_pred bits word ids node up odd.name"
).split()


def generate_text(rng: Random, n_words: int, lang: str = "xa") -> str:
    """Generate random sentences and lines in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        for _ in range(n_words)
    )
    return "".join(words).rstrip()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return words_of((text or "").encode().lower().decode())


def make_doc(doc_id, text, lang="xa", source="web") -> tuple:
    """Build one row of the document table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_docs() -> list[tuple]:
    """Build documents with nulls, empty and long texts, duplicate rows and ids, and unusual characters."""
    rng = Random(5)
    shared_text = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    return [
        make_doc(3, None),
        make_doc(4, ""),
        make_doc(5, " \t\n\x0b\x0c\r "),
        make_doc(6, "12 + 34 = $46"),
        make_doc(7, "One"),
        make_doc(
            8,
            "ÀB\u00a0 cd\u2003\u2003 \x00e\u0301  🔧🔧 It's\r\n\n <|endoftext|> x\x85 \x1f y ",
        ),
        make_doc(-(2**62), shared_text, None, None),
        make_doc(2**62, f"{generate_text(rng, 30)} {shared_text}"),
        make_doc(None, shared_text),
        make_doc(None, generate_text(rng, 40, "xb"), "xb"),
        *[make_doc(9, generate_text(rng, 50, "xc"), "xc", "books")] * 2,
        make_doc(9, generate_text(rng, 50)),
        make_doc(10, long_text),
        make_doc(11, long_text[70_000:71_000] + "a" * 20_000),
        make_doc(12, "la " * 500, source=""),
        make_doc(None, None, None, None),
    ]


def make_corpus_df(rows: list[tuple]) -> DataFrame:
    """Create a document DataFrame with at most three partitions."""
    return SparkSession.active().createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_nulls_first(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
