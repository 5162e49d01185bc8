"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last returns a DataFrame of documents.

    python corpus_pipeline.py DATA OUTPUT
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemetrics.llm.batches import pack_row, quoted, unpack_row
from linemetrics.llm.corpus import read_documents, resolve_tokenizer_path
from linemetrics.llm.language import fit_tagger, filter_by_language_score
from linemetrics.llm.mixing import mix
from linemetrics.llm.packing import pack_documents, build_padded_sequences
from linemetrics.llm.queries import PACKING_TOKENIZER, TRAINING_MIX
from linemetrics.llm.repeats import remove_duplicate_substrings
from linemetrics.llm.simhash import drop_near_duplicates
from linemetrics.session import build_session
from linemetrics.sources.files import written_out


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language declared in the corpus accounts for half of the words.

    Null texts and texts with no letters are also dropped. A document's own ``lang`` may be null.
    """
    return filter_by_language_score(docs, fit_tagger(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    deduped = remove_duplicate_substrings(
        docs.select("doc_id", "text", pack_row(docs, without=["text"]))
    )
    non_empty = deduped.where(F.col("text") != "").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return unpack_row(non_empty, "text", "n_chars").select(*map(quoted, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep the original id."""
    return mix(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the token ids into training sequence segments.

    Documents are packed in id order, so copies created by upsampling are adjacent.
    """
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared directory."""
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = written_out(stage(spark, df, sf_dir), name)
    return df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences to Parquet."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    build_padded_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
