"""Reports that run the corpus operators with standard settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemetrics.llm.corpus import read_documents, in_fold, resolve_tokenizer_path
from linemetrics.llm.language import fit_tagger, identify_languages
from linemetrics.llm.mixing import MixConfig, with_copy_counts, with_sizes
from linemetrics.llm.packing import pack_documents
from linemetrics.llm.quality import (
    build_signal_sketches,
    compute_thresholds,
    with_quality_counts,
    apply_quality_rules,
)
from linemetrics.llm.repeats import remove_duplicate_substrings
from linemetrics.llm.scoring import score_texts, train_model
from linemetrics.llm.simhash import find_near_duplicate_groups
from linemetrics.llm.token_files import checksum, read_tokens, write_tokens
from linemetrics.sources.files import create_scratch_dir, written_out

STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_passes=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of them to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(1, 3))
    tagger = fit_tagger(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), tagger).drop(
        "text"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes for its language and source."""
    counts_df = written_out(
        with_quality_counts(read_documents(spark, data_dir)).drop("text"),
        "quality-counts",
    )
    return apply_quality_rules(
        counts_df, compute_thresholds(build_signal_sketches(counts_df))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    token_dir = create_scratch_dir(spark, "tokens").path
    write_tokens(
        read_documents(spark, data_dir),
        token_dir,
        resolve_tokenizer_path(STORAGE_TOKENIZER),
    )
    tokens_df = read_tokens(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    ).drop("ids")


def substring_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a hash of the remaining bytes."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    mix_df = with_copy_counts(
        written_out(with_sizes(docs).drop("text"), "sizes"), TRAINING_MIX
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with models trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    model = train_model(docs.where(~F.col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )
