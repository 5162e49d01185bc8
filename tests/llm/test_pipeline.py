"""Tests for each pipeline stage, using a synthetic corpus with injected defects."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from linemetrics.sources.files import written_out
from tests.builders import values
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def run_pipeline_stages(spark, docs_df):
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(written_out(stage(spark, results[-1], ""), name))
    return results[1:]


def test_each_stage_removes_targeted_defects_and_preserves_clean_documents(spark):
    rng = Random(1)
    clean_docs = [
        make_doc(n, generate_text(rng, 200 + n, lang), lang, f"source {n % 3}")
        for n, lang in enumerate(["xa", "xb"] * 30)
    ] + [make_doc(60, generate_text(rng, 5000), source="source 0")]
    unique_text = generate_text(rng, 100)
    copied_passage = " ".join(clean_docs[0][1].split(" ")[20:90])
    defective_docs = [
        make_doc(70, "1 2 3 4 5"),
        make_doc(71, clean_docs[2][1].upper()),
        make_doc(72, clean_docs[60][1] + " kiku"),
        make_doc(73, f"{unique_text}|{copied_passage}", source="source 1"),
    ]
    language_filtered_df, deduped_df, substring_deduped_df, mixed_df, pieces_df = (
        run_pipeline_stages(spark, make_corpus_df(clean_docs + defective_docs))
    )

    assert values(language_filtered_df) == clean_docs + defective_docs[1:]
    assert values(deduped_df) == [*clean_docs, defective_docs[3]]
    assert values(substring_deduped_df) == [
        *clean_docs,
        make_doc(73, f"{unique_text}|", source="source 1"),
    ]

    def count_words(docs_df):
        return sum(len(words_of(text)) for (text,) in values(docs_df, "text"))

    assert set(values(mixed_df)) <= set(values(substring_deduped_df))
    assert count_words(mixed_df) == pytest.approx(
        1.5 * count_words(substring_deduped_df), rel=0.005
    )
    assert Counter(values(pieces_df.where("start = 0"), "doc_id")) == Counter(
        values(mixed_df, "doc_id")
    )


def test_edge_case_rows_and_conflicting_columns_pass_through_all_stages(spark):
    *_, mixed_df, pieces_df = run_pipeline_stages(
        spark, with_conflicting_columns(make_corpus_df(make_edge_case_docs()))
    )
    assert set(values(mixed_df, "row", "size", "score")) == {("own",) * 3}
    assert pieces_df.where("start = 0").count() == mixed_df.count()


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_corpus_df([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_densely_packed_sequences(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main([sample_dir, output_path])
    sequences = values(
        spark.read.parquet(output_path).selectExpr("size(input_ids)", "piece_lengths")
    )
    assert {size for size, _ in sequences} == {4096}
    assert sum(sum(lengths) for _, lengths in sequences) > 0.985 * 4096 * len(sequences)
