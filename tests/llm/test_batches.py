"""Tests for shared operator utilities: batching, word splitting, column passthrough and sharding."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linemetrics.llm.batches import (
    ARROW_MAX_BYTES_CONF,
    configure_arrow_batch_size,
    split_batches,
    map_text_batches,
)
from linemetrics.llm.corpus import read_documents
from linemetrics.llm.mixing import with_sizes
from linemetrics.llm.shards import Shards
from linemetrics.llm.words import count_words, split_words
from linemetrics.session import setting
from tests.builders import collect_tuples, values
from tests.llm.corpora import make_corpus_df, make_doc, make_edge_case_docs, words_of

pytestmark = pytest.mark.usefixtures("spark")


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé語")))
def test_splits_words_on_ascii_whitespace_only(texts):
    array = pa.array(["skipped", *texts])[1:]
    words, offsets = split_words(array)
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(words_of, texts))
    assert count_words(array).tolist() == list(map(len, actual))


def test_limits_batch_size_without_splitting_texts():
    texts = ["a" * size for size in (3, 4, 50, 0, 2, 9, 9)]
    batches = [
        b["text"].to_pylist()
        for b in split_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[1:])) <= 10 for batch in batches)


def test_preserves_configured_arrow_batch_size(spark):
    with setting(spark, ARROW_MAX_BYTES_CONF, "32m"):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_MAX_BYTES_CONF) == "32m"


def test_passes_through_arbitrary_columns_and_tolerates_invalid_utf8(spark):
    # The text is invalid UTF-8 on purpose.
    df = spark.sql(
        "SELECT string(X'61FF2062') AS text, map('k', array(1)) AS `a.b`, 7 AS row, 'x' AS SIZE"
    )
    result_df = map_text_batches(df, lambda texts: [count_words(texts)], "size long")
    assert result_df.columns == ["text", "a.b", "row", "size"]
    assert tuple(result_df.drop("text").first()) == ({"k": [1]}, 7, 2)


def test_filter_on_udf_output_evaluates_udf_once_and_prunes_columns(
    spark, sample_dir, capsys
):
    with_sizes(read_documents(spark, sample_dir)).where("size > 9").select(
        "doc_id", "size"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_shards_are_contiguous_balanced_and_deterministic():
    rng = Random(1)
    rows = [make_doc(n, "x" * (2000 if n < 200 else 100)) for n in range(2000)]
    rows += [make_doc(1000, f"{n:0100}") for n in range(2000)]
    shards = Shards.of(make_corpus_df(rows), shard_bytes=100_000)
    assert shards == Shards.of(
        make_corpus_df(rng.sample(rows, len(rows))), shard_bytes=100_000
    )

    sharded_df = shards.arranged(make_corpus_df(rows))
    assert collect_tuples(sharded_df, "doc_id") == sorted((row[0],) for row in rows)
    partition_sizes = sharded_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("text"))
    )
    assert all(50_000 < size < 150_000 for _, size in values(partition_sizes))


def test_sharding_preserves_all_edge_case_rows():
    docs = make_corpus_df(make_edge_case_docs())
    assert collect_tuples(Shards.of(docs, 5000).arranged(docs), "doc_id") == values(
        docs, "doc_id"
    )
