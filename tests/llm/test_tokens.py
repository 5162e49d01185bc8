"""Test tokenization, token files and packing against reference tokenization of the full text."""

import json
import struct
import zlib
from itertools import accumulate, combinations, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linemetrics.llm import words
from linemetrics.llm.corpus import resolve_tokenizer_path
from linemetrics.llm.packing import (
    PackingCosts,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from linemetrics.llm.queries import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    packed_segments,
    stored_tokens,
)
from linemetrics.llm.token_files import TokenFileLayout, read_tokens, write_tokens
from linemetrics.llm.tokenizing import Encoder
from linemetrics.session import setting
from tests.builders import values
from tests.compare import collect_dicts, fetch_sql_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    sort_nulls_first,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1f\x85\xa0\u1680\u2003\u3000\u0301.,'aSΣé語1🔧",
    "'s",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=8
)


def encode_reference(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def encode_to_lists(encoder, texts):
    tokens = encoder.encode(pa.array(texts))
    return [tokens.ids[start:end].tolist() for start, end in pairwise(tokens.offsets)]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def get_sample_token_ids(tokenizer_name, sample_dir):
    docs = fetch_sql_rows(sample_dir, "FROM documents ORDER BY doc_id")
    encoded_docs = encode_reference(tokenizer_name, (row["text"] for row in docs))
    return {row["doc_id"]: ids for row, ids in zip(docs, encoded_docs)}


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(words, "VOCABULARY_BYTES", 2000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())

    @settings(max_examples=300, deadline=None)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            [*tokenizer.encode(text).ids, 2] for text in texts
        ]

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(
        Path(resolve_tokenizer_path(STORAGE_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition = json.dumps(
        definition | {"normalizer": {"type": "Prepend", "prepend": "_"}}
    )
    expected = Tokenizer.from_str(definition).encode("two words").ids
    assert encode_to_lists(Encoder(definition), ["two words"]) == [[*expected, 2]]


def test_plain_words_are_not_resplit_regardless_of_trailing_punctuation(monkeypatch):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORAGE_TOKENIZER))
    encoder = Encoder(tokenizer.to_str())
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    texts = ["Fräsen press; press!\nPress weld; weld! 42"]
    assert encode_to_lists(encoder, texts) == encode_reference(STORAGE_TOKENIZER, texts)
    resplit_words = [
        word for call in tokenizer_spy.encode.call_args_list for word in call.args[0]
    ]
    assert resplit_words == [";", "!", "\n", " 42"]


@pytest.mark.parametrize("added", [[], ["[MASK]"], ["he"], ["e.g"]])
def test_splitting_at_letter_boundaries_preserves_token_ids(added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORAGE_TOKENIZER))
    tokenizer.add_tokens(added)
    encoder = Encoder(tokenizer.to_str())
    rng = Random(2)
    fragments = [
        *TEXT_FRAGMENTS,
        *"\0\n\n!?;:×÷ſЖĀĠ@[`{",
        " the",
        "The",
        "e.g",
        "'re",
        "[MASK]",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    assert encode_to_lists(encoder, texts) == [
        [*tokenizer.encode(text).ids, 2] for text in texts
    ]


def test_token_files_preserve_order_and_metadata_of_edge_case_docs(spark, tmp_path):
    rows = make_edge_case_docs()
    output_dir = str(tmp_path / "tokens")
    docs_df = with_conflicting_columns(make_corpus_df(rows))
    write_tokens(
        docs_df, output_dir, resolve_tokenizer_path(STORAGE_TOKENIZER), shard_bytes=5000
    )
    tokens_df = read_tokens(spark, output_dir)

    encoded_docs = encode_reference(STORAGE_TOKENIZER, (row[1] for row in rows))
    expected = sort_nulls_first(
        (row[0], ids, row[3], "own") for row, ids in zip(rows, encoded_docs)
    )
    assert values(tokens_df, "doc_id", "ids", "source", "row") == expected
    starts, doc_ids, token_counts = zip(
        *values(tokens_df, "start", "doc_id", "n_tokens")
    )
    assert starts == (0, *accumulate(token_counts[:-1]))
    assert list(doc_ids) == [row[0] for row in expected]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_use_configured_parquet_layout(
    spark, tmp_path, encoding, stored_as
):
    rng, output_dir = Random(1), tmp_path / "tokens"
    rows = [make_doc(n, generate_text(rng, 200)) for n in range(300)]
    layout = TokenFileLayout(encoding, row_group_bytes=20_000, page_rows=8)
    write_tokens(
        make_corpus_df(rows),
        str(output_dir),
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        layout=layout,
    )

    (footer,) = map(pq.read_metadata, output_dir.glob("tokens/*.parquet"))
    row_groups = [footer.row_group(n) for n in range(footer.num_row_groups)]
    assert len(row_groups) > 3
    for column in (group.column(footer.num_columns - 1) for group in row_groups[:-1]):
        assert stored_as in " ".join(column.encodings)
        assert column.has_offset_index and column.has_column_index
    id_ranges = [group.column(0).statistics for group in row_groups]
    assert all(previous.max < current.min for previous, current in pairwise(id_ranges))

    doc_df = read_tokens(spark, str(output_dir)).where("doc_id = 123")
    assert [doc_df.first().ids] == encode_reference(STORAGE_TOKENIZER, [rows[123][1]])


def test_token_report_covers_every_sample_document(spark, sample_dir):
    ids_by_doc = get_sample_token_ids(STORAGE_TOKENIZER, sample_dir)
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), crc(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert values(stored_tokens(spark, sample_dir)) == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_splits_match_brute_force_minimum_cost(segments):
    offsets = list(accumulate((length for length, _ in segments), initial=0))
    penalties = [0, *(penalty for _, penalty in segments)]

    def compute_cost(splits):
        paddings = [10 - offsets[b] + offsets[a] for a, b in pairwise(splits)]
        return (
            sum(paddings) + sum(penalties[n] for n in splits)
            if min(paddings) >= 0
            else np.inf
        )

    interior_indices = range(1, len(segments))
    candidates = (
        [0, *subset, len(segments)]
        for n in range(len(segments))
        for subset in combinations(interior_indices, n)
    )
    actual = find_optimal_splits(np.array(offsets), np.array(penalties), window=10)
    assert (actual[0], actual[-1], compute_cost(actual)) == (
        0,
        len(segments),
        min(map(compute_cost, candidates)),
    )


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_packing_edge_case_docs_emits_each_token_once_in_order(spark, batch_rows):
    rows = make_edge_case_docs()
    docs_df = with_conflicting_columns(make_corpus_df(rows))
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        segments = collect_dicts(
            pack_documents(
                docs_df, tokenizer_path, PackingCosts(window=100), shard_bytes=100_000
            )
        )
    segments.sort(key=itemgetter("sequence_id", "offset"))

    rebuilt_docs = []
    for _, sequence in groupby(segments, itemgetter("sequence_id")):
        sequence_length = 0
        for segment in sequence:
            if segment["start"] == 0:
                rebuilt_docs.append((segment["doc_id"], segment["doc_tokens"], []))
            assert (segment["offset"], segment["start"]) == (
                sequence_length,
                len(rebuilt_docs[-1][2]),
            )
            rebuilt_docs[-1][2].extend(segment["ids"])
            sequence_length += segment["length"]
        assert sequence_length <= 100
    encoded_docs = encode_reference(PACKING_TOKENIZER, (row[1] for row in rows))
    expected = sort_nulls_first(
        (row[0], len(ids), ids) for row, ids in zip(rows, encoded_docs)
    )
    assert sort_nulls_first(rebuilt_docs) == expected
    assert [row[0] for row in rebuilt_docs] == [row[0] for row in expected]


def test_sample_documents_split_at_sentence_boundaries_with_low_padding(
    spark, sample_dir
):
    ids_by_doc = get_sample_token_ids(PACKING_TOKENIZER, sample_dir)
    segments = collect_dicts(packed_segments(spark, sample_dir))
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(segment["length"] for segment in segments) == total_tokens
    assert total_tokens > 0.985 * 4096 * len(
        {segment["sequence_id"] for segment in segments}
    )

    ((period_id, eos_id),) = encode_reference(PACKING_TOKENIZER, ["."])
    segment_tokens = [
        ids_by_doc[segment["doc_id"]][segment["start"] :][: segment["length"]]
        for segment in segments
    ]
    assert [segment["ids_crc32"] for segment in segments] == list(
        map(crc, segment_tokens)
    )
    assert (
        sum(ids[-1] not in (period_id, eos_id) for ids in segment_tokens)
        < 0.2 * total_tokens / 4096
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two():
    docs_df = make_corpus_df(
        [
            make_doc(1, "a a a a a"),
            make_doc(2, "a"),
            make_doc(3, None),
            make_doc(4, None),
            make_doc(5, "a a a a"),
        ]
    )
    segments_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        PackingCosts(6, within_sentence=99),
    )
    sequences = values(build_padded_sequences(segments_df, window=6, pad_id=-1))
    assert sum(sum(lengths) for *_, lengths in sequences) == 15
    for _, ids, lengths in sequences:
        assert ids[sum(lengths) :] == (
            [] if sum(lengths) == 4 else [-1] * (6 - sum(lengths))
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER)
    write_tokens(make_corpus_df([]), output_dir, tokenizer_path)
    assert (
        read_tokens(spark, output_dir).collect()
        == pack_documents(make_corpus_df([]), tokenizer_path).collect()
        == []
    )
