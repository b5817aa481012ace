"""Tests for byte-level BPE and token counts against reference tokenizer libraries."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsemart.llm import queries
from pulsemart.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from pulsemart.llm.texts import Texts
from pulsemart.llm.token_counts import count_tokens
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, collect_sorted_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"
EDGE_CASE_FRAGMENTS = [*"aab sT' \n\t1.,!=é日▁ \u0085   　\x1c", "'ll", "<|endoftext|>"]
ROWS = make_document_rows(
    [
        *(generate_text(seed, 50) for seed in range(5)),
        *(
            "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=seed))
            for seed in range(300)
        ),
        generate_text(5, 40_000),
        generate_text(6, 2000).replace(" ", ""),
    ]
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(get_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library(codec) -> tiktoken.Encoding:
    return make_tiktoken_encoding(codec)


def make_tiktoken_encoding(codec: BytePairCodec) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ids, special_tokens={}
    )


def encode_to_bytes(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=100)
@given(st.lists(st.text(max_size=30) | st.text("ab= ", max_size=700), max_size=5))
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, library, texts):
    ids, offsets = codec.encode(Texts.of(pa.array(texts, pa.string())))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids, offsets).to_strings() == texts


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_documents_round_trip_through_encode_and_decode(spark, name):
    encoding = make_tiktoken_encoding(BytePairCodec.from_file(get_tokenizer_path(name)))
    encoded_df = encode_documents(
        create_documents_df(spark, ROWS), get_tokenizer_path(name)
    )
    expected = [
        (i, len(ids := encode_to_bytes(encoding, text)) // 4, ids) for i, text in ROWS
    ]
    assert_same_rows(collect_sorted_rows(encoded_df), expected)
    decoded_df = decode_documents(encoded_df, get_tokenizer_path(name))
    assert_same_rows(
        collect_sorted_rows(decoded_df),
        [(i, (text or "").encode()) for i, text in ROWS],
    )


def test_decode_raises_on_unknown_token_id(codec):
    with pytest.raises(IndexError):
        codec.decode(np.array([60_000]), np.array([0, 1]))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_tokenization(spark, name):
    texts = [text or "" for _, text in ROWS]
    if name.endswith(".json"):
        reference_tokens = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        reference_tokens = SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode(texts)
    expected = [
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(ROWS, texts, reference_tokens)
    ]
    counts_df = count_tokens(
        create_documents_df(spark, ROWS), get_tokenizer_path(name), batch_bytes=5000
    )
    assert_same_rows(collect_sorted_rows(counts_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            encode_documents(
                create_documents_df(spark, []),
                get_tokenizer_path(RANKS_FILE),
                decode=True,
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(
            count_tokens(
                create_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
            )
        )
        == []
    )


def test_queries_report_digests_and_token_limit_overflows(spark, small, library):
    rows = collect_sorted_rows(
        queries.read_table(spark, small, "documents"), "doc_id", "text"
    )
    encoded_rows = [
        (i, text.encode(), encode_to_bytes(library, text)) for i, text in rows
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small)) == [
        (i, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for i, text, ids in encoded_rows
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small)) == [
        (i, len(text), len(ids) // 4, len(ids) > 4096) for i, text, ids in encoded_rows
    ]
