"""Tests for word splitting, hashing and suffix sorting against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemart.llm.elias_fano import EliasFano
from pulsemart.llm.prefix_free import PrefixFreeParse
from pulsemart.llm.suffixes import suffix_ranks
from pulsemart.llm.texts import Texts, Words, rolling_hashes

with_many_examples = settings(max_examples=200)


def text_list_strategy(alphabet: str, max_length: int) -> st.SearchStrategy:
    return st.lists(st.text(alphabet, max_size=max_length).map(str.encode), max_size=6)


def as_texts(texts: list[bytes]) -> Texts:
    return Texts.of(pa.array([b"cut off", *texts], pa.binary())[1:])


def assert_hashes_match_equality(hashes: np.ndarray, values: list) -> None:
    assert (
        len(set(zip(hashes.tolist(), values, strict=True)))
        == len({*values})
        == len({*hashes})
    )


@with_many_examples
@given(text_list_strategy("aA\x00é \n", 40))
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts):
    words = Words.of(as_texts(texts).lowered())
    tokenized_texts = [text.lower().split() for text in texts]
    assert words.counts.tolist() == [*map(len, tokenized_texts)]
    for width in (1, 3):
        shingles = [
            tuple(tokens[i : i + width])
            for tokens in tokenized_texts
            for i in range(len(tokens))
        ]
        assert_hashes_match_equality(words.shingles(width), shingles)


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * i + b"b" + b"a" * (99 - i) for i in range(100)]
    assert_hashes_match_equality(Words.of(as_texts(words * 2)).hashes, words * 2)


@with_many_examples
@given(st.text("ab\x00", max_size=80).map(str.encode), st.integers(1, 25))
def test_rolling_hashes_depend_only_on_window_contents(text, width):
    windows = [text[i : i + width] for i in range(len(text) - width + 1)]
    assert_hashes_match_equality(
        rolling_hashes(np.frombuffer(text, np.uint8), width), windows
    )


@with_many_examples
@given(text_list_strategy("ab", 20), st.none() | st.integers(1, 7))
def test_suffix_rank_equals_number_of_smaller_suffixes(texts, depth):
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    ranks = suffix_ranks(
        as_texts(texts).data, np.array([*map(len, suffixes)], int), depth
    )
    assert ranks.tolist() == [
        sum(b[:depth] < a[:depth] for b in suffixes) for a in suffixes
    ]


@with_many_examples
@given(
    text_list_strategy("ab\x00", 60),
    st.integers(1, 4),
    st.integers(2, 6),
    st.integers(0, 9),
)
def test_prefix_free_parsing_sorts_suffixes(
    texts, trigger_bytes, spacing, excluded_tail_bytes
):
    texts = [*texts, *(text + b"b" + text for text in texts)]
    concatenated = as_texts(texts)
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    parse = PrefixFreeParse.of(concatenated, trigger_bytes, spacing)
    suffix_array = parse.suffix_array(
        np.maximum(concatenated.sizes - excluded_tail_bytes, 0)
    )
    assert len(set(suffix_array)) == len(suffix_array)
    assert [suffixes[i] for i in suffix_array] == sorted(
        x for x in suffixes if len(x) > excluded_tail_bytes
    )


def test_duplicate_texts_do_not_grow_dictionary():
    text = np.random.default_rng(0).bytes(2000)
    single, duplicated = (
        PrefixFreeParse.of(as_texts([text] * num_copies)) for num_copies in (1, 50)
    )
    assert (
        len(duplicated.dictionary.data) == len(single.dictionary.data) < 2 * len(text)
    )
    assert len(duplicated.parse) < 50 * len(text) / 8


@with_many_examples
@given(
    st.lists(st.integers(0, 30) | st.integers(0, 2**50)),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_supports_random_access_and_search(values, extra_values):
    values = sorted(values)
    encoded = EliasFano.of(np.array(values, np.int64))
    assert encoded.at(np.arange(len(values))).tolist() == values
    search_values = [*values, *extra_values, *(value + 1 for value in values)]
    expected = [
        values.index(value) if value in values else -1 for value in search_values
    ]
    assert encoded.find(np.array(search_values, np.int64)).tolist() == expected


def test_elias_fano_is_compact():
    encoded = EliasFano.of(np.sort(np.random.default_rng(0).integers(0, 2**20, 2**14)))
    assert 8 * (len(encoded.low) + len(encoded.high)) < 2**14 * (2.1 + 20 - 14)
