"""Tests for the sharded n-gram tries against a dictionary-based Kneser-Ney reference model."""

import math
import mmap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulsemart.llm import queries, sql
from pulsemart.llm.lm_scoring import (
    NgramModel,
    NgramSettings,
    score_corpus,
    score_documents,
    train_ngram_model,
)
from pulsemart.llm.ngram_trie import STEPS_PER_DECADE, NgramTrie, Trigrams
from tests.llm.support import (
    mutate_text,
    create_documents_df,
    run_duckdb_query,
    make_document_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

ROWS = make_document_rows(
    [
        *(generate_text(seed, 10 * seed, "ba ko mi") for seed in range(40)),
        *(mutate_text(generate_text(0, 80), seed, 5) for seed in range(20)),
        generate_text(50, 20_000),
    ]
)
TRAINING_FILTER = "doc_id % 3 <> 0"


def reference_lm_scores(
    rows: list[tuple], training_texts: list[str | None]
) -> list[tuple]:
    def get_trigrams(text: str | None) -> list[tuple]:
        tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    trigram_counts = Counter(
        trigram for text in training_texts for trigram in get_trigrams(text)
    )
    word_counts = Counter()
    successor_counts = defaultdict(Counter)
    for (a, b, c), count in trigram_counts.items():
        word_counts[c] += count
        successor_counts[a, b][c] += count
        successor_counts[(b,)][c] += 1
    total_tokens = word_counts.total()
    context_totals = {
        context: counts.total() for context, counts in successor_counts.items()
    }

    def backoff_weight(context: tuple) -> float:
        return (
            NgramSettings().discounts[len(context) - 1]
            * len(successor_counts[context])
            / context_totals[context]
        )

    def probability(context: tuple, word) -> float:
        if not context:
            return (word_counts[word] + 1) / (total_tokens + len(word_counts) + 1)
        discounted_prob = (
            successor_counts[context][word]
            - NgramSettings().discounts[len(context) - 1]
        ) / context_totals[context]
        return discounted_prob + backoff_weight(context) * probability(
            context[1:], word
        )

    def score(context: tuple, word) -> float:
        if context and context not in context_totals:
            return score(context[1:], word)
        if context and word not in successor_counts[context]:
            return quantize_log_prob(backoff_weight(context)) + score(context[1:], word)
        return quantize_log_prob(probability(context, word))

    return [
        (
            doc_id,
            len(doc_trigrams := get_trigrams(text)),
            sum(c in word_counts for _, _, c in doc_trigrams),
            total_tokens,
            sum(math.log10(probability((), c)) for _, _, c in doc_trigrams),
            sum(score((a, b), c) for a, b, c in doc_trigrams),
        )
        for doc_id, text in rows
    ]


def quantize_log_prob(probability: float) -> float:
    return round(math.log10(probability) * STEPS_PER_DECADE) / STEPS_PER_DECADE


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    return reference_lm_scores(
        ROWS, [text for doc_id, text in ROWS if doc_id and doc_id % 3]
    )


@pytest.mark.parametrize("pack_bytes", [1 << 20, 20_000])
def test_scores_match_kneser_ney_reference_regardless_of_sharding(
    spark, expected, pack_bytes
):
    settings = NgramSettings(pack_bytes=pack_bytes)
    scores_df = score_corpus(
        create_documents_df(spark, ROWS), F.expr(TRAINING_FILTER), settings
    )
    assert_same_rows(collect_sorted_rows(scores_df), expected)


def test_saved_model_scores_larger_corpus(spark, expected, tmp_path):
    training_df = create_documents_df(spark, ROWS).filter(TRAINING_FILTER)
    train_ngram_model(training_df, NgramSettings(pack_bytes=30_000)).save(
        str(tmp_path / "model")
    )
    model = NgramModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        collect_sorted_rows(
            score_documents(create_documents_df(spark, ROWS * 2), model)
        ),
        expected * 2,
    )


@pytest.mark.parametrize("split_above", [3, 60])
def test_splitting_hot_words_and_contexts_preserves_scores(
    spark, expected, split_above
):
    settings = NgramSettings(split_above=split_above, pack_bytes=20_000)
    scores_df = score_corpus(
        create_documents_df(spark, ROWS), F.expr(TRAINING_FILTER), settings
    )
    assert_same_rows(collect_sorted_rows(scores_df), expected)


def test_merging_counts_does_not_rescan_documents(spark, small):
    documents_df = queries.read_table(spark, small, "documents")
    scores_df = score_corpus(documents_df, F.lit(True), NgramSettings(split_above=500))
    scores_df.collect()
    assert (
        get_physical_plan(scores_df)
        .partition("== Initial Plan ==")[0]
        .count("documents.parquet")
        == 1
    )


def test_saved_model_includes_cross_shard_bigrams(spark, tmp_path):
    training_rows = [
        (seed, generate_text(seed + 100, 150, "ba ko mi")) for seed in range(30)
    ]
    settings = NgramSettings(split_above=10, pack_bytes=8000)
    train_ngram_model(create_documents_df(spark, training_rows), settings).save(
        str(tmp_path / "model")
    )
    model = NgramModel.load(spark, str(tmp_path / "model"))
    assert model.shards > 1 and not model.crowded.isEmpty()
    expected = reference_lm_scores(ROWS, [text for _, text in training_rows])
    assert_same_rows(
        collect_sorted_rows(score_documents(create_documents_df(spark, ROWS), model)),
        expected,
    )


def test_hot_words_are_split_across_shards_and_still_learned(spark):
    rows = [
        (i, " ".join(f"w{n % 50} the n{n % 50}" for n in range(i, i + 200)))
        for i in range(40)
    ]
    settings = NgramSettings(split_above=1000, pack_bytes=8000)
    model = train_ngram_model(create_documents_df(spark, rows), settings)
    tries = [NgramTrie.mapped(serialized) for _, serialized in model.tries.collect()]
    top_word_id = np.array([0])
    end_pointer_index = np.array([1])
    matching_tries = [trie for trie in tries if trie.words.find(top_word_id)[0] == 0]
    context_counts = [
        trie.contexts.pointers.at(end_pointer_index)[0] for trie in matching_tries
    ]
    assert sum(context_counts) == 50 and max(context_counts) < 15
    test_df = create_documents_df(
        spark, [(1, "w3 the n3 w4 the n4"), (2, "w3 the n9 w10 the n4")]
    )
    (_, seen_score), (_, unseen_score) = collect_sorted_rows(
        score_documents(test_df, model), "doc_id", "score"
    )
    assert seen_score > unseen_score + 4


def test_hot_context_is_split_across_shards_with_exact_counts(spark):
    rows = [
        (i, " ".join(f"of the n{(i + n) % 200}" for n in range(200))) for i in range(30)
    ]
    documents_df = create_documents_df(spark, rows)
    settings = NgramSettings(split_above=5000, pack_bytes=8000)
    model = train_ngram_model(documents_df, settings)
    assert collect_sorted_rows(model.crowded, "n") == [(6000,)]
    successors_per_shard = [
        len(NgramTrie.mapped(serialized).successors.costs)
        for _, serialized in model.tries.collect()
    ]
    assert sum(successors_per_shard) == 200 and max(successors_per_shard) < 50
    scores = collect_sorted_rows(score_documents(documents_df, model))
    assert scores == collect_sorted_rows(
        score_corpus(documents_df, F.lit(True), settings)
    )
    # Every third word has 200 possible values; the others have a probability close to 1.
    assert all(-200 * 2.5 < row[-1] < -200 * math.log10(200) for row in scores)


def test_memory_mapped_trie_probabilities_sum_to_one(tmp_path):
    vocab_size = 40
    training_ids = (
        np.random.default_rng(0).zipf(1.5, (3, 3000)) % (vocab_size - 2)
    ).astype(np.uint8)

    def make_trigrams(ids: np.ndarray) -> Trigrams:
        context_totals = (ids[:2] == 1).all(axis=0) * (training_ids[:2] == 1).all(
            axis=0
        ).sum()
        return Trigrams(
            *ids,
            np.ones(len(context_totals)),
            context_totals,
            np.full(len(context_totals), 1 / vocab_size),
        )

    trie = NgramTrie.of(make_trigrams(training_ids), (0.8, 0.9))
    (tmp_path / "trie").write_bytes(trie.image())
    assert len(trie.image()) < 4 * len(trie.trigrams.costs)
    with open(tmp_path / "trie", "rb") as file:
        mapped_trie = NgramTrie.mapped(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        )
    for context in [(1, 1), (2, 1), (30, 5), (39, 1), (1, 39)]:
        all_continuations = np.array(
            [(*context, word) for word in range(vocab_size)], np.uint8
        ).T
        costs = mapped_trie.costs(make_trigrams(all_continuations))
        assert (0.1 ** (costs / STEPS_PER_DECADE)).sum() == pytest.approx(1, abs=0.15)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_corpus(
        create_documents_df(spark, [(1, "two words")]), F.lit(False)
    )
    assert collect_sorted_rows(untrained_scores_df) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert score_corpus(create_documents_df(spark, []), F.lit(True)).count() == 0


def test_query_matches_reference_sql_and_beats_unigrams_on_held_out_documents(
    spark, medium
):
    documents_df = queries.read_table(spark, medium, "documents")
    training_ids = [
        i
        for (i,) in collect_sorted_rows(documents_df, "doc_id")
        if zlib.crc32(str(i).encode()) % 7 != 2
    ]
    result_df = queries.language_model_scores(spark, medium)
    rows = result_df.collect()
    training_table = pa.table({"doc_id": training_ids})
    expected = run_duckdb_query(
        sql.UNIGRAM_SCORES_SQL, documents=documents_df, training=training_table
    )
    assert_same_rows([(row.doc_id, *row[2:-1]) for row in rows], expected)
    assert sorted(row.doc_id for row in rows if not row.held_out) == training_ids
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("documents.parquet")
        == 1
    )
