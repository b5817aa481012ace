"""Document scoring with a Kneser-Ney trigram model stored in sharded Elias-Fano tries.

Text is split on whitespace, with ASCII letters lowercased and an end token appended. Tokens are
identified by 63-bit hashes and assigned ids in descending order of frequency. Each pack of
documents looks up its token ids and routes each distinct trigram to the trie for its middle word
(see ``packs`` and ``ngram_trie``). Nothing is pruned, and neither the vocabulary nor any trie is
broadcast.

To limit skew, no trie holds more than about ``split_above`` occurrences of one word or word pair:

- A middle word above the threshold is *split*: it is salted by the preceding word, which spreads it
  over several tries.
- A context above the threshold is *hot* (see the ``crowded`` table). It is counted in advance, and
  its trigrams are spread over all tries.

In both cases the counts needed for smoothing are aggregated across shards and sent back to each
shard, so scores do not depend on how the model is partitioned.
"""

import json
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.llm.arrays import (
    factorize,
    find,
    list_sums,
    mix64,
    sizes_to_offsets,
    run_start_mask,
)
from pulsemart.llm.columns import doc_id, utf8_bytes
from pulsemart.llm.ngram_trie import (
    BIGRAM,
    COUNT_COLUMNS,
    STEPS_PER_DECADE,
    WORD,
    Elsewhere,
    NgramTrie,
    GlobalCounts,
    Trigrams,
    context_keys,
    partial_counts,
)
from pulsemart.llm.packs import Exchange, Packs, ShardRequest
from pulsemart.llm.steps import stored, materialize_steps
from pulsemart.llm.texts import Texts, Words
from pulsemart.operators.ordering import add_row_numbers
from pulsemart.sources.files import Location

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "shard"))
_MODEL_TABLES = ("vocabulary", "crowded", "pooled", "tries")
_END_TOKEN = np.uint64(0)
_COUNT_BATCH_SIZE = 16 << 20


@dataclass(frozen=True)
class NgramSettings:
    """Bigram and trigram discounts, and partitioning settings."""

    discounts: tuple[float, float] = (0.8, 0.9)
    split_above: int = 250_000
    pack_bytes: int = 5 << 20


@dataclass(frozen=True)
class NgramModel:
    """A sharded trigram model.

    Consists of the tables ``vocabulary`` (key, n, id), ``crowded`` (key, n) and ``tries`` (shard,
    image), plus ``pooled``, the global counts for hot contexts and for bigrams of split words.
    """

    vocabulary: DataFrame
    crowded: DataFrame
    pooled: DataFrame
    tries: DataFrame
    shards: int
    settings: NgramSettings

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        for name in _MODEL_TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = json.dumps({"shards": self.shards, **vars(self.settings)})
        Location(self.tries.sparkSession, f"{path}/model.json").write_text(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a saved model."""
        metadata = json.loads(Location(spark, f"{path}/model.json").read_text())
        tables = [spark.read.parquet(f"{path}/{name}") for name in _MODEL_TABLES]
        return cls(*tables, metadata.pop("shards"), NgramSettings(**metadata))


def score_corpus(
    documents: DataFrame, learn_from: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Train on the documents where ``learn_from`` is true, and score all documents.

    Equivalent to ``train_ngram_model`` followed by ``score_documents``, with half the shuffling:
    each shard builds its trie from the same trigrams it receives for scoring.
    """
    rows = _rows(documents, learn_from)
    packs = Packs(rows, settings.pack_bytes)
    vocabulary = materialize_steps(_build_vocabulary, rows)
    unigrams = _Unigrams.of(vocabulary)
    is_split = partial(unigrams.at_least, settings.split_above)

    def build_global_counts(map_shards: Callable) -> DataFrame:
        return _aggregate_shard_counts(
            map_shards(partial(_split_word_counts, unigrams, is_split), _COUNTS_SCHEMA)
        )

    def compute_costs(counts: pa.Table, *columns: np.ndarray) -> np.ndarray:
        trigrams = unigrams.described(*columns)
        global_counts = GlobalCounts(counts)
        trie = NgramTrie.mapped(
            NgramTrie.of(trigrams, settings.discounts, global_counts).image()
        )
        return trie.costs(
            trigrams, Elsewhere(global_counts, settings.discounts, is_split)
        )

    exchanges = [
        _id_exchange(vocabulary, unigrams, packs.count),
        _total_exchange(packs.count),
        _cost_exchange(unigrams, compute_costs, packs.count, build_global_counts),
    ]
    process_pack = partial(_score_pack, unigrams, settings.split_above, packs.count, 1)
    return packs.converse(process_pack, exchanges, _SCORES_SCHEMA)


def train_ngram_model(
    documents: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Train a model on every trigram in the documents. Duplicate rows are each counted."""
    rows = _rows(documents, F.lit(True))
    packs = Packs(rows, settings.pack_bytes)
    vocabulary = materialize_steps(_build_vocabulary, rows)
    unigrams = _Unigrams.of(vocabulary)
    is_split = partial(unigrams.at_least, settings.split_above)

    def find_hot_contexts(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        keys, codes = factorize(keys)
        totals = np.bincount(codes, counts).astype(np.int64)
        return pa.table({"key": keys, "n": totals}).filter(
            totals > settings.split_above
        )

    def build_trie(shard: int, counts: pa.Table, *columns: np.ndarray) -> pa.Table:
        trie = NgramTrie.of(
            unigrams.described(*columns), settings.discounts, GlobalCounts(counts)
        )
        return pa.table({"shard": [shard], "image": [trie.image()]})

    exchanges = [
        _id_exchange(vocabulary, unigrams, packs.count),
        _total_exchange(packs.count),
        _cost_exchange(unigrams, None, packs.count),
    ]
    process_pack = partial(_score_pack, unigrams, settings.split_above, packs.count, 1)
    hot_contexts = stored(
        packs.deliver(
            process_pack, exchanges[:2], find_hot_contexts, "key long, n long"
        )
    )
    count_split_words = partial(_split_word_counts, unigrams, is_split)
    shard_counts = stored(
        packs.deliver(process_pack, exchanges, count_split_words, _COUNTS_SCHEMA)
    )
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS[3:]]
    global_counts = stored(shard_counts.groupBy(*COUNT_COLUMNS[:3]).agg(*sums))
    exchanges[-1] = _cost_exchange(
        unigrams, None, packs.count, _aggregate_shard_counts(shard_counts)
    )
    tries = stored(
        packs.deliver(process_pack, exchanges, build_trie, "shard long, image binary")
    )
    return NgramModel(
        vocabulary, hot_contexts, global_counts, tries, packs.count, settings
    )


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Score the full text of every document.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    the text's log10 probability under add-one smoothed unigrams (``base_score``) and under the
    model (``score``). The quantization error in ``score`` is at most 0.1 per token.

    A null or empty text is treated as a single end token. Duplicate rows and rows with a null id
    are scored normally. A model trained on no data has only the unknown token and scores all
    documents 0.
    """
    packs = Packs(_rows(documents, F.lit(False)), model.settings.pack_bytes)
    unigrams = _Unigrams.of(model.vocabulary)
    settings = model.settings
    is_split = partial(unigrams.at_least, settings.split_above)

    def compute_costs(known: pa.Table, *columns: np.ndarray) -> np.ndarray:
        trigrams = unigrams.described(*columns)
        serialized_tries = known["image"].drop_null().to_pylist()
        global_counts = GlobalCounts(known.filter(known["image"].is_null()))
        # A shard that received no training data has no row, so fall back to an empty trie.
        serialized_tries = serialized_tries or [
            NgramTrie.of(trigrams, settings.discounts).image()
        ]
        cross_shard_lookup = Elsewhere(global_counts, settings.discounts, is_split)
        return NgramTrie.mapped(serialized_tries[0]).costs(trigrams, cross_shard_lookup)

    # Replicate a model that is smaller than the corpus, so that no trie is overloaded with lookups.
    n_replicas = -(-packs.count // model.shards)
    replica_shards = F.sequence(
        "shard", F.lit(n_replicas * model.shards - 1), F.lit(model.shards)
    )
    tries = model.tries.withColumn("shard", F.explode(replica_shards))

    def build_lookup_table(map_shards: Callable) -> DataFrame:
        requested = map_shards(
            partial(_split_word_counts, unigrams, is_split), _COUNTS_SCHEMA
        )
        # Training counts join the aggregation as placeholder shard -1, which receives no requests.
        counts = _aggregate_shard_counts(
            requested.unionByName(model.pooled.withColumn("shard", F.lit(-1)))
        )
        return counts.filter("shard >= 0").unionByName(tries, allowMissingColumns=True)

    exchanges = [
        _id_exchange(model.vocabulary, unigrams, packs.count),
        _total_exchange(packs.count, model.crowded),
        _cost_exchange(
            unigrams, compute_costs, n_replicas * model.shards, build_lookup_table
        ),
    ]
    process_pack = partial(
        _score_pack, unigrams, settings.split_above, model.shards, n_replicas
    )
    return packs.converse(process_pack, exchanges, _SCORES_SCHEMA)


@dataclass(frozen=True)
class _Unigrams:
    """Run-length encoded unigram counts, indexed by token id.

    The distinct counts sum to at most the total number of tokens N, so there are fewer than
    sqrt(2N) runs. The two ids after the vocabulary are the unknown token and the start token.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    unknown: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "_Unigrams":
        has_end_token = F.bool_or(F.col("key") == int(_END_TOKEN))
        runs = sorted(
            vocabulary.groupBy("n").agg(F.count("*"), has_end_token).collect(),
            reverse=True,
        )
        run_lengths = [length for _, length, _ in runs]
        n_texts = sum(n for n, _, is_end in runs if is_end)
        counts = np.array([*(n for n, _, _ in runs), 0, n_texts])
        return cls(
            sizes_to_offsets([*run_lengths, 1]),
            counts,
            int(counts[:-2] @ run_lengths),
            sum(run_lengths),
        )

    @property
    def start(self) -> int:
        return self.unknown + 1

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[
            np.searchsorted(self.first_ids, ids.astype(np.int64), "right") - 1
        ]

    def at_least(self, min_count: int, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that occur at least ``min_count`` times."""
        cutoff_id = self.first_ids[np.count_nonzero(self.counts[:-2] >= min_count)]
        return (ids < cutoff_id) | (ids == self.start) & (self.counts[-1] >= min_count)

    def probability(self, ids: np.ndarray) -> np.ndarray:
        return (self.count(ids) + 1) / (self.tokens + self.unknown + 1)

    def described(self, *columns: np.ndarray) -> Trigrams:
        """Build ``Trigrams`` from a shard's request, adding each last word's unigram probability."""
        return Trigrams(*columns, self.probability(columns[2]))


def _id_exchange(vocabulary: DataFrame, unigrams: _Unigrams, n_packs: int) -> Exchange:
    """Build the exchange that maps token hashes to token ids."""
    n_shards = max(n_packs, unigrams.unknown >> 20)
    handler = partial(_lookup_or_default, "id", unigrams.unknown)
    lookup_table = vocabulary.select(
        "key", "id", (F.col("key") % n_shards).alias("shard")
    )
    return Exchange(
        [np.int64], np.min_scalar_type(unigrams.start), handler, n_shards, lookup_table
    )


def _total_exchange(n_shards: int, known: DataFrame | None = None) -> Exchange:
    """Build the exchange that maps a context's key and per-pack count to its total count.

    Totals are looked up in ``known`` if it is given, and otherwise summed across all packs.
    """

    def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, codes = factorize(keys)
        return np.bincount(codes, counts)[codes]

    if known is None:
        return Exchange([np.int64, np.uint32], np.int64, sum_by_key, n_shards)
    lookup_table = known.withColumn("shard", F.col("key") % n_shards)
    return Exchange(
        [np.int64, np.uint32],
        np.int64,
        partial(_lookup_or_default, "n", 0),
        n_shards,
        lookup_table,
    )


def _cost_exchange(
    unigrams: _Unigrams,
    handler: Callable | None,
    n_shards: int,
    known: DataFrame | Callable | None = None,
) -> Exchange:
    """Build the exchange that maps a trigram, its count and its hot-context flag to its cost."""
    id_dtypes = [np.min_scalar_type(unigrams.start)] * 3
    return Exchange(
        [*id_dtypes, np.uint32, np.bool_], np.uint16, handler, n_shards, known
    )


def _split_word_counts(
    unigrams: _Unigrams, is_split: Callable, shard: int, *columns: np.ndarray
) -> pa.Table:
    """Return a shard's partial counts for split words. Hot contexts always end in a split word."""
    split_idx = np.flatnonzero(is_split(columns[1]))
    counts = partial_counts(
        unigrams.described(*(column[split_idx] for column in columns))
    )
    return counts.append_column("shard", pa.array(np.full(len(counts), shard)))


def _aggregate_shard_counts(shard_counts: DataFrame) -> DataFrame:
    """Return, for each shard, the global totals of the n-grams it reported and of their words.

    A shard reports each n-gram once, so a window partition has at most one row per shard.
    """
    ngram_window = Window.partitionBy(*COUNT_COLUMNS[:3])
    ngram_totals = shard_counts.select(
        *COUNT_COLUMNS[:3],
        *(F.sum(name).over(ngram_window).alias(name) for name in COUNT_COLUMNS[3:]),
        "shard",
        (F.col("shard") == F.min("shard").over(ngram_window)).alias("leads"),
    )
    # Keep both kinds and all columns, so that the word aggregation reuses the window's shuffle.
    is_bigram = F.col("kind") == BIGRAM
    n_successors = F.when(is_bigram, F.least("n", F.lit(1))).otherwise(
        F.col("successors")
    )
    word_totals = ngram_totals.groupBy("kind", "first").agg(
        F.sum(F.when(F.col("leads"), F.col("n"))).alias("n"),
        F.sum(F.when(F.col("leads"), n_successors)).alias("successors"),
        F.collect_set(F.when(is_bigram, F.col("shard"))).alias("shards"),
    )
    word_rows = word_totals.select(
        F.lit(WORD), "first", "first", "n", "successors", F.explode("shards")
    )
    return ngram_totals.drop("leads").union(word_rows)


def _lookup_or_default(
    column: str, otherwise: int, known: pa.Table, keys: np.ndarray, *_: np.ndarray
) -> np.ndarray:
    known = known.sort_by("key")
    return np.append(known[column].to_numpy(), otherwise)[
        find(known["key"].to_numpy(), keys)
    ]


def _rows(documents: DataFrame, learn_from: Column) -> DataFrame:
    is_training = F.coalesce(learn_from, F.lit(False)).alias("learned")
    # Avoid a no-op cast: Spark drops its alias in only some branches, which prevents shuffle reuse.
    id_col = "doc_id" if ("doc_id", "bigint") in documents.dtypes else doc_id()
    return documents.select(id_col, utf8_bytes().alias("text"), is_training)


def _hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative hashes of all tokens and the token count of each text."""
    tokens, counts = [], []
    for block in texts.blocks():
        words = Words.of(block.lowered())
        tokens.append(
            np.insert(words.hashes >> 1, words.offsets[1:], _END_TOKEN).view(np.int64)
        )
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def _build_vocabulary(rows: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in Texts.of(batch["text"]).blocks(_COUNT_BATCH_SIZE):
                tokens = np.sort(_hash_tokens(texts)[0])
                starts = np.flatnonzero(run_start_mask(tokens))
                counts = np.diff(starts, append=len(tokens))
                yield pa.record_batch({"key": tokens[starts], "n": counts})

    block_counts = (
        rows.filter("learned")
        .select("text")
        .mapInArrow(count_tokens, "key long, n long")
    )
    counts = stored(block_counts.groupBy("key").agg(F.sum("n").alias("n")))
    with_sort_key = counts.withColumn("rarity", -F.col("n"))
    numbered, _ = add_row_numbers(
        with_sort_key, ["rarity", "key"], "id", start_after=-1
    )
    return numbered.select("key", "n", "id")


def _score_pack(
    unigrams: _Unigrams, split_above: int, tries: int, copies: int, rows: pa.Table
) -> Generator[ShardRequest, np.ndarray, pa.Table]:
    tokens, n_tokens = _hash_tokens(Texts.of(rows["text"]))
    hashes, tokens = factorize(tokens)
    ids = yield ShardRequest(hashes, [hashes])

    # From here on, tokens are indices into the pack's distinct ids. The start token's id is last.
    ids, id_codes = factorize(np.append(ids, np.array(unigrams.start, ids.dtype)))
    current = id_codes[tokens]
    offsets = sizes_to_offsets(n_tokens)
    counts = unigrams.count(ids)
    lag1 = _lag_tokens(current, offsets, start=len(ids) - 1)
    lag2 = _lag_tokens(lag1, offsets, start=len(ids) - 1)
    is_training = np.repeat(rows["learned"].to_numpy(), n_tokens)

    # A context can only be hot if both of its words are frequent.
    is_frequent = counts > split_above
    candidate_idx = np.flatnonzero(is_frequent[lag2] & is_frequent[lag1])
    contexts, context_codes = factorize(
        context_keys(ids[lag2[candidate_idx]], ids[lag1[candidate_idx]])
    )
    context_totals = yield ShardRequest(
        contexts, [contexts, np.bincount(context_codes, is_training[candidate_idx])]
    )
    is_hot = np.zeros(len(current), bool)
    is_hot[candidate_idx] = (context_totals > split_above)[context_codes]

    trigram_codes, unique_idx = _factorize_rows(lag1, lag2, current, values=len(ids))
    first = lag2[unique_idx]
    second = lag1[unique_idx]
    third = current[unique_idx]
    id_hashes = mix64(ids.astype(np.uint64)) >> 1
    n_salts = (counts // split_above + 1).astype(np.uint64)
    trigram_hash = mix64(
        id_hashes[first] + 3 * id_hashes[second] + 5 * id_hashes[third]
    )
    salted_word_hash = id_hashes[second] + id_hashes[first] % n_salts[second]
    trie_idx = np.where(is_hot[unique_idx], trigram_hash, salted_word_hash) % tries
    columns = [
        ids[first],
        ids[second],
        ids[third],
        np.bincount(trigram_codes, is_training),
        is_hot[unique_idx],
    ]
    costs = yield ShardRequest(
        trie_idx + (trigram_hash >> 32) % copies * tries, columns
    )

    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": n_tokens,
            "n_known": list_sums((counts > 0)[current], offsets),
            "train_tokens": np.full(len(rows), unigrams.tokens),
            "base_score": np.add.reduceat(
                np.log10(unigrams.probability(ids))[current], offsets[:-1]
            ),
            "score": -list_sums(costs[trigram_codes], offsets) / STEPS_PER_DECADE,
        }
    )


def _lag_tokens(tokens: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
    lagged = np.roll(tokens, 1)
    lagged[offsets[:-1]] = start
    return lagged


def _factorize_rows(*columns: np.ndarray, values: int) -> tuple[np.ndarray, np.ndarray]:
    """Factorize three-column rows, returning each row's code and one row index per code."""
    pairs = columns[0].astype(np.int64) * values + columns[1]
    if values**3 >= 1 << 63:
        pairs = factorize(pairs)[1].astype(np.int64)
    uniques, codes = factorize(pairs * values + columns[2])
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx
