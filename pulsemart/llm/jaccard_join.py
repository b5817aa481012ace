"""Near-duplicate detection by an exact Jaccard join on word shingles, with prefix filtering.

1. Compute each shingle's document frequency over the whole corpus (see ``packs``) and order each
   set from rare to frequent. A set with too many corpus-unique shingles cannot match any other.
2. Deduplicate identical sets, so a group of exact duplicates costs as much as a single text.
3. Treat sets that share a prefix signature (a combination of tokens, see ``prefix_signatures``) as
   candidates, without materializing the pairs. Each signature picks its most representative set as
   a pivot, and the sets of all signatures with that pivot form a candidate group. A cluster of
   near duplicates has only a few pivots.
4. Verify each candidate group exactly, producing a spanning forest. Large groups are partitioned
   into tiles, and only sets not connected to the pivot within their tile are compared across tiles.
5. Merge the forests into connected components.

Shingles are identified by 60 bits of a hash.
"""

from collections.abc import Generator, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.arrays import (
    balanced_slices,
    distinct,
    factorize,
    list_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from pulsemart.llm.columns import doc_id, utf8_bytes
from pulsemart.llm.components import connected_components
from pulsemart.llm.packs import (
    Packs,
    ShardRequest,
    frequency_exchange,
    frequency_request,
)
from pulsemart.llm.prefix_signatures import (
    CLASS_SHIFT,
    encode_frequency_class,
    min_required_overlap,
    prefix_signatures,
)
from pulsemart.llm.steps import join_materialized, map_groups, stored, materialize_steps
from pulsemart.llm.texts import Texts, Words

_SET_KEY = ["size", "digest", "second_digest"]
_SHINGLE_SET_SCHEMA = "doc_id long, row_hash long, size long, digest long, second_digest long, tokens array<long>"

# Each set counts as at least this many tokens, which bounds the number of sets per tile.
_MIN_WEIGHT = 512


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    pack_bytes: int = 6 << 20,
    tile_tokens: int = 1 << 19,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least ``min_percent``.

    Text is split on whitespace, with ASCII letters lowercased. Each text becomes the set of its
    distinct shingles of ``shingle_words`` words, or a single shingle if it has fewer words. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group), ``row_hash`` (of id
    and text) and ``is_first``, which marks the group's first row ordered by id and then that hash.

    A null text or one without words has an empty set and forms its own group. Rows that share an id
    are each compared by their own text. Rows with a null id are matched normally and sort last;
    ``component_id`` is null if all ids in the group are null.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("the similarity must be between 1 and 100 percent")

    def build_groups(rows: DataFrame) -> DataFrame:
        packs = Packs(rows, pack_bytes)
        process_pack = partial(_shingle_pack, shingle_words, min_percent)
        shingled = stored(
            packs.converse(
                process_pack, [frequency_exchange(packs.count)], _SHINGLE_SET_SCHEMA
            )
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
        sets = stored(
            shingled.filter("tokens IS NOT NULL")
            .groupBy(_SET_KEY)
            .agg(F.min(sort_key).alias("first"), F.first("tokens").alias("tokens"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        edges = _verify_candidates(
            _build_candidate_groups(sets, min_percent), sets, min_percent, tile_tokens
        )

        grouped = join_materialized(
            sets.drop("tokens"), connected_components(edges), ["node"], "left"
        )
        grouped = grouped.withColumn("component", F.coalesce("component", "node"))
        first_per_component = stored(
            grouped.groupBy("component").agg(F.min("first").alias("first"))
        )
        first_per_set = join_materialized(
            grouped.drop("first"), first_per_component, ["component"]
        )
        first_per_set = stored(first_per_set.select(*_SET_KEY, "first"))
        first_key = F.coalesce("first", sort_key)
        return join_materialized(
            shingled.drop("tokens"), first_per_set, _SET_KEY, "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            first_key["doc_id"].alias("component_id"),
            "row_hash",
            (first_key == sort_key).alias("is_first"),
        )

    return materialize_steps(
        build_groups,
        documents.select(doc_id(), utf8_bytes().alias("text"), _row_hash()),
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the first document of each group, with all columns. Duplicate rows are kept once."""
    join_key = [F.coalesce(doc_id(), F.lit(0)).alias("id"), _row_hash()]
    keyed = documents.select(*join_key, F.struct("*").alias("document"))
    groups = find_near_duplicate_groups(documents, shingle_words, min_percent)
    first_keys = groups.filter("is_first").select(join_key[0], "row_hash").distinct()
    deduplicated = keyed.dropDuplicates(first_keys.columns).join(
        first_keys, first_keys.columns
    )
    return deduplicated.select("document.*")


def _row_hash() -> Column:
    return F.xxhash64(doc_id(), utf8_bytes()).alias("row_hash")


def _shingle_pack(
    width: int, percent: int, rows: pa.Table
) -> Generator[ShardRequest, np.ndarray, pa.Table]:
    """Compute each document's shingle set: size, 128-bit digest and, for candidates, tokens."""
    hashes, counts = [], []
    for block in Texts.of(rows["text"]).blocks():
        words = Words.of(block.lowered())
        counts.append(np.maximum(words.counts - width + 1, words.counts > 0))
        hashes.append(
            words.shingles(width)[concat_ranges(words.offsets[:-1], counts[-1])]
        )
    hashes, codes = factorize(np.concatenate(hashes))
    doc_shingles = distinct(
        parent_indices(np.concatenate(counts)).astype(np.int64) << 32 | codes
    )
    sizes, codes = np.bincount(
        doc_shingles >> 32, minlength=len(rows)
    ), doc_shingles.astype(np.int32)
    frequency_levels = yield frequency_request(hashes, np.bincount(codes))

    offsets = sizes_to_offsets(sizes)
    digests = [
        list_sums(x.view(np.int64)[codes], offsets)
        for x in (mix64(hashes), mix64(~hashes))
    ]
    is_shared = (frequency_levels > 0)[codes]
    n_shared = list_sums(is_shared, offsets)
    # Deduplicate within the pack: only the first document with a given set emits its tokens.
    is_candidate = np.zeros(len(rows), bool)
    is_candidate[np.unique(np.column_stack(digests), axis=0, return_index=True)[1]] = (
        True
    )
    is_candidate &= (sizes > 0) & (n_shared >= min_required_overlap(sizes, percent))

    n_tokens, codes = (
        n_shared * is_candidate,
        codes[is_shared & np.repeat(is_candidate, sizes)],
    )
    tokens = encode_frequency_class(hashes[codes], frequency_levels[codes])
    class_order = np.argsort(
        parent_indices(n_tokens) * np.int64(8) + (tokens >> CLASS_SHIFT), kind="stable"
    )
    token_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(n_tokens), tokens[class_order], mask=pa.array(~is_candidate)
    )
    columns = [rows["doc_id"], rows["row_hash"], sizes, *digests, token_lists]
    return pa.table(columns, ["doc_id", "row_hash", *_SET_KEY, "tokens"])


def _build_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``pivot``, ``node`` and ``size`` rows such that any two similar sets share a pivot."""

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = ["signature", "node", "size", "reach", "typical"]
        for batch in batches:
            for chunk in balanced_slices(batch["size"].to_numpy(), 1 << 18):
                nodes, sizes, tokens, offsets = _unpack_sets(pa.table(batch[chunk]))
                # A higher mean frequency class means fewer rare tokens, so a better pivot.
                pivot_scores = list_sums(tokens >> CLASS_SHIFT, offsets) / sizes
                pivot_scores += mix64(nodes.view(np.uint64)) / 2.0**90
                for signatures, set_idx, max_match_size in prefix_signatures(
                    tokens, offsets, sizes, percent
                ):
                    columns = [
                        signatures,
                        nodes[set_idx],
                        sizes[set_idx],
                        max_match_size,
                        pivot_scores[set_idx],
                    ]
                    yield pa.record_batch(columns, names)

    schema = "signature long, node long, size long, reach long, typical double"
    signature_index = stored(
        sets.select("node", "size", "tokens").mapInArrow(generate_signatures, schema)
    )
    shared_signatures = stored(
        signature_index.groupBy("signature")
        .agg(
            F.max_by("node", "typical").alias("pivot"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
            (F.min("node") < F.max("node")).alias("several"),
        )
        .filter("several")
    )
    candidates = join_materialized(signature_index, shared_signatures, ["signature"])
    size_filtered = candidates.filter("reach >= smallest AND size <= furthest")
    return stored(size_filtered.select("pivot", "node", "size").distinct())


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int, tile_tokens: int
) -> DataFrame:
    """Return materialized edges ``a``, ``b`` with the same connectivity as all similar pairs."""

    def count_tiles(rows: DataFrame, output_col: str) -> DataFrame:
        weight = F.sum(F.greatest("size", F.lit(_MIN_WEIGHT)))
        return rows.groupBy("pivot").agg(F.ceil(weight / tile_tokens).alias(output_col))

    def assign_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def list_tiles(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def verify_cells(cells: DataFrame, group_keys: list[str]) -> DataFrame:
        schema = "pivot long, node long, size long, root long, apart boolean"
        with_tokens = cells.join(sets.select("node", "tokens").hint("merge"), "node")
        return map_groups(
            with_tokens, group_keys, partial(_link_similar_sets, percent), schema
        )

    def to_edges(forest: DataFrame) -> DataFrame:
        return forest.filter("node <> root").select("node", "root").toDF("a", "b")

    large_groups = stored(count_tiles(candidates, "tiles").filter("tiles > 1"))
    candidates = join_materialized(candidates, large_groups, ["pivot"], "left").fillna(
        1, ["tiles"]
    )
    tile_ids = F.when(F.col("node") == F.col("pivot"), list_tiles("tiles")).otherwise(
        F.array(assign_tile("tiles"))
    )
    cells = candidates.withColumns({"tile": F.explode(tile_ids), "probe": F.lit(True)})
    forest = stored(verify_cells(cells, ["pivot", "tile"]))
    if large_groups.isEmpty():
        return to_edges(forest)

    disconnected = join_materialized(
        forest.filter("apart").drop("root", "apart"), large_groups, ["pivot"]
    )
    probe_tile_counts = stored(count_tiles(disconnected, "stray_tiles"))
    probes = join_materialized(disconnected, probe_tile_counts, ["pivot"]).withColumns(
        {
            "tile": F.explode(list_tiles("tiles")),
            "stray_tile": assign_tile("stray_tiles"),
            "probe": F.lit(True),
        }
    )
    targets = join_materialized(candidates, probe_tile_counts, ["pivot"]).withColumns(
        {
            "tile": assign_tile("tiles"),
            "stray_tile": F.explode(list_tiles("stray_tiles")),
            "probe": F.lit(False),
        }
    )
    cross_tile_forest = verify_cells(
        probes.unionByName(targets), ["pivot", "tile", "stray_tile"]
    )
    return stored(to_edges(forest).union(to_edges(cross_tile_forest)).distinct())


def _link_similar_sets(percent: int, cell: pa.Table) -> pa.Table:
    """Compare a cell's probes with all its sets and label each set with its lowest connected node.

    Sets are delta-encoded against the majority tokens, those present in over half of the sets. Near
    duplicates have small deltas, so the distances from one set to all others take only a few short
    inverted index lookups.
    """
    nodes, sizes, tokens, offsets = _unpack_sets(cell)
    _, token_codes = factorize(tokens)
    set_idx = parent_indices(np.diff(offsets))
    majority_mask = 2 * np.bincount(token_codes) > len(nodes)
    is_majority = majority_mask[token_codes]
    is_missing = np.ones((len(nodes), majority_mask.sum()), bool)
    is_missing[
        set_idx[is_majority], (np.cumsum(majority_mask) - 1)[token_codes[is_majority]]
    ] = False
    missing_set_idx, missing_token_idx = np.nonzero(is_missing)
    set_idx = np.concatenate([set_idx[~is_majority], missing_set_idx])
    token_codes = np.concatenate(
        [token_codes[~is_majority], np.flatnonzero(majority_mask)[missing_token_idx]]
    )

    posting_sizes = np.bincount(token_codes)
    delta_sizes = np.bincount(set_idx, minlength=len(nodes))
    postings = set_idx[np.argsort(token_codes)]
    posting_offsets = sizes_to_offsets(posting_sizes)
    deltas = token_codes[np.argsort(set_idx)]
    delta_offsets = sizes_to_offsets(delta_sizes)
    majority_distance = delta_sizes + sizes - np.diff(offsets)

    labels = np.arange(len(nodes))
    for probe in np.flatnonzero(cell["probe"].to_numpy()):
        delta = deltas[delta_offsets[probe] : delta_offsets[probe + 1]]
        overlap = np.bincount(
            postings[concat_ranges(posting_offsets[delta], posting_sizes[delta])],
            None,
            len(nodes),
        )
        distance = majority_distance + majority_distance[probe] - 2 * overlap
        total = sizes + sizes[probe]
        # 2 * intersection = total - distance, and 2 * union = total + distance.
        label_matched = np.zeros(len(nodes), bool)
        label_matched[
            labels[100 * (total - distance) >= percent * (total + distance)]
        ] = True
        is_connected = label_matched[labels]
        labels[is_connected] = labels[probe]
        if is_connected.all():
            break

    roots = np.full(len(nodes), nodes.max())
    np.minimum.at(roots, labels, nodes)
    is_disconnected = ~np.isin(labels, labels[nodes == cell["pivot"].to_numpy()])
    columns = [cell["pivot"], nodes, sizes, roots[labels], is_disconnected]
    return pa.table(columns, ["pivot", "node", "size", "root", "apart"])


def _unpack_sets(
    sets: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the node ids, sizes, flattened tokens and token offsets as NumPy arrays."""
    token_lists = sets["tokens"].combine_chunks()
    offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
    return (
        sets["node"].to_numpy(),
        sets["size"].to_numpy(),
        token_lists.flatten().to_numpy(),
        offsets,
    )
